"""Loan shaping and quality checks on small built inputs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from finlake.functions.amounts import parse_amount, unicode_digit_map
from finlake.operators import loans, quality, upserts
from tests.inputs import originations, payments


def test_amount_grammar(spark):
    texts = ["1e2", " 12.5 ", "100.", "１００", "0.123456785", "99.999999999", "+100", "-20",
             ".5", "٣", "\t7\n", "1,000", "abc", "", None, "N/A", "1e40", "1_000", "Infinity"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount("t")).collect()]
    want = ["100", "12.5", "100", "100", "0.12345679", "100", "100", "-20", "0.5", "3", "7",
            None, None, None, None, None, None, None, None]
    assert got == [None if w is None else Decimal(w).quantize(Decimal("0.00000001")) for w in want]


def test_digit_map_covers_every_script():
    src, dst = unicode_digit_map()
    assert len(src) == len(dst) > 600
    assert set(dst) <= set("0123456789")


def test_flatten_keeps_null_elements_and_drops_empty_lists(spark):
    flat = loans.flatten_installments(originations(spark))
    rows = flat.collect()
    assert len(rows) == 9
    assert not {r.originationId for r in rows} & {"o2", "o3", None}
    o7 = sorted((r.installmentId or "", r.installmentValue) for r in rows if r.originationId == "o7")
    assert o7 == [("", None), ("i7", Decimal("100.00000000"))]


def test_totals_round_half_up_and_double_redeliveries(spark):
    totals = {
        (r.originationId, r.clientId): r.value
        for r in loans.origination_totals(loans.flatten_installments(originations(spark))).collect()
    }
    assert totals[("o1", "c1")] == Decimal("100.12345679")
    assert totals[("o4", "c2")] is None
    assert totals[("o5", "c3")] == Decimal("100")
    assert totals[("o6", "c4")] == Decimal("10") and totals[("o6", "c5")] == Decimal("20")


def test_nest_then_flatten_gives_back_the_rows(spark):
    flat = loans.flatten_installments(originations(spark))
    nested = loans.nest_installments(flat)
    again = nested.select(*loans.LOAN_KEYS, F.explode("installments").alias("_i")).select(
        *loans.LOAN_KEYS, "_i.*"
    )
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, flat.collect()), key=repr)
    o1 = nested.where("originationId = 'o1'").first().installments
    assert [e.installmentId for e in o1] == ["i1", "i2"]


def test_schedule_clamps_to_month_end_and_skips_bad_terms(spark):
    terms = spark.createDataFrame(
        [("a", "c", "2024-01-31", 4, Decimal("100")), ("b", "c", "2024-01-31", 0, None),
         ("c", "c", None, -1, None), ("d", "c", None, None, None)],
        "originationId string, clientId string, registerDate string, term int, installmentValue decimal(38,8)",
    ).withColumn("registerDate", F.to_date("registerDate"))
    rows = loans.installment_schedule(terms).orderBy("installmentNumber").collect()
    assert [str(r.dueDate) for r in rows] == ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30"]
    assert [r.installmentId for r in rows] == ["a-001", "a-002", "a-003", "a-004"]


def test_duplicate_checks(spark):
    flat = loans.flatten_installments(originations(spark))
    totals = loans.origination_totals(flat)
    assert [tuple(r) for r in quality.duplicate_keys(totals, "originationId", "t").collect()] == [("o6", 2, "t")]
    assert [tuple(r)[:2] for r in quality.duplicate_keys(flat, "installmentId", "t").collect()] == [("i4", 2)]
    pays = loans.normalize_payments(payments(spark))
    assert [tuple(r)[:2] for r in quality.duplicate_keys(pays, "paymentId", "t").collect()] == [("p2", 2)]


def test_missing_installments_and_reconciliation(spark):
    flat = loans.flatten_installments(originations(spark))
    totals = loans.origination_totals(flat)
    missing = sorted(r.originationId for r in quality.missing_installments(totals, flat).collect())
    # o4 has an unparseable amount; o7 has a NULL element whose amount is NULL too.
    assert missing == ["o4", "o7"]
    parents = originations(spark).select(*loans.LOAN_KEYS, F.lit(None).cast("decimal(38,8)").alias("value"))
    childless = quality.missing_installments(parents.where("originationId in ('o2', 'o3')"), flat)
    assert sorted(r.originationId for r in childless.collect()) == ["o2", "o3"]
    off = {(r.originationId, r.clientId): (r.value, r.installmentValue)
           for r in quality.reconcile_totals(totals, flat).collect()}
    assert off == {("o6", "c4"): (Decimal("10"), Decimal("30")), ("o6", "c5"): (Decimal("20"), Decimal("30"))}


def test_checks_of_fact_tables_read_every_stored_row_once(spark):
    flat = loans.flatten_installments(originations(spark))
    totals = loans.origination_totals(flat).localCheckpoint()
    counts = [spark.sparkContext.accumulator(0) for _ in range(2)]

    def watched(df, count):
        def read(key):
            count.add(1)
            return key

        return df.withColumn("originationId", F.udf(read, "string")("originationId"))

    pays = loans.normalize_payments(payments(spark))
    found = quality.check_fact_tables(watched(totals, counts[0]), watched(flat, counts[1]), pays)
    assert {r.check: r.findings for r in found.collect()} == {
        "duplicate_originations": 1, "duplicate_payments": 1, "missing_installments": 2, "reconcile_totals": 2
    }
    assert [c.value for c in counts] == [totals.count(), flat.count()]


def test_childless_and_conflicting(spark):
    recs = originations(spark)
    child = {r.originationId: (r.deliveries, r.emptyLists, r.nullLists)
             for r in quality.childless_originations(recs).collect()}
    assert child == {"o2": (1, 1, 0), "o3": (1, 0, 1)}
    conflicts = {r.originationId: (r.versions, r.deliveries) for r in quality.conflicting_originations(recs).collect()}
    assert conflicts == {"o6": (2, 2)}


def test_orphans_are_exact_text(spark):
    orphans = sorted(r.paymentId for r in quality.orphan_payments(payments(spark), originations(spark)).collect())
    assert orphans == ["p4", "p5"]


def test_quarantine_reasons(spark):
    reasons = {(r.originationId, r.reason) for r in quality.validate_originations(originations(spark)).collect()}
    assert (None, "corrupt") in reasons and ("o2", "no_installments") in reasons
    assert ("o4", "bad_installment") in reasons and ("o7", "bad_installment") in reasons
    assert ("o1", None) in reasons
    pay = {(r.paymentId, r.reason) for r in quality.validate_payments(payments(spark), originations(spark)).collect()}
    assert ("p3", "bad_date") in pay and (None, "missing_id") in pay
    assert ("p4", "unknown_installment") in pay and ("p1", None) in pay


def test_current_originations_take_latest_arrival(spark):
    cur = {r.originationId: (r.clientId, r.versions) for r in upserts.current_originations(originations(spark)).collect()}
    assert cur["o6"] == ("c5", 2) and cur["o5"] == ("c3", 2) and None not in cur


def test_merging_batches_in_any_order_gives_the_same_table(spark):
    recs = originations(spark).where("originationId is not null").drop("corruptRecord")
    a, b = recs.where("arrivalTs < '2024-03-05'"), recs.where("arrivalTs >= '2024-03-05'")
    key, order = ["originationId"], "arrivalTs"
    ab = upserts.merge_latest(upserts.merge_latest(None, a, key, order), b, key, order)
    ba = upserts.merge_latest(upserts.merge_latest(None, b, key, order), a, key, order)
    whole = upserts.latest_by_key(recs, key, order)
    norm = lambda df: sorted(map(repr, df.collect()))
    assert norm(ab) == norm(ba) == norm(whole)


def test_childless_only_is_an_anti_join(spark):
    flat = loans.flatten_installments(originations(spark))
    parents = originations(spark).select(*loans.LOAN_KEYS, F.lit(None).cast("decimal(38,8)").alias("value"))
    got = sorted(str(r.originationId) for r in quality.missing_installments(parents, flat, childless_only=True).collect())
    assert got == ["None", "o2", "o3"]
