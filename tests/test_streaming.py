"""Streams over small landing folders that the tests write, compared with the batch results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finlake.operators import deposits, loans, upserts
from finlake.schemas import ORIGINATIONS_LANDED, PAYMENTS_LANDED, PLAYER_TRANSACTIONS
from finlake.sources.snapshots import SnapshotTable
from finlake.streaming import loads, merges
from tests.inputs import originations, payments, transactions


def land(df, path, order):
    """Append one file per distinct value of ``order``, oldest first."""
    for (value,) in df.select(order).distinct().orderBy(order).collect():
        df.where(F.col(order) == value).coalesce(1).write.mode("append").parquet(path)


def norm(df):
    return sorted(map(repr, df.collect()))


def test_streaming_load_equals_batch_and_restart_adds_nothing(spark, tmp_path):
    recs, pays = originations(spark), payments(spark)
    land(recs, str(tmp_path / "in_o"), "arrivalTs")
    land(pays, str(tmp_path / "in_p"), "arrivalTs")

    def run():
        loads.run_streaming_load(
            spark,
            loads.read_landing(spark, str(tmp_path / "in_o"), ORIGINATIONS_LANDED, "parquet", 1),
            loads.read_landing(spark, str(tmp_path / "in_p"), PAYMENTS_LANDED, "parquet", 1),
            str(tmp_path / "out"),
            str(tmp_path / "ckpt"),
            loads.DRAIN,
        )

    run()
    run()
    out = str(tmp_path / "out")
    counts = {r.tableName: r.noOfRecords for r in loads.fact_table_counts(spark, out).collect()}
    assert counts == {"fact_payments": 8, "fact_installments": 9, "fact_originations": 6}
    flat = loans.flatten_installments(recs)
    assert norm(spark.read.parquet(f"{out}/fact_installments").select(*flat.columns)) == norm(flat)
    totals = SnapshotTable(spark, f"{out}/fact_originations").read()
    assert norm(totals.select(*loans.LOAN_KEYS, "value")) == norm(loans.origination_totals(flat))


@pytest.mark.parametrize("first", [True, False])
def test_failing_stream_stops_the_others(spark, tmp_path, first):
    land(payments(spark), str(tmp_path / "in_p"), "arrivalTs")
    src = loads.read_landing(spark, str(tmp_path / "in_p"), PAYMENTS_LANDED, "parquet", 1)
    bad = src.select(F.raise_error(F.lit("boom")).alias("x"))
    slow = loads.start_append(src, str(tmp_path / "ok"), str(tmp_path / "c1"), trigger={"processingTime": "1 second"})
    failing = loads.start_append(bad, str(tmp_path / "bad"), str(tmp_path / "c2"), trigger=loads.DRAIN)
    with pytest.raises(RuntimeError):
        loads.await_all([failing, slow] if first else [slow, failing])
    assert not slow.isActive


def test_streamed_transactions_report_equals_batch(spark, tmp_path):
    tx = transactions(spark)
    land(tx, str(tmp_path / "in"), "loaded_at")
    src = loads.read_landing(spark, str(tmp_path / "in"), PLAYER_TRANSACTIONS, "parquet", 1)
    q = merges.start_deposit_report(
        src, str(tmp_path / "cur"), str(tmp_path / "rep"), str(tmp_path / "ckpt"),
        merges.day_bucket, trigger=loads.DRAIN, width=4,
    )
    loads.await_all([q])
    report = merges.read_report(spark, str(tmp_path / "rep"), merges.daily_report)
    batch = deposits.daily_deposits(deposits.current_deposits(tx), "2024-01-01", "2024-12-31")
    assert norm(report.select(*batch.columns)) == norm(batch)
    current = merges.read_current(spark, str(tmp_path / "cur"))
    assert norm(current) == norm(upserts.current_transactions(tx).select(*current.columns))


def test_merge_combines_only_ids_of_the_micro_batch(spark, tmp_path):
    tx = transactions(spark)
    cur = merges.current_table(spark, str(tmp_path / "cur"))
    cur.replace(merges.merge_transactions(cur, tx, 0, width=1000).merged, 0)
    one = tx.orderBy("transaction_id").limit(1)
    number = one.first().transaction_id
    result = merges.merge_transactions(cur, one, 1, width=1000)
    assert [r.transaction_id for r in result.before.collect()] == [number]
    assert [r.transaction_id for r in result.after.collect()] == [number]
    assert result.merged.count() == cur.read().count() == tx.select("transaction_id").distinct().count() > 1
    result.release()


def test_replayed_micro_batch_changes_nothing(spark, tmp_path):
    tx = transactions(spark)
    first, second = tx.where("loaded_at < '2024-04-03'"), tx.where("loaded_at >= '2024-04-03'")
    cur = merges.current_table(spark, str(tmp_path / "cur"))
    state = merges.report_state(spark, str(tmp_path / "rep"))

    def apply(batch, epoch):
        result = merges.merge_transactions(cur, batch, epoch, width=4)
        if result is None:
            return
        replaced, merged = result.replaced, result.merged
        changed = result.incoming.select("transaction_id")
        delta = merges.contributions(merged.join(changed, "transaction_id", "left_semi"), 1, merges.hour_bucket)
        if replaced is not None:
            delta = delta.unionByName(
                merges.contributions(replaced.join(changed, "transaction_id", "left_semi"), -1, merges.hour_bucket)
            )
        merges.apply_deltas(state, delta, epoch)
        cur.replace(merged, epoch)

    apply(first, 0)
    apply(second, 1)
    before = (norm(merges.read_current(spark, str(tmp_path / "cur"))), norm(state.read()))
    apply(second, 1)
    after = (norm(merges.read_current(spark, str(tmp_path / "cur"))), norm(state.read()))
    assert before == after
    hourly = merges.read_report(spark, str(tmp_path / "rep"), merges.hourly_report)
    assert {str(r.window_start): str(r.total) for r in hourly.collect()}["2024-04-02 00:00:00"] == "12.00"


def test_deduplication_keeps_first_arrival(spark, tmp_path):
    land(payments(spark), str(tmp_path / "in"), "arrivalTs")
    src = loads.read_landing(spark, str(tmp_path / "in"), PAYMENTS_LANDED, "parquet", 1)
    q = merges.start_payments_dedup(src, str(tmp_path / "out"), str(tmp_path / "ckpt"), trigger=loads.DRAIN)
    loads.await_all([q])
    got = {r.paymentId: str(r.paymentValue) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got["p2"] == "1.50000000" and len(got) == 5


def test_watermark_drops_rows_that_arrive_too_late(spark, tmp_path):
    import datetime as dt
    from tests.inputs import ts

    def rec(oid, reg, at):
        # Made-up loan records for the test.
        return (oid, "c", dt.date.fromisoformat(reg), [("i-" + oid, dt.date.fromisoformat(reg), "10")], ts(at), None)

    batches = [
        [rec("a", "2024-06-01", "2024-06-02 00:00:00")],
        [rec("b", "2024-06-10", "2024-06-11 00:00:00")],
        [rec("late", "2024-01-01", "2024-06-12 00:00:00"), rec("ok", "2024-06-05", "2024-06-12 00:00:00")],
    ]
    path = str(tmp_path / "in")
    for rows in batches:
        spark.createDataFrame(rows, ORIGINATIONS_LANDED).coalesce(1).write.mode("append").parquet(path)
    src = loads.read_landing(spark, path, ORIGINATIONS_LANDED, "parquet", 1)
    q = loads.start_snapshot(
        loads.watermarked_totals_stream(src, "10 days"), str(tmp_path / "out"), str(tmp_path / "ckpt"),
        trigger=loads.DRAIN, output_mode="update", key=[*loans.LOAN_KEYS, "registerTimestamp"],
    )
    loads.await_all([q])
    got = sorted(r.originationId for r in SnapshotTable(spark, str(tmp_path / "out")).read().collect())
    assert got == ["a", "b", "ok"]


def test_dedup_within_one_batch_and_across_restarts(spark, tmp_path):
    from tests.inputs import ts

    # Made-up payment records: two arrivals of p9 land in the same file, a third one later.
    rows = [
        ("p9", "i1", None, "3", ts("2024-05-02 00:00:00"), None),
        ("p9", "i1", None, "2", ts("2024-05-01 00:00:00"), None),
        ("p8", "i2", None, "1", ts("2024-05-01 00:00:00"), None),
    ]
    landing = str(tmp_path / "in")
    spark.createDataFrame(rows, PAYMENTS_LANDED).coalesce(1).write.mode("append").parquet(landing)

    def run():
        src = loads.read_landing(spark, landing, PAYMENTS_LANDED, "parquet", 1)
        loads.await_all([merges.start_payments_dedup(src, str(tmp_path / "out"), str(tmp_path / "ckpt"), trigger=loads.DRAIN)])

    run()
    later = [("p9", "i1", None, "9", ts("2024-06-01 00:00:00"), None)]
    spark.createDataFrame(later, PAYMENTS_LANDED).coalesce(1).write.mode("append").parquet(landing)
    run()
    run()
    got = sorted((r.paymentId, str(r.paymentValue)) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == [("p8", "1.00000000"), ("p9", "2.00000000")]


def test_deduplication_needs_no_call_per_payment(spark, tmp_path):
    land(payments(spark), str(tmp_path / "in"), "arrivalTs")
    firsts = merges.first_arrivals(loads.read_landing(spark, str(tmp_path / "in"), PAYMENTS_LANDED, "parquet", 1))
    assert firsts.isStreaming and "InPandas" not in firsts._jdf.queryExecution().logical().toString()


def test_appended_folders_get_one_file_per_micro_batch(spark, tmp_path):
    recs = originations(spark)
    for part in range(6):
        recs.withColumn("clientId", F.lit(f"c{part}")).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    src = loads.read_landing(spark, str(tmp_path / "in"), ORIGINATIONS_LANDED, "parquet", 3)
    q = loads.start_append(
        loads.installments_stream(src.repartition(5, "clientId")), str(tmp_path / "out"), str(tmp_path / "ckpt"), "dueDate", trigger=loads.DRAIN
    )
    loads.await_all([q])
    files = [len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "out").glob("dueDate=*")]
    assert len(files) == 6 and set(files) == {2}


def test_replaced_partitions_get_one_file(spark, tmp_path):
    state = merges.report_state(spark, str(tmp_path / "state"))
    rows = spark.range(400).selectExpr(
        "timestamp_ntz'2024-01-01' bucket", "id player_id", "1L n", "cast(1 as decimal(38,2)) s", "1L na", "date_add(date'2024-01-01', int(id % 3)) day"
    )
    state.replace(rows.repartition(8), 0)
    assert [len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "state").glob("day=*")] == [1, 1, 1]
    assert state.read().count() == 400


def test_snapshot_table_keeps_only_recent_versions_it_wrote(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"), keep=2)
    for i in range(4):
        table.commit(spark.createDataFrame([(i,)], "v int"), f"b{i}")
    assert [r.v for r in table.read().collect()] == [3]
    folders = sorted(p.name for p in (tmp_path / "t").iterdir() if p.name.startswith("v"))
    assert folders == [table.version_path(3).rsplit("/", 1)[1], table.version_path(4).rsplit("/", 1)[1]]
    assert table.applied("b0") and not table.applied("b9")


def test_totals_grow_when_a_redelivery_arrives_after_a_restart(spark, tmp_path):
    recs = originations(spark).where("originationId = 'o5'").orderBy("arrivalTs").collect()
    landing = str(tmp_path / "in")

    def run():
        src = loads.read_landing(spark, landing, ORIGINATIONS_LANDED, "parquet", 1)
        q = loads.start_snapshot(
            loads.origination_totals_stream(src), str(tmp_path / "out"), str(tmp_path / "ckpt"), trigger=loads.DRAIN
        )
        loads.await_all([q])
        return [r.value for r in SnapshotTable(spark, str(tmp_path / "out")).read().collect()]

    spark.createDataFrame([recs[0]], ORIGINATIONS_LANDED).write.mode("append").parquet(landing)
    assert run() == [Decimal("50")]
    spark.createDataFrame([recs[1]], ORIGINATIONS_LANDED).write.mode("append").parquet(landing)
    assert run() == [Decimal("100")]


def test_dropped_and_counted_rows_are_all_rows(spark, tmp_path):
    import datetime as dt

    from finlake.streaming import late

    recs = originations(spark).unionByName(originations(spark).withColumn("arrivalTs", F.expr("arrivalTs + interval 40 days")))
    land(recs, str(tmp_path / "in"), "arrivalTs")
    found = {}
    for files in (1, 3):
        src = loads.read_landing(spark, str(tmp_path / "in"), ORIGINATIONS_LANDED, "parquet", files)
        out = str(tmp_path / f"out{files}")
        loads.await_all([late.start_totals_with_drops(src, out, f"{out}/_checkpoint", dt.timedelta(days=2), trigger=loads.DRAIN)])
        found[files] = norm(late.read_dropped(spark, out)), norm(late.read_totals(spark, out))
    assert found[1] == found[3]
    # In April, the latest register date known is 5 February, and rows until the 3rd are dropped.
    late_rows = (F.col("arrivalTs") >= "2024-04-01") & (F.col("registerDate") <= "2024-02-03")
    assert len(found[1][0]) == recs.where(late_rows).count() > 0
    kept = recs.where(~F.coalesce(late_rows, F.lit(False)))
    assert found[1][1] == norm(loans.origination_totals(loans.flatten_installments(kept)))


def test_stream_command_loads_and_checks(spark, tmp_path, capsys):
    from finlake.__main__ import main
    from finlake.sources.sinks import write_json_records

    recs, pays = originations(spark).where("corruptRecord is null"), payments(spark)
    write_json_records(recs.drop("arrivalTs", "corruptRecord"), str(tmp_path / "landing/originations"))
    write_json_records(pays.drop("arrivalTs", "corruptRecord"), str(tmp_path / "landing/loan_payments"))
    main(["stream", "--root", str(tmp_path / "landing"), "--out", str(tmp_path / "out"), "--drain", "--check", "--table-format", "orc"])
    shown = capsys.readouterr().out
    assert "duplicate_payments" in shown and "reconcile_totals" in shown
    stored = loads.streamed_tables(spark, str(tmp_path / "out"), "orc")
    assert stored["fact_originations"].count() == loans.origination_totals(loans.flatten_installments(recs)).count()
    assert any(p.name.startswith("registerDate=") for p in (tmp_path / "out/fact_originations").glob("v*/*"))
