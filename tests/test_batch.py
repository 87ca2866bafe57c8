"""Batch loads, audit table, incremental loads and round trips on small built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from finlake.operators import loans
from finlake.plans import batch
from finlake.schemas import AUDIT, ORIGINATION_RECORD
from finlake.sources.sinks import write_json_records, write_table
from finlake.sources.tables import read_json_records, read_path, read_table
from tests.inputs import originations, payments, ts


def fixed_clock():
    return dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


def test_load_writes_partitioned_facts_and_audits(spark, tmp_path):
    out = str(tmp_path)
    audit = {r.tableName: r for r in batch.load_originations(spark, originations(spark), out, clock=fixed_clock).collect()}
    assert audit["fact_installments"].noOfRecords == 9 and audit["fact_originations"].noOfRecords == 6
    assert audit["fact_installments"].batchId != audit["fact_originations"].batchId
    facts = read_path(spark, f"{out}/fact_installments")
    assert facts.count() == 9
    assert facts.select("batchId", "ingestionTimestamp").distinct().count() == 1
    assert (tmp_path / "fact_installments" / "dueDate=2024-01-31").is_dir()
    stored = read_path(spark, f"{out}/table_audit", merge_schema=True)
    assert sorted((r.tableName, r.noOfRecords) for r in stored.collect()) == [
        ("fact_installments", 9), ("fact_originations", 6)]
    with pytest.raises(AnalysisException):
        batch.load_originations(spark, originations(spark), out)
    batch.load_originations(spark, originations(spark), out, mode="append")
    assert read_path(spark, f"{out}/fact_installments").count() == 18


def test_empty_load_still_audits_zero(spark, tmp_path):
    audit = batch.load_payments(spark, payments(spark).where("false"), str(tmp_path)).collect()
    assert [(r.tableName, r.noOfRecords) for r in audit] == [("fact_payments", 0)]


def test_audit_schema_merge(spark, tmp_path):
    path = str(tmp_path / "audit")
    old = spark.createDataFrame(
        [("old_table", ts("2024-01-01 00:00:00"), "b-1", 5)],
        "tableName string, ingestionTimestamp timestamp, batchId string, noOfRecords bigint",
    )
    old.write.parquet(path)
    batch.append_audit(spark, path, [("t", ts("2024-02-01 00:00:00"), "b-2", 1, "note")])
    rows = {r.batchId: r.comments for r in batch.read_audit(spark, path).collect()}
    assert rows == {"b-1": None, "b-2": "note"}
    fresh = str(tmp_path / "fresh")
    batch.ensure_audit_table(spark, fresh)
    assert read_path(spark, fresh).schema == AUDIT


def test_incremental_runs_append_only_new_rows(spark, tmp_path):
    out = str(tmp_path)
    recs, pays = originations(spark), payments(spark)
    cuts = [ts("2024-03-02 00:00:00"), ts("2024-03-06 00:00:00"), ts("2024-04-01 00:00:00")]
    got = [batch.incremental_load(spark, recs, pays, out, c) for c in cuts]
    assert [n for run in got for _, t, n in run if t == "fact_installments"] == [7, 2, 0]
    assert batch.incremental_load(spark, recs, pays, out, cuts[-1]) == []
    whole = loans.flatten_installments(recs)
    stored = read_path(spark, f"{out}/fact_installments").select(*whole.columns)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, whole.collect()))


def test_json_round_trip_keeps_text_and_nulls(spark, tmp_path):
    recs = originations(spark).where("corruptRecord is null").select(*ORIGINATION_RECORD.fieldNames())
    path = str(tmp_path / "json")
    write_json_records(recs, path)
    back = read_json_records(spark, path, ORIGINATION_RECORD)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, recs.collect()))


def test_partitioned_round_trip_keeps_null_dates(spark, tmp_path):
    flat = loans.flatten_installments(originations(spark))
    path = str(tmp_path / "facts")
    write_table(flat, path, "dueDate")
    back = read_path(spark, path, schema=flat.schema).select(*flat.columns)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, flat.collect()))
    march = batch.read_month(spark, path, flat.schema, "dueDate", dt.date(2024, 3, 15))
    assert sorted(r.installmentId for r in march.collect()) == ["i3", "i4", "i4", "i5", "i6"]


def test_lineage_stamp_is_one_value_per_write(spark):
    flat = loans.flatten_installments(originations(spark))
    a, b = loans.stamp_lineage(flat), loans.stamp_lineage(flat)
    assert a.select("batchId").distinct().count() == 1
    assert a.first().batchId != b.first().batchId


def test_quarantine_splits_every_row(spark, tmp_path):
    from finlake.operators import quality
    recs = originations(spark)
    accepted, rejected = (
        read_path(spark, path) for path in batch.quarantine(quality.validate_originations(recs), str(tmp_path))
    )
    assert accepted.count() + rejected.count() == recs.count()
    assert accepted.columns == recs.columns
    assert sorted(r.originationId for r in accepted.collect()) == ["o1", "o5", "o5", "o6", "o6"]
    assert rejected.where(F.col("reason").isNull() | F.col("rawRecord").isNull()).count() == 0


def test_registered_loads_count_what_the_tables_hold(spark, data_dir):
    import datetime as dt

    root = f"{data_dir}/odd"
    recs = read_table(spark, root, "originations")
    flat = loans.flatten_installments(recs)
    audit = {r.tableName: r.noOfRecords for r in batch.batch_load_originations(spark, root).collect()}
    assert audit == {"fact_installments": flat.count(), "fact_originations": loans.origination_totals(flat).count()}
    pays = {r.tableName: r.noOfRecords for r in batch.batch_load_payments(spark, root).collect()}
    assert pays == {"fact_payments": read_table(spark, root, "loan_payments").count()}

    split = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    got = {(r.tableName, r.load): r.noOfRecords for r in batch.audit_counts(spark, root, split).collect()}
    early = recs.where(F.col("arrivalTs") < F.lit(split))
    late = recs.where(F.col("arrivalTs") >= F.lit(split))
    want = {}
    for load, part in ((1, early), (2, late)):
        part_flat = loans.flatten_installments(part)
        want[("fact_installments", load)] = part_flat.count()
        want[("fact_originations", load)] = loans.origination_totals(part_flat).count()
    assert got == want
