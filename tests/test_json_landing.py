"""Loads from JSON Lines as they land, including a broken line, in batch and as a stream."""

from __future__ import annotations

from decimal import Decimal

from finlake.operators import loans, quality
from finlake.plans import batch
from finlake.schemas import ORIGINATION_RECORD, PAYMENT_RECORD
from finlake.sources.tables import read_json_records
from finlake.streaming import loads

# Loan and payment records made up for the test; the last loan line is deliberately broken.
LOANS = """\
{"originationId":"o1","clientId":"c1","registerDate":"2024-01-31","installments":[{"installmentId":"i1","dueDate":"2024-01-31","installmentValue":"100"},{"installmentId":"i2","dueDate":"2024-02-29","installmentValue":"0.123456785"}]}
{"originationId":"o2","clientId":"c1","registerDate":"2024-02-01","installments":[]}
{"originationId":"o3","clientId":"c2","registerDate":"2024-02-01"}
{"originationId":"o4","clientId":"c2","registerDate":"2024-02-02","installments":[{"installmentId":"i3","dueDate":"2024-03-02","installmentValue":"abc"}]}
{"originationId":"o5","clientId":"c3","registerDate":"2024-02-03","installments":[{"installmentId":"i4","dueDate":"2024-03-03","installmentValue":"50"}]}
{"originationId":"o5","clientId":"c3","registerDate":"2024-02-03","installments":[{"installmentId":"i4","dueDate":"2024-03-03","installmentValue":"50"}]}
{"originationId":"o6","clientId":"c4","registerDate":"2024-02-04","installments":[{"installmentId":"i5","dueDate":"2024-03-04","installmentValue":"10"}]}
{"originationId":"o6","clientId":"c5","registerDate":"2024-02-04","installments":[{"installmentId":"i6","dueDate":"2024-03-04","installmentValue":"20"}]}
{broken
"""
PAYMENTS = """\
{"paymentId":"p1","installmentId":"i1","paymentDate":"2024-01-31","paymentValue":"100"}
{"paymentId":"p2","installmentId":"i4","paymentDate":"2024-03-03","paymentValue":" 1.5 "}
{"paymentId":"p2","installmentId":"i4","paymentDate":"2024-03-03","paymentValue":"1e2"}
{"paymentId":"p3","installmentId":"i5","paymentDate":"nope","paymentValue":"1,000"}
{"installmentId":"i6","paymentDate":"2024-03-04","paymentValue":"5"}
{"installmentId":"i6","paymentDate":"2024-03-04","paymentValue":"5"}
"""


def write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_batch_load_from_json(spark, tmp_path):
    recs = read_json_records(spark, write(tmp_path / "o", "a.json", LOANS), ORIGINATION_RECORD, corrupt_column="corruptRecord")
    assert recs.count() == 9
    # Spark refuses raw-JSON queries that reference only the corrupt-record column.
    assert len(recs.where("corruptRecord is not null").collect()) == 1
    audit = {r.tableName: r.noOfRecords for r in batch.load_originations(spark, recs, str(tmp_path / "out")).collect()}
    assert audit == {"fact_installments": 7, "fact_originations": 5}
    flat = loans.flatten_installments(recs)
    totals = {(r.originationId, r.clientId): r.value for r in loans.origination_totals(flat).collect()}
    assert totals == {("o1", "c1"): Decimal("100.12345679"), ("o4", "c2"): None, ("o5", "c3"): Decimal("100"),
                      ("o6", "c4"): Decimal("10"), ("o6", "c5"): Decimal("20")}
    assert [r.originationId for r in quality.missing_installments(loans.origination_totals(flat), flat).collect()] == ["o4"]
    pays = read_json_records(spark, write(tmp_path / "p", "a.json", PAYMENTS), PAYMENT_RECORD)
    values = sorted(str(r.paymentValue) for r in loans.normalize_payments(pays).collect())
    assert values == ["1.50000000", "100.00000000", "100.00000000", "5.00000000", "5.00000000", "None"]
    assert [tuple(r)[:2] for r in quality.duplicate_keys(pays, "paymentId", "t").collect()] == [("p2", 2)]


def test_stream_from_json_files(spark, tmp_path):
    landing = tmp_path / "landing"
    for i, line in enumerate(LOANS.splitlines()):
        write(landing, f"{i:02d}.json", line + "\n")
    src = loads.read_landing(spark, str(landing), ORIGINATION_RECORD, "json", 3, corrupt_column="corruptRecord")
    q = loads.start_append(
        loads.installments_stream(src), str(tmp_path / "fact"), str(tmp_path / "ckpt"), "dueDate", trigger=loads.DRAIN
    )
    loads.await_all([q])
    assert spark.read.parquet(str(tmp_path / "fact")).count() == 7
