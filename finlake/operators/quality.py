"""Data-quality checks on loan and payment tables.

Checks aggregate before they join: child tables are reduced to one row per key first, so
the join moves per-key summaries rather than every child row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.amounts import MONEY_TYPE, is_amount, parse_amount
from finlake.operators.loans import LOAN_KEYS
from finlake.schemas import FACT_ORIGINATIONS, FACT_PAYMENTS
from finlake.sources.scratch import ScratchTables


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-NULL values of ``key`` found in more than one row, with their row count."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("noOfDuplicates"))
        .where(F.col("noOfDuplicates") > 1)
        .select(
            F.col(key).cast("string").alias("key"),
            "noOfDuplicates",
            F.lit(table_name).alias("tableName"),
        )
    )


def duplicate_report(checks: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union of ``duplicate_keys`` over several tables, each row labelled with its table."""
    parts = [duplicate_keys(df, key, name) for name, (df, key) in checks.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def missing_installments(parents: DataFrame, children: DataFrame, childless_only: bool = False) -> DataFrame:
    """Loans without installments, and loan-installment pairs whose amount is unknown.

    One row per parent with no child of the same ``originationId``, and one row per
    (parent, child) pair whose child amount is NULL. Children are first reduced to per-loan
    counts, and the pairs are rebuilt from the count of NULL amounts. With ``childless_only``
    it is a plain anti join: parents without any child, whatever the amounts.
    """
    if childless_only:
        return parents.join(children.select("originationId"), "originationId", "left_anti").select(
            *parents.columns, F.lit(None).cast(MONEY_TYPE).alias("installmentValue")
        )
    return _missing(parents, installments_per_loan(children))


def installments_per_loan(installments: DataFrame) -> DataFrame:
    """Per loan id: how many installments it has, how many of unknown amount, and the sum of the amounts."""
    return installments.groupBy("originationId").agg(
        F.count(F.lit(1)).alias("_children"),
        F.count(F.when(F.col("installmentValue").isNull(), 1)).alias("_unknown"),
        F.sum("installmentValue").cast(MONEY_TYPE).alias("_sum"),
    )


def _missing(parents: DataFrame, per_loan: DataFrame) -> DataFrame:
    joined = parents.join(per_loan.drop("_sum"), "originationId", "left")
    repeat = F.when(F.col("_children").isNull(), F.lit(1)).otherwise(F.col("_unknown"))
    return (
        joined.where(repeat > 0)
        .select(
            *parents.columns,
            F.explode(F.sequence(F.lit(1), repeat.cast("int"))).alias("_n"),
        )
        .select(
            "originationId",
            "clientId",
            "registerDate",
            "value",
            F.lit(None).cast(MONEY_TYPE).alias("installmentValue"),
        )
    )


def childless_originations(originations: DataFrame) -> DataFrame:
    """Loan ids none of whose deliveries has a non-empty installment list.

    A list holding only NULL elements counts as non-empty. Only the list sizes matter, so
    one field of the elements stands for the list: a NULL element still gives an entry, and
    the scan reads that one field instead of whole elements.
    """
    lst = F.col("installments.installmentId")
    return (
        originations.where(F.col("originationId").isNotNull())
        .groupBy("originationId")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count(F.when(lst.isNotNull() & (F.size(lst) == 0), 1)).alias("emptyLists"),
            F.count(F.when(lst.isNull(), 1)).alias("nullLists"),
            F.count(F.when(F.size(lst) > 0, 1)).alias("_nonEmpty"),
        )
        .where(F.col("_nonEmpty") == 0)
        .drop("_nonEmpty")
    )


def reconcile_totals(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Loans whose stored value differs from the sum of their installments.

    The children are summed per loan id before the join. Identical parent rows each add the
    sum once, as a join of every row would. NULL on either side is not reported.
    """
    return _unreconciled(parents, installments_per_loan(children))


def _unreconciled(parents: DataFrame, per_loan: DataFrame) -> DataFrame:
    return (
        parents.join(per_loan.select("originationId", "_sum"), "originationId", "left")
        .groupBy(*LOAN_KEYS, "value")
        .agg(F.sum("_sum").cast(MONEY_TYPE).alias("installmentValue"))
        .where(F.col("value") != F.col("installmentValue"))
    )


def conflicting_originations(originations: DataFrame) -> DataFrame:
    """Loan ids delivered more than once with differing content.

    Content is (clientId, registerDate, installments), compared exactly and NULL-safe. Only
    ids delivered at least twice can conflict, so deliveries are first counted over the id
    and arrival columns alone; the contents, which hold the bulk of the bytes, are grouped
    only for those ids. Adaptive execution broadcasts the set of repeated ids when it is
    small, so single deliveries are never shuffled. Otherwise the semi join's partitioning by
    id already serves the content grouping.
    """
    keyed = originations.where(F.col("originationId").isNotNull())
    repeated = (
        keyed.groupBy("originationId")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("arrivalTs").alias("firstArrival"),
            F.max("arrivalTs").alias("lastArrival"),
        )
        .where(F.col("deliveries") >= 2)
    )
    versions = (
        keyed.join(repeated.select("originationId"), "originationId", "left_semi")
        .groupBy("originationId", "clientId", "registerDate", "installments")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("originationId")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )
    return repeated.join(versions, "originationId").select(
        "originationId", "versions", "deliveries", "firstArrival", "lastArrival"
    )


def installment_ids(originations: DataFrame) -> DataFrame:
    """Distinct non-NULL installment ids of every element of every loan record.

    Exploding the id field alone lets the scan read just that field of the elements.
    """
    return (
        originations.select(F.explode("installments.installmentId").alias("installmentId"))
        .where(F.col("installmentId").isNotNull())
        .distinct()
    )


def installment_id_rows(originations: DataFrame) -> DataFrame:
    """One row per installment element with its id (NULL for a NULL element or id), repeats kept."""
    return originations.select(F.explode("installments.installmentId").alias("installmentId"))


def orphan_payments(payments: DataFrame, originations: DataFrame) -> DataFrame:
    """Valid payments naming an installment that no delivered loan contains (exact text)."""
    valid = payments.where(F.col("corruptRecord").isNull() & F.col("installmentId").isNotNull())
    return valid.join(installment_ids(originations), "installmentId", "left_anti").select(
        "paymentId",
        "installmentId",
        "paymentDate",
        parse_amount("paymentValue").alias("paymentValue"),
    )


def origination_reason() -> F.Column:
    """First failed rule of a landed loan record, or NULL when it is acceptable."""
    lst = F.col("installments")
    bad_element = F.exists(
        lst,
        lambda e: e.isNull()
        | e["installmentId"].isNull()
        | e["dueDate"].isNull()
        | ~is_amount(e["installmentValue"]),
    )
    return (
        F.when(F.col("corruptRecord").isNotNull(), "corrupt")
        .when(F.col("originationId").isNull() | F.col("clientId").isNull(), "missing_id")
        .when(F.col("registerDate").isNull(), "bad_date")
        .when(lst.isNull() | (F.size(lst) == 0), "no_installments")
        .when(bad_element, "bad_installment")
    )


def payment_reason(known_installment: F.Column) -> F.Column:
    """First failed rule of a landed payment record, or NULL when it is acceptable.

    ``known_installment`` is true when the payment's installment id exists in some loan.
    """
    return (
        F.when(F.col("corruptRecord").isNotNull(), "corrupt")
        .when(F.col("paymentId").isNull() | F.col("installmentId").isNull(), "missing_id")
        .when(F.col("paymentDate").isNull(), "bad_date")
        .when(~is_amount("paymentValue"), "bad_amount")
        .when(~known_installment, "unknown_installment")
    )


def validate_originations(originations: DataFrame) -> DataFrame:
    """Every loan record with ``reason`` (NULL when accepted) and ``rawRecord`` for rejects."""
    reason = origination_reason()
    return originations.withColumn("reason", reason).withColumn(
        "rawRecord",
        F.when(
            F.col("reason").isNotNull(),
            F.coalesce(
                F.col("corruptRecord"),
                F.to_json(F.struct("originationId", "clientId", "registerDate", "installments")),
            ),
        ),
    )


def validate_payments(payments: DataFrame, originations: DataFrame) -> DataFrame:
    """Every payment record with ``reason`` (NULL when accepted) and ``rawRecord`` for rejects.

    Installment ids are checked with a left join to the distinct ids of all loan records.
    """
    known = installment_ids(originations).withColumn("_known", F.lit(True))
    tagged = payments.join(known, "installmentId", "left").withColumn(
        "reason", payment_reason(F.coalesce(F.col("_known"), F.lit(False)))
    )
    return tagged.select(
        *payments.columns,
        "reason",
        F.when(
            F.col("reason").isNotNull(),
            F.coalesce(
                F.col("corruptRecord"),
                F.to_json(F.struct("paymentId", "installmentId", "paymentDate", "paymentValue")),
            ),
        ).alias("rawRecord"),
    )


def check_fact_tables(originations: DataFrame, installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Findings of every check on stored fact tables: one row per check, also where it finds nothing.

    Duplicate loans and payments, loan totals without installments of known amount, and totals
    that differ from the sum of their installments.

    Tables partitioned by date have a file for each date and load, and opening the files takes
    most of the time. So each table is read once: loan totals and a summary of the installments
    are written down in few files, which the checks share.
    """
    tables = ScratchTables(originations.sparkSession, "fact-checks")
    originations = tables.save(originations.select(*LOAN_KEYS, "value"))
    per_loan = tables.save(installments_per_loan(installments))
    checks = {
        "duplicate_originations": duplicate_keys(originations, "originationId", FACT_ORIGINATIONS),
        "duplicate_payments": duplicate_keys(payments, "paymentId", FACT_PAYMENTS),
        "missing_installments": _missing(originations, per_loan),
        "reconcile_totals": _unreconciled(originations, per_loan),
    }
    out = None
    for name, found in checks.items():
        row = found.agg(F.count(F.lit(1)).alias("findings")).select(F.lit(name).alias("check"), "findings")
        out = row if out is None else out.unionByName(row)
    return out
