"""Learned reports: late-payment scoring of installments and a daily deposit forecast.

Features are built with DataFrame operations (per-loan windows, per-year histories joined on
ids) and the classifier is a Spark ML estimator, so training and scoring are distributed like
the rest. The forecast is a robust statistic over the recent daily totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.amounts import parse_amount

GRACE_DAYS = 30

FEATURES = [
    "log_amount",
    "installment_number",
    "installments_in_loan",
    "due_month",
    "days_since_register",
    "installments_left",
    "loan_known",
    "loan_late_rate",
    "loan_slow_rate",
    "loan_mean_days_late",
    "loan_max_days_late",
    "client_known",
    "client_late_rate",
    "client_slow_rate",
    "client_mean_days_late",
    "client_max_days_late",
    "client_loans",
]


def installment_labels(current_loans: DataFrame, payments_latest: DataFrame) -> DataFrame:
    """Installments of current loans with ``late`` = 1 when not paid within the grace period.

    An installment is paid in time when a payment naming its id is dated on or before its
    due date plus ``GRACE_DAYS``. ``days_late`` is the delay of its first payment.
    """
    inst = (
        current_loans.select("originationId", "clientId", "registerDate", F.explode("installments").alias("_i"))
        .where(F.col("_i").isNotNull() & F.col("_i.installmentId").isNotNull() & F.col("_i.dueDate").isNotNull())
        .select(
            "originationId",
            "clientId",
            "registerDate",
            F.col("_i.installmentId").alias("installmentId"),
            F.col("_i.dueDate").alias("dueDate"),
            parse_amount(F.col("_i.installmentValue")).alias("amount"),
        )
    )
    first_paid = (
        payments_latest.where(F.col("paymentDate").isNotNull())
        .groupBy("installmentId")
        .agg(F.min("paymentDate").alias("firstPaid"))
    )
    in_time = F.col("firstPaid").isNotNull() & (F.col("firstPaid") <= F.date_add("dueDate", GRACE_DAYS))
    return inst.join(first_paid, "installmentId", "left").select(
        "*",
        F.when(in_time, 0).otherwise(1).alias("late"),
        F.datediff("firstPaid", "dueDate").alias("days_late"),
    )


def yearly_history(labelled: DataFrame, entity: str, prefix: str, last_year: int) -> DataFrame:
    """Payment history of each ``entity`` as known on January 1 of every year up to ``last_year``.

    An installment's outcome is known once its grace period is over. Every (entity, year)
    row counts installments settled before that year began, their late share and the mean
    delay of those paid in time. Rows are per entity and year, so a borrower with many loans
    adds rows per year, not one large group.
    """
    settled = F.year(F.date_add("dueDate", GRACE_DAYS + 1))
    on_time_delay = F.when(F.col("late") == 0, F.col("days_late"))
    slow = (F.col("late") == 1) | (F.col("days_late") > 0)
    per_year = labelled.where(F.col(entity).isNotNull()).groupBy(entity, settled.alias("_settled")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("late").alias("_late"),
        F.count(F.when(slow, 1)).alias("_slow"),
        F.count(on_time_delay).alias("_paid"),
        F.sum(on_time_delay).alias("_delay"),
        F.max(on_time_delay).alias("_max_delay"),
    )
    spread = per_year.where(F.col("_settled") < last_year).select(
        "*", F.explode(F.sequence(F.col("_settled") + 1, F.lit(last_year))).alias("year")
    )
    known = spread.groupBy(entity, "year").agg(
        F.sum("_n").alias("_n"), F.sum("_late").alias("_late"), F.sum("_slow").alias("_slow"),
        F.sum("_paid").alias("_paid"), F.sum("_delay").alias("_delay"), F.max("_max_delay").alias("_max_delay"),
    )
    return known.select(
        entity,
        "year",
        F.col("_n").cast("double").alias(f"{prefix}_known"),
        (F.col("_late") / F.col("_n")).alias(f"{prefix}_late_rate"),
        (F.col("_slow") / F.col("_n")).alias(f"{prefix}_slow_rate"),
        F.when(F.col("_paid") > 0, F.col("_delay") / F.col("_paid")).alias(f"{prefix}_mean_days_late"),
        F.col("_max_delay").cast("double").alias(f"{prefix}_max_days_late"),
    )


def late_payment_features(labelled: DataFrame, last_year: int) -> DataFrame:
    """Add model features to labelled installments.

    History features use only outcomes known on January 1 of the installment's due year, so
    installments scored for a year see what training rows saw for theirs: the loan's and the
    borrower's earlier installments, settled before the year began. ``labelled`` needs
    ``clientId``. Missing histories become -1.
    """
    per_loan = Window.partitionBy("originationId")
    numbered = per_loan.orderBy("dueDate", "installmentId")
    year = F.year("dueDate").alias("year")
    loans_per_client = (
        labelled.select("clientId", "originationId", F.year("registerDate").alias("_ry"))
        .where(F.col("clientId").isNotNull() & (F.col("_ry") < last_year))
        .distinct()
        .groupBy("clientId", "_ry")
        .agg(F.count(F.lit(1)).alias("_loans"))
        .select("clientId", "_loans", F.explode(F.sequence(F.col("_ry") + 1, F.lit(last_year))).alias("year"))
        .groupBy("clientId", "year")
        .agg(F.sum("_loans").cast("double").alias("client_loans"))
    )
    out = (
        labelled.select(
            "*",
            year,
            F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
            F.row_number().over(numbered).cast("double").alias("installment_number"),
            F.count(F.lit(1)).over(per_loan).cast("double").alias("installments_in_loan"),
            (F.count(F.lit(1)).over(per_loan) - F.row_number().over(numbered)).cast("double").alias(
                "installments_left"
            ),
            F.month("dueDate").cast("double").alias("due_month"),
            F.datediff("dueDate", "registerDate").cast("double").alias("days_since_register"),
        )
        .join(yearly_history(labelled, "originationId", "loan", last_year), ["originationId", "year"], "left")
        .join(yearly_history(labelled, "clientId", "client", last_year), ["clientId", "year"], "left")
        .join(loans_per_client, ["clientId", "year"], "left")
    )
    return out.fillna(-1.0, subset=FEATURES)


def train_late_payment_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees on the feature columns, predicting ``late``.

    Shallow trees on row subsamples generalised best from one training year to the next.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(
        labelCol="late", featuresCol="features", maxIter=60, maxDepth=3, subsamplingRate=0.8, seed=seed
    )
    return Pipeline(stages=[assembler, gbt]).fit(train)


def score_late_payments(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability that each installment is not paid within the grace period.

    One row per (loan, installment); elements repeating that pair get their mean score.
    """
    return (
        model.transform(rows)
        .select("originationId", "installmentId", vector_to_array("probability")[1].alias("p"))
        .groupBy("originationId", "installmentId")
        .agg(F.avg("p").alias("probability"))
    )


def deposit_forecast(daily: DataFrame, horizon_days: int = 28, window_days: int = 56) -> DataFrame:
    """Forecast daily deposit totals for ``horizon_days`` after the last observed day.

    ``daily`` has one row per calendar day (zero-filled) with ``transaction_date`` and
    ``total_deposit_amount``. Daily totals are heavy-tailed: a few very large deposits
    dominate some days, and a least-squares trend chases them. The forecast is the median
    total of the last ``window_days`` days, which minimises absolute error, with the 10th and
    90th percentiles of the same days as the band. In backtests over the last quarter it
    beat a linear trend with weekday effects, and weekday medians. The input has one row per
    day, so the window is small.
    """
    with_last = daily.withColumn("last", F.max("transaction_date").over(Window.partitionBy()))
    recent = with_last.where(F.col("transaction_date") > F.date_sub("last", window_days))
    q = recent.agg(
        F.max("last").alias("last"),
        F.percentile(F.col("total_deposit_amount").cast("double"), [0.1, 0.5, 0.9]).alias("_q"),
    )
    money = "decimal(28,2)"
    return q.select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days))).alias("transaction_date"),
        F.col("_q")[1].cast(money).alias("forecast_total_deposit_amount"),
        F.col("_q")[0].cast(money).alias("lower"),
        F.col("_q")[2].cast(money).alias("upper"),
    )


def training_window(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Installments due from ``start`` through ``end`` inclusive."""
    return df.where((F.col("dueDate") >= F.lit(start)) & (F.col("dueDate") <= F.lit(end)))
