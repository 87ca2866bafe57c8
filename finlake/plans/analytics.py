"""Analytical jobs: account linking, review sampling, late-payment scoring and forecasting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.operators import clusters, deposits, models, upserts
from finlake.session import checkpoint_root, work_dir
from finlake.sources.tables import read_table

TRAIN_START, TRAIN_END = dt.date(2023, 1, 1), dt.date(2023, 12, 31)
SCORE_START, SCORE_END = dt.date(2024, 1, 1), dt.date(2024, 10, 31)


def duplicate_player_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Current player accounts linked through shared email or phone, transitively."""
    players = upserts.current_players(read_table(spark, root, "players"))
    return clusters.player_clusters(players)


def payment_audit_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """About ``fraction`` of valid payment records, each kept independently; same seed, same sample.

    A record is kept if the hash of its content, its number among equal records and the seed
    falls below ``fraction``. So the sample doesn't depend on how the records are stored or read.
    """
    records = read_table(spark, root, "loan_payments")
    counted = records.where(F.col("corruptRecord").isNull()).groupBy(*records.columns).count()
    each = counted.withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), "count")))
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in records.columns]
    draw = F.pmod(F.xxhash64(F.lit(seed), "nth", *fields), F.lit(1 << 53)) / float(1 << 53)
    return each.where(draw < fraction).select(*records.columns)


def late_payment_model(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Train on installments due in 2023, score those due 2024-01-01 .. 2024-10-31.

    Features use loan and installment fields and outcomes known on January 1 of the due year,
    so the 2024 scores use payments up to 2023-12-31 only. The fitted
    model and the scores are written under ``out_root`` (a fresh work folder by default);
    the scores are returned as read back.
    """
    checkpoint_root(spark)
    out = out_root or work_dir(spark, "late-payment-model")
    loans = upserts.current_originations(read_table(spark, root, "originations"))
    pays = upserts.latest_payments(read_table(spark, root, "loan_payments"))
    labelled = models.installment_labels(loans, pays)
    features = models.late_payment_features(labelled, SCORE_END.year).checkpoint()
    model = models.train_late_payment_model(models.training_window(features, TRAIN_START, TRAIN_END))
    model.write().overwrite().save(f"{out}/model")
    scores = models.score_late_payments(model, models.training_window(features, SCORE_START, SCORE_END))
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def deposit_forecast(spark: SparkSession, root: str, horizon_days: int = 28) -> DataFrame:
    """Daily deposit totals forecast for ``horizon_days`` after the last day with transactions."""
    raw = read_table(spark, root, "player_transactions")
    first, last = raw.agg(F.min(F.to_date("transaction_date")), F.max(F.to_date("transaction_date"))).first()
    daily = deposits.daily_deposits_filled(deposits.current_deposits(raw), first, last)
    return models.deposit_forecast(daily, horizon_days)
