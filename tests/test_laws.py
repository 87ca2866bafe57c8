"""Laws of the jobs whose output is not fixed row by row, checked on the odd table set."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from finlake.operators import loans, models, quality, upserts
from finlake.plans import analytics, batch, servicing
from finlake.plans import loans as loan_plans
from finlake.sources.tables import read_path, read_table


def multiset(df):
    return Counter(map(repr, df.collect()))


def test_audit_sample_is_a_reproducible_subset_near_the_fraction(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    a = analytics.payment_audit_sample(spark, root, 0.01, 11)
    b = analytics.payment_audit_sample(spark, root, 0.01, 11)
    assert multiset(a) == multiset(b)
    valid = read_table(spark, root, "loan_payments").where("corruptRecord is null")
    assert not (multiset(a) - multiset(valid))
    month = F.trunc("paymentDate", "month")
    n = dict(valid.groupBy(month.alias("m")).count().collect())
    k = dict(a.groupBy(month.alias("m")).count().collect())
    p = 0.01
    for m, total in n.items():
        assert abs(k.get(m, 0) - total * p) <= 4 * math.sqrt(total * p * (1 - p)) + 1


def test_approx_distinct_clients_within_five_percent(spark, data_dir):
    root = f"{data_dir}/odd"
    approx = {r.month: (r.loans, r.approx_clients) for r in servicing.approx_distinct_clients_monthly(spark, root).collect()}
    cur = upserts.current_originations(read_table(spark, root, "originations")).where("registerDate is not null")
    exact = {
        r.m: (r.loans, r.clients)
        for r in cur.groupBy(F.trunc("registerDate", "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("loans"), F.countDistinct("clientId").alias("clients"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for m, (n, c) in exact.items():
        assert approx[m][0] == n and abs(approx[m][1] - c) <= 0.05 * c and (c == 0 or approx[m][1] >= 1)


def test_nest_is_inverted_by_flatten_on_odd_rows(spark, data_dir):
    flat = loan_plans.installments_flatten(spark, f"{data_dir}/odd")
    again = loans.nest_installments(flat).select(*loans.LOAN_KEYS, F.explode("installments").alias("_i")).select(
        *loans.LOAN_KEYS, "_i.*"
    )
    assert multiset(again) == multiset(flat)


def test_json_export_round_trip_on_odd_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    back = batch.originations_json_export(spark, root)
    want = read_table(spark, root, "originations").where("corruptRecord is null").select(
        "originationId", "clientId", "registerDate", "installments"
    )
    assert multiset(back) == multiset(want)


def test_quarantine_accounts_for_every_row(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    recs = read_table(spark, root, "originations")
    paths = batch.quarantine(quality.validate_originations(recs), str(tmp_path / "o"))
    accepted, rejected = (read_path(spark, path) for path in paths)
    assert accepted.count() + rejected.count() == recs.count()
    assert not (multiset(accepted) - multiset(recs))
    pays = read_table(spark, root, "loan_payments")
    paths = batch.quarantine(quality.validate_payments(pays, recs), str(tmp_path / "p"))
    assert sum(read_path(spark, path).count() for path in paths) == pays.count()


def test_audit_sample_does_not_depend_on_file_splits(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    read_table(spark, root, "loan_payments").repartition(7, "paymentId").write.parquet(str(tmp_path / "loan_payments.parquet"))
    a = multiset(analytics.payment_audit_sample(spark, root))
    assert a and a == multiset(analytics.payment_audit_sample(spark, str(tmp_path)))


def test_preview_rows_come_from_the_totals(spark, data_dir):
    root = f"{data_dir}/odd"
    preview = loan_plans.fact_preview(spark, root, 20)
    assert preview.count() == 20
    assert not (multiset(preview) - multiset(loan_plans.origination_totals(spark, root)))


def test_stamp_is_shared_by_the_write(spark, data_dir):
    df = loan_plans.lineage_stamp(spark, f"{data_dir}/odd")
    assert df.select("batchId", "ingestionTimestamp").distinct().count() == 1
    assert df.count() == loan_plans.installments_flatten(spark, f"{data_dir}/odd").count()


def test_late_payment_model_ranks_better_than_chance(spark, data_dir, tmp_path):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    root = f"{data_dir}/sf0.01"
    scores = analytics.late_payment_model(spark, root, str(tmp_path))
    assert scores.groupBy("originationId", "installmentId").count().where("count > 1").count() == 0
    cur = upserts.current_originations(read_table(spark, root, "originations"))
    pays = upserts.latest_payments(read_table(spark, root, "loan_payments"))
    labels = models.installment_labels(cur, pays).select("originationId", "installmentId", "late").dropDuplicates(
        ["originationId", "installmentId"]
    )
    joined = scores.join(labels, ["originationId", "installmentId"]).withColumn("late", F.col("late").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="late").evaluate(joined)
    assert auc >= 0.6
    assert (tmp_path / "model").is_dir()


def test_forecast_beats_the_mean_on_held_out_weeks(spark, data_dir):
    import datetime as dt
    import statistics

    from finlake.operators import deposits

    deps = deposits.current_deposits(read_table(spark, f"{data_dir}/sf0.01", "player_transactions"))
    daily = deposits.daily_deposits_filled(deps, "2024-01-01", "2024-12-31")
    rows = {r.transaction_date: float(r.total_deposit_amount) for r in daily.collect()}
    for cut in (dt.date(2024, 10, 8), dt.date(2024, 11, 5), dt.date(2024, 12, 3)):
        train = daily.where(F.col("transaction_date") <= F.lit(cut))
        fc = {r.transaction_date: float(r.forecast_total_deposit_amount)
              for r in models.deposit_forecast(train, 28).collect()}
        held_out = {d: v for d, v in rows.items() if cut < d <= cut + dt.timedelta(days=28)}
        mean = statistics.mean(v for d, v in rows.items() if d <= cut)
        model_error = statistics.mean(abs(v - fc[d]) for d, v in held_out.items())
        mean_error = statistics.mean(abs(v - mean) for v in held_out.values())
        assert model_error < mean_error


def test_forecast_covers_the_weeks_after_the_data(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    fc = analytics.deposit_forecast(spark, root).orderBy("transaction_date").collect()
    last = read_table(spark, root, "player_transactions").agg(F.max(F.to_date("transaction_date"))).first()[0]
    assert len(fc) == 28 and fc[0].transaction_date > last
    assert all(r.lower <= r.forecast_total_deposit_amount <= r.upper for r in fc)


def test_history_of_many_players_is_right(spark, tmp_path):
    from pyspark.sql import Window as W

    # 200,000 made-up versions; player 0 has a third of them.
    text = [F.lit("x").alias(c) for c in ("name", "surname", "email", "phone", "birthDate", "country")]
    player = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("playerId")
    at = F.timestamp_seconds(F.lit(1_600_000_000) + F.pmod(F.xxhash64("id"), F.lit(90_000_000))).alias("updatedAt")
    players = spark.range(200_000).select(player, *text, at)
    upserts.players_history(players).write.parquet(str(tmp_path / "h"))
    got = spark.read.parquet(str(tmp_path / "h"))
    plain = players.select("playerId", "updatedAt").distinct().withColumn(
        "next", F.lead("updatedAt").over(W.partitionBy("playerId").orderBy("updatedAt"))
    )
    same = got.join(plain, (got.playerId == plain.playerId) & (got.valid_from == plain.updatedAt) & got.valid_to.eqNullSafe(plain.next))
    assert got.count() == plain.count() == same.count()
    assert got.where("is_current").groupBy("playerId").count().where("count > 1").count() == 0


def test_next_version_crosses_partitions_for_a_hot_player(spark):
    import datetime as dt
    from pyspark.sql import Window as W

    # One made-up player with most of the versions, spread over several range partitions.
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, base + dt.timedelta(hours=i)) for i in range(200)] + [(p, base) for p in range(2, 40)]
    df = spark.createDataFrame(rows, "playerId long, updatedAt timestamp")
    got = upserts.next_in_order(df, "playerId", "updatedAt", "valid_to")
    want = df.withColumn("valid_to", F.lead("updatedAt").over(W.partitionBy("playerId").orderBy("updatedAt")))
    assert multiset(got.select("playerId", "updatedAt", "valid_to")) == multiset(want)
