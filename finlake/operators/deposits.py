"""Deposit reports over current player transactions.

Reports take deposit rows: the current version of each transaction (latest load wins) whose
type is 'deposit'. ``current_deposits`` derives them from raw loads in one hash aggregation
over fixed-width columns: the type text becomes a small code before the shuffle, and each
column takes its value from the latest load with ``max_by``, so partial aggregation combines
repeats inside each task. ``deposits`` derives them from an already current table.

Distinct-player counts first reduce to one row per (day, player) with partial aggregation, so
a player who makes a large share of all deposits never concentrates raw rows in one task.
Windows run only over per-day or per-month summary rows, whose number is bounded by the
calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from finlake.functions.dates import DateLike, as_date, date_spine, day_of, month_of
from finlake.functions.text import normalized_label, sha256_hex

AMOUNT = "transaction_amount_EUR"
AMOUNT_TYPE = "decimal(18,2)"


def of_type(current: DataFrame, *types: str) -> DataFrame:
    """Transactions whose type, trimmed and lower-cased, is one of ``types``."""
    label = normalized_label("transaction_type")
    cond = label == types[0] if len(types) == 1 else label.isin(*types)
    return current.where(cond)


def deposits(current: DataFrame) -> DataFrame:
    """Deposit rows of a current-transactions table, with their calendar ``day``."""
    return of_type(current, "deposit").select(
        "transaction_id", "player_id", "transaction_date", AMOUNT, day_of("transaction_date").alias("day")
    )


def current_of_types(transactions: DataFrame, *types: str) -> DataFrame:
    """Current version of each transaction whose latest type is one of ``types``.

    Returns transaction_id, player_id, transaction_date, the amount and ``kind`` (the matched
    type). Only fixed-width values cross the shuffle, so the aggregation stays hash-based.
    """
    label = normalized_label("transaction_type")
    code = F.lit(None).cast("int")
    for i, t in reversed(list(enumerate(types))):
        code = F.when(label == t, F.lit(i)).otherwise(code)
    latest = transactions.groupBy("transaction_id").agg(
        F.max_by("player_id", "loaded_at").alias("player_id"),
        F.max_by("transaction_date", "loaded_at").alias("transaction_date"),
        F.max_by(AMOUNT, "loaded_at").alias(AMOUNT),
        F.max_by(code, "loaded_at").alias("_kind"),
    )
    names = F.array(*[F.lit(t) for t in types])
    return latest.where(F.col("_kind").isNotNull()).select(
        "transaction_id",
        "player_id",
        "transaction_date",
        AMOUNT,
        F.element_at(names, F.col("_kind") + 1).alias("kind"),
    )


def current_deposits(transactions: DataFrame) -> DataFrame:
    """Deposit rows, with ``day``, of the current version of every transaction in raw loads."""
    return current_of_types(transactions, "deposit").select(
        "transaction_id", "player_id", "transaction_date", AMOUNT, day_of("transaction_date").alias("day")
    )


def in_day_range(df: DataFrame, column: str, start: DateLike, end: DateLike) -> DataFrame:
    """Rows whose timestamp falls on a calendar day from ``start`` through ``end`` inclusive.

    Written as a half-open range on the raw column so that it reaches the Parquet scan.
    """
    s, e = as_date(start), as_date(end)
    lo = F.lit(s).cast("timestamp_ntz")
    hi = F.date_add(F.lit(e), 1).cast("timestamp_ntz")
    c = F.col(column)
    if dict(df.dtypes).get(column) == "timestamp":
        lo, hi = F.lit(s).cast("timestamp"), F.date_add(F.lit(e), 1).cast("timestamp")
    return df.where((c >= lo) & (c < hi))


def _per_day_player(deps: DataFrame, day: str = "day") -> DataFrame:
    """One row per (day, player): amount sum, non-NULL amount count and deposit rows."""
    return deps.groupBy(day, "player_id").agg(
        F.sum(AMOUNT).alias("_s"),
        F.count(AMOUNT).alias("_na"),
        F.count(F.lit(1)).alias("_n"),
    )


def _daily_with_new_players(deps: DataFrame, *period: Column) -> DataFrame:
    """Per day: amount sum, deposit rows, and players not seen before on it (or in its ``period``).

    A player's first day is found among the rows per (day, player) that also give the sums, so
    the deposits are read once. A player has at most one such row per day.
    """
    rows = _per_day_player(deps)
    first = F.min("day").over(Window.partitionBy("player_id", *period))
    is_new = F.col("player_id").isNotNull() & (F.col("day") == first)
    return rows.withColumn("_first", is_new).groupBy("day").agg(
        F.sum("_s").alias("_s"), F.sum("_n").alias("_n"), F.count_if("_first").alias("_new")
    )


def mean_decimal(total: F.Column, n: F.Column, precision: int = 22, scale: int = 6) -> F.Column:
    """``total / n`` as a decimal rounded half-up; NULL when ``n`` is zero."""
    return F.when(n > 0, (total / n.cast("decimal(20,0)")).cast(f"decimal({precision},{scale})"))


def daily_deposits(deps: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per day with a deposit: total, number of deposits, unique depositors and mean amount."""
    return deposit_figures(in_day_range(deps, "transaction_date", start, end))


def deposit_figures(deps: DataFrame, bucket: str = "day", name: str = "transaction_date") -> DataFrame:
    """Per ``bucket`` of deposit rows: total, deposits, distinct players and mean amount."""
    return (
        _per_day_player(deps, bucket)
        .groupBy(bucket)
        .agg(
            F.sum("_s").cast("decimal(28,2)").alias("total_deposit_amount"),
            F.sum("_n").alias("number_of_deposits"),
            F.count("player_id").alias("unique_depositors"),
            F.sum("_s").alias("_s"),
            F.sum("_na").alias("_na"),
        )
        .select(
            F.col(bucket).alias(name),
            "total_deposit_amount",
            "number_of_deposits",
            "unique_depositors",
            mean_decimal(F.col("_s"), F.col("_na")).alias("average_deposit_amount"),
        )
    )


def daily_deposits_filled(deps: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Daily figures for every calendar day of the range; zero on days without deposits."""
    daily = daily_deposits(deps, start, end)
    spine = date_spine(deps.sparkSession, start, end, "transaction_date")
    return (
        F.broadcast(spine)
        .join(daily, "transaction_date", "left")
        .select(
            "transaction_date",
            F.coalesce("total_deposit_amount", F.lit(0).cast("decimal(28,2)")).alias(
                "total_deposit_amount"
            ),
            F.coalesce("number_of_deposits", F.lit(0).cast("bigint")).alias(
                "number_of_deposits"
            ),
            F.coalesce("unique_depositors", F.lit(0).cast("bigint")).alias("unique_depositors"),
        )
    )


def rolling_deposits(deps: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per active day: deposits accumulated since ``start`` and distinct depositors seen so far.

    A distinct running count is the running sum of first-seen players per day. Rows come in
    ascending day order.
    """
    daily = _daily_with_new_players(in_day_range(deps, "transaction_date", start, end))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily.select(
            F.col("day").alias("transaction_date"),
            F.sum("_s").over(running).cast("decimal(38,2)").alias("rolling_total_deposits"),
            F.sum("_new").over(running).alias("rolling_unique_depositors"),
        )
        .orderBy("transaction_date")
    )


def month_to_date(deps: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per calendar day of the range: deposits and distinct depositors since the first of its month.

    Quiet days carry the month's figures forward and figures restart each month. Deposits
    before ``start`` in ``start``'s month count. Days before the month's first deposit give no
    row. No range join is used: daily and first-seen counts are joined to a day spine and
    accumulated with a window per month, which holds at most 31 rows. Rows come in ascending
    day order.
    """
    s, e = as_date(start), as_date(end)
    month_start = s.replace(day=1)
    in_range = in_day_range(deps, "transaction_date", month_start, e)
    daily = _daily_with_new_players(in_range, F.trunc("day", "month"))
    spine = F.broadcast(date_spine(deps.sparkSession, month_start, e, "day"))
    running = (
        Window.partitionBy(F.trunc("day", "month"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        spine.join(daily, "day", "left")
        .select(
            "day",
            F.sum("_s").over(running).alias("_total"),
            F.sum(F.coalesce("_n", F.lit(0))).over(running).alias("_rows"),
            F.sum(F.coalesce("_new", F.lit(0))).over(running).alias("_players"),
        )
        .where((F.col("day") >= F.lit(s)) & (F.col("_rows") > 0))
        .select(
            F.col("day").alias("transaction_date"),
            F.col("_total").cast("decimal(38,2)").alias("total_deposit_amount"),
            F.col("_players").cast("bigint").alias("unique_customers"),
        )
        .orderBy("transaction_date")
    )


def new_depositors_daily(deps: DataFrame) -> DataFrame:
    """Per day: players whose first ever deposit falls on it, and the running total of such players."""
    first = (
        deps.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.min("day").alias("transaction_date"))
        .groupBy("transaction_date")
        .agg(F.count(F.lit(1)).alias("new_depositors"))
    )
    running = Window.orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return first.withColumn("cumulative_depositors", F.sum("new_depositors").over(running))


def net_cash_flow_daily(flows: DataFrame) -> DataFrame:
    """Per day with a deposit or withdrawal: deposits, withdrawals and the net inflow.

    ``flows`` are current transactions with ``kind`` 'deposit' or 'withdrawal'
    (``current_of_types(transactions, "deposit", "withdrawal")``).
    """
    zero = F.lit(0).cast("decimal(28,2)")
    daily = (
        flows.withColumn("transaction_date", day_of("transaction_date"))
        .groupBy("transaction_date")
        .agg(
            F.sum(F.when(F.col("kind") == "deposit", F.col(AMOUNT))).alias("_d"),
            F.sum(F.when(F.col("kind") == "withdrawal", F.col(AMOUNT))).alias("_w"),
        )
    )
    d = F.coalesce(F.col("_d").cast("decimal(28,2)"), zero)
    w = F.coalesce(F.col("_w").cast("decimal(28,2)"), zero)
    return daily.select(
        "transaction_date",
        d.alias("deposits"),
        w.alias("withdrawals"),
        (d - w).cast("decimal(29,2)").alias("net"),
    )


def monthly_player_deposits(deps: DataFrame) -> DataFrame:
    """One row per (month, non-NULL player): deposit total and deposit rows."""
    return (
        deps.where(F.col("player_id").isNotNull())
        .withColumn("month", month_of("transaction_date"))
        .groupBy("month", "player_id")
        .agg(
            F.sum(AMOUNT).cast("decimal(28,2)").alias("total"),
            F.count(F.lit(1)).alias("deposits"),
        )
    )


def top_depositors_monthly(deps: DataFrame, k: int = 10) -> DataFrame:
    """Each month's ``k`` players with the largest deposit totals.

    Ranked by total descending (NULLs last), then player id. The rank filter lets Spark keep
    only the local top ``k`` per month in each task before the shuffle.
    """
    w = Window.partitionBy("month").orderBy(
        F.col("total").desc_nulls_last(), F.col("player_id").asc()
    )
    return (
        monthly_player_deposits(deps)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int").alias("rank"), "player_id", "total", "deposits")
    )


def retention_cohorts(deps: DataFrame) -> DataFrame:
    """Depositor cohorts by first deposit month and how many of them deposit in later months.

    One row per cohort and activity month from the cohort month through the last month with a
    deposit, zero-filled. Cohort-month pairs are few, so the spine is small.
    """
    active = (
        deps.where(F.col("player_id").isNotNull())
        .select("player_id", month_of("transaction_date").alias("activity_month"))
        .distinct()
    )
    cohort_of = active.groupBy("player_id").agg(F.min("activity_month").alias("cohort_month"))
    counts = (
        active.join(cohort_of, "player_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_players"))
    )
    sizes = cohort_of.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # The last active month over all cohorts; the window sees one row per cohort.
    spine = (
        sizes.join(
            counts.groupBy("cohort_month").agg(F.max("activity_month").alias("_own_last")),
            "cohort_month",
        )
        .withColumn("_last", F.max("_own_last").over(Window.partitionBy()))
        .select(
            "cohort_month",
            "cohort_size",
            F.explode(
                F.sequence("cohort_month", "_last", F.expr("INTERVAL 1 MONTH"))
            ).alias("activity_month"),
        )
    )
    return spine.join(counts, ["cohort_month", "activity_month"], "left").select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        F.coalesce("active_players", F.lit(0)).cast("bigint").alias("active_players"),
    )


def approx_daily_depositors(deps: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct depositors per day (HyperLogLog++), for ranges where exact counts cost too much."""
    return (
        deps.groupBy(F.col("day").alias("transaction_date"))
        .agg(F.approx_count_distinct("player_id", relative_sd).alias("approx_depositors"))
    )


def deposit_amount_quantiles(deps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of deposit amounts per month.

    Each returned value is one of the month's amounts; its rank error is at most n/accuracy.
    """
    q = F.percentile_approx(AMOUNT, [0.5, 0.9, 0.99], accuracy)
    return (
        deps.where(F.col(AMOUNT).isNotNull())
        .groupBy(month_of("transaction_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "month",
            "n",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def deposit_anomalies(deps: DataFrame, min_deposits: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Deposits above their player's mean plus ``sigmas`` population standard deviations.

    Per-player statistics are a partial aggregate joined back to the deposits; adaptive
    execution splits the join partition of a player with a large share of deposits.
    """
    deps = deps.where(F.col("player_id").isNotNull() & F.col(AMOUNT).isNotNull())
    amount = F.col(AMOUNT).cast("double")
    stats = (
        deps.groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg(amount).alias("player_mean"),
            F.stddev_pop(amount).alias("player_std"),
        )
        .where(F.col("_n") >= min_deposits)
    )
    return (
        deps.join(stats, "player_id")
        .where(amount > F.col("player_mean") + F.lit(sigmas) * F.col("player_std"))
        .select(
            "transaction_id",
            "player_id",
            F.col(AMOUNT).alias("amount"),
            "player_mean",
            "player_std",
        )
    )


def masked_depositor_report(deps: DataFrame, players_current: DataFrame) -> DataFrame:
    """Monthly deposits per player, the player shown only as a SHA-256 digest, with current country."""
    countries = players_current.select(
        F.col("playerId").alias("player_id"), "country"
    )
    return (
        monthly_player_deposits(deps)
        .join(countries, "player_id", "left")
        .select(
            "month",
            sha256_hex("player_id").alias("player_key"),
            "country",
            "deposits",
            "total",
        )
    )


MOVEMENT_TYPES = ("deposit", "withdrawal", "bet", "win", "bonus")


def player_money_summary(transactions: DataFrame) -> DataFrame:
    """Per player: totals of each movement type over current transactions, and the net position.

    net = deposits - withdrawals - bets + wins + bonuses. Rows of other or missing types are
    left out; a player with a large share of rows is combined inside each task before the
    shuffle.
    """
    moves = current_of_types(transactions, *MOVEMENT_TYPES).where(F.col("player_id").isNotNull())
    zero = F.lit(0).cast("decimal(28,2)")

    def total(kind: str) -> F.Column:
        s = F.sum(F.when(F.col("kind") == kind, F.col(AMOUNT)))
        return F.coalesce(s.cast("decimal(28,2)"), zero)

    out = moves.groupBy("player_id").agg(
        total("deposit").alias("deposits"),
        total("withdrawal").alias("withdrawals"),
        total("bet").alias("bets"),
        total("win").alias("wins"),
        total("bonus").alias("bonuses"),
        F.count(F.lit(1)).alias("transactions"),
    )
    wide = "decimal(32,2)"
    net = (
        F.col("deposits").cast(wide) - F.col("withdrawals").cast(wide) - F.col("bets").cast(wide)
        + F.col("wins").cast(wide) + F.col("bonuses").cast(wide)
    )
    return out.select(
        "player_id", "deposits", "withdrawals", "bets", "wins", "bonuses",
        net.cast("decimal(30,2)").alias("net"), "transactions",
    )


MONEY_IN = ("deposit", "win", "bonus")


def player_balance_daily(transactions: DataFrame) -> DataFrame:
    """Each player's net money movement per day and running balance, over current transactions.

    Deposits, wins and bonuses add; withdrawals and bets subtract; unknown amounts count as
    zero. Rows are first reduced to one per (player, day), so the running window per player
    holds at most one row per calendar day, however active the player is.
    """
    moves = current_of_types(transactions, *MOVEMENT_TYPES).where(F.col("player_id").isNotNull())
    amount = F.coalesce(F.col(AMOUNT), F.lit(0).cast(AMOUNT_TYPE))
    signed = F.when(F.col("kind").isin(*MONEY_IN), amount).otherwise(-amount)
    daily = moves.groupBy("player_id", day_of("transaction_date").alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum(signed).cast("decimal(30,2)").alias("net_movement"),
    )
    running = (
        Window.partitionBy("player_id")
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("balance", F.sum("net_movement").over(running).cast("decimal(38,2)"))


def limit_breaches(deps: DataFrame, limit: float | str = "300.00") -> DataFrame:
    """Deposits that bring their player's total over the preceding 24 hours above ``limit``.

    A deposit's window holds the player's deposits after the same time a day earlier, up to its
    own instant, others at that instant included. Deposits without a player or amount are left out.

    Windows are computed per player and calendar day. Each day also gets the deposits of the day
    before, which is as far as a window reaches. So the work of one very active player is spread
    over the days.
    """
    deps = deps.where(F.col("player_id").isNotNull() & F.col(AMOUNT).isNotNull())
    days = F.explode(F.array("day", F.date_add("day", 1))).alias("_window_day")
    rows = deps.select("transaction_id", "player_id", "transaction_date", F.col(AMOUNT).alias("amount"), "day", days)
    frame = (
        "over (partition by player_id, _window_day order by transaction_date"
        " range between interval '23:59:59.999999' hour to second preceding and current row)"
    )
    return (
        rows.withColumns(
            {"window_total": F.expr(f"sum(amount) {frame}").cast("decimal(28,2)"), "window_deposits": F.expr(f"count(1) {frame}")}
        )
        .where((F.col("day") == F.col("_window_day")) & (F.col("window_total") > F.lit(limit).cast("decimal(28,2)")))
        .drop("day", "_window_day")
    )


def deposit_restatements(transactions: DataFrame, close_days: int = 1) -> DataFrame:
    """Each day's deposits as first reported against today's, with the reasons for the difference.

    A day closes ``close_days`` days after it ends, at midnight UTC. ``reported`` counts what was
    loaded before that, ``late`` deposits of which nothing was, and ``corrected`` all other changes:
    reported + late + corrected = current.

    All versions of a transaction come together in one small list, from which both states follow:
    a version was reported for its day if it was the latest one when that day closed.
    """
    day_micros = 86_400_000_000
    is_deposit = F.coalesce(normalized_label("transaction_type") == "deposit", F.lit(False))
    version = F.struct(
        F.unix_micros("loaded_at").alias("loaded"), day_of("transaction_date").alias("day"), is_deposit.alias("deposit"), F.col(AMOUNT).alias("amount")
    )
    versions = transactions.groupBy("transaction_id").agg(F.sort_array(F.collect_set(version)).alias("all"))
    each = versions.select(F.col("all")[0]["loaded"].alias("first"), "all", F.posexplode("all").alias("n", "v")).select(
        "first", "v.*", F.try_element_at("all", F.col("n") + 2)["loaded"].alias("next")
    )
    closes = (F.datediff("day", F.lit("1970-01-01").cast("date")).cast("long") + 1 + close_days) * day_micros
    current = F.col("next").isNull()
    reported = (F.col("loaded") < closes) & (current | (F.col("next") >= closes))

    def total(condition: Column, name: str) -> Column:
        amount = F.sum(F.when(condition, F.col("amount"))).cast("decimal(28,2)")
        return F.coalesce(amount, F.lit(0).cast("decimal(28,2)")).alias(name)

    sums = each.where(F.col("deposit") & (current | reported)).groupBy(F.col("day").alias("transaction_date")).agg(
        total(reported, "reported"), total(current & (F.col("first") >= closes), "late"), total(current, "current")
    )
    corrected = (F.col("current") - F.col("reported") - F.col("late")).cast("decimal(28,2)")
    return sums.select("transaction_date", "reported", "late", corrected.alias("corrected"), "current")
