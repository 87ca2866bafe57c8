"""Latest-version-wins merges keyed by an id.

Each merge is one aggregation keyed by the id: the partial aggregate keeps one candidate per
key and task before the shuffle, so repeated ids never travel more than once per task. That
map-side combine is also what keeps a hot id safe: a window ordered per id would send every
version of that id to one task, while the aggregate sends at most one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    count_col: str | None = "versions",
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, plus the number of input rows.

    Rows that tie on the key and ``order`` must be identical; then the tie does not matter.
    """
    values = [c for c in df.columns if c not in key]
    aggs = [F.max_by(F.struct(*values), F.col(order)).alias("_latest")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*key).agg(*aggs).select(*key, "_latest.*", *([count_col] if count_col else []))
    return out.select(*df.columns, *([count_col] if count_col else []))


def merge_latest(
    current: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    order: str,
    count_col: str = "versions",
) -> DataFrame:
    """Merge a batch of raw rows into a table built by ``latest_by_key``.

    The newer version of each key wins and the version counts add up. Applying batches in
    any order gives the same table; skipping a replayed batch is the caller's job.
    """
    return combine_latest(current, latest_by_key(batch, key, order, count_col), key, order, count_col)


def combine_latest(
    current: DataFrame | None,
    incoming: DataFrame,
    key: Sequence[str],
    order: str,
    count_col: str = "versions",
) -> DataFrame:
    """Combine two tables built by ``latest_by_key``: the newer row wins, counts add up."""
    if current is None:
        return incoming
    values = [c for c in incoming.columns if c not in key and c != count_col]
    both = current.select(*incoming.columns).unionByName(incoming)
    return (
        both.groupBy(*key)
        .agg(
            F.max_by(F.struct(*values), F.col(order)).alias("_latest"),
            F.sum(count_col).alias(count_col),
        )
        .select(*key, "_latest.*", count_col)
        .select(*incoming.columns)
    )


def current_transactions(transactions: DataFrame) -> DataFrame:
    """Current player transactions: per transaction id the row with the latest ``loaded_at``.

    ``versions`` counts the input rows of the id, verbatim repeats included.
    """
    return latest_by_key(transactions, ["transaction_id"], "loaded_at", "versions")


def current_originations(originations: DataFrame) -> DataFrame:
    """Current loans: per non-NULL loan id the record with the latest arrival."""
    return latest_by_key(
        originations.where(F.col("originationId").isNotNull()).select(
            "originationId", "clientId", "registerDate", "installments", "arrivalTs"
        ),
        ["originationId"],
        "arrivalTs",
        "versions",
    )


def player_versions(players: DataFrame) -> DataFrame:
    """Distinct versions of players: one row per (playerId, updatedAt); verbatim repeats collapse."""
    return players.dropDuplicates(["playerId", "updatedAt"])


def current_players(players: DataFrame) -> DataFrame:
    """Current version of every player, plus ``versions`` = distinct ``updatedAt`` values."""
    versions = player_versions(players)
    return latest_by_key(versions, ["playerId"], "updatedAt", "versions")


def next_in_order(df: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Add ``name``: the next greater ``order`` timestamp within the same ``key`` (NULL for the last).

    The next value is found within each calendar month of a key; a month's last row takes the
    first value of the key's next month. So one key with a large share of the rows is spread
    over its months, and which rows stand together depends on the data alone. The second step
    sees one row per key and month.
    """
    rows = df.withColumn("_month", F.trunc(order, "month"))
    within = F.lead(order).over(Window.partitionBy(key, "_month").orderBy(order))
    firsts = rows.groupBy(key, "_month").agg(F.min(order).alias("_first"))
    later = F.lead("_first").over(Window.partitionBy(key).orderBy("_month"))
    following = firsts.select(key, "_month", later.alias("_next"))
    joined = rows.withColumn(name, within).join(following, [key, "_month"], "left")
    return joined.withColumn(name, F.coalesce(name, "_next")).select(*df.columns, name)


def players_history(players: DataFrame) -> DataFrame:
    """Every version of each player with its validity interval ``[valid_from, valid_to)``.

    ``valid_to`` is the player's next version time, NULL for the current one. The next
    version is found without gathering a player's versions in one task (``next_in_order``).
    """
    return next_in_order(player_versions(players), "playerId", "updatedAt", "valid_to").select(
        "playerId",
        "name",
        "surname",
        "email",
        "phone",
        "birthDate",
        "country",
        F.col("updatedAt").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def latest_payments(payments: DataFrame) -> DataFrame:
    """Valid payment records, one per payment id: its latest arrival."""
    valid = payments.where(F.col("corruptRecord").isNull() & F.col("paymentId").isNotNull())
    return latest_by_key(
        valid.select("paymentId", "installmentId", "paymentDate", "paymentValue", "arrivalTs"),
        ["paymentId"],
        "arrivalTs",
        None,
    )
