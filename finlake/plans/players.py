"""Player master data: current versions and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlake.operators import upserts
from finlake.sources.tables import read_table


def players_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every player and its number of distinct versions."""
    return upserts.current_players(read_table(spark, root, "players"))


def players_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every player with its validity interval."""
    return upserts.players_history(read_table(spark, root, "players"))
