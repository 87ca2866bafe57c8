"""Linking player accounts that share contact data, transitively (connected components).

A key shared by many players links each of them to the smallest one, never to each other, so
it adds one link per player rather than one per pair. Components are then found by moving
links towards smaller players until every player is linked to the smallest of its component.
Each round is written to the shared work folder, so the plan does not grow with the rounds and
a lost executor does not replay them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.text import strip
from finlake.sources.scratch import ScratchTables


def contact_keys(players: DataFrame) -> DataFrame:
    """(playerId, key) for every usable contact of a player.

    Emails are compared trimmed and lower-cased, ignoring empty ones and 'na'; phones are
    compared exactly as stored when they hold at least seven digits.
    """
    email = F.lower(strip("email"))
    phone = F.col("phone")
    digits = F.length(F.regexp_replace(phone, "[^0-9]", ""))
    emails = players.where(email.isNotNull() & (email != "") & (email != "na")).select(
        "playerId", F.concat(F.lit("email:"), email).alias("key")
    )
    phones = players.where(phone.isNotNull() & (digits >= 7)).select(
        "playerId", F.concat(F.lit("phone:"), phone).alias("key")
    )
    return emails.unionByName(phones).distinct()


def smaller_links(links: DataFrame, keep_forward: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them (the node itself included).

    With ``keep_forward`` this is done for neighbours above the node, else for those below it.
    The smallest neighbour is an aggregate with a map-side combine, and it comes back by a join
    that adaptive execution can split, so a node with very many links is spread over tasks.
    """
    if keep_forward:
        links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = links.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("low"))
    joined = links.join(lowest, "a")
    if keep_forward:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.where(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        out = out.unionAll(lowest.select("a", F.col("low").alias("b")))
    return out.where(F.col("a") > F.col("b")).distinct()


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node in ``links``; component is the smallest node reachable.

    Each round first moves the links of a node's larger neighbours to its smallest neighbour,
    then does the same for the smaller ones, until all links point at their component's
    smallest node. The rounds needed grow with the logarithm of the longest chain. Links with a
    null end are ignored.
    """
    tables = ScratchTables(links.sparkSession, "components")
    low, high = F.least(a, b), F.greatest(a, b)
    whole = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    every = whole.select(high.alias("a"), low.alias("b")).distinct()
    current, before = tables.save(every), None
    alone = current.where("a = b").select("a", "b")
    links = current.where("a > b")
    while True:
        moved = tables.save(smaller_links(smaller_links(links, True), False))
        state = moved.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if len(tables.paths) > 2:
            tables.drop(-2)
        links = moved
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("a"), "b").unionAll(alone).distinct()
    joined = links.unionAll(roots).groupBy("a").agg(F.min("b").alias("b"))
    return joined.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(edges: DataFrame, node: str = "playerId", key: str = "key") -> DataFrame:
    """(node, component) where component is the smallest node reachable through shared keys.

    Every key links its nodes to its smallest one.
    """
    edges = edges.select(F.col(node).alias("n"), F.col(key).alias("k"))
    smallest = edges.groupBy("k").agg(F.min("n").alias("m"))
    found = linked_components(edges.join(smallest, "k"), "n", "m")
    return found.select(F.col("node").alias(node), "component")


def player_clusters(players_current: DataFrame) -> DataFrame:
    """Players in clusters of two or more accounts linked by shared contact keys.

    Returns playerId, cluster_id (the smallest playerId in the cluster) and cluster_size.
    """
    comps = connected_components(contact_keys(players_current))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comps.join(sizes.where(F.col("cluster_size") >= 2), "component")
        .select("playerId", F.col("component").alias("cluster_id"), "cluster_size")
    )
