"""The tree of shared beginnings of conversations, with what lies below each of its nodes.

A node stands for a sequence of first turns; its members are the conversations that begin with it.
A node is named by its smallest member and its depth. What a node's subtree holds is found by the
Euler tour technique:

1. Every node has an enter arc and an exit arc. Each arc knows the next one: down to the first
   child, on to the next sibling, or back up to the parent.
2. The tour is ranked as a linked list: every element adds up the distance to the one it points at
   and then points where that one does, so the rounds grow with the logarithm of the tour. Arcs
   that follow each other along one conversation are ranked as one element.
3. Sums over the arcs from each place to the end of the tour give a subtree's sum as the difference
   between its enter and its exit arc.

No step gathers a conversation, the children of a node or the tour in one task: rows are numbered
and summed in chunks, and then the chunks (see ``running_totals``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.operators.running import running_totals
from finlake.sources.scratch import ScratchTables

CHUNK = 1024
TOUR_CHUNK = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def number_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): turns numbered from 1 by turn (null first), role and text.

    A null role or text is empty. Repeated rows are turns of their own. Rows without a conv_id
    are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
    )
    chunk = F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-(1 << 62)))
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    numbered = running_totals(turns, ["conv_id"], chunk, order, F.sum, {"place": F.lit(1)})
    return numbered.select("conv_id", "place", "role", "text")


def find_nodes(conversations: DataFrame, ids: DataFrame | None, tables: ScratchTables) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and (conv_id, h1, h2) of the node where each conversation ends.

    Equal beginnings have equal hashes (h1, h2): the hashes of their turns and places, combined.
    """
    turns = number_turns(conversations).select(
        "conv_id", "place", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        F.xxhash64("place", "role", "text").alias("t1"), F.xxhash64("text", "place", "role", F.lit(1)).alias("t2"),
    )
    turns = tables.save(turns)
    paths = running_totals(
        turns, ["conv_id"], F.floor(F.col("place") / CHUNK), [F.asc("place")], F.bit_xor, {"h1": F.col("t1"), "h2": F.col("t2")}
    )
    paths = tables.save(paths)
    zero = F.lit(0).cast("long")
    known = turns.select("conv_id") if ids is None else turns.select("conv_id").unionAll(ids.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    everyone = known.distinct()
    members = paths.select(
        "h1", "h2", "conv_id", F.col("place").alias("depth"), "words",
        F.col("h1").bitwiseXOR(F.col("t1")).alias("p1"), F.col("h2").bitwiseXOR(F.col("t2")).alias("p2"),
    )
    root = everyone.select(zero.alias("h1"), zero.alias("h2"), "conv_id", zero.alias("depth"), zero.alias("words"), F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2"))
    nodes = members.unionByName(root).groupBy("h1", "h2", "depth", "p1", "p2").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words")
    )
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct("h1", "h2"), "place").alias("last"))
    ends = everyone.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"last.{h}", zero).alias(h) for h in ("h1", "h2")])
    return tables.save(nodes), ends


def link_nodes(nodes: DataFrame) -> DataFrame:
    """Add to every node its parent's name, first child, next sibling and number of children.

    Siblings are ordered by conv_id. A first child has its parent's conv_id if that goes on.
    """
    children = nodes.where("depth > 0").withColumn("_chunk", F.floor(F.col("conv_id") / CHUNK))
    family = children.groupBy("p1", "p2").agg(F.min("conv_id").alias("first_child"), F.count(F.lit(1)).alias("n_children"))
    near = Window.partitionBy("p1", "p2", "_chunk").orderBy("conv_id")
    groups = children.groupBy("p1", "p2", "_chunk").agg(F.min("conv_id").alias("_first"))
    groups = groups.withColumn("_next", F.lead("_first").over(Window.partitionBy("p1", "p2").orderBy("_chunk"))).drop("_first")
    siblings = children.withColumn("_near", F.lead("conv_id").over(near)).join(groups.where("_next is not null"), ["p1", "p2", "_chunk"], "left")
    siblings = siblings.select("h1", "h2", F.coalesce("_near", "_next").alias("sibling"))
    parents = nodes.select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv_id").alias("parent"))
    family = family.withColumnsRenamed({"p1": "h1", "p2": "h2"})
    return (
        nodes.join(family, ["h1", "h2"], "left").join(siblings, ["h1", "h2"], "left").join(parents, ["p1", "p2"], "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    )


def tour_stretches(nodes: DataFrame) -> DataFrame:
    """Both arcs of every node, each in a stretch of arcs that follow each other in the tour.

    Going down a conversation, enter arcs follow each other; going up, exit arcs do until a node
    has a sibling to visit. Stretches end with chunks of depths. Returns conv_id, depth, side
    (0 enter, 1 exit), head (depth of the stretch's first arc), ``last`` (whether it is the last
    arc) and where the tour goes from there: next_conv, next_depth and next_side.
    """
    path = Window.partitionBy("conv_id", F.floor(F.col("depth") / CHUNK))
    up = path.orderBy(F.desc("depth"))
    below = F.lag("depth").over(up)
    starts_up = below.isNull() | F.lag("sibling").over(up).isNotNull()
    rows = nodes.withColumns(
        {
            "down_head": F.min("depth").over(path), "lowest": below.isNull(), "starts_up": starts_up,
            "highest": F.col("depth") == F.min("depth").over(path),
        }
    )
    up_head = F.last(F.when(F.col("starts_up"), F.col("depth")), ignorenulls=True)
    rows = rows.withColumn("up_head", up_head.over(up.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    leaf, alone = F.col("first_child").isNull(), F.col("sibling").isNull()
    enter = F.struct(
        F.lit(0).alias("side"), F.col("down_head").alias("head"), F.col("lowest").alias("last"),
        F.coalesce("first_child", "conv_id").alias("next_conv"), F.when(leaf, F.col("depth")).otherwise(F.col("depth") + 1).alias("next_depth"),
        F.when(leaf, 1).otherwise(0).alias("next_side"),
    )
    leave = F.struct(
        F.lit(1).alias("side"), F.col("up_head").alias("head"), (F.col("highest") | ~alone).alias("last"),
        F.coalesce("sibling", "parent").alias("next_conv"), F.when(alone, F.col("depth") - 1).otherwise(F.col("depth")).alias("next_depth"),
        F.when(alone, 1).otherwise(0).alias("next_side"),
    )
    return rows.select("conv_id", "depth", F.inline(F.array(enter, leave)))


def rank_tour(arcs: DataFrame, tables: ScratchTables) -> DataFrame:
    """(conv_id, head, side, to_end) of every stretch: arcs from its first one to the tour's end."""
    length = F.abs(F.col("depth") - F.col("head")) + 1
    state = arcs.where("last").select("conv_id", "head", "side", length.alias("to_end"), "next_conv", "next_depth", "next_side")
    state = tables.save(state)
    while state.where("next_conv is not null").limit(1).count():
        target = state.select(
            F.col("conv_id").alias("next_conv"), F.col("head").alias("next_depth"), F.col("side").alias("next_side"),
            F.col("to_end").alias("_more"), F.struct("next_conv", "next_depth", "next_side").alias("_next"),
        )
        going = state.where("next_conv is not null").join(target, ["next_conv", "next_depth", "next_side"])
        moved = going.select("conv_id", "head", "side", (F.col("to_end") + F.col("_more")).alias("to_end"), "_next.*")
        state = tables.save(moved.unionByName(state.where("next_conv is null")))
        tables.drop(-2)
    return state.select("conv_id", "head", "side", "to_end")


def prefix_tree(conversations: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of shared beginnings: its nodes, and where conversations end.

    ``conversations`` has conv_id, turn, role and text (see ``number_turns`` for order and nulls);
    other columns are ignored. ``ids`` may name conversations (conv_id) that have no turns.

    Returns two tables. Nodes: conv_id (smallest member), depth, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves (childless nodes in the subtree, itself
    included) and saved_tokens: words that need not be processed again if every node of the
    subtree is processed once for all its members. Ends: for every conversation its member_id and
    the node (conv_id, depth) that holds all its turns. Without conversations both are empty.
    """
    tables = ScratchTables(conversations.sparkSession, "prefixes")
    nodes, ends = find_nodes(conversations, ids, tables)
    linked = tables.save(link_nodes(nodes))
    arcs = tables.save(tour_stretches(linked))
    ranks = rank_tour(arcs, tables)

    placed = arcs.join(ranks, ["conv_id", "head", "side"]).select(
        "conv_id", "depth", "side", (F.col("to_end") - F.abs(F.col("depth") - F.col("head"))).alias("to_end")
    )
    weights = linked.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    entered = F.col("side") == 0
    weighted = placed.join(weights, ["conv_id", "depth"]).select(
        "conv_id", "depth", "side", "to_end", *[F.when(entered, F.col(c)).otherwise(0).alias(c) for c in ("leaf", "saved")]
    )
    sums = running_totals(
        tables.save(weighted), [], F.floor(F.col("to_end") / TOUR_CHUNK), [F.asc("to_end")], F.sum, {"leaves": F.col("leaf"), "tokens": F.col("saved")}
    )
    subtrees = sums.groupBy("conv_id", "depth").agg(
        *[F.sum(F.when(entered, F.col(c)).otherwise(-F.col(c))).alias(name) for c, name in (("leaves", "n_leaves"), ("tokens", "saved_tokens"))]
    )
    nodes = linked.join(subtrees, ["conv_id", "depth"]).select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    names = linked.select("h1", "h2", F.col("conv_id"), "depth")
    return nodes, ends.withColumnRenamed("conv_id", "member_id").join(names, ["h1", "h2"]).select("member_id", "conv_id", "depth")
