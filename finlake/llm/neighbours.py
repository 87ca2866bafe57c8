"""Nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is learnt from a bounded sample and then holds all vectors: each goes down to the leaf
whose centre is nearest at every level. A query visits leaves best bin first: a priority queue
holds the nodes seen so far by the inner product of query and centre, and gives the most promising
one next. How many leaves are visited is calibrated: for some queries the true neighbours are
found by comparing all vectors, and visits widen until they reach the wanted share of them.

Spark then brings leaves together with the queries that visit them, and merges what they find.
Neighbouring leaves share a bucket, so a query sends one row for all that it visits there. Equal
vectors are stored and searched once, so very common ones cost no more than others. Large leaves
and buckets with many visitors are split over tasks.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.sources.scratch import ScratchTables

BRANCHES = 16
LEAF_SAMPLE = 250
SPLIT_ROUNDS = 8
CALIBRATION_QUERIES = 300
# About how many vectors, and how many queries, meet in one group.
GROUP_ROWS = 4096
KEY = ["h1", "h2"]


class Node(NamedTuple):
    """An inner node: centres of its children, and each one's number (leaves as ~number)."""

    centres: np.ndarray
    children: list[int]


class Tree(NamedTuple):
    nodes: list[Node]
    leaves: int

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        out = np.zeros(len(vectors), np.int32)
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            number, rows = open_nodes.pop()
            if number < 0:
                out[rows] = ~number
                continue
            node = self.nodes[number]
            nearest = nearest_centre(vectors[rows], node.centres)
            open_nodes += [(child, rows[nearest == k]) for k, child in enumerate(node.children)]
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a search visits them."""
        queue = [(0.0, 0)]
        while queue:
            _, number = heapq.heappop(queue)
            if number < 0:
                yield ~number
            else:
                node = self.nodes[number]
                for entry in zip((-(node.centres @ query)).tolist(), node.children, strict=True):
                    heapq.heappush(queue, entry)


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) / 2 - vectors @ centres.T).argmin(axis=1)


def grow_tree(sample: np.ndarray) -> Tree:
    """Split the sample by k-means, level by level, until groups are small."""
    rng = np.random.default_rng(1)
    nodes: list[Node] = []
    leaves = 0

    def split(rows: np.ndarray) -> int:
        nonlocal leaves
        centres = rows[rng.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
        for _ in range(SPLIT_ROUNDS):
            nearest = nearest_centre(rows, centres)
            centres = np.stack([rows[nearest == k].mean(axis=0) for k in np.unique(nearest)])
        nearest = nearest_centre(rows, centres)
        groups = [rows[nearest == k] for k in range(len(centres))]
        number = len(nodes)
        nodes.append(Node(centres, []))
        for group in groups:
            if LEAF_SAMPLE < len(group) < len(rows):
                nodes[number].children.append(split(group))
            else:
                nodes[number].children.append(~leaves)
                leaves += 1
        return number

    split(sample)
    return Tree(nodes, leaves)


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as rows of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector, h1, h2) of vectors that can be compared; equal ones have equal hashes."""
    vector = F.col("vector")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & whole & F.exists(vector, lambda x: x != 0))
    return rows.withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64("vector", F.lit(1))})


def best_of(rows: DataFrame, count: int) -> DataFrame:
    """Per query the ``count`` best candidates: largest score, then smallest id."""
    order = Window.partitionBy(*KEY).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def best_rows(rough: np.ndarray, queries: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores) of the ``count`` vectors with the largest products in ``rough``, per query."""
    count = min(count, len(vectors))
    rows = np.argpartition(-rough, count - 1, axis=1)[:, :count]
    # Summed in one fixed order, so a score doesn't depend on what else is compared.
    return rows, (vectors[rows] * queries[:, None, :]).sum(axis=2)


def calibrate(tree: Tree, distinct: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """How many leaves must be visited to find ``recall`` of the true ``k`` neighbours.

    The true neighbours of some queries are found by comparing them with every vector.
    """
    chosen = queries.orderBy(*KEY).limit(CALIBRATION_QUERIES).collect()
    if not chosen:
        return 1
    spark = distinct.sparkSession
    shared = spark.sparkContext.broadcast((tree, np.array([r.vector for r in chosen])))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, wanted = shared.value
        for batch in batches:
            if not len(batch):
                continue
            vectors = as_matrix(batch["vector"])
            rows, scores = best_rows(wanted @ vectors.T, wanted, vectors, k)
            query = np.repeat(np.arange(len(wanted)), rows.shape[1])
            leaf = tree.leaf_of(vectors)[rows.reshape(-1)]
            columns = [pa.array(query), pa.array(leaf), pa.array(scores.reshape(-1))]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "leaf", "score"])

    found = distinct.select("vector").mapInArrow(nearest, "query long, leaf int, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "leaf")
    true = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).collect()
    reached = []
    places = [{leaf: n for n, leaf in enumerate(tree.visits(np.array(r.vector)), 1)} for r in chosen]
    for row in true:
        reached.append(places[row.query][row.leaf])
    return int(np.quantile(reached, recall, method="higher"))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, sample_rows: int = 50_000
) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, nearly always the true ones.

    Both tables have vec_id and vector (an array of numbers); other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score, the inner product in double precision. Ties go to
    the smaller vec_id. A query isn't its own neighbour: candidates with its id are left out.
    There are fewer than ``k`` rows only if there are fewer candidates.

    Vectors that are null, empty, all zero, or hold nulls or non-finite numbers take no part, as
    do rows without an id and vectors of another length than most. Repeated rows count once.

    The tree is learnt from at most ``sample_rows`` vectors; all of them are searched. Its number
    of leaves grows with the sample, so take a larger one for billions of vectors.
    """
    spark = vectors.sparkSession
    tables = ScratchTables(spark, "neighbours")
    rows, wanted = usable(vectors), usable(queries)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], result)
    rows, wanted = rows.where(F.size("vector") == length.n), wanted.where(F.size("vector") == length.n)

    # Of equal vectors, a query needs those with the smallest ids only: k and itself.
    first = F.dense_rank().over(Window.partitionBy(*KEY).orderBy("vec_id"))
    distinct = tables.save(
        rows.withColumn("place", first).where(F.col("place") <= k + 1)
        .groupBy(*KEY).agg(F.first("vector").alias("vector"), F.sort_array(F.collect_set("vec_id")).alias("ids"))
    )
    searched = tables.save(wanted.groupBy(*KEY).agg(F.first("vector").alias("vector")))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = np.concatenate([as_matrix(b["vector"]) for b in batches if len(b)])
        yield pa.RecordBatch.from_pydict({"tree": pa.array([pickle.dumps(grow_tree(sample))], pa.binary())})

    sample = distinct.orderBy(*KEY).limit(sample_rows).select("vector")
    tree: Tree = pickle.loads(sample.coalesce(1).mapInArrow(fit, "tree binary").first().tree)
    visits = calibrate(tree, distinct, searched, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    def add_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf_of(as_matrix(batch["vector"])) if len(batch) else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    fields = "h1 long, h2 long, vector array<double>"
    index = distinct.select(*KEY, "vector", "ids").mapInArrow(add_leaf, f"{fields}, ids array<long>, leaf int")
    sizes = np.zeros(tree.leaves, np.int64)
    for leaf, count in index.groupBy("leaf").count().collect():  # as many as the sample gave leaves
        sizes[leaf] = count
    size_of = spark.sparkContext.broadcast(sizes)
    bucket_of = spark.sparkContext.broadcast(np.cumsum(sizes) // GROUP_ROWS)

    def add_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each query and bucket, with the leaves that the query visits there."""
        for batch in batches:
            query, bucket, leaves = [], [], []
            for n, vector in enumerate(as_matrix(batch["vector"]) if len(batch) else ()):
                visited, held = [], 0
                for leaf in shared.value.visits(vector):
                    if len(visited) >= visits and held > k:
                        break
                    visited.append(leaf)
                    held += size_of.value[leaf]
                visited = np.sort(np.array(visited, np.int32))
                buckets, first = np.unique(bucket_of.value[visited], return_index=True)
                query += [n] * len(buckets)
                bucket += buckets.tolist()
                leaves += np.split(visited, first[1:])
            rows = batch.take(pa.array(query, pa.int64()))
            columns = [*rows.columns, pa.array(bucket, pa.int64()), pa.array(leaves, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, "bucket", "leaves"])

    asking = tables.save(searched.select(*KEY, "vector").mapInArrow(add_visits, f"{fields}, bucket long, leaves array<int>"))
    buckets = spark.createDataFrame(enumerate(bucket_of.value.tolist()), "leaf int, bucket long")
    stored = index.join(F.broadcast(buckets), "leaf")

    # A bucket that holds or attracts many rows is a grid of groups. There are no more than leaves.
    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / (2 * GROUP_ROWS)).cast("int").alias(name))

    grid = F.broadcast(tables.save(parts(stored, "blocks").join(parts(asking, "portions"), "bucket")))

    def own(count: str, salt: int) -> F.Column:
        return F.pmod(F.xxhash64(*KEY, F.lit(salt)), count).cast("int")

    def every(count: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    cell = ["bucket", "block", "portion"]
    stored = stored.join(grid, "bucket").select("bucket", own("blocks", 2).alias("block"), every("portions").alias("portion"), "leaf", "vector", "ids")
    asking = asking.join(grid, "bucket").select("bucket", every("blocks").alias("block"), own("portions", 3).alias("portion"), *KEY, "vector", "leaves")

    def meet(stored: pa.Table, asking: pa.Table) -> pa.Table:
        """Candidates for the queries of a group: the best vectors in the leaves that each visits."""
        none = pa.array([], pa.int64())
        if not len(stored) or not len(asking):
            return pa.table({"h1": none, "h2": none, "vec_id": none, "score": none.cast(pa.float64())})
        stored, asking = stored.sort_by("leaf").combine_chunks(), asking.combine_chunks()
        matrix, wanted = as_matrix(stored["vector"].chunk(0)), as_matrix(asking["vector"].chunk(0))
        leaves, begin = np.unique(stored["leaf"].to_numpy(), return_index=True)
        end = np.append(begin[1:], len(matrix))
        ids, visited = stored["ids"].chunk(0), asking["leaves"].chunk(0)
        visitors = np.repeat(np.arange(len(wanted)), np.diff(visited.offsets.to_numpy()))
        visits_leaf = np.zeros((len(wanted), tree_leaves), bool)
        visits_leaf[visitors, visited.flatten().to_numpy()] = True
        bounds, ids = ids.offsets.to_numpy(), ids.values.to_numpy()
        out = []
        for at in range(0, len(wanted), 256):
            queries = wanted[at : at + 256]
            rough = np.full((len(queries), len(matrix)), -np.inf)
            for leaf, a, b in zip(leaves, begin, end, strict=True):
                here = np.flatnonzero(visits_leaf[at : at + 256, leaf])
                rough[here, a:b] = queries[here] @ matrix[a:b].T
            found, scores = best_rows(rough, queries, matrix, k + 1)
            real = np.take_along_axis(rough, found, axis=1) > -np.inf
            query, found, scores = np.nonzero(real)[0] + at, found[real], scores[real]
            counts = bounds[found + 1] - bounds[found]
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            out.append((np.repeat(query, counts), ids[np.repeat(bounds[found], counts) + within], np.repeat(scores, counts)))
        query, vec_id, score = map(np.concatenate, zip(*out, strict=True))
        return pa.table({"h1": asking["h1"].to_numpy()[query], "h2": asking["h2"].to_numpy()[query], "vec_id": vec_id, "score": score})

    tree_leaves = tree.leaves
    met = stored.groupBy(*cell).cogroup(asking.groupBy(*cell)).applyInArrow(meet, "h1 long, h2 long, vec_id long, score double")
    best = best_of(met, k + 1).groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    # Written down first, so that a query vector which very many rows share can be split in the join.
    best = tables.save(best)
    others = F.slice(F.filter("found", lambda c: c["vec_id"] != F.col("query_id")), 1, k)
    ids = wanted.select(*KEY, F.col("vec_id").alias("query_id")).distinct()
    return ids.join(best, KEY).select("query_id", F.posexplode(others).alias("rank", "c")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "c.vec_id", "c.score"
    )
