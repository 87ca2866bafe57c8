"""Joining documents whose sets of word n-grams overlap, exactly, by Jaccard similarity.

Two steps find every link without comparing all pairs.

1. **Blocks.** A document's set is cut into segments by hash, with more segments than two similar
   sets can differ in elements. So similar documents have a whole segment in common, and a
   segment that two unlike documents share is rare. Documents connected through equal segments
   form a block; no link leaves a block. Near copies share very many segments, so documents are
   named by one of their segments first, which most near copies agree on, and only different
   names are connected.
2. **Signature trees.** Inside a block, documents are the leaves of a tree whose nodes hold the
   OR of their sets' bitmaps and the range of their sizes. The tree is traversed against itself.
   A pair of nodes is dropped if even the largest overlap that their bitmaps allow is too small,
   or if all their documents are already connected. Pairs that are left are compared exactly.

Copies of a document stand behind one representative. Large blocks are split over many tasks,
each of which also gets the block's first document: most parts of a group of near copies connect
through it, and only those that don't are compared across parts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.llm import prefilter
from finlake.llm.words import hash_words, mix, portions, shingles
from finlake.operators.clusters import linked_components
from finlake.sources.scratch import ScratchTables

# Documents of one block that are compared in one task, and children of a tree node.
PART_DOCS = 500
FANOUT = 8
# Segments that are sorted and packed at once.
POSTED_KEYS = 500_000
NAME_SALT = np.uint64(0xA24BAED4963EE407)


class Segments:
    """How sets are cut so that similar ones share a segment.

    Sets are cut for every range of sizes, and again for pairs on both sides of a range's end.
    ``differing`` is the most elements that two similar sets in a range can have outside their
    intersection. There are more segments than that by a slack. Segments with fewer than ``least``
    elements say little and are left out; a set with as many of them as the slack is cut once more
    with another hash and more slack, until it has fewer. Two similar sets meet at the latest when one of them
    stops: then it has fewer small segments than the pair has equal ones.

    From 80 %, segments have more than three elements on average. Then those of one element are
    left out, which unlike documents with a passage in common often share.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.least = 2 if percent >= 80 else 1
        # Ranges must be wide enough that similar sets are in the same or in neighbouring ones.
        self.ends = [1]
        while self.ends[-1] < 1 << 50:
            self.ends.append(-(-self.ends[-1] * max(135, 10_200 // percent) // 100))

    def differing(self, a: int, b: int) -> int:
        """Most elements outside the intersection of similar sets of sizes up to ``a`` and ``b``."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def ranges(self, size: int) -> Iterator[tuple[int, int]]:
        """(number of the range, ``differing``) for each range that a set of this size is in."""
        k = bisect_right(self.ends, size)
        low, end = self.ends[k - 1], self.ends[k]
        yield 2 * k, self.differing(end - 1, end - 1)
        if size * 100 >= end * self.percent:
            yield 2 * k + 1, self.differing(end - 1, (end - 1) * 100 // self.percent)
        if size * self.percent <= (low - 1) * 100:
            yield 2 * k - 1, self.differing(low - 1, (low - 1) * 100 // self.percent)

    def keys(self, elements: np.ndarray) -> Iterator[np.ndarray]:
        """Hashes of the set's segments. Equal keys mean equal segments."""
        for number, differing in self.ranges(len(elements)):
            turn = 0
            while True:
                slack = 1 + differing * (turn + 2) // 10
                count, least = differing + slack, self.least if turn < 3 else 1
                salt = mix(np.array([number * 1_000_003 + turn], np.uint64))
                spread = mix(elements ^ salt)
                place = (spread >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
                order = np.argsort(place, kind="stable")
                placed = place[order]
                first = np.flatnonzero(np.append(True, placed[1:] != placed[:-1]))
                full = np.diff(first, append=len(placed)) >= min(least, len(elements))
                sums = np.add.reduceat(mix(spread + salt)[order], first)
                yield mix(sums + placed[first] * salt)[full]
                if count - np.count_nonzero(full) < slack:
                    break
                turn += 1


def set_name(elements: np.ndarray) -> int:
    """A 40-bit name that most near copies of a set have in common: the hash of one segment.

    Segments have three elements on average here, and the first one with three or more is taken, so
    an edit seldom changes it, and sets that are unlike seldom share it. A set without such a
    segment is named by all its elements.
    """
    spread = np.sort(mix(elements ^ NAME_SALT))
    place = spread >> np.uint64(66 - max(3, len(spread).bit_length()))
    full = np.flatnonzero(place[2:] == place[:-2])
    part = spread[place == place[full[0]]] if len(full) else spread
    return int(np.sum(mix(part), dtype=np.uint64)) >> 24


def document_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Distinct shingles of every text, sorted."""
    for at, count in portions(texts):
        yield from map(np.unique, shingles(hash_words(texts.slice(at, count)), words))


def describe(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, two hashes of the whole set, and the set's name) per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in document_sets(batch["text"], words):
                sums = [int(np.sum(mix(s + np.uint64(k)), dtype=np.uint64).view(np.int64)) for k in (1, 2)]
                rows.append((len(s), *sums, set_name(s)))
            counts = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, counts.T)], names=["doc_id", "n_shingles", "h1", "h2", "name"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, h1 long, h2 long, name long")


def pack(values: np.ndarray) -> bytes:
    """64-bit integers, compressed. Bytes of equal weight stand together, since high ones are mostly equal."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).reshape(-1)


def smallest_ids(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every key once with its smallest id, and links from there to the key's other ids."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
    lowest = ids[new][np.cumsum(new) - 1]
    differ = lowest != ids
    return keys[new], ids[new], np.unique(np.stack((lowest[differ], ids[differ])), axis=1)


def candidate_links(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) links that connect the names of all documents with an equal segment.

    Documents are taken in groups with about ``POSTED_KEYS`` segments, which bounds memory however
    many rows an Arrow batch has. Those of one group are linked there and post each segment once, so
    a segment that very many documents share costs at most one entry per group in the shuffle.
    Segments are dealt out by ranges of their keys, several for each shuffle partition, and a group
    packs those of a range together.
    """
    cut = Segments(percent)
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(keys: list[np.ndarray], names: list[int]) -> pa.RecordBatch:
        ids = np.repeat(np.array(names, np.int64), [len(k) for k in keys])
        every = np.concatenate([np.zeros(0, np.uint64), *keys])
        keys.clear()
        names.clear()
        every, ids, links = smallest_ids(every, ids)
        place = ((every >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        at = np.flatnonzero(np.diff(place, prepend=-1, append=-1)) if len(place) else np.zeros(1, int)
        parts = [slice(i, j) for i, j in zip(at[:-1], at[1:], strict=True)]
        rows = [(int(place[p.start]), pack(np.diff(every[p], prepend=np.uint64(0))), pack(ids[p])) for p in parts]
        rows.append((int(links.sum()) % ranges, None, pack(links.reshape(-1))))
        columns = zip((pa.int64(), pa.binary(), pa.binary()), zip(*rows, strict=True), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for t, c in columns], names=["part", "keys", "ids"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, names, held = [], [], 0
        for batch in batches:
            for elements in document_sets(batch["text"], words):
                if len(elements):
                    keys.append(np.concatenate(list(cut.keys(elements))))
                    names.append(set_name(elements))
                    held += len(keys[-1])
                if held >= POSTED_KEYS:
                    yield packed(keys, names)
                    held = 0
        yield packed(keys, names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come sorted by range; memory holds one range."""
        part, keys, ids = None, [], []

        def found(links: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])

        for batch in batches:
            for number, packed, docs in zip(*(batch[c].to_pylist() for c in ("part", "keys", "ids")), strict=True):
                if packed is None:
                    yield found(unpack(docs).view(np.int64).reshape(2, -1))
                    continue
                if number != part and keys:
                    yield found(smallest_ids(np.concatenate(keys), np.concatenate(ids))[2])
                    keys, ids = [], []
                part = number
                keys.append(np.cumsum(unpack(packed), dtype=np.uint64))
                ids.append(unpack(docs).view(np.int64))
        if keys:
            yield found(smallest_ids(np.concatenate(keys), np.concatenate(ids))[2])

    posted = docs.where("doc_id is not null").select("text").mapInArrow(post, "part long, keys binary, ids binary")
    return posted.repartition("part").sortWithinPartitions("part").mapInArrow(meet, "a long, b long").distinct()


class Groups:
    """Which documents are connected so far (union-find over positions)."""

    def __init__(self, labels: np.ndarray):
        self.parent = np.unique(labels, return_index=True, return_inverse=True)
        self.parent = self.parent[1][self.parent[2]]

    def join(self, i: int, j: int) -> None:
        a, b = self.parent[i], self.parent[j]
        self.parent[self.parent == max(a, b)] = min(a, b)


class SignatureTree:
    """Levels of nodes over documents, from the leaves up: OR of bitmaps, sizes, spare elements.

    A set has at least as many elements as bits; the difference is ``spare``. The overlap of two
    sets is at most their common bits plus the spare elements of either.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        width = int(np.clip(1 << int(4 * sizes.max()).bit_length(), 256, 1 << 16))
        bits = np.zeros((len(sets), width), bool)
        for row, s in zip(bits, sets, strict=True):
            row[(s & np.uint64(width - 1)).astype(np.int64)] = True
        spare = sizes - bits.sum(axis=1)
        packed = np.packbits(bits, axis=1).view(np.uint64)
        self.levels = [(packed, sizes, sizes, spare)]
        while len(packed) > 1:
            at = np.arange(0, len(packed), FANOUT)
            _, low, high, spare = self.levels[-1]
            packed = np.bitwise_or.reduceat(packed, at)
            self.levels.append(
                (packed, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at))
            )

    def possible(self, level: int, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether nodes ``i`` and ``j`` can hold similar sets, one of each."""
        bits, low, high, spare = self.levels[level]
        fits = (high[i] * 100 >= low[j] * percent) & (high[j] * 100 >= low[i] * percent)
        common = np.zeros(len(i), np.int64)
        for at in range(0, len(i), 4096):
            part = slice(at, at + 4096)
            common[part] = np.bitwise_count(bits[i[part]] & bits[j[part]]).sum(axis=1, dtype=np.int64)
        most = common + np.minimum(spare[i], spare[j])
        return fits & (most * (100 + percent) >= percent * (low[i] + low[j]))


def connect(sets: list[np.ndarray], groups: Groups, active: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar documents of a block; pairs need an ``active`` one."""
    links: list[tuple[int, int]] = []

    def compare(i: int, j: int) -> None:
        if groups.parent[i] != groups.parent[j]:
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if common * 100 >= percent * (len(sets[i]) + len(sets[j]) - common):
                groups.join(i, j)
                links.append((i, j))

    for k in np.flatnonzero(active):
        compare(0, int(k))
    tree = SignatureTree(sets)

    def open_pairs(level: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of nodes that aren't all connected yet and have an active document."""
        at = np.arange(0, len(sets), FANOUT**level)
        low, high = np.minimum.reduceat(groups.parent, at), np.maximum.reduceat(groups.parent, at)
        some = np.maximum.reduceat(active, at)
        keep = ((low[i] != high[i]) | (low[j] != high[j]) | (low[i] != low[j])) & (some[i] | some[j])
        return i[keep], j[keep]

    def descend(level: int, i: np.ndarray, j: np.ndarray) -> None:
        i, j = open_pairs(level, i, j)
        keep = tree.possible(level, i, j, percent)
        i, j = i[keep], j[keep]
        if not level:
            for a, b in zip(i.tolist(), j.tolist(), strict=True):
                compare(a, b)
            return
        count = len(tree.levels[level - 1][1])
        below = np.arange(FANOUT)
        for at in range(0, len(i), 512):  # in portions, so that links found prune later ones
            a = (i[at : at + 512, None, None] * FANOUT + below[:, None] + 0 * below).reshape(-1)
            b = (j[at : at + 512, None, None] * FANOUT + 0 * below[:, None] + below).reshape(-1)
            real = (a < count) & (b < count) & (a <= b if level > 1 else a < b)
            descend(level - 1, a[real], b[real])

    if len(sets) > 1:
        descend(len(tree.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))
    return links


def compare_parts(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified (a, b) links within each part of a block.

    ``members`` has block, part, doc_id, text, label (equal for documents known to be
    connected) and active. Parts are read one after the other, so memory holds one of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            table = rest if batch is None else pa.Table.from_batches([batch])
            if batch is not None and rest is not None:
                table = pa.concat_tables([rest, table])
            if table is None or not len(table):
                continue
            keys = np.stack([table[c].to_numpy() for c in ("block", "part")])
            starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            bounds = np.append(starts, len(table)) if batch is None else starts
            found = [np.zeros((2, 0), np.int64)]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                part = table.slice(a, b - a)
                ids = part["doc_id"].to_numpy()
                sets = list(document_sets(part["text"], words))
                links = connect(sets, Groups(part["label"].to_numpy()), part["active"].to_numpy(), percent)
                found.append(ids[np.array(links, np.int64).reshape(-1, 2).T])
            rest = table.slice(bounds[-1])
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    dealt = members.repartition("block", "part").sortWithinPartitions("block", "part", "doc_id")
    return dealt.mapInArrow(run, "a long, b long")


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Two documents are linked if their sets of distinct runs of ``words`` words (see
    ``finlake.llm.words``) have a Jaccard similarity of ``percent`` % or more; a text of fewer
    words is one run. Returns doc_id, n_shingles (size of the set) and component_id, the
    smallest doc_id that links lead to. Null, empty and blank texts are linked with nothing.
    Rows that share a doc_id count as one document with the links of each; a row without a
    doc_id is returned with no component. doc_id must be an integer.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tables = ScratchTables(docs.sparkSession, "similarity")
    sizes = tables.save(describe(docs, words))
    copies = sizes.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "h1", "h2")
    first = tables.save(copies.agg(F.min("doc_id").alias("first"), F.min("name").alias("name")))
    to_first = tables.save(sizes.drop("name").join(first, ["n_shingles", "h1", "h2"]).select("doc_id", "first").distinct())

    joined = linked_components(candidate_links(docs, words, percent), "a", "b")
    blocks = first.join(joined, F.col("name") == F.col("node"), "left")
    blocks = tables.save(blocks.select(F.col("first").alias("doc_id"), F.coalesce("component", "name").alias("block")).distinct())
    large = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("pivot")).where("n > 1")
    parts = F.ceil(F.col("n") / PART_DOCS).cast("long")
    placed = blocks.join(large, "block").select("doc_id", "block", "pivot", parts.alias("parts"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    placed = tables.save(placed)
    texts = prefilter.semi_filter(docs, "doc_id", prefilter.build(placed, "doc_id"))
    members = tables.save(placed.join(texts, "doc_id"))

    everywhere = members.where("doc_id = pivot and parts > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    once = members.where("doc_id <> pivot or parts = 1").unionByName(everywhere)
    links = tables.save(compare_parts(once.withColumns({"label": F.col("doc_id"), "active": F.lit(True)}), words, percent))

    split = members.where("parts > 1")
    if split.limit(1).count():
        links = links.unionAll(across_parts(split, links, tables, words, percent))
    every = links.unionAll(to_first.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    found = linked_components(every, "a", "b")
    out = sizes.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def across_parts(split: DataFrame, links: DataFrame, tables: ScratchTables, words: int, percent: int) -> DataFrame:
    """Links between the parts of large blocks that the first document doesn't connect.

    Documents outside the first one's component are few in a group of near copies. They go, in
    portions, to every part of their block, and are compared with all documents there.
    """
    found = linked_components(links, "a", "b").withColumnRenamed("node", "doc_id")
    labelled = split.join(found, "doc_id", "left").withColumn("label", F.coalesce("component", "doc_id")).drop("component")
    labelled = tables.save(labelled)
    pivots = labelled.where("doc_id = pivot").select("block", F.col("label").alias("main"))
    others = labelled.select("block", "doc_id", "label").join(pivots, "block").where("label <> main")
    counts = others.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / PART_DOCS).cast("long").alias("portions"))
    rows = labelled.join(counts, "block").join(pivots, "block").withColumns(
        {"active": F.col("label") != F.col("main"), "portion": F.pmod(F.xxhash64("doc_id", F.lit(1)), "portions")}
    )
    # Every document in its part, once per portion of guests, unless it is a guest there itself.
    own = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("portions") - 1))).where("not (active and portion = with)")
    guests = rows.where("active").withColumns(
        {"with": F.col("portion"), "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))}
    )
    pairs = own.withColumn("active", F.lit(False)).unionByName(guests)
    pairs = pairs.withColumn("part", F.col("part") * F.col("portions") + F.col("with"))
    return tables.save(compare_parts(pairs, words, percent))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones: that with the smallest doc_id.

    Rows without a doc_id stay. Of rows that share a doc_id all stay or none.
    """
    groups = similar_components(docs, words, percent).where("doc_id <> component_id").select("doc_id").distinct()
    dropped = ScratchTables(docs.sparkSession, "similar").save(groups)
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
