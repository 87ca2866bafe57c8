"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; shorter ones stay whole. Sequences are filled by
minimum bin slack: for each one, subset sums over the lengths still available (a bitset in one
large integer) find the fullest combination, which is then taken out.

Only the number of pieces per length matters for that, and there are no more lengths than a
sequence has tokens. So the plan is made from one small histogram whatever the size of the
corpus: a combination is taken as often as the pieces allow, not once. Pieces are then numbered
within their length, and a piece's number tells its sequence and its place there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlake.llm.tokens import text_encoder, vocabulary_path
from finlake.sources.scratch import ScratchTables

PIECE_SCHEMA = "doc_id {}, piece int, start long, length long, ids binary"


class Slots(NamedTuple):
    """Places for the pieces of one length, as columns sorted by ``first``.

    Pieces numbered ``first`` and up go to sequences ``sequence`` and up, all at ``offset``.
    """

    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def cut_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids
    (little-endian unsigned 32-bit). ``end_id`` closes each document, so a null or empty text
    is one piece of one id. Rows that share an id or have none are cut one by one.
    """
    path = vocabulary or vocabulary_path()
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                    ids = encode(text.as_py()) + end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[start : start + 4 * capacity]
                        rows.append((doc_id, k, start // 4, len(piece) // 4, piece))
                if rows:
                    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), fields, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, schema=fields)

    from pyspark.sql.pandas.types import to_arrow_type

    fields = pa.schema(
        [("doc_id", to_arrow_type(kind)), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )
    return docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA.format(kind.simpleString()))


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, at most as many of each as ``counts`` has, whose sum comes closest to ``room``.

    Bit ``s`` of ``sums`` says that lengths seen so far can add up to ``s``. Longer ones come
    first, and the search ends when the room can be filled, so short ones are left for later.
    """
    sums, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        left = min(counts[length], room // length)
        times = 1
        while left:
            take = min(times, left)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & mask
            left, times = left - take, times * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> dict[int, Slots]:
    """Slots for every length, given how many pieces have it."""
    counts = {length: n for length, n in histogram.items() if n}
    numbered = dict.fromkeys(counts, 0)
    slots: dict[int, list[tuple[int, int, int]]] = {length: [] for length in counts}
    sequence = 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = [longest, *fullest(counts, capacity - longest)]
        counts[longest] += 1
        needs = {length: chosen.count(length) for length in set(chosen)}
        repeats = min(counts[length] // n for length, n in needs.items())
        offset = 0
        for length in chosen:
            slots[length].append((numbered[length], sequence, offset))
            numbered[length] += repeats
            offset += length
        for length, n in needs.items():
            counts[length] -= n * repeats
            if not counts[length]:
                del counts[length]
        sequence += repeats
    return {length: Slots(*np.array(rows, np.int64).T) for length, rows in slots.items()}


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Other columns are carried along; one named like an added column is replaced. The pieces of
    a sequence leave no gaps from offset 0. Pieces are numbered within their length by task
    first, and the counts of tasks before are added then, so no length is gathered in one task.
    """
    tables = ScratchTables(pieces.sparkSession, "packing")
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch["length"].to_numpy(zero_copy_only=False)
            order = np.argsort(lengths, kind="stable")
            values, first, count = np.unique(lengths[order], return_index=True, return_counts=True)
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(order)) - np.repeat(first - seen[values], count)
            seen[values] += count
            columns = [*batch.columns, pa.array(np.full(len(nth), task)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "_task", "_nth"])

    added = [T.StructField("_task", T.LongType()), T.StructField("_nth", T.LongType())]
    numbered = tables.save(pieces.mapInArrow(number, T.StructType([*pieces.schema.fields, *added])))
    by_task = tables.save(numbered.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n")))
    histogram = by_task.groupBy("length").agg(F.sum("_n")).collect()  # at most `capacity` rows
    slots = plan_sequences(dict(map(tuple, histogram)), capacity)
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = numbered.join(before, ["length", "_task"]).select(*names, (F.col("_before") + F.col("_nth")).alias("_nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy(zero_copy_only=False)
            nth = batch["_nth"].to_numpy(zero_copy_only=False)
            sequence, offset = np.empty_like(nth), np.empty_like(nth)
            for length in np.unique(lengths):
                rows, slot = lengths == length, slots[int(length)]
                k = np.searchsorted(slot.first, nth[rows], "right") - 1
                sequence[rows] = slot.sequence[k] + nth[rows] - slot.first[k]
                offset[rows] = slot.offset[k]
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "sequence_id", "offset"])

    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return ranked.mapInArrow(place, T.StructType([*pieces.schema.fields, *added]))
