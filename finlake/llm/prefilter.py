"""Filters of fixed size that tell most rows that can't take part in a join.

Every value takes one bit of 2**25, by its hash. The filter stays at 4 MB however many values
there are; it lets more pass as it fills up, and never holds back a row that has a partner. So it
may be broadcast at any scale, and the join behind it stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.llm.words import mix

BITS = 25


def places(values: np.ndarray) -> np.ndarray:
    """The bit of each 64-bit value."""
    return mix(values.view(np.uint64)) >> np.uint64(64 - BITS)


def build(values: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of longs, packed into bytes. Nulls take no place."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = np.zeros(1 << BITS, bool)
        for batch in batches:
            taken[places(batch[0].to_numpy())] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(taken).tobytes()], pa.binary())], names=["bits"])

    present = values.where(F.col(column).isNotNull()).select(column)
    packed = np.zeros(1 << (BITS - 3), np.uint8)
    for (bits,) in present.coalesce(8).mapInArrow(take, "bits binary").toLocalIterator():  # eight at most
        packed |= np.frombuffer(bits, np.uint8)
    return packed


def unpack(packed: np.ndarray) -> np.ndarray:
    """The filter as one truth value per bit, for use with ``places``."""
    return np.unpackbits(packed).view(bool)


def semi_filter(rows: DataFrame, column: str, packed: np.ndarray) -> DataFrame:
    """``rows`` without those whose long ``column`` has no partner for certain."""
    shared = rows.sparkSession.sparkContext.broadcast(packed)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = unpack(shared.value)
        for batch in batches:
            batch = batch.filter(batch[column].is_valid())
            yield batch.filter(pa.array(maybe[places(batch[column].to_numpy())]))

    return rows.mapInArrow(keep, rows.schema)
