"""Documents in the order of their ids, without gathering them in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands for a missing id: before all others.
NO_ID = -(1 << 63)


def ranges_of_ids(docs: DataFrame, guests: bool = False) -> DataFrame:
    """Documents dealt out by ranges of doc_id, sorted in each partition.

    Returns part (number of the range, in order), guest, doc_id (``NO_ID`` for null) and text,
    compressed (see ``expand``); a null text is empty. A partition may hold several ranges, one
    after the other. With ``guests``, the first document of each range also stands behind the
    last one of the range before, marked as a guest, and the very first behind the very last.

    The ends of the ranges are found first and then fixed, so a task that runs again deals
    documents out as before. There are no more of them than shuffle partitions.
    """
    spark = docs.sparkSession
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    docs = docs.select(doc_id, F.coalesce("text", F.lit("")).alias("text"))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = docs.approxQuantile("doc_id", [k / count for k in range(1, count)], 0.1 / count)
    bounds = np.unique(np.array(ends, np.float64)).astype(np.int64)

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.sort(batch["doc_id"].to_numpy())
            part, first = np.unique(np.searchsorted(bounds, ids, "right"), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(ids[first])], names=["part", "doc_id"])

    follows = {}
    if guests:
        firsts = docs.select("doc_id").mapInArrow(smallest, "part long, doc_id long")
        firsts = sorted(map(tuple, firsts.groupBy("part").agg(F.min("doc_id")).collect()))
        follows = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            texts = [compress(t.as_buffer()) for t in batch["text"].cast(pa.binary())]
            again = [i for i, doc in enumerate(ids.tolist()) if doc in follows]
            part = np.append(np.searchsorted(bounds, ids, "right"), [follows[int(ids[i])] for i in again])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(part.astype(np.int64)), pa.array(np.arange(len(part)) >= len(ids)),
                    pa.array(np.append(ids, ids[again])), pa.array(texts + [texts[i] for i in again], pa.binary()),
                ],
                names=["part", "guest", "doc_id", "text"],
            )

    dealt = docs.mapInArrow(deal, "part long, guest boolean, doc_id long, text binary")
    return dealt.repartition(count, "part").sortWithinPartitions("part", "guest", "doc_id")


def expand(text: bytes) -> str:
    """A text from its compressed form."""
    return zstandard.decompress(text).decode() if text else ""


def real_id(column: str = "doc_id"):
    """The id with ``NO_ID`` turned back into null."""
    return F.when(F.col(column) > NO_ID, F.col(column)).alias(column)
