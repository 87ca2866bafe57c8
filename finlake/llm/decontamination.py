"""Finding benchmark items in training texts, also edited or paraphrased ones.

All word n-grams of the items are seeds, so a passage that shares any n-gram with an item is a
candidate, however often the n-gram occurs elsewhere. Candidates that share too few words with the
item to reach the score are left out; the others are aligned with it, word by word, by
Smith-Waterman. The alignment score tells a copy with edits from a chance match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.llm import prefilter
from finlake.llm.words import hash_words, mix, text_batches
from finlake.sources.scratch import ScratchTables

# Words of passages aligned side by side, padding included.
ALIGNED_WORDS = 1 << 18
SEED_WORDS = 3
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5


def ngrams(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``SEED_WORDS`` words."""
    out = np.zeros(max(0, len(hashes) - SEED_WORDS + 1), np.uint64)
    for k in range(SEED_WORDS):
        out = mix(out + hashes[k : len(out) + k])
    return out


def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_id, words, grams) of every item with at least one n-gram."""
    for batch in batches:
        words = hash_words(batch["text"])
        each = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        full = [i for i, w in enumerate(each) if len(w) >= SEED_WORDS]
        if full:
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["item_id"].take(pa.array(full)),
                    pa.array([each[i].view(np.int64) for i in full], longs),
                    pa.array([np.unique(ngrams(each[i])).view(np.int64) for i in full], longs),
                ],
                names=["item_id", "words", "grams"],
            )


def best_alignments(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each passage with its item, all pairs side by side."""
    wide, long = max(map(len, passages)), max(map(len, items))
    text, item = np.zeros((len(passages), wide), np.int64), np.ones((len(items), long), np.int64)
    for k, (p, q) in enumerate(zip(passages, items, strict=True)):
        text[k, : len(p)], item[k, : len(q)] = p, q
    steps = np.arange(wide, dtype=np.float32) * np.float32(-GAP)
    above = np.zeros((len(passages), wide), np.float32)
    best = np.zeros(len(passages), np.float32)
    for k in range(long):
        score = np.where(text == item[:, k : k + 1], np.float32(MATCH), np.float32(MISMATCH))
        score[:, 1:] += above[:, :-1]
        np.maximum(score, above + np.float32(GAP), out=score)
        np.maximum(score, 0, out=score)
        above = np.maximum.accumulate(score + steps, axis=1) - steps  # gaps in the item
        np.maximum(best, above.max(axis=1), out=best)
    return best


def align(min_score: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Scores of pairs of a passage and an item, without pairs that can't reach ``min_score``.

    A score is at most the share of the item's words that the passage has.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            near = [np.isin(item, passage).mean() >= min_score for passage, item in zip(rows["passage"], rows["words"], strict=True)]
            rows = rows[np.array(near, bool)]
            rows = rows.iloc[np.argsort(rows["passage"].map(len).to_numpy(int), kind="stable")]
            lengths = rows["passage"].map(len).to_numpy(int)
            at = end = 0
            while at < len(rows):
                # The longest passage comes last, and others are padded to its length.
                while end < len(rows) and (end == at or (end + 1 - at) * lengths[end] <= ALIGNED_WORDS):
                    end += 1
                part, at = rows.iloc[at:end], end
                best = best_alignments(list(part["passage"]), list(part["words"]))
                out = part[["doc_id", "item_id", "start"]].copy()
                out["score"] = best / part["words"].map(len).to_numpy()
                yield out

    return run


def find_items(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.4) -> DataFrame:
    """Documents' passages that match benchmark items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id, item_id, start
    (number of the passage's first word) and score: the alignment score per word of the item,
    1 for a verbatim copy; at least ``min_score``. Nulls and texts shorter than a seed match
    nothing. Rows that share a doc_id are matched one by one.
    """
    spark = docs.sparkSession
    tables = ScratchTables(spark, "decontamination")
    longs = "array<long>"
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = tables.save(
        benchmark.where("text is not null").select("item_id", "text").distinct()
        .mapInArrow(item_words, f"item_id {id_type}, words {longs}, grams {longs}")
    )
    item_grams = items.select("item_id", F.explode("grams").alias("gram"))
    reach = items.agg(F.max(F.size("words"))).first()[0] or 0
    shared = spark.sparkContext.broadcast(prefilter.build(item_grams, "gram"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages around possible seeds; seeds closer than an item's length share one."""
        maybe = prefilter.unpack(shared.value)
        for batch in text_batches(batches):
            words = hash_words(batch["text"])
            grams = ngrams(words.hashes)
            hits = np.flatnonzero(maybe[prefilter.places(grams)])
            doc = np.searchsorted(words.bounds, hits, "right") - 1
            inside = hits + SEED_WORDS <= words.bounds[doc + 1]
            hits, doc = hits[inside], doc[inside]
            if not len(hits):
                continue
            new = np.flatnonzero((np.diff(hits, prepend=-1 - reach) > reach) | (np.diff(doc, prepend=-1) > 0))
            ends = np.append(new[1:], len(hits))
            begin = np.maximum(hits[new] - reach, words.bounds[doc[new]])
            end = np.minimum(hits[ends - 1] + SEED_WORDS + reach, words.bounds[doc[new] + 1])
            signed, grams = words.hashes.view(np.int64), grams.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(doc[new])),
                    pa.array(begin - words.bounds[doc[new]]),
                    pa.array([signed[a:b] for a, b in zip(begin, end, strict=True)], pa.list_(pa.int64())),
                    pa.array([np.unique(grams[hits[a:b]]) for a, b in zip(new, ends, strict=True)], pa.list_(pa.int64())),
                ],
                names=["doc_id", "start", "passage", "grams"],
            )

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    found = tables.save(
        docs.select("doc_id", "text").mapInArrow(passages, f"doc_id {doc_type}, start long, passage {longs}, grams {longs}")
    )
    pairs = (
        found.select("doc_id", "start", "passage", F.explode("grams").alias("gram"))
        .join(item_grams, "gram").drop("gram").distinct()
    )
    scored = pairs.join(items.select("item_id", "words"), "item_id").mapInPandas(
        align(min_score), f"doc_id {doc_type}, item_id {id_type}, start long, score double"
    )
    return scored.where(F.col("score") >= min_score)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.4) -> DataFrame:
    """Documents that hold no benchmark item. Documents without an id are kept."""
    found = find_items(docs, benchmark, min_score).select("doc_id").distinct()
    return docs.join(ScratchTables(docs.sparkSession, "contaminated").save(found), "doc_id", "left_anti").select(*docs.columns)
