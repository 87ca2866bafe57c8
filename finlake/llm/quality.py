"""Text quality: logistic regression over hashed word n-grams.

The features of a text are its words, pairs of neighbouring words (with one feature for all
pairs of a word with itself, which mark stuttering text), and
the outlines of words (kind of the first two characters, last character), all hashed into a
fixed number of weights.
Training follows the regularised leader (FTRL-proximal): one pass over a bounded sample of
labelled texts, one update per text. Scoring is a sparse dot product, done for about 1 MB of
text at once. Only the text is ever a feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlake.llm.words import BASE, hash_words, mix, text_batches

WEIGHT_BITS = 18
BIAS = 0
REPEATED = np.uint64(1 << 63)
# Score from which a text is good enough for training.
GOOD = 0.7
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.05, 1.0

KIND = np.frombuffer(bytes(range(256)), np.uint8).copy()
KIND[48:58], KIND[65:91], KIND[97:123], KIND[128:] = 48, 65, 97, 97


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all n-grams of all texts, and the bounds of each text in them.

    Every text starts with the bias, so a text without words has a feature too.
    """
    words = hash_words(texts)
    n = len(words.hashes)
    following = np.roll(words.hashes, -1)
    pairs = np.where(following == words.hashes, REPEATED, mix(words.hashes * BASE + following))
    second = np.minimum(words.first + 1, words.last - 1)
    outline = KIND[words.data[words.first]] * np.uint64(65536) + KIND[words.data[second]] * np.uint64(256)
    outline = mix(outline + words.data[words.last - 1])
    each = np.stack((words.hashes, pairs, outline), axis=1) >> np.uint64(64 - WEIGHT_BITS)
    begins = words.bounds[1:] > words.bounds[:-1]
    each[words.bounds[1:][begins] - 1, 1] = BIAS  # the last word of a text has no right neighbour
    count = np.diff(words.bounds)
    bounds = np.concatenate(([0], np.cumsum(count * 3 + 1)))
    out = np.full(n * 3 + len(count), BIAS, np.int64)
    free = np.ones(len(out), bool)
    free[bounds[:-1]] = False
    out[free] = each.reshape(-1).astype(np.int64)
    return out, bounds


def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass of FTRL-proximal over (text, label) rows; gives the weights as one row."""
    size = 1 << WEIGHT_BITS
    z, squares, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    seen = 0
    for batch in text_batches(batches):
        features, bounds = text_features(batch["text"])
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for a, b, label in zip(bounds[:-1], bounds[1:], labels, strict=True):
            used, times = np.unique(features[a:b], return_counts=True)
            x = times / np.sqrt(b - a)
            error = 1 / (1 + np.exp(-np.clip(weights[used] @ x, -30, 30))) - label
            gradient = error * x
            before = squares[used]
            after = before + gradient * gradient
            z[used] += gradient - (np.sqrt(after) - np.sqrt(before)) / ALPHA * weights[used]
            squares[used] = after
            pull = z[used]
            weights[used] = np.where(
                np.abs(pull) <= L1, 0, (np.sign(pull) * L1 - pull) / ((BETA + np.sqrt(after)) / ALPHA + L2)
            )
            seen += 1
    model = weights.astype(np.float32).tobytes() if seen else None
    yield pa.RecordBatch.from_pydict({"weights": pa.array([model], pa.binary())})


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> np.ndarray | None:
    """Weights learnt from at most ``sample_rows`` labelled documents, half of each label.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 poor; others are
    ignored). The sample takes the documents with the smallest hashes of their ids, so it is
    the same on every run. None without labelled documents.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.select("doc_id", F.col("quality").alias("label")).distinct()
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("label") == k).orderBy(order).limit(sample_rows // 2) for k in (0, 1)]
    sample = chosen[0].unionAll(chosen[1])  # bounded by sample_rows, so it may be broadcast
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    ordered = texts.repartition(1).sortWithinPartitions(order, "label").select("text", "label")
    fitted = ordered.mapInArrow(fit_batches, "weights binary").first()
    return np.frombuffer(fitted.weights, np.float32) if fitted and fitted.weights else None


def score(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """Add ``score``: the chance, 0 to 1, that the text is of good quality.

    A null text scores as an empty one. Without weights nothing speaks against any text, and
    all score 1. A column named ``score`` is replaced.
    """
    rest = docs.drop("score")
    if weights is None:
        return rest.withColumn("score", F.lit(1.0))
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    names = rest.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            features, bounds = text_features(batch["text"])
            total = np.add.reduceat(shared.value[features].astype(np.float64), bounds[:-1])
            odds = np.clip(total / np.sqrt(np.diff(bounds)), -30, 30)
            columns = [*batch.columns, pa.array(1 / (1 + np.exp(-odds)))]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "score"])

    schema = T.StructType([*rest.schema.fields, T.StructField("score", T.DoubleType())])
    return rest.mapInArrow(run, schema)
