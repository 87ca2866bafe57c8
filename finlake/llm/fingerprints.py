"""Document fingerprints from closed syncmers, compared by position.

A run of ``K`` bytes is an anchor if, of the runs of ``S`` bytes inside it, the one with the
smallest hash is its first or its last. That depends on nothing around the run, so an edit only
changes the anchors it touches, and copied passages keep theirs.

A fingerprint holds a share of the anchors of the whole text, those with the smallest hashes, and
where they stand. Short texts keep all; the share halves as a text gets longer, but not beyond a
sixteenth, so from there on a fingerprint grows with its text and a copied passage of some hundred
characters is found in a text of any length. An anchor that comes again counts as another one.
Two fingerprints are alike as far as they have the same anchors in the same order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from finlake.llm.ordering import expand, ranges_of_ids, real_id
from finlake.llm.words import PORTION_BYTES, WINDOW_BYTES, byte_values, mix, portions

K, S = 10, 4
# A share is halved while this many anchors are left, and at most ``HALVINGS`` times.
ENOUGH, HALVINGS = 64, 4
SPAN = K - S + 1
HASH_BITS = 60
ANCHOR = np.dtype([("hash", ">i8"), ("place", ">u4")])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all closed syncmers in a run of bytes, found window by window."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at in range(0, max(0, len(data) - K + 1), WINDOW_BYTES):
        part = data[at : at + WINDOW_BYTES + K - 1].astype(np.uint64)
        inner = np.zeros(len(part) - S + 1, np.uint64)
        for k in range(S):
            inner = (inner << np.uint64(8)) | part[k : len(inner) + k]
        inner = mix(inner)
        smallest, covered = inner, 1
        while covered < SPAN:
            step = min(covered, SPAN - covered)
            smallest, covered = np.minimum(smallest[:-step], smallest[step:]), covered + step
        count = len(smallest)
        chosen = np.flatnonzero((inner[:count] == smallest) | (inner[SPAN - 1 :] == smallest))
        places.append(chosen + at)
        hashes.append(mix(inner[chosen] + mix(inner[chosen + SPAN - 1] + inner[chosen + S - 1])))
    return np.concatenate(places), np.concatenate(hashes)


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """The fingerprint of each text: how often its share was halved, then anchors by hash.

    The first entry's hash is the number of halvings. A text without anchors counts as one anchor.
    An empty or null one has none.
    """
    return [row for at, count in portions(texts) for row in _fingerprints(texts.slice(at, count))]


def _fingerprints(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = byte_values(texts)
    places, hashes = anchors(data)
    doc = np.searchsorted(offsets, places, "right") - 1
    inside = places + K < offsets[doc + 1]
    places, hashes, doc = places[inside], hashes[inside], doc[inside]
    order = np.lexsort((places, hashes, doc))
    places, hashes, doc = places[order], hashes[order], doc[order]
    new = np.flatnonzero((np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) != 0) | (np.diff(doc, prepend=-1) > 0))
    turn = np.arange(len(hashes)) - np.repeat(new, np.diff(new, append=len(hashes)))
    hashes = np.where(turn > 0, mix(hashes + turn.astype(np.uint64)), hashes) >> np.uint64(64 - HASH_BITS)
    counts = np.bincount(doc, minlength=len(texts))
    halved = np.clip(np.log2(np.maximum(counts, 1) / ENOUGH).astype(np.int64), 0, HALVINGS)
    kept = np.flatnonzero(hashes < (1 << (HASH_BITS - halved[doc])).astype(np.uint64))
    kept = kept[np.lexsort((places[kept], hashes[kept], doc[kept]))]
    found = np.zeros(len(kept), ANCHOR)
    found["hash"], found["place"] = hashes[kept], places[kept] - offsets[doc[kept]]
    ends = np.searchsorted(doc[kept], np.arange(len(texts) + 1))
    rows = []
    for i, level in enumerate(halved.tolist()):
        own = found[ends[i] : ends[i + 1]]
        whole = data[offsets[i] : offsets[i + 1] - 1].astype(np.uint64)
        if not counts[i] and len(whole):
            total = mix(np.array([np.sum(mix(whole + (np.arange(len(whole), dtype=np.uint64) << np.uint64(8))))]))
            own = np.array([(int(total[0]) >> (64 - HASH_BITS), 0)], ANCHOR)
        rows.append(np.concatenate((np.array([(level, 0)], ANCHOR), own)))
    return rows


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of two texts that they have in common, 0 to 1, by anchors that keep their order.

    Only hashes that are small enough for both fingerprints count.
    """
    if len(a) == len(b) == 1:
        return 1.0
    limit = 1 << (HASH_BITS - int(max(a["hash"][0], b["hash"][0])))
    a, b = (x[1 : 1 + np.searchsorted(x["hash"][1:].astype(np.int64), limit)] for x in (a, b))
    _, in_a, in_b = np.intersect1d(a["hash"], b["hash"], return_indices=True)
    rising: list[int] = []
    for place in b["place"][in_b[np.argsort(a["place"][in_a], kind="stable")]].tolist():
        k = bisect_left(rising, place)
        rising[k : k + 1] = [place]
    return 2 * len(rising) / max(1, len(a) + len(b))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text) where the next document has the next greater doc_id.

    The last document is followed by the first. Null ids come first, rows that share an id stand
    in any order, and a null text is empty.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row before, waiting for its next
        rows, size = [], 0
        for batch in batches:
            for part, guest, doc, text in zip(*batch.columns, strict=True):
                part, text = part.as_py(), expand(text.as_py())
                if held and held[0] == part and not held[1]:
                    rows.append((held[2], held[3], text))
                    size += len(held[3]) + len(text)
                held = (part, guest.as_py(), doc.as_py(), text)
                if size >= PORTION_BYTES:
                    yield as_batch(rows)
                    rows, size = [], 0
        yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        ids, texts, following = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(following, pa.string())],
            names=["doc_id", "text", "next_text"],
        )

    found = ranges_of_ids(docs, guests=True).mapInArrow(follow, "doc_id long, text string, next_text string")
    return found.withColumn("doc_id", real_id())


def compare_texts(pairs: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Replace text columns by fingerprints, and add ``near_<other>``: likeness to ``text``.

    A fingerprint is a hexadecimal string, the same for equal texts.
    """
    kept = [c for c in pairs.columns if c not in (text, *others)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                prints = {c: fingerprints(part[c]) for c in (text, *others)}
                near = [pa.array([likeness(a, b) for a, b in zip(prints[text], prints[c], strict=True)]) for c in others]
                shown = [pa.array([row.tobytes().hex() for row in rows]) for rows in prints.values()]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *shown, *near], names=names)

    names = [*kept, text, *others, *(f"near_{c}" for c in others)]
    types = [f"`{c}` {pairs.schema[c].dataType.simpleString()}" for c in kept]
    types += [f"`{c}` string" for c in (text, *others)] + [f"`near_{c}` double" for c in others]
    return pairs.select(*kept, text, *others).mapInArrow(run, ", ".join(types))
