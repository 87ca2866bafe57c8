"""Word and shingle hashes of whole Arrow text columns.

Words are runs of bytes other than ASCII white space. Letters A-Z count as a-z. All work is
done on the column's bytes with numpy, in windows of bounded size, so that a very long text
costs no more memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW_BYTES = 1 << 16
PORTION_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
UNFOLDED = np.arange(256, dtype=np.uint64)
FOLDED = UNFOLDED.copy()
FOLDED[65:91] += np.uint64(32)


class Words(NamedTuple):
    """Words of a batch of texts.

    ``hashes`` has all words, ``bounds`` where each text's words begin in it. Word ``i`` is
    ``data[first[i]:last[i]]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    last: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def byte_values(texts: pa.Array, end: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by ``end``, and the offsets where texts begin."""
    empty, end = pa.scalar("", pa.large_string()), pa.scalar(end, pa.large_string())
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), empty), empty, end)
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of consecutive texts of about 1 MB together.

    What is computed for each word takes many times the memory of the text, so callers work on
    one portion after the other. A longer text is a portion of its own.
    """
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + PORTION_BYTES, "right")))
        yield at, end - at
        at = end


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into portions of their column ``text``; empty ones are left out."""
    for batch in batches:
        for at, count in portions(batch["text"]):
            yield batch.slice(at, count)


def hash_words(texts: pa.Array, fold: bool = True) -> Words:
    """Hash every word of every text. A null text has no words. Without ``fold``, A-Z differ from a-z."""
    values = FOLDED if fold else UNFOLDED
    data, offsets = byte_values(texts)
    starts, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    forward = backward = np.zeros(0, np.uint64)
    at = 0
    while at < len(data):
        end = min(len(data), at + WINDOW_BYTES)
        spaces = np.flatnonzero(IS_SPACE[data[at:end]])
        while not len(spaces):  # one word longer than the window
            end = min(len(data), end + WINDOW_BYTES)
            spaces = np.flatnonzero(IS_SPACE[data[at:end]])
        part = data[at : at + spaces[-1] + 1]
        first = np.concatenate(([-1], spaces[:-1])) + 1
        full = spaces > first
        first, last = first[full], spaces[full]
        if len(part) > len(forward):
            forward, backward = powers(BASE, len(part) + 1), powers(BASE_INVERSE, len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((values[part] + np.uint64(1)) * forward[: len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * backward[first]))
        starts.append(first + at)
        ends.append(last + at)
        at += len(part)
    begin = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(begin, offsets), begin, np.concatenate(ends), data)


def shingles(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the hash of every run of ``size`` words.

    A text of fewer words gives its whole sequence as one shingle, and none without words.
    """
    hashes = words.hashes
    joined = hashes[: max(0, len(hashes) - size + 1)].copy()
    for k in range(1, size):
        joined = joined * BASE + hashes[k : len(joined) + k]
    joined = mix(joined)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= size:
            yield joined[a : b - size + 1]
        elif b > a:
            short = np.array([b - a], np.uint64)
            for h in hashes[a:b]:
                short = mix(short * BASE + h)
            yield short
        else:
            yield hashes[:0]
