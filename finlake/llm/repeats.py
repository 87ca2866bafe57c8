"""Periodic runs in texts: stretches where a sequence of words comes again at once, over and over.

A run is a stretch of consecutive words with smallest period q: words q apart are equal. It is at
least 12 words long and holds the period twice, and no neighbouring word extends it. All runs are
found, whatever their period, in time close to linear in the text.

- **Short periods.** Lags up to 31 are scanned directly: words are compared with those a lag apart.
- **Long periods.** Every scale covers periods from Q to 2Q. The text is sampled by minimizers:
  in each window of Q/2 places, that where the next Q/2 words have the smallest hash. Windows a
  period apart hold the same words, so they choose places a period apart. Equal minimizers at such
  distances are seeds, which are extended word by word.
- **Runs inside runs.** Where a text repeats with a much shorter period, all places look alike, so
  no minimizers are taken there. Such a stretch is a known run of an earlier scale. A run of a long
  period without any other place lies across two of them, and its period follows from theirs.

Words are compared by 64-bit hashes, letter case included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from finlake.llm.words import BASE, hash_words, mix, text_batches

LEAST_WORDS = 12
# Periods below are found by direct scans. It is a power of two, and so are all scales.
FIRST_SCALE = 32
NO_PLACE = ~np.uint64(0)

# Rows of (start, length, period).
Runs = np.ndarray


def stretches(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches of consecutive numbers in an ascending array."""
    first = np.flatnonzero(np.diff(places, prepend=-2) > 1)
    return places[first], np.diff(first, append=len(places))


def smallest_periods(runs: Runs) -> Runs:
    """Each stretch once, with its smallest period; a run also repeats at multiples of it."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)) if len(runs) else np.zeros(0, bool)
    return runs[new]


def scan_lags(words: np.ndarray) -> Runs:
    """Runs with periods below ``FIRST_SCALE``."""
    found = [np.zeros((0, 3), np.int64)]
    for lag in range(1, min(FIRST_SCALE, len(words))):
        start, length = stretches(np.flatnonzero(words[lag:] == words[:-lag]))
        full = length + lag >= max(LEAST_WORDS, 2 * lag)
        start, length = start[full], length[full]
        found.append(np.stack((start, length + lag, np.full(len(start), lag)), axis=1))
    return smallest_periods(np.concatenate(found))


def minimizers(grams: np.ndarray, window: int, repetitive: np.ndarray) -> np.ndarray:
    """Places with the smallest hash of any ``window`` neighbouring ones, the first of equals."""
    bits = np.uint64(len(grams).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    least[repetitive] = NO_PLACE
    width = 1
    while width < window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = least[np.append(True, least[1:] != least[:-1])] if len(least) else least
    return (least[least != NO_PLACE] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def equal_pairs(places: np.ndarray, grams: np.ndarray, scale: int) -> np.ndarray:
    """(place, lag) of places with equal words from ``scale`` up to twice as far apart.

    Places with equal words are further apart than an eighth of that, so each has few partners.
    """
    order = np.lexsort((places, grams[places]))
    places, grams = places[order], grams[places[order]]
    found, step = [np.zeros((0, 2), np.int64)], 1
    while step < len(places):
        lag = places[step:] - places[:-step]
        near = (grams[step:] == grams[:-step]) & (lag < 2 * scale)
        if not near.any():
            break
        far = near & (lag >= scale)
        found.append(np.stack((places[:-step][far], lag[far]), axis=1))
        step += 1
    return np.concatenate(found)


def may_hold_period(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Seeds that can be in a run: half a period before or after them, words repeat as well."""
    place, lag = seeds.T
    before, after = place - lag // 2, place + lag // 2
    inside = after + lag < len(words)
    after = np.where(inside, after, 0)
    back = (before >= 0) & (words[np.maximum(before, 0)] == words[np.maximum(before, 0) + lag])
    return seeds[back | (inside & (words[after] == words[after + lag]))]


def extend(words: np.ndarray, place: int, lag: int) -> tuple[int, int]:
    """The stretch around ``place`` where words equal those ``lag`` further on."""
    start, end, size = place, place, 64
    while end + lag < len(words):
        stop = min(end + size, len(words) - lag)
        differs = words[end:stop] != words[end + lag : stop + lag]
        if differs.any():
            end += int(differs.argmax())
            break
        end, size = stop, size * 2
    size = 64
    while start:
        stop = max(start - size, 0)
        differs = words[stop:start][::-1] != words[stop + lag : start + lag][::-1]
        if differs.any():
            start -= int(differs.argmax())
            break
        start, size = stop, size * 2
    return start, end


def across_runs(words: np.ndarray, runs: Runs, scale: int) -> np.ndarray:
    """Seeds of runs that lie across two neighbouring runs of the same, much shorter period.

    The long period takes the end of the first to the beginning of the second, in step with
    their period. It can be any of the lengths in that step which both are long enough for.
    """
    runs = runs[runs[:, 1] >= scale]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    a, b = runs[:-1], runs[1:]
    close = (a[:, 2] == b[:, 2]) & (b[:, 0] <= a[:, 0] + a[:, 1])
    found = [np.zeros((0, 2), np.int64)]
    for (start, length, period), (next_start, next_length, _) in zip(a[close].tolist(), b[close].tolist(), strict=True):
        turns = sliding_window_view(words[start : start + 2 * period - 1], period)
        turn = np.flatnonzero(turns[:, 0] == words[next_start])
        turn = next((t for t in turn.tolist() if (turns[t] == words[next_start : next_start + period]).all()), None)
        if turn is None:
            continue
        step = (next_start - start - turn) % period
        lag = np.arange(scale + (step - scale) % period, 2 * scale, period)
        begin = np.maximum(start, next_start - lag)
        end = np.minimum(start + length + lag, next_start + next_length)
        found.append(np.stack((begin, lag), axis=1)[end - begin >= 2 * lag])
    return np.concatenate(found)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> Runs:
    """All runs in the texts whose word hashes are ``words[bounds[i]:bounds[i + 1]]``.

    Every text must end with a word that is found nowhere else, so that no run crosses texts.
    """
    found = scan_lags(words)
    places, grams, gram_words = np.arange(len(words)), words, 1
    scale = FIRST_SCALE
    while True:
        large = np.flatnonzero(np.diff(bounds) > 2 * scale)
        if not len(large):
            return found[np.lexsort((found[:, 2], found[:, 0]))]
        sizes = np.diff(bounds)
        kept = np.repeat(sizes > 2 * scale, sizes)
        bounds = np.append(0, np.cumsum(sizes[large]))
        places, grams = places[kept], grams[kept]
        while gram_words < scale // 2:
            longer = mix(grams * BASE + np.append(grams[gram_words:], np.arange(gram_words, dtype=np.uint64)))
            grams, gram_words = longer, gram_words * 2
        own = words[places]

        known = np.minimum(np.searchsorted(places, found[:, 0]), len(places) - 1)
        here = places[known] == found[:, 0]
        runs = np.column_stack((known, found[:, 1:]))[here & (found[:, 2] <= gram_words // 2) & (found[:, 1] >= gram_words)]
        change = np.zeros(len(own) + 1, np.int64)
        np.add.at(change, runs[:, 0], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1] - gram_words + 1, -1)
        repetitive = np.cumsum(change[:-1]) > 0

        seeds = may_hold_period(own, equal_pairs(minimizers(grams, scale // 2, repetitive), grams, scale))
        seeds = np.concatenate((seeds, across_runs(own, runs, scale)))
        new, done = [np.zeros((0, 3), np.int64)], (0, 0)
        for place, lag in seeds[np.lexsort((seeds[:, 0], seeds[:, 1]))].tolist():
            if (lag, place) < done:
                continue  # inside the stretch found last
            start, end = extend(own, place, lag)
            done = lag, end
            if end - start >= lag:
                new.append(np.array([[places[start], end - start + lag, lag]]))
        found = smallest_periods(np.concatenate((found, *new)))
        scale *= 2


def keep_first_periods(text: bytes, runs: Runs) -> bytes:
    """The words of a text joined by single spaces, without those that a run repeats."""
    words = text.split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text without the repetitions.

    Returns doc_id, runs (start, length and period in words, ordered by start, then period) and
    collapsed: the words that no run holds after its first period, joined by single spaces.
    Words are runs of anything but ASCII white space. A null, empty or blank text has no runs
    and collapses to an empty one. Rows stand for themselves, also where they repeat or have no
    doc_id; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = hash_words(batch["text"], fold=False)
            ends = mix(np.arange(len(batch), dtype=np.uint64) + BASE)
            bounds = words.bounds + np.arange(len(batch) + 1)
            found = find_runs(np.insert(words.hashes, words.bounds[1:], ends), bounds)
            split = np.searchsorted(found[:, 0], bounds)
            found[:, 0] -= np.repeat(bounds[:-1], np.diff(split))
            texts = zip(batch["text"].cast(pa.binary()), split[:-1], split[1:], strict=True)
            collapsed = [keep_first_periods(text.as_py() or b"", found[a:b]) for text, a, b in texts]
            rows = pa.StructArray.from_arrays([pa.array(c) for c in found.T], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(split, pa.int32()), rows), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"],
            )

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_type}, runs {runs}, collapsed string")
