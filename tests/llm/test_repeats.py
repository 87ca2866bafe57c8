"""Periodic runs against a comparison of every text with itself at every lag."""

from __future__ import annotations

import random

import numpy as np

from finlake.llm.repeats import find_runs, periodic_runs


def every_run(words):
    """(start, length, period) of all runs, by definition."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - lag + 1):
            if i + lag == len(words) or words[i] != words[i + lag]:
                if i - start + lag >= max(12, 2 * lag):
                    found.setdefault((start, i - start + lag), lag)
                start = i + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def repetitive_text(rng):
    """Words in which powers, their beginnings and single changes are nested."""
    words = [rng.randrange(rng.choice((1, 2, 3, 50))) for _ in range(rng.randrange(1, 12))]
    while len(words) < rng.choice((40, 150, 400, 900)):
        kind = rng.randrange(5)
        if kind == 0:
            words = words * rng.randrange(2, 6)
        elif kind == 1:
            words = words + words[: rng.randrange(len(words) + 1)]
        elif kind == 2:
            words = words[rng.randrange(len(words)) :] + words
        elif kind == 3:
            words = words + [rng.randrange(60) for _ in range(rng.randrange(1, 30))]
        else:
            words[rng.randrange(len(words))] = rng.randrange(3)
    return words[:1500]


def test_equals_every_lag():
    rng = random.Random(12)
    texts = [repetitive_text(rng) for _ in range(400)]
    a, b = [0], [0, 1]
    while len(b) < 900:
        a, b = b, b + a  # Fibonacci words hold very many runs
    thue = [bin(i).count("1") % 2 for i in range(1024)]
    texts += [b, thue, [7] * 700, [], [1], ([1, 2] * 40 + [1]) * 9, [0] * 100 + [1] + [0] * 100 + [1] + [0] * 100]
    values = np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64)
    bounds = np.append(0, np.cumsum([len(t) + 1 for t in texts]))
    padded = np.concatenate([np.append(values[np.array(t, int)], np.uint64(i + 1)) for i, t in enumerate(texts)])
    found = find_runs(padded, bounds)
    for k, text in enumerate(texts):
        own = found[(found[:, 0] >= bounds[k]) & (found[:, 0] < bounds[k + 1])]
        assert [(s - bounds[k], n, p) for s, n, p in own.tolist()] == every_run(text), (k, text)


def collapse(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_rows(spark):
    texts = [
        None, "", " \n\t", "one", "a b " * 5, "a b " * 6, "A a " * 6, "é x " * 12, "q " * 50_000 + "end",
        " ".join(f"w{i % 90}" for i in range(2000)), "a b " * 6, "x" * 300_000,
    ]
    rows = [(i if i != 3 else None, t, "extra", 1) for i, t in enumerate(texts)] + [(5, texts[5], "extra", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    got = periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (texts[3 if row.doc_id is None else row.doc_id] or "").encode().split()
        words = [w.decode() for w in words]
        want = [(0, 50_000, 1)] if row.doc_id == 8 else every_run(words)
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == collapse(words, want)
    assert periodic_runs(docs.limit(0)).count() == 0
