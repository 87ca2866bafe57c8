"""The similarity join against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from finlake.llm import similarity


def word_runs(text, size):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def smallest_linked(texts, size, percent):
    sets = {i: word_runs(t, size) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and common * 100 >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def edited(words, edits, rng):
    """A copy with some words replaced; all words are made up."""
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("part_docs", [4, 500])
def test_equals_all_pairs(spark, monkeypatch, part_docs):
    monkeypatch.setattr(similarity, "PART_DOCS", part_docs)
    rng = random.Random(3)
    texts = {}
    for length in (6, 9, 20, 63, 64, 130, 300):
        base = [f"w{rng.randrange(400)}" for _ in range(length)]
        for _ in range(14):
            texts[len(texts) * 3 + 1] = edited(base, rng.randrange(1 + length // 12), rng)
    for odd in (None, "", " \n", "One", "one", "a B", "A b c", "é É", "x" * 300_000, " ".join(["again"] * 500)):
        texts[len(texts) * 3 + 1] = odd
    rows = [(i, t, "extra", 1) for i, t in texts.items()]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, block int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_components(docs, 3, 80).collect()}
    want = smallest_linked(texts, 3, 80)
    assert got == want
    kept = {r.doc_id for r in similarity.drop_similar(docs, 3, 80).collect()}
    assert kept == {i for i, (_, g) in want.items() if i == g}


def test_no_rows_no_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (2, "A b  c")], "doc_id long, text string")
    got = sorted(map(tuple, similarity.similar_components(docs).collect()), key=str)
    assert got == sorted([(None, 1, None), (4, 1, 2), (4, 1, 2), (2, 1, 2)], key=str)
    assert similarity.similar_components(docs.limit(0)).count() == 0


def test_near_copies_share_few_links(spark):
    """Copies and near copies are connected once, not for each of the many segments they share."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(10**6)}" for _ in range(600)]
    texts = [" ".join(base)] * 100 + [edited(base, 1, rng) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    assert similarity.candidate_links(docs, 4, 85).count() < 100
    assert {r.component_id for r in similarity.similar_components(docs, 4, 85).collect()} == {0}


def test_names_of_sets():
    rng = np.random.default_rng(2)
    same = 0
    for size in (1, 2, 3, 7, 40, 600):
        whole = rng.integers(0, 1 << 63, size).astype(np.uint64)
        assert similarity.set_name(whole) == similarity.set_name(whole[::-1]) < 1 << 40
    for _ in range(200):
        whole = np.sort(rng.integers(0, 1 << 63, 600).astype(np.uint64))
        same += similarity.set_name(whole) == similarity.set_name(whole[12:])
    assert same > 150
