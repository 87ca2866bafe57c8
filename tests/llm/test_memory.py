"""Memory of text operators on one large Arrow batch."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from finlake.llm import decontamination, fingerprints, quality, similarity
from finlake.llm.words import portions, text_batches


def peak_mb(run) -> float:
    tracemalloc.start()
    run()
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    return peak


def batch(texts: int, words: int) -> pa.RecordBatch:
    text = " ".join(f"w{k * k % 977}" for k in range(words))
    return pa.RecordBatch.from_pydict({"text": [f"{i} {text}" for i in range(texts)], "label": [i % 2 for i in range(texts)]})


def test_portions_cover_all_texts():
    texts = pa.array(["a" * 700_000, None, "b" * 700_000, "", "c" * 3_000_000, "d"])
    assert list(portions(texts)) == [(0, 2), (2, 2), (4, 1), (5, 1)]
    assert list(portions(texts.slice(5))) == [(0, 1)] and list(portions(texts.slice(0, 0))) == []


def test_large_batches_take_little_memory():
    large = batch(8000, 500)
    assert peak_mb(lambda: sum(len(quality.text_features(b["text"])[1]) for b in text_batches([large]))) < 60
    assert peak_mb(lambda: sum(map(len, similarity.document_sets(large["text"], 4)))) < 60
    assert peak_mb(lambda: fingerprints.fingerprints(large["text"])) < 60


def test_long_passages_are_aligned_in_bounded_memory():
    import pandas as pd

    rng = np.random.default_rng(5)
    item = rng.integers(1, 1000, 30)
    passages = [np.append(rng.integers(1, 1000, n), item) for n in [*range(1, 256), 100_000]]
    rows = pd.DataFrame({"doc_id": range(256), "item_id": 1, "start": 0, "passage": passages, "words": [item] * 256})
    found = []
    assert peak_mb(lambda: found.extend(decontamination.align(0.4)([rows]))) < 60
    scores = pd.concat(found)
    assert sorted(scores["doc_id"]) == list(range(256)) and (scores["score"] == 1).all()
