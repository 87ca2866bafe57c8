"""The tree of shared beginnings against one built in memory; all conversations are made up."""

from __future__ import annotations

import random

import pytest

from finlake.llm import prefixes


def built_in_memory(rows, ids=()):
    """{(smallest member, depth): (parent, members, children, leaves, saved words)} and ends."""
    turns = {i: [] for i in ids if i is not None}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = {}
    for conv, path in turns.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    name = {path: (min(m), len(path)) for path, m in members.items()}
    children = {path: [p for p in members if p and p[:-1] == path] for path in members}

    def leaves(path):
        return 1 if not children[path] else sum(map(leaves, children[path]))

    def saved(path):
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        return own + sum(map(saved, children[path]))

    nodes = {
        name[p]: (name[p[:-1]][0] if p else None, len(members[p]), len(children[p]), leaves(p), saved(p)) for p in members
    }
    return nodes, {conv: name[path] for conv, path in turns.items()}


@pytest.mark.parametrize("chunk", [2, 1024])
def test_equals_tree_in_memory(spark, monkeypatch, chunk):
    monkeypatch.setattr(prefixes, "CHUNK", chunk)
    monkeypatch.setattr(prefixes, "TOUR_CHUNK", 64 * chunk)
    rng = random.Random(chunk)
    rows = []
    for conv in rng.sample(range(500), 120):
        if conv % 3 == 0:  # a third of the conversations are the same
            rows += [(conv, k, "user", f"same words {k}") for k in range(4)]
        else:
            rows += [(conv, k, rng.choice(["user", "assistant"]), " ".join("ab"[: rng.randrange(3)])) for k in range(rng.randrange(7))]
    rows += [(600, k, "user", "a" if k < 30 else "b") for k in range(40)] + [(601, k, "user", "a") for k in range(35)]
    rows += [(700, None, None, None), (700, None, "user", "x"), (700, 1, "user", None), (700, 1, "user", None), (None, 1, "user", "x")]
    rng.shuffle(rows)
    ids = [7001, 3, None, 600]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, depth string")
    nodes, ends = prefixes.prefix_tree(table, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    want_nodes, want_ends = built_in_memory(rows, ids)
    assert {(r[0], r[1]): tuple(r[2:]) for r in nodes.collect()} == want_nodes
    got = ends.collect()
    assert {r.member_id: (r.conv_id, r.depth) for r in got} == want_ends and len(got) == len(want_ends)


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nodes, ends = prefixes.prefix_tree(none)
    assert nodes.count() == ends.count() == 0
    nodes, ends = prefixes.prefix_tree(none, spark.createDataFrame([(5,), (4,)], "conv_id long"))
    assert [tuple(r) for r in nodes.collect()] == [(4, 0, None, 2, 0, 1, 0)]
