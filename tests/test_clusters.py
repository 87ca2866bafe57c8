"""Account linking against a brute-force union-find."""

from __future__ import annotations

from finlake.operators import clusters, upserts
from finlake.sources.tables import read_table


def brute_force(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for pid, key in rows:
        find(pid)
        if key in owner:
            a, b = find(pid), find(owner[key])
            parent[max(a, b)] = min(a, b)
        else:
            owner[key] = pid
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_long_chain_and_hub(spark):
    # A chain of 40 players each sharing a made-up phone with the next, plus a hub email.
    rows = [(i, f"phone:{i // 2}") for i in range(40)] + [(i, f"phone:{(i + 1) // 2}") for i in range(0, 40, 2)]
    rows += [(100 + i, "email:hub@x.test") for i in range(10)] + [(200, "email:alone@x.test")]
    edges = spark.createDataFrame(rows, "playerId long, key string")
    got = {r.playerId: r.component for r in clusters.connected_components(edges).collect()}
    want = brute_force(rows)
    assert {k: v[0] for k, v in want.items()} == {k: v for k, v in got.items() if k in want}
    assert got[200] == 200


def test_chain_out_of_order_settles_in_few_rounds(spark, monkeypatch):
    # The path 2, 3, ..., 200, 1: the smallest node is at the far end.
    path = [*range(2, 201), 1]
    links = spark.createDataFrame(list(zip(path, path[1:])), "a long, b long")
    saved = []
    save = clusters.ScratchTables.save
    monkeypatch.setattr(clusters.ScratchTables, "save", lambda self, df: saved.append(1) or save(self, df))
    got = {tuple(r) for r in clusters.linked_components(links, "a", "b").collect()}
    assert got == {(i, 1) for i in range(1, 201)}
    assert len(saved) <= 12


def test_self_links_nulls_and_no_links(spark):
    links = spark.createDataFrame([(5, 5), (7, None), (9, 8), (8, 9), (8, 9)], "a long, b long")
    got = {tuple(r) for r in clusters.linked_components(links, "a", "b").collect()}
    assert got == {(5, 5), (8, 8), (9, 8)}
    assert clusters.linked_components(links.limit(0), "a", "b").count() == 0


def test_player_clusters_match_brute_force(spark, data_dir):
    players = upserts.current_players(read_table(spark, f"{data_dir}/odd", "players"))
    keys = [(r.playerId, r.key) for r in clusters.contact_keys(players).collect()]
    want = brute_force(keys)
    got = {r.playerId: (r.cluster_id, r.cluster_size) for r in clusters.player_clusters(players).collect()}
    assert got == want
