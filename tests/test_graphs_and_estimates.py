"""Graph jobs against a brute-force computation, estimates against exact counts."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import duck, duck_with_star
from tunestar.plans import activity, estimates, graphs

EDGES_SQL = """WITH t AS (SELECT lag(artist_id) OVER (PARTITION BY session_id ORDER BY start_time, song_id) AS a, artist_id AS b
      FROM fact_songplays WHERE session_id IS NOT NULL)
SELECT a, b, count(*) AS w FROM t WHERE a IS NOT NULL AND a <> b GROUP BY 1, 2"""
NODES_SQL = "SELECT DISTINCT artist_id FROM fact_songplays"


def _graph(spark, data_dir):
    con = duck_with_star(spark, data_dir)
    nodes = sorted(r[0] for r in con.execute(NODES_SQL).fetchall())
    edges = con.execute(EDGES_SQL).fetchall()
    return nodes, edges


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    nodes, edges = _graph(spark, d)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    members = {}
    for n, c in comp.items():
        members.setdefault(c, []).append(n)
    want = {n: (min(members[c]), len(members[c])) for n, c in comp.items()}
    got = {r.artist_id: (r.component, r.size) for r in graphs.artist_transition_components(spark, d).collect()}
    assert got == want


def test_rank_matches_dense_solution(spark, sf001):
    nodes, edges = _graph(spark, sf001)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    d = 0.85
    p = np.zeros((n, n))
    for i in range(n):
        p[i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    # r = (1-d)/N + d * P^T r, solved directly.
    r = np.linalg.solve(np.eye(n) - d * p.T, np.full(n, (1 - d) / n))
    got = {row.artist_id: row.rank for row in graphs.artist_transition_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[k] - r[idx[k]]) for k in nodes) < 1e-9
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_users_estimate_within_five_percent(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    exact = {r.activity_date: r.users for r in activity.daily_active_users(spark, d).collect()}
    est = {r.activity_date: r.users_estimate for r in estimates.approx_daily_active_users(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_listeners_estimate_within_bound(spark, sf001):
    from tunestar.plans.snapshot import star_from_inputs

    fact = star_from_inputs(spark, sf001).fact
    exact = {r.song_id: r.n for r in fact.groupBy("song_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.song_id: r.listeners_estimate for r in estimates.approx_listeners_per_song(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)


def test_heavy_hitters_bounds(spark, sf001):
    from tunestar.plans.snapshot import star_from_inputs

    fact = star_from_inputs(spark, sf001).fact
    counts = {r.song_id: r["count"] for r in fact.groupBy("song_id").count().collect()}
    total = sum(counts.values())
    got = {r.song_id: r.plays_estimate for r in estimates.approx_heavy_hitter_songs(spark, sf001).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert not any(counts[s] < 0.005 * total for s in got)
    assert all(abs(got[s] - counts[s]) <= 0.001 * total for s in got)


def test_sample_is_reproducible_and_stratified(spark, sf001):
    from tunestar.plans.snapshot import star_from_inputs

    fact = star_from_inputs(spark, sf001).fact
    f = 0.1
    a = estimates.sample_by_level(fact, f, 7)
    b = estimates.sample_by_level(fact.repartition(5), f, 7)
    cols = [c for c in fact.columns if c != "songplay_id"]
    assert sorted(map(tuple, a.select(cols).collect()), key=str) == sorted(map(tuple, b.select(cols).collect()), key=str)
    sizes = {r.level: r["count"] for r in fact.groupBy("level").count().collect()}
    kept = {r.level: r["count"] for r in a.groupBy("level").count().collect()}
    for level, size in sizes.items():
        k = kept.get(level, 0)
        assert abs(k - size * f) <= 4 * math.sqrt(size * f * (1 - f)) + 1
