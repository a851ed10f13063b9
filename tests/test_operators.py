"""Graph, interval and sketch operators checked against brute-force computations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from rentlake.operators.graph import connected_components, damped_walk_scores
from rentlake.operators.intervals import coverage_counts, overlapping_pairs, union_length

UTC = dt.timezone.utc


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    return {v: min(ms) for ms in members.values() for v in ms}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    # A long path, a star, isolated pairs, loops and repeated edges.
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, j) for j in range(501, 540)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(80)]
    edges += [(7, 7), (8, 9), (9, 8), (8, 9)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(spark, df).collect()}
    assert got == _components(edges)


def test_damped_walk_matches_power_iteration(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(20), rng.randrange(20), float(rng.randrange(1, 5))) for _ in range(60)]
    edges = [e for e in edges if e[0] != e[1]] + [(30, 31, 1.0)]
    vertices = sorted({e[0] for e in edges} | {e[1] for e in edges})
    index = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[index[a], index[b]] += x
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += s[i] * w[i] / out[i]
        dangling = s[out == 0].sum()
        s = 0.15 / n + 0.85 * (flow + dangling / n)
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.vertex: r.score for r in damped_walk_scores(spark, df).collect()}
    for v in vertices:
        assert abs(got[v] - s[index[v]]) <= 1e-4 * s[index[v]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_union_length_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for key in range(5):
        for _ in range(30):
            a = rng.randrange(0, 500)
            rows.append((key, a, a + rng.randrange(-5, 60)))
    df = spark.createDataFrame(rows, "k int, s long, e long")
    got = {r.k: r.union_length for r in union_length(df, "k", "s", "e").collect()}
    for key in range(5):
        covered = set()
        for k, a, b in rows:
            if k == key:
                covered.update(range(a, b))
        assert got.get(key, 0) == len(covered)


def test_coverage_counts_match_brute_force(spark):
    rng = random.Random(2)
    ranges = [(rng.randrange(-5, 40), rng.randrange(-5, 45)) for _ in range(50)]
    df = spark.createDataFrame(ranges, "first long, last long")
    got = {r.position: r.covered for r in coverage_counts(spark, df, "first", "last", 40).collect()}
    for p in range(40):
        assert got[p] == sum(1 for a, b in ranges if a <= p <= b)


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(9)
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for ident in range(1, 120):
        start = base + dt.timedelta(hours=rng.randrange(0, 24 * 20))
        end = None if rng.random() < 0.1 else start + dt.timedelta(hours=rng.randrange(1, 24 * 6))
        rows.append((f"p{rng.randrange(4)}", ident, start, end))
    rows.append(("p0", 500, base, base + dt.timedelta(days=1)))
    rows.append(("p0", 501, base, base + dt.timedelta(days=1)))
    df = spark.createDataFrame(rows, "k string, id long, s timestamp, e timestamp")
    got = {(r.k, r.id_a, r.id_b): (r.overlap_start, r.overlap_end)
           for r in overlapping_pairs(df, "k", "id", "s", "e", bin_micros=6 * 3600 * 10**6,
                                                open_bin_micros=50 * 3600 * 10**6).collect()}
    far = dt.datetime(9999, 1, 1, tzinfo=UTC)
    expected = {}
    for i, (k1, a, s1, e1) in enumerate(rows):
        for k2, b, s2, e2 in rows[i + 1:]:
            if k1 == k2 and s1 < (e2 or far) and s2 < (e1 or far):
                ends = [e for e in (e1, e2) if e is not None]
                expected[(k1, min(a, b), max(a, b))] = (max(s1, s2), min(ends) if ends else None)
    norm = {key: tuple(v.replace(tzinfo=None) if v else None for v in val) for key, val in got.items()}
    exp = {key: tuple(v.astimezone(UTC).replace(tzinfo=None) if v else None for v in val)
           for key, val in expected.items()}
    assert norm == exp


def test_ordered_helpers_split_a_hot_key(spark):
    from rentlake.operators.ordered import max_before_in_key, previous_in_key
    rng = random.Random(8)
    # Key 1 holds most rows; it must come out right although it spans many tasks.
    rows = [(1, i, rng.randrange(1000)) for i in range(3000)] + [(k, i, rng.randrange(1000))
                                                                 for k in range(2, 40) for i in range(5)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    prev = previous_in_key(df, "k", ["t"], ["v", "t"], partitions=16).collect()
    by_key = {}
    for k, t, v in sorted(rows):
        by_key.setdefault(k, []).append((t, v))
    expected_prev = {}
    expected_max = {}
    for k, seq in by_key.items():
        best = None
        for i, (t, v) in enumerate(seq):
            expected_prev[(k, t)] = seq[i - 1] if i else (None, None)
            expected_max[(k, t)] = best
            best = v if best is None else max(best, v)
    assert {(r.k, r.t): (r.previous_t, r.previous_v) for r in prev} == expected_prev
    top = max_before_in_key(df, "k", ["t"], "v", "m", partitions=16).collect()
    assert {(r.k, r.t): r.m for r in top} == expected_max


def test_neighbours_split_a_hot_key(spark):
    from rentlake.operators.ordered import neighbours_in_key
    rng = random.Random(12)
    rows = [(1, t, rng.randrange(100)) for t in rng.sample(range(100000), 2500)]
    rows += [(k, t, rng.randrange(100)) for k in range(2, 30) for t in rng.sample(range(1000), 4)]
    rows.append((None, 5, 1))
    df = spark.createDataFrame(rows, "k long, t long, v long")
    got = {(r.k, r.t): (r.position, r.next_v, r.is_last)
           for r in neighbours_in_key(df, "k", ["t"], ["v"], partitions=16).collect()}
    expected = {}
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, seq in by_key.items():
        seq.sort()
        for i, (t, v) in enumerate(seq):
            last = i == len(seq) - 1
            expected[(k, t)] = (i + 1, None if last else seq[i + 1][1], last)
    assert got == expected
