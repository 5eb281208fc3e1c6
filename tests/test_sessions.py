"""Bucketed sessions, look-backs, gaps and trailing sums against brute force."""

import random

import pytest

from changeloom.operators.range_sum import trailing_sums
from changeloom.operators.sessions import previous_max, runs_and_gaps, sessionize


def _rows(seed):
    random.seed(seed)
    rows = []
    for k in ["a", "b", "hot"]:
        t = 0
        for _ in range(300 if k == "hot" else 30):
            t += random.choice([0, 1, 3, 5, 10, 11, 12, 30])
            rows.append((k, t, random.randint(0, 100)))
    return rows


@pytest.mark.parametrize("width", [7, 25, 10_000])
def test_sessionize_matches_brute_force(spark, width):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r.k, r.t, r.session_start) for r in sessionize(df, ["k"], "t", 10, width).collect()}
    exp = set()
    for k in {r[0] for r in rows}:
        start = prev = None
        for x in sorted(r[1] for r in rows if r[0] == k):
            if prev is None or x - prev > 10:
                start = x
            exp.add((k, x, start))
            prev = x
    assert got == exp


@pytest.mark.parametrize("width", [7, 10_000])
def test_previous_max_and_gaps(spark, width):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = sorted((r.k, r.t, r.v, r.previous_max) for r in previous_max(df, ["k"], "t", "v", width).collect())
    exp = sorted((k, t, v, max([v2 for k2, t2, v2 in rows if k2 == k and t2 < t], default=None)) for k, t, v in rows)
    assert got == exp
    gaps = sorted((r.k, r.gap_start, r.gap_end) for r in runs_and_gaps(df, ["k"], "t", width).collect())
    exp = []
    for k in sorted({r[0] for r in rows}):
        ts = sorted({r[1] for r in rows if r[0] == k})
        exp += [(k, a + 1, b - 1) for a, b in zip(ts, ts[1:]) if b - a > 1]
    assert gaps == sorted(exp)


def test_trailing_sums_match_brute_force(spark):
    random.seed(3)
    base = 1_772_400_000
    amts = [(base * 1000 + random.randint(-8_000_000, 8_000_000), random.choice([None, 1, 5, 7])) for _ in range(300)]
    pts = sorted({base + random.randint(-4000, 4000) for _ in range(100)} | {base - base % 3600})
    a = spark.createDataFrame(amts, "t_ms long, amount long")
    p = spark.createDataFrame([(x,) for x in pts], "now_s long")
    for bounded in (True, False):
        got = {r.now_s: r.amount for r in trailing_sums(p, a, bounded=bounded).collect()}
        exp = {
            x: sum(v for t, v in amts if v is not None and t >= (x - 3600) * 1000 and (not bounded or t < x * 1000))
            for x in pts
        }
        assert got == exp
