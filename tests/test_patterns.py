"""Tails, bursts and category paths against plain versions (actions made up for the test)."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.plans import paths, patterns


def test_tail_sums_match_long_sums():
    k = np.arange(3, 4_000_003, dtype=float)
    rest = (k[-1] + 0.5) ** -1.5 / 1.5
    assert patterns.tail_sum(2.5, 3) == pytest.approx((k ** -2.5).sum() + rest, rel=1e-10)
    assert patterns.tail_sum(2.0, 1) == pytest.approx(math.pi ** 2 / 6, rel=1e-13)


def test_the_best_tail_of_all(spark):
    r = np.random.default_rng(4)
    counts = Counter(np.floor(20 * r.random(400) ** (-1 / 1.4)).astype(int).tolist()) + Counter(r.integers(1, 20, 900).tolist())
    hist = sorted(counts.items())
    values, users = np.array(hist).T
    fits = []
    for i, start in enumerate(values[:-1].tolist()):
        x, n = values[i:], users[i:]
        if n.sum() * 10 < users.sum():
            continue
        trials = np.linspace(1.01, 8, 2000)
        for _ in range(3):  # ever finer grids around the likeliest exponent
            chance = [-a * (n * np.log(x)).sum() - n.sum() * math.log(patterns.tail_sum(a, start)) for a in trials]
            best = trials[int(np.argmax(chance))]
            trials = np.linspace(max(1.0001, best - trials[1] + trials[0]), best + trials[1] - trials[0], 2000)
        whole = np.arange(start, values[-1] + 1)
        model = np.cumsum(whole ** -best / patterns.tail_sum(best, start))
        reached = np.array([n[x <= k].sum() for k in whole]) / n.sum()
        fits.append((np.abs(model - reached).max(), start, best, n.sum()))
    distance, start, exponent, n_tail = min(fits)
    [row] = patterns.activity_tail(spark.createDataFrame(hist, "n_actions long, n_users long")).collect()
    assert (row.n_min, row.n_tail) == (start, n_tail)
    assert row.exponent == pytest.approx(exponent, rel=1e-5) and row.distance == pytest.approx(distance, rel=1e-4)


@pytest.mark.parametrize("hist", [[], [(4, 9)]])
def test_no_tail_without_two_counts(spark, hist):
    assert patterns.activity_tail(spark.createDataFrame(hist, "n_actions long, n_users long")).collect() == []


def plain_bursts(times):
    """The best runs of gaps by trying every way to end the last one."""
    times, n = sorted(times), len(times) - 1
    length = (times[-1] - times[0]).total_seconds()
    if not length:
        return []
    total = [0.0]
    for a, b in pairwise(times):
        total.append(total[-1] + math.log(2) - (b - a).total_seconds() * n / length)
    best = [(0.0, [])]
    for end in range(1, n + 1):
        ways = [(best[start][0] + total[end] - total[start] - math.log(n), best[start][1] + [(start, end)]) for start in range(end)]
        best.append(max([best[-1], *ways], key=lambda w: w[0]))
    return [(str(times[a]), str(times[b]), b - a + 1) for a, b in best[-1][1]]


def test_bursts_are_the_best_runs(spark):
    r = random.Random(3)
    rows, expected = [], set()
    for user in range(25):
        at, times = datetime(2015, 5, 1), []
        for _ in range(r.randrange(1, 60)):
            at += timedelta(seconds=r.choice([0, 0, 3, 7, 20]) if r.random() < 0.7 else r.randrange(4000))
            times.append(at)
        rows += [(user, t) for t in times]
        expected |= {(user, *burst) for burst in plain_bursts(times)}
    r.shuffle(rows)
    found = patterns.bursts(spark.createDataFrame(rows, "user_id long, at timestamp_ntz").repartition(3))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
    assert patterns.bursts(spark.createDataFrame([], "user_id long, at timestamp_ntz")).collect() == []


@pytest.mark.parametrize("seed", range(2))
def test_common_paths_match_all_subsequences(spark, seed):
    r = random.Random(seed)
    rows, followed = [], Counter()
    for user in range(40):
        visited = [r.choice("aaabbcde") for _ in range(r.randrange(1, 15))]
        rows += [(user, c, n) for n, c in enumerate(visited)]
        found = {()}
        for c in visited:
            found |= {p + (c,) for p in found if len(p) < 4 and p[-1:] != (c,)}
        followed.update(found)
    expected = {("\t".join(p), len(p), n, n / 40) for p, n in followed.items() if len(p) > 1 and n * 10 >= 40}
    visits = spark.createDataFrame(rows, "user_id long, category string, place long").repartition(5)
    assert set(map(tuple, paths.common_paths(visits).collect())) == expected
    assert paths.common_paths(visits.limit(0)).collect() == []


def held_paths(visited):
    found = {()}
    for c in visited:
        found |= {p + (c,) for p in found if len(p) < 4 and p[-1:] != (c,)}
    return found


def test_a_busy_user_is_thinned_to_the_searches_that_decide(spark):
    r = random.Random(5)
    for size in (0, 1, 2, 30, 3000):
        visited = [r.choice("aaaabbcde") for _ in range(size)]
        thinned = paths.thin(visited)
        assert held_paths(thinned) == held_paths(visited) and len(thinned) <= 2 * 5 * 5
    # some paths only come about where the thinned texts of different days meet
    visited = [r.choice("abc") for _ in range(2500)] + ["d", "e"] + [r.choice("ab") for _ in range(2500)]
    rows = [(1, c, n) for n, c in enumerate(visited)]
    visits = spark.createDataFrame(rows, "user_id long, category string, place long").repartition(5)
    found = paths.common_paths(visits, part=F.floor(F.col("place") / 2501))
    assert {tuple(row.path.split("\t")) for row in found.collect()} == {p for p in held_paths(visited) if len(p) > 1}
