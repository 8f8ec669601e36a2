"""Printed reports and exact quantiles over small rows built here.

The report lines are made up for the tests: a complete run printed out of order,
a run cut short, a run without buckets, and lines that only look like buckets.
"""

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.aggregates import distribution_summary
from tallyspark.plans.reports import buckets, check, profile

RUNS = {
    1: ["uniq users 6", "sessions sizes distrib:", "1\t3", "3\t1", "2\t2"],
    2: ["uniq users 9", "sessions sizes distrib:", "5\t1", "1\t2"],
    3: ["uniq users 0", "sessions sizes distrib:"],
    4: ["sessions sizes distrib:", "1\t1", " 2\t1", "2\t1x", "3\t1\t", "uniq users 2 ", "10\t1", "9\t1"],
}


def reports_df(spark):
    rows = [(run, i + 1, line) for run, lines in RUNS.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "run_id long, line_no long, line string")


def test_bucket_lines(spark):
    got = sorted(map(tuple, buckets(reports_df(spark)).collect()))
    assert got == [(1, 3, 1, 3), (1, 4, 3, 1), (1, 5, 2, 2), (2, 3, 5, 1), (2, 4, 1, 2),
                   (4, 2, 1, 1), (4, 7, 10, 1), (4, 8, 9, 1)]


def test_check(spark):
    got = {r.run_id: tuple(r)[1:] for r in check(reports_df(spark)).collect()}
    assert got == {
        1: (6, 6, 3, 3, 1, True),
        2: (9, 3, 2, 5, 1, False),
        3: (0, 0, 0, None, 0, True),
        4: (None, 3, 3, 10, 1, False),
    }


def test_profile(spark):
    got = {r.run_id: tuple(r)[1:] for r in profile(reports_df(spark)).collect()}
    # run 1: counts 1,1,1,2,2,3 -> p50 at user 3 (1), p90 at ceil(5.4)=6 (3), p99 at 6 (3)
    assert got[1] == (6, 10, 3, 10 / 6, 1, 3, 3, 3)
    assert got[2] == (3, 7, 2, 7 / 3, 1, 5, 5, 5)
    assert 3 not in got
    assert got[4] == (3, 20, 1, 20 / 3, 9, 10, 10, 10)


def test_quantile_thresholds_are_exact(spark):
    # ten users: 0.9 * 10 is exactly 9 users, which floating point would round up
    hist = spark.createDataFrame([(n, 1) for n in range(1, 11)], "n_actions long, n_users long")
    r = distribution_summary(hist, "n_actions", "n_users").first()
    assert (r.p50, r.p90, r.p99) == (5, 9, 10)
    hist = spark.createDataFrame([(n, 1) for n in range(1, 101)], "n_actions long, n_users long")
    r = distribution_summary(hist, "n_actions", "n_users").first()
    assert (r.p50, r.p90, r.p99, r.max_actions) == (50, 90, 99, 100)


def test_empty_summary_has_one_row(spark):
    hist = spark.createDataFrame([], "n_actions long, n_users long")
    r = distribution_summary(hist, "n_actions", "n_users").collect()
    assert len(r) == 1
    assert tuple(r[0]) == (0, 0, 0, None, None, None, None, None)


def test_summary_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    counts = [rnd.choice([1, 1, 1, 2, 3, 5, 8, 40, 400]) for _ in range(997)]
    per_user = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "user_id long, n_actions long")
    hist = per_user.groupBy("n_actions").agg(F.count(F.lit(1)).alias("n_users"))
    r = distribution_summary(hist, "n_actions", "n_users").first()
    s = sorted(counts)
    u = len(s)

    def q(num):
        need = -(-u * num // 100)
        return s[need - 1]

    assert (r.n_users, r.n_actions, r.n_single) == (u, sum(s), s.count(1))
    assert (r.p50, r.p90, r.p99, r.max_actions) == (q(50), q(90), q(99), max(s))


def test_long_numbers_are_read_whole_or_refused(spark):
    schema = "run_id long, line_no long, line string"
    lines = [(1, 1, "uniq users " + "0" * 45 + "7"), (1, 2, "1\t7")]
    row = check(spark.createDataFrame(lines, schema)).first()
    assert (row.stated_users, row.sum_users, row.complete) == (7, 7, True)
    broken = spark.createDataFrame([*lines, (1, 3, "2\t" + "9" * 25)], schema)
    for job in (buckets, check, profile):
        with pytest.raises(Exception, match="beyond 64 bits"):
            job(broken).collect()
