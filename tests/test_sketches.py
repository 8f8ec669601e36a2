"""Approximate answers checked against exact ones over the sf0.01 action log."""

import math

from pyspark.sql import functions as F

from tallyspark.operators import sketches
from tallyspark.plans import activity, words
from tallyspark.sources.tables import read_corpus, read_log


def test_unique_users_within_two_percent_and_mergeable(spark, sf001):
    exact = activity.activity_summary_job(spark, sf001).first().n_users
    est = activity.approx_unique_users_job(spark, sf001).first().n_users_est
    assert abs(est - exact) <= 0.02 * exact
    log = read_log(spark, sf001)
    actions = activity.lenient_actions(log)
    per_file = sketches.user_sketches(actions, F.col("file_id"))
    merged = sketches.merged_estimate(per_file).first().n_users_est
    assert abs(merged - exact) <= 0.02 * exact


def test_many_distinct_values_within_two_percent(spark):
    n = 200_000
    df = spark.range(n).select((F.col("id") * 7919 % 1_000_003).alias("user_id"))
    halves = sketches.user_sketches(df, (F.col("user_id") % 2).alias("half"))
    est = sketches.merged_estimate(halves).first().n_users_est
    assert abs(est - n) <= 0.02 * n


def test_quantile_rank_error(spark, sf001):
    per_user = activity.act.actions_per_user(activity.lenient_actions(read_log(spark, sf001)))
    counts = sorted(r.n_actions for r in per_user.collect())
    u = len(counts)
    got = {r.q: r.n_actions_est for r in activity.approx_activity_quantiles_job(spark, sf001).collect()}
    for q in (0.5, 0.9, 0.99):
        v = got[q]
        assert v in counts
        below = sum(1 for c in counts if c < v) / u
        at_most = sum(1 for c in counts if c <= v) / u
        assert below <= q + 0.01 and at_most >= q - 0.01


def test_frequent_words_bounds(spark, sf001):
    counts = {r.word: r.cnt for r in words.word_counts(read_corpus(spark, sf001)).collect()}
    n = sum(counts.values())
    got = {r.word: r.est_cnt for r in words.frequent_words_approx_job(spark, sf001).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, e in got.items():
        assert math.fabs(e - counts[w]) <= 0.0001 * n
