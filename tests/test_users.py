"""Sessions and retention over small sets of actions, written by hand."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tallyspark.plans.users import action_time, retention, sessions


def actions(spark, rows):
    return spark.createDataFrame([(u, datetime.fromisoformat(t)) for u, t in rows], "user_id long, at timestamp_ntz")


def test_only_pauses_over_half_an_hour_end_a_session(spark):
    rows = [(1, "2015-04-25 23:45:00"), (1, "2015-04-26 00:15:00"), (1, "2015-04-26 00:45:01"),
            (1, "2015-04-26 00:45:01"), (1, "2015-04-25 23:59:59"), (2, "2015-04-26 00:00:00")]
    got = sorted(map(tuple, sessions(actions(spark, rows)).select("user_id", "started", "ended", "n_actions").collect()))
    assert got == [(1, "2015-04-25 23:45:00", "2015-04-26 00:15:00", 3),
                   (1, "2015-04-26 00:45:01", "2015-04-26 00:45:01", 2),
                   (2, "2015-04-26 00:00:00", "2015-04-26 00:00:00", 1)]


def test_retention_counts_users_of_a_first_day_once_a_day(spark):
    rows = [(1, "2015-04-25 10:00:00"), (1, "2015-04-27 10:00:00"), (1, "2015-04-27 11:00:00"), (2, "2015-04-25 00:00:00")]
    first = date(2015, 4, 25)
    assert sorted(map(tuple, retention(actions(spark, rows)).collect())) == [(first, 0, 2, 1.0), (first, 2, 1, 0.5)]


def test_times_that_are_not_real_are_null(spark):
    texts = ["2015-04-25 08:58:38.0", "2015-04-25T08:58:38", "2015-02-30 08:58:38", "2015-04-25 24:01:00",
             "2015-04-25 08:58:38.", "2015-04-25", "", None, " 2015-04-25 08:58:38"]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string")
    good = [r.n for r in df.where(action_time(F.col("t")).isNotNull()).orderBy("n").collect()]
    assert good == [0, 1]
