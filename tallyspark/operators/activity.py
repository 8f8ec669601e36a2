"""Per-user activity over parsed actions: counts, histograms and report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.aggregates import count_by_key, histogram

UNIQ_USERS = "uniq users "
DISTRIB_HEADER = "sessions sizes distrib:"


def actions_per_user(actions: DataFrame) -> DataFrame:
    """user_id and n_actions: the number of actions of each user, repeats included."""
    return count_by_key(actions.select("user_id"), "user_id", "n_actions")


def valid_actions_per_user(keyed: DataFrame) -> DataFrame:
    """user_id and n_actions from rows whose user_id is NULL for bad lines.

    Bad lines fall into one NULL group, which partial aggregation reduces to a row
    per task; ``count(user_id)`` gives that group 0 and it is dropped after the
    aggregation.  Parsing thus happens once per line, in a projection, instead of
    once in a filter and again in the projection.
    """
    counts = keyed.groupBy("user_id").agg(F.count("user_id").alias("n_actions"))
    return counts.where(F.col("n_actions") > 0)


def unique_users(per_user: DataFrame) -> DataFrame:
    """One row: n_users, the number of distinct users (0 for no actions)."""
    return per_user.agg(F.count(F.lit(1)).alias("n_users"))


def activity_histogram(per_user: DataFrame) -> DataFrame:
    """n_actions and n_users: how many users have each action count."""
    return histogram(per_user, "n_actions", "n_users")


def report_lines(hist: DataFrame) -> DataFrame:
    """The printed activity report as rows ``ord``, ``line``, ordered by ord.

    ord -1 holds ``uniq users N``, ord 0 the histogram title, and ord n the
    bucket line ``n<TAB>users`` for each action count n.  The user total is read
    off the histogram, so the per-user counts are aggregated only once.
    """
    total = hist.agg(F.coalesce(F.sum("n_users"), F.lit(0)).cast("bigint").alias("n"))
    heading = total.select(F.inline(F.array(
        F.struct(F.lit(-1).cast("bigint").alias("ord"),
                 F.concat(F.lit(UNIQ_USERS), F.col("n").cast("string")).alias("line")),
        F.struct(F.lit(0).cast("bigint").alias("ord"), F.lit(DISTRIB_HEADER).alias("line")),
    )))
    buckets = hist.select(
        F.col("n_actions").cast("bigint").alias("ord"),
        F.concat_ws("\t", F.col("n_actions").cast("string"), F.col("n_users").cast("string")).alias("line"))
    return heading.unionByName(buckets).orderBy("ord")
