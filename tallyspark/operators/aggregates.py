"""Grouping operators: sums and counts per key, histograms of counts, exact
quantiles read off a histogram, and running offsets and positions for numbering
rows in a global order.

Every grouping here is a Spark hash aggregate with a partial (map-side) phase, so
a hot key is reduced to one row per task before the shuffle and never lands whole
in one task.  Counters are 64-bit.  Running offsets order up to a bounded number
of rows in one task and range-partition larger inputs; positions always
range-partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import reliable_checkpoint

#: Quantiles reported by the activity summaries, as (name, numerator, denominator).
QUANTILES = (("p50", 50, 100), ("p90", 90, 100), ("p99", 99, 100))


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str,
               out: str = "total") -> DataFrame:
    """One row per key with the BIGINT sum of ``value``; partial sums combine freely."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def count_by_key(df: DataFrame, key: str | Sequence[str], out: str = "n") -> DataFrame:
    """One row per key with the number of its rows, duplicates included.

    A NULL key is one group of its own, like any other value.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def histogram(counts: DataFrame, value: str, out: str) -> DataFrame:
    """How many rows hold each value of ``value``: one row per value that occurs.

    For per-user action counts this is the number of users per action count;
    counts that no user has get no row.
    """
    return counts.groupBy(value).agg(F.count(F.lit(1)).alias(out))


def _ranked(hist: DataFrame, value: str, weight: str, group: list[str]) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    return hist.select(
        *group, F.col(value).alias("_v"), F.col(weight).alias("_w"),
        F.sum(weight).over(order).alias("_cum"),
        F.sum(weight).over(whole).alias("_total"),
    )


def _quantile_aggs(quantiles: Sequence[tuple[str, int, int]]) -> list:
    aggs = []
    for name, num, den in quantiles:
        need = F.expr(f"(_total * {num} + {den - 1}) div {den}")
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col("_v"))).cast("bigint").alias(name))
    return aggs


def distribution_summary(hist: DataFrame, value: str, weight: str,
                         group: Sequence[str] = ()) -> DataFrame:
    """Totals and exact quantiles of a histogram of per-user action counts.

    ``hist`` has one row per (group, value) with ``weight`` users holding that
    value.  Returns per group: n_users, n_actions, n_single, mean_actions, p50,
    p90, p99 and max_actions.  Without groups the result has exactly one row, and
    an empty histogram gives zero counts and NULL for the rest.
    """
    group = list(group)
    v, w = F.col("_v"), F.col("_w")
    n_users = F.coalesce(F.sum(w), F.lit(0)).cast("bigint")
    n_actions = F.coalesce(F.sum(v * w), F.lit(0)).cast("bigint")
    agg = _ranked(hist, value, weight, group).groupBy(*group).agg(
        n_users.alias("n_users"),
        n_actions.alias("n_actions"),
        F.coalesce(F.sum(F.when(v == 1, w)), F.lit(0)).cast("bigint").alias("n_single"),
        *_quantile_aggs(QUANTILES),
        F.max(v).cast("bigint").alias("max_actions"),
    )
    return agg.select(
        *group, "n_users", "n_actions", "n_single",
        F.when(F.col("n_users") > 0, F.col("n_actions") / F.col("n_users")).cast("double").alias("mean_actions"),
        *[name for name, _, _ in QUANTILES], "max_actions",
    )


#: Rows one task may order by itself when computing running offsets.
ROWS_PER_TASK = 1_000_000


def running_offsets(df: DataFrame, order: Sequence[str], value: str, out: str = "offset",
                    n_rows: int | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before each row in ``order``.

    ``order`` must give a total order.  Up to ``rows_per_task`` rows are ordered by
    one window.  Beyond that the rows are range-partitioned into contiguous runs,
    each run is summed (one row per run), the run totals become run offsets by a
    window over those few rows, and each run adds its own running sum; the
    range-partitioned rows are checkpointed first so the run numbers are fixed.
    """
    order = list(order)
    n = df.count() if n_rows is None else n_rows
    if n <= rows_per_task:
        w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("bigint"))
    runs = -(-n // rows_per_task)
    parts = reliable_checkpoint(df.repartitionByRange(runs, *order).withColumn("_run", F.spark_partition_id()))
    totals = parts.groupBy("_run").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("_run", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # base has one row per run: ceil(n / rows_per_task) rows
    return (parts.join(F.broadcast(base), "_run")
            .withColumn(out, (F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0))).cast("bigint"))
            .drop("_run", "_base"))


def global_positions(df: DataFrame, order: Sequence[str], out: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """Add ``out``: each row's position from 0 in ``order`` over the whole DataFrame.

    The rows are range-partitioned on ``order`` (so one hot group is spread over
    many tasks), sorted within each partition and numbered there; the per-partition
    counts become offsets.  The numbered rows are checkpointed so the numbering is
    fixed before the counts are taken.
    """
    order = list(order)
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    numbered = reliable_checkpoint(
        df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id()))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    offsets = running_offsets(counts, ["_part"], "_n", "_offset")
    # offsets has one row per partition: n_parts rows
    return (numbered.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
            .withColumn(out, F.col("_offset") + F.col("_id") - F.col("_first"))
            .drop("_part", "_id", "_offset", "_first"))
