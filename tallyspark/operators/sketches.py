"""Approximate answers from mergeable sketches.

Distinct users use Spark's HyperLogLog sketches (``hll_sketch_agg``): a sketch per
group of files is small, and sketches of disjoint groups merge into a sketch of
their union.  Quantiles of actions per user use ``percentile_approx``, whose
buffers merge across tasks with a bounded rank error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of the HLL bucket count: relative standard error about 1.04 / 2**(16/2) = 0.4%.
HLL_LG_K = 16

#: percentile_approx accuracy: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


#: Number of file groups that keep their own distinct-user sketch.
FILE_GROUPS = 64


def file_group(file_id: str) -> Column:
    """A stable group of a file (0 .. FILE_GROUPS-1), so sketches stay few and small."""
    return F.pmod(F.col(file_id), F.lit(FILE_GROUPS)).alias("file_group")


def user_sketches(actions: DataFrame, group: Column, key: str = "user_id") -> DataFrame:
    """One HLL sketch of distinct ``key`` values per group: group column and ``sketch``.

    NULL keys (bad lines) are ignored by the sketch.
    """
    return actions.groupBy(group).agg(F.hll_sketch_agg(F.col(key), HLL_LG_K).alias("sketch"))


def merged_estimate(sketches: DataFrame, out: str = "n_users_est") -> DataFrame:
    """One row: the distinct-count estimate of the union of all sketches (0 if none)."""
    merged = sketches.agg(F.hll_union_agg("sketch").alias("u"))
    return merged.select(
        F.coalesce(F.hll_sketch_estimate("u").cast("double"), F.lit(0.0)).alias(out))


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float],
                     out: str = "value_est") -> DataFrame:
    """One row per q: q and an approximate q-quantile of ``value`` that occurs in it."""
    arr = F.percentile_approx(F.col(value), list(qs), QUANTILE_ACCURACY)
    got = df.agg(arr.alias("p"))
    qcol = F.array(*[F.lit(float(q)) for q in qs])
    return got.select(F.explode(F.arrays_zip(qcol.alias("q"), F.col("p").alias("v"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.v").cast("bigint").alias(out))


def heavy_hitters(counts: DataFrame, key: str, cnt: str, share_num: int, share_den: int,
                  out: str = "est_cnt") -> DataFrame:
    """Keys whose count is at least share_num / share_den of all counts.

    ``counts`` holds exact per-key counts from a partially aggregated group-by, so
    the reported counts carry no error; the total comes from one scalar subquery.
    """
    total = counts.agg(F.sum(cnt).alias("t")).scalar()
    return counts.where(F.col(cnt) * share_den >= total * share_num).select(
        key, F.col(cnt).cast("bigint").alias(out))
