"""Jobs over printed activity reports: parse the bucket lines back, check each
report against its stated total, and profile each printed histogram.

A report is one run's lines: ``uniq users N``, the histogram title, then one
``n_actions<TAB>n_users`` line per bucket, possibly out of key order because
several writers printed at once.  ``line_no`` keeps the printed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.aggregates import distribution_summary
from tallyspark.plans.activity import activity_report_job, write_report
from tallyspark.session import work_dir
from tallyspark.sources.sinks import read_indexed_text
from tallyspark.sources.tables import read_reports

#: A bucket line, in full: ASCII digits, one tab, ASCII digits.
BUCKET_LINE = r"\A[0-9]+\t[0-9]+\z"

#: The user total line, in full.
USERS_LINE = r"\Auniq users [0-9]+\z"


def _number(text):
    """A printed number; one beyond 64 bits fails."""
    value = text.try_cast("bigint")
    return F.when(value.isNotNull() | text.isNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("printed number beyond 64 bits: "), text)).cast("bigint"))


def _bucket_parts(line):
    """n_actions and n_users of a bucket line, null for other lines."""
    bucket = F.when(line.rlike(BUCKET_LINE), line)
    return _number(F.substring_index(bucket, "\t", 1)), _number(F.substring_index(bucket, "\t", -1))


def buckets(reports: DataFrame) -> DataFrame:
    """run_id, line_no, n_actions, n_users of every bucket line; other lines give no rows."""
    n_actions, n_users = _bucket_parts(F.col("line"))
    return (
        reports.where(F.col("line").rlike(BUCKET_LINE))
        .select("run_id", "line_no", n_actions.alias("n_actions"), n_users.alias("n_users"))
    )


def check(reports: DataFrame) -> DataFrame:
    """Per run: stated_users, sum_users, n_buckets, max_n_actions, n_descents, complete.

    n_descents counts bucket lines whose n_actions is below that of the previous
    bucket line in printed order; the previous bucket comes from a running
    ``last`` over the run's lines, so other lines in between are skipped.
    """
    line = F.col("line")
    n_actions, n_users = _bucket_parts(line)
    stated = _number(F.when(line.rlike(USERS_LINE), F.substring_index(line, " ", -1)))
    rows = reports.select(
        "run_id", "line_no",
        n_actions.alias("n_actions"),
        n_users.alias("n_users"),
        stated.alias("stated"),
    )
    before = Window.partitionBy("run_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("n_actions", ignorenulls=True).over(before)
    rows = rows.withColumn("descent", F.col("n_actions") < prev)
    out = rows.groupBy("run_id").agg(
        F.min_by("stated", F.when(F.col("stated").isNotNull(), F.col("line_no"))).alias("stated_users"),
        F.coalesce(F.sum("n_users"), F.lit(0)).cast("bigint").alias("sum_users"),
        F.count("n_actions").alias("n_buckets"),
        F.max("n_actions").alias("max_n_actions"),
        F.count(F.when(F.col("descent"), 1)).alias("n_descents"),
    )
    return out.select(
        "run_id", "stated_users", "sum_users", "n_buckets", "max_n_actions", "n_descents",
        F.coalesce(F.col("stated_users") == F.col("sum_users"), F.lit(False)).alias("complete"))


def profile(reports: DataFrame) -> DataFrame:
    """Per run with buckets: user and action totals and exact activity quantiles."""
    return distribution_summary(buckets(reports), "n_actions", "n_users", group=("run_id",))


def parse_report(lines: DataFrame) -> DataFrame:
    """line_no, n_actions, n_users, stated_users of one report, from (idx, line) rows."""
    report = lines.select(F.lit(0).alias("run_id"), (F.col("idx") + 1).alias("line_no"), "line")
    stated = check(report).select("stated_users").scalar()
    return buckets(report).select("line_no", "n_actions", "n_users", stated.alias("stated_users"))


def report_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, line_no, n_actions, n_users of every printed bucket line."""
    return buckets(read_reports(spark, tables_dir))


def report_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per printed report: stated versus summed users, bucket count and disorder."""
    return check(read_reports(spark, tables_dir))


def histogram_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per printed histogram: n_users, n_actions, n_single, mean, p50, p90, p99, max."""
    return profile(read_reports(spark, tables_dir))


def activity_report_text_job(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Write the activity report as text and parse the text back; a bad log line fails."""
    dest = dest or work_dir(spark, "activity_report_text")
    write_report(activity_report_job(spark, tables_dir), dest)
    return parse_report(read_indexed_text(spark, dest))


# ----------------------------------------------------------- reference SQL
# DuckDB statements over ``report_lines`` registered as a view; each states what
# one job returns, and the tests compare the Spark result with it.

REPORT_BUCKETS_SQL = r"""
SELECT run_id, line_no,
       CAST(split_part(line, chr(9), 1) AS BIGINT) AS n_actions,
       CAST(split_part(line, chr(9), 2) AS BIGINT) AS n_users
FROM report_lines
WHERE regexp_full_match(line, '[0-9]+\t[0-9]+')
"""

REPORT_CHECK_SQL = r"""
WITH b AS (""" + REPORT_BUCKETS_SQL + r"""),
d AS (SELECT run_id, n_actions, n_users,
             n_actions < lag(n_actions) OVER (PARTITION BY run_id ORDER BY line_no) AS descent
      FROM b),
agg AS (SELECT run_id, sum(n_users) AS sum_users, count(*) AS n_buckets,
               max(n_actions) AS max_n_actions, count(*) FILTER (WHERE descent) AS n_descents
        FROM d GROUP BY run_id),
s AS (SELECT run_id, min_by(CAST(substr(line, 12) AS BIGINT), line_no) AS stated
      FROM report_lines WHERE regexp_full_match(line, 'uniq users [0-9]+') GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM report_lines)
SELECT r.run_id, s.stated AS stated_users,
       coalesce(agg.sum_users, 0)::BIGINT AS sum_users,
       coalesce(agg.n_buckets, 0)::BIGINT AS n_buckets,
       agg.max_n_actions::BIGINT AS max_n_actions,
       coalesce(agg.n_descents, 0)::BIGINT AS n_descents,
       coalesce(s.stated = coalesce(agg.sum_users, 0), false) AS complete
FROM runs r LEFT JOIN agg USING (run_id) LEFT JOIN s USING (run_id)
"""

HISTOGRAM_PROFILE_SQL = r"""
WITH b AS (""" + REPORT_BUCKETS_SQL + r"""),
cum AS (SELECT run_id, n_actions, n_users,
               sum(n_users) OVER (PARTITION BY run_id ORDER BY n_actions) AS c,
               sum(n_users) OVER (PARTITION BY run_id) AS u
        FROM b)
SELECT run_id,
       sum(n_users)::BIGINT AS n_users,
       sum(n_actions * n_users)::BIGINT AS n_actions,
       coalesce(sum(n_users) FILTER (WHERE n_actions = 1), 0)::BIGINT AS n_single,
       (sum(n_actions * n_users) / sum(n_users))::DOUBLE AS mean_actions,
       min(n_actions) FILTER (WHERE c >= (u * 50 + 99) // 100)::BIGINT AS p50,
       min(n_actions) FILTER (WHERE c >= (u * 90 + 99) // 100)::BIGINT AS p90,
       min(n_actions) FILTER (WHERE c >= (u * 99 + 99) // 100)::BIGINT AS p99,
       max(n_actions)::BIGINT AS max_actions
FROM cum GROUP BY run_id
"""
