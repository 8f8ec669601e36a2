"""Activity jobs over the action log: from raw log lines to per-user counts,
histograms, reports, validation listings and ingested tables.

Each job comes in two forms: a function over a :class:`~tallyspark.sources.tables.Log`
(composable, returns a DataFrame) and a ``*_job(spark, tables_dir)`` function that
reads the log from a folder of tables and, where the job writes files, writes them
under the session's checkpoint folder.

Strict jobs fail on any bad data line, as a report over broken input must not be
published; the quarantine jobs keep valid lines and set bad ones aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.fields import parse_key
from tallyspark.operators import activity as act
from tallyspark.operators import sketches
from tallyspark.operators.aggregates import distribution_summary
from tallyspark.operators.lines import drop_first_line, is_first_line, line_index
from tallyspark.operators.parse import bad_lines, classify, extract_fields, user_keys, valid_actions
from tallyspark.session import reliable_checkpoint, work_dir
from tallyspark.sources.sinks import guard_destination, read_indexed_text, write_kv_text
from tallyspark.sources.tables import Log, read_clean_log, read_log, read_parquet_or_none
from tallyspark.sources.text import read_text_lines


# ---------------------------------------------------------------- over a Log

def strict_actions(log: Log) -> DataFrame:
    """file_id, line_no, user_id, action_ts of every data line; any bad line fails.

    The header drop and the check form one filter whose conjuncts run in order, so
    the first line is removed before any check or later filter looks at it.
    """
    return extract_fields(drop_first_line(log, mask=False))


def lenient_actions(log: Log) -> DataFrame:
    """file_id, line_no, user_id, action_ts of valid data lines; bad ones left out."""
    return valid_actions(drop_first_line(log, mask=False))


def lenient_per_user(log: Log) -> DataFrame:
    """user_id, n_actions over the valid data lines; bad lines are left out."""
    return act.valid_actions_per_user(user_keys(drop_first_line(log, mask=False)))


def validation_listing(log: Log) -> DataFrame:
    """Bad data lines: file_id, line_no, line and reason.  The first line never counts."""
    return bad_lines(drop_first_line(log, mask=False)).select("file_id", "line_no", "line", "reason")


def file_summary(log: Log) -> DataFrame:
    """Per listed file: file_id, path, landed_at, n_lines, n_data, n_bad, n_users.

    landed_at is returned as TIMESTAMP (session time zone), whatever the listing
    stores.

    One pass over the lines: they are grouped by (file, user) with partial
    aggregation, then by file, and the result is joined to the listing so that
    files without lines get zeros.
    """
    first = is_first_line(log)
    c = classify(log.lines.select(
        "file_id", F.when(first, F.lit(None).cast("string")).otherwise(F.col("line")).alias("line"),
        first.alias("_first")))
    data = ~F.col("_first")
    pairs = c.groupBy("file_id", F.when(data, F.col("user_id")).alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(data, 1)).alias("n_data"),
        F.count(F.when(data & F.col("reason").isNotNull(), 1)).alias("n_bad"),
    )
    per_file = pairs.groupBy("file_id").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_data").alias("n_data"),
        F.sum("n_bad").alias("n_bad"), F.count("user_id").alias("n_users"))
    files = log.files.select("file_id", "path", F.col("landed_at").cast("timestamp").alias("landed_at"))
    return files.join(per_file, "file_id", "left").select(
        "file_id", "path", "landed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_lines", "n_data", "n_bad", "n_users")])


def ingest(log: Log, dest: str) -> tuple[str, str]:
    """Load the log into typed tables in one pass over the raw lines.

    Writes Parquet under ``dest``: ``part=actions`` with file_id, line_no,
    user_id, action_ts for every valid data line, and ``part=quarantine`` with
    file_id, line_no, line, reason for every bad one.  The folder is replaced, so
    a rerun over the same files leaves the same rows.  Returns the two folders.
    """
    guard_destination(dest, log.files, log.lines)
    c = classify(drop_first_line(log, mask=False))
    bad = F.col("reason").isNotNull()
    (c.select("file_id", "line_no", "user_id", "action_ts",
              F.when(bad, F.col("line")).alias("line"), "reason",
              F.when(bad, F.lit("quarantine")).otherwise(F.lit("actions")).alias("part"))
     .write.mode("overwrite").partitionBy("part").parquet(dest))
    return f"{dest}/part=actions", f"{dest}/part=quarantine"


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Typed actions written by :func:`ingest`: file_id, line_no, user_id, action_ts.

    Empty when the log had no valid data line (no folder was written).
    """
    df = read_parquet_or_none(spark, folder)
    if df is None:
        return spark.createDataFrame([], "file_id bigint, line_no bigint, user_id bigint, action_ts string")
    return df.select("file_id", "line_no", "user_id", "action_ts")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Bad lines written by :func:`ingest`: file_id, line_no, line, reason.

    Empty when the log had no bad line (no folder was written).
    """
    df = read_parquet_or_none(spark, folder)
    if df is None:
        return spark.createDataFrame([], "file_id bigint, line_no bigint, line string, reason string")
    return df.select("file_id", "line_no", "line", "reason")


# ------------------------------------------------------ jobs over a folder

def tsv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id and action_ts of every data line of the log; a bad line fails."""
    return strict_actions(read_clean_log(spark, tables_dir)).select("user_id", "action_ts")


def line_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """idx and line for every line of the log, numbered from 0 in input order."""
    return line_index(read_log(spark, tables_dir)).select("idx", "line")


def drop_first_line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_id, line_no, line of every line but the first of the whole log."""
    return drop_first_line(read_log(spark, tables_dir))


def extract_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_id, line_no, user_id, action_ts of every data line; a bad line fails."""
    return strict_actions(read_clean_log(spark, tables_dir))


def actions_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id, n_actions over all data lines; a bad line fails."""
    return act.actions_per_user(strict_actions(read_clean_log(spark, tables_dir)))


def unique_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_users, the exact number of distinct users; a bad line fails."""
    return act.unique_users(act.actions_per_user(strict_actions(read_clean_log(spark, tables_dir))))


def activity_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_actions, n_users: users per action count; a bad line fails."""
    return act.activity_histogram(act.actions_per_user(strict_actions(read_clean_log(spark, tables_dir))))


def valid_activity_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_actions, n_users over the valid data lines only; bad lines are left out."""
    return act.activity_histogram(lenient_per_user(read_log(spark, tables_dir)))


def activity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ord, line of the activity report over all data lines; a bad line fails."""
    per_user = act.actions_per_user(strict_actions(read_clean_log(spark, tables_dir)))
    return act.report_lines(act.activity_histogram(per_user))


def log_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_id, line_no, line, reason of every bad data line."""
    return validation_listing(read_log(spark, tables_dir))


def log_file_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, data lines, bad lines and distinct users."""
    return file_summary(read_log(spark, tables_dir))


def activity_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: users, actions, single-action users, mean, p50, p90, p99, max."""
    per_user = lenient_per_user(read_log(spark, tables_dir))
    return distribution_summary(act.activity_histogram(per_user), "n_actions", "n_users")


def log_ingest_job(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Load the log into a typed actions table with bad lines quarantined; return the table."""
    dest = dest or work_dir(spark, "log_ingest")
    actions, _ = ingest(read_log(spark, tables_dir), dest)
    return read_ingested(spark, actions)


def write_report(report: DataFrame, dest: str) -> None:
    """Write report lines in order as one text file; there is one for each action count."""
    guard_destination(dest, report)
    report.select(F.col("line").alias("value")).coalesce(1).write.mode("overwrite").text(dest)


def quarantine_report(spark: SparkSession, log: Log, dest: str) -> DataFrame:
    """The activity report over the valid lines of ``log``, with bad lines set aside.

    Ingests the log once (typed actions plus a quarantine of bad lines) under
    ``dest/ingest``, builds the report from the actions table, which holds only
    narrow typed columns, writes it as text in ord order to ``dest/report`` and
    returns it.  The report (one row per action count) is checkpointed so writing
    and returning it compute it once.
    """
    actions, _ = ingest(log, f"{dest}/ingest")
    per_user = act.actions_per_user(read_ingested(spark, actions))
    report = reliable_checkpoint(act.report_lines(act.activity_histogram(per_user)))
    write_report(report, f"{dest}/report")
    return report


def activity_report_quarantine_job(spark: SparkSession, tables_dir: str,
                                   dest: str | None = None) -> DataFrame:
    """The activity report over valid lines, with bad lines set aside (see
    :func:`quarantine_report`)."""
    dest = dest or work_dir(spark, "activity_report_quarantine")
    return quarantine_report(spark, read_log(spark, tables_dir), dest)


def sort_by_key_job(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Write the histogram of valid lines sorted by n_actions; return idx, line as written."""
    dest = dest or work_dir(spark, "sort_by_key")
    log = read_log(spark, tables_dir)
    hist = act.activity_histogram(lenient_per_user(log))
    write_kv_text(hist, "n_actions", "n_users", dest, sort=True, guard=(log.files, log.lines))
    return read_indexed_text(spark, dest)


def overwrite_output_job(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Write per-user counts, then the histogram, to one folder; return its lines.

    The second write replaces the first entirely; both refuse a folder that holds
    a file the job reads.  The per-user counts are checkpointed once (one row per
    user), so the log is scanned once for both writes.
    """
    dest = dest or work_dir(spark, "overwrite_output")
    log = read_log(spark, tables_dir)
    per_user = reliable_checkpoint(lenient_per_user(log))
    write_kv_text(per_user, "user_id", "n_actions", dest, guard=(log.files, log.lines))
    hist = act.activity_histogram(per_user)
    write_kv_text(hist, "n_actions", "n_users", dest, guard=(log.files, log.lines))
    return read_text_lines(spark, dest)


def approx_unique_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_users_est: distinct users of valid lines from mergeable HLL sketches.

    One sketch is kept per group of files (file_id modulo a fixed number of
    groups), so no line is joined to the listing; sketches of disjoint file groups
    merge into the estimate for all files.
    """
    log = read_log(spark, tables_dir)
    keyed = drop_first_line(log, mask=False).select("file_id", parse_key(F.col("line")).alias("user_id"))
    per_group = sketches.user_sketches(keyed, sketches.file_group("file_id"))
    return sketches.merged_estimate(per_group)


def approx_activity_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """q, n_actions_est for q = 0.5, 0.9, 0.99 of actions per user, rank error <= 1e-4."""
    per_user = lenient_per_user(read_log(spark, tables_dir))
    return sketches.approx_quantiles(per_user, "n_actions", (0.5, 0.9, 0.99), out="n_actions_est")


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.  Each
# states what one job returns, independently of the Spark code; the tests compare
# the two.  Jobs that must fail on bad lines have none: SQL cannot state a failure.

#: Common table expressions: the log in input order, its data lines, their parse,
#: per-user counts of valid lines and the histogram of those counts.
LOG_CTES_SQL = r"""
WITH ordered AS (
    SELECT l.file_id, l.line_no, l.line,
           row_number() OVER (ORDER BY f.path, l.line_no) - 1 AS idx
    FROM log_lines l JOIN log_files f USING (file_id)),
data AS (SELECT file_id, line_no, line FROM ordered WHERE idx > 0),
fields AS (SELECT file_id, line_no, line, string_split(line, chr(9)) AS fs FROM data),
classified AS (
    SELECT file_id, line_no, line, fs[2] AS action_ts,
           CASE WHEN len(fs) < 3 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(fs[3], '[+-]?[0-9]+') THEN 'bad_user_id'
                WHEN try_cast(fs[3] AS BIGINT) IS NULL THEN 'user_id_out_of_range'
           END AS reason,
           CASE WHEN len(fs) >= 3 AND regexp_full_match(fs[3], '[+-]?[0-9]+')
                THEN try_cast(fs[3] AS BIGINT) END AS user_id
    FROM fields),
valid AS (SELECT file_id, line_no, user_id, action_ts FROM classified WHERE reason IS NULL),
per_user AS (SELECT user_id, count(*) AS n_actions FROM valid GROUP BY user_id),
hist AS (SELECT n_actions, count(*) AS n_users FROM per_user GROUP BY n_actions)
"""

LINE_INDEX_SQL = LOG_CTES_SQL + "SELECT idx, line FROM ordered"

DATA_LINES_SQL = LOG_CTES_SQL + "SELECT file_id, line_no, line FROM data"

BAD_LINES_SQL = LOG_CTES_SQL + (
    "SELECT file_id, line_no, line, reason FROM classified WHERE reason IS NOT NULL")

VALID_ACTIONS_SQL = LOG_CTES_SQL + "SELECT file_id, line_no, user_id, action_ts FROM valid"

VALID_ACTIONS_PER_USER_SQL = LOG_CTES_SQL + "SELECT user_id, n_actions FROM per_user"

VALID_HISTOGRAM_SQL = LOG_CTES_SQL + "SELECT n_actions, n_users FROM hist"

VALID_REPORT_SQL = LOG_CTES_SQL + """
SELECT -1::BIGINT AS ord, 'uniq users ' || count(*) AS line FROM per_user
UNION ALL SELECT 0, 'sessions sizes distrib:'
UNION ALL SELECT n_actions, n_actions || chr(9) || n_users FROM hist
"""

VALID_HISTOGRAM_LINES_SQL = LOG_CTES_SQL + (
    "SELECT n_actions || chr(9) || n_users AS line FROM hist")

SORTED_HISTOGRAM_LINES_SQL = LOG_CTES_SQL + (
    "SELECT row_number() OVER (ORDER BY n_actions) - 1 AS idx, "
    "n_actions || chr(9) || n_users AS line FROM hist")

LOG_FILE_SUMMARY_SQL = LOG_CTES_SQL + """
SELECT f.file_id, f.path, f.landed_at,
       coalesce(a.n_lines, 0)::BIGINT AS n_lines,
       coalesce(b.n_data, 0)::BIGINT AS n_data,
       coalesce(b.n_bad, 0)::BIGINT AS n_bad,
       coalesce(b.n_users, 0)::BIGINT AS n_users
FROM log_files f
LEFT JOIN (SELECT file_id, count(*) AS n_lines FROM log_lines GROUP BY file_id) a USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n_data, count(reason) AS n_bad,
                  count(DISTINCT user_id) AS n_users
           FROM classified GROUP BY file_id) b USING (file_id)
"""

ACTIVITY_SUMMARY_SQL = LOG_CTES_SQL + """,
cum AS (SELECT n_actions, n_users,
               sum(n_users) OVER (ORDER BY n_actions) AS c,
               sum(n_users) OVER () AS u
        FROM hist)
SELECT coalesce(sum(n_users), 0)::BIGINT AS n_users,
       coalesce(sum(n_actions * n_users), 0)::BIGINT AS n_actions,
       coalesce(sum(n_users) FILTER (WHERE n_actions = 1), 0)::BIGINT AS n_single,
       (sum(n_actions * n_users) / sum(n_users))::DOUBLE AS mean_actions,
       min(n_actions) FILTER (WHERE c >= (u * 50 + 99) // 100)::BIGINT AS p50,
       min(n_actions) FILTER (WHERE c >= (u * 90 + 99) // 100)::BIGINT AS p90,
       min(n_actions) FILTER (WHERE c >= (u * 99 + 99) // 100)::BIGINT AS p99,
       max(n_actions)::BIGINT AS max_actions
FROM cum
"""
