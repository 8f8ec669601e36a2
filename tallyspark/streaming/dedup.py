"""A typed table of the search log without repeated lines, kept up to date as files arrive.

A line repeats another when the last line before it with the same search_id came in a file
that landed at most a week earlier.  Only built-in operators keep state: arrivals are grouped
by search_id and week, counted from the first day of 1970.  Of the lines of one id and week only
the first can be new, and it is when the id's last arrival of the week before is more than
seven days older.  So each arrival counts in its own week and, as a predecessor, in the next
one.  The watermark drops the state of past weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.fields import field
from tallyspark.operators.lines import is_first_line
from tallyspark.operators.parse import bad_lines, valid_actions
from tallyspark.plans.activity import LOG_CTES_SQL
from tallyspark.sources.tables import Log, read_parquet_or_none

#: Schema of the landed lines, each with the time at which its file landed.
ARRIVED_LINE_SCHEMA = "file_id bigint, line_no bigint, line string, landed_at timestamp_ntz"

SEARCH_FIELD = 0

#: How long a search_id is remembered after it last arrived.
MEMORY = "7 days"

#: How much earlier than the latest file a file may have landed without losing lines.
DISORDER_DAYS = 1

KEPT_COLUMNS = ["file_id", "line_no", "search_id", "user_id", "action_ts"]


def _instant(time: Column) -> Column:
    """A time without zone as the instant at which clocks in UTC show it."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time))


def first_arrivals(actions: DataFrame) -> DataFrame:
    """Streaming (file_id, line_no, search_id, user_id, action_ts) of lines that repeat no other.

    ``actions`` also has landed_at; its rows must arrive in order of (landed_at, file_id),
    with all lines of a file in one micro-batch.  Runs in update mode: a micro-batch returns
    the new lines among those it brought.
    """
    arrived = actions.select(*KEPT_COLUMNS, _instant(F.col("landed_at")).alias("landed_at"), F.current_timestamp().alias("batch"))
    # lines without a search_id never repeat another, so each is a group of its own
    alone = F.when(F.coalesce(F.col("search_id"), F.lit("")) == "", F.struct("file_id", "line_no"))
    own = F.struct("landed_at", "file_id", "line_no", "search_id", "user_id", "action_ts", "batch")
    week = F.expr(f"INTERVAL {MEMORY}")
    counted = arrived.select(
        F.coalesce("search_id", F.lit("")).alias("key"), alone.alias("alone"),
        F.explode(F.array(
            F.struct(F.col("landed_at").alias("at"), own.alias("line"), F.lit(None).cast("timestamp").alias("before")),
            F.struct((F.col("landed_at") + week).alias("at"), F.when(F.lit(False), own).alias("line"),
                     F.col("landed_at").alias("before")))).alias("c")).select("key", "alone", "c.*")
    weeks = (counted.withWatermark("at", f"{7 + DISORDER_DAYS} days")
             .groupBy(F.window("at", MEMORY), "key", "alone")
             .agg(F.min("line").alias("first"), F.max("line").alias("last"), F.max("before").alias("before")))
    # a group returns whenever one of its lines arrives; its first line is new only in the batch that brought it
    new = (F.col("first.batch") == F.col("last.batch")) & (
        F.col("before").isNull() | F.col("alone").isNotNull() | (F.col("first.landed_at") > F.col("before") + week))
    return weeks.where(new).select(*(f"first.{c}" for c in KEPT_COLUMNS))


def start_deduplicated_log(spark: SparkSession, log: Log, landing: str, table: str, quarantine: str,
                           checkpoint: str, files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Maintain the table of lines that repeat no other, from lines landing in ``landing``.

    ``log`` is the full listing of the log and only tells where its header is.  Every
    micro-batch writes its new lines to ``table/batch=<id>``; a replayed one writes the same
    rows to the same folder.  A second query puts bad lines with their reason into
    ``quarantine``.  Read the table with :func:`read_deduplicated_log`.
    """
    reader = spark.readStream.schema(ARRIVED_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(landing)
    data = lines.where(~is_first_line(log))
    actions = valid_actions(data.withColumn("search_id", field(F.col("line"), SEARCH_FIELD)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    keeping = (first_arrivals(actions).writeStream.outputMode("update")
               .option("checkpointLocation", f"{checkpoint}/lines").foreachBatch(write).start())
    bad = bad_lines(data).select("file_id", "line_no", "line", "reason")
    setting_aside = (bad.writeStream.outputMode("append").format("parquet").option("path", quarantine)
                     .option("checkpointLocation", f"{checkpoint}/quarantine").start())
    return [keeping, setting_aside]


def read_deduplicated_log(spark: SparkSession, table: str) -> DataFrame:
    """file_id, line_no, search_id, user_id, action_ts of the lines kept so far."""
    rows = read_parquet_or_none(spark, table)
    if rows is None:
        return spark.createDataFrame([], "file_id bigint, line_no bigint, search_id string, user_id bigint, action_ts string")
    return rows.select(*KEPT_COLUMNS)


# ----------------------------------------------------------- reference SQL
# A DuckDB statement over the tables registered as views under their names.

DEDUPLICATED_LOG_SQL = LOG_CTES_SQL + """,
arrived AS (
    SELECT file_id, line_no, f.fs[1] AS search_id, v.user_id, v.action_ts, l.landed_at
    FROM valid v JOIN fields f USING (file_id, line_no) JOIN log_files l USING (file_id)),
followed AS (
    SELECT *, lag(landed_at) OVER (PARTITION BY search_id ORDER BY landed_at, file_id, line_no) AS before
    FROM arrived)
SELECT file_id, line_no, search_id, user_id, action_ts
FROM followed
WHERE search_id = '' OR before IS NULL OR landed_at - before > INTERVAL 7 DAY
"""
