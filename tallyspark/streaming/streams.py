"""Structured Streaming versions of the word count and the activity jobs.

Files land in a folder as Parquet (corpus files with their content, or log lines
with file_id and line_no); a file stream source picks them up oldest first.
Counts are kept in Spark's state store (a streaming aggregation in update mode, or
per-user state for the activity report), and every micro-batch upserts the keys it
changed into a table folder:
``<table>/batch=<id>/`` holds the new totals of the keys touched by batch ``id``, and
the current value of a key is the one of its latest batch.  A replayed batch
rewrites the same folder with the same rows, and the checkpoint holds the source
offsets and the state, so a stopped query resumes without loss or double counting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tallyspark.operators.activity import report_lines
from tallyspark.operators.lines import drop_first_line, locate_first_line
from tallyspark.operators.parse import bad_lines, classify, user_keys
from tallyspark.plans.words import word_counts
from tallyspark.sources.tables import Log, read_parquet_or_none

#: Schemas of the landed files.
CORPUS_FILE_SCHEMA = "file_id bigint, path string, landed_at timestamp_ntz, content string"
LOG_LINE_SCHEMA = "file_id bigint, line_no bigint, line string"


def _source(spark: SparkSession, landing: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def upsert_batches(table: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that stores each batch's changed rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    return write


def _latest_base(spark: SparkSession, table: str) -> int | None:
    marks = read_parquet_or_none(spark, f"{table}_base_commit")
    return None if marks is None else marks.agg(F.max("upto")).first()[0]


def read_latest(spark: SparkSession, table: str, key: str, value: str, value_type: str = "bigint",
                key_type: str = "string") -> DataFrame:
    """The current table: for each key, its value in the latest batch that touched it.

    Reads the latest compacted base (see :func:`compact_latest`) and only the batch
    folders after it; the filter on the ``batch`` partition column prunes the rest.
    """
    empty = spark.createDataFrame([], f"{key} {key_type}, {value} {value_type}")
    batches = read_parquet_or_none(spark, table)
    base_upto = _latest_base(spark, table)
    parts = []
    if base_upto is not None:
        base = spark.read.parquet(f"{table}_base/upto={base_upto}")
        parts.append(base.select(key, value, F.lit(base_upto).cast("bigint").alias("batch")))
    if batches is not None:
        recent = batches if base_upto is None else batches.where(F.col("batch") > base_upto)
        parts.append(recent.select(key, value, F.col("batch").cast("bigint")))
    if not parts:
        return empty
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(key).agg(F.max_by(value, "batch").cast(value_type).alias(value))


def _newest_complete(batches: DataFrame) -> int | None:
    """The number of the last batch before the newest one, if there is one."""
    newest = batches.agg(F.max("batch")).first()[0]
    return None if newest is None else batches.where(F.col("batch") < newest).agg(F.max("batch")).first()[0]


def compact_latest(spark: SparkSession, table: str, key: str, value: str,
                   value_type: str = "bigint", key_type: str = "string") -> int | None:
    """Fold every batch folder but the newest into one base of current values.

    The base ``<table>_base/upto=<n>`` is committed by the marker
    ``<table>_base_commit/upto=<n>``, written last; reads then skip all folded batch
    folders.  Safe to run while the stream is writing: the newest batch may be
    incomplete and stays separate, as do later ones.  Returns ``n``, or None when there is nothing to fold.
    """
    batches = read_parquet_or_none(spark, table)
    if batches is None:
        return None
    upto = _newest_complete(batches)
    base_upto = _latest_base(spark, table)
    if upto is None or (base_upto is not None and upto <= base_upto):
        return None
    parts = [batches.where(F.col("batch") <= upto).select(key, value, F.col("batch").cast("bigint"))]
    if base_upto is not None:
        base = spark.read.parquet(f"{table}_base/upto={base_upto}")
        parts.append(base.select(key, value, F.lit(base_upto).cast("bigint").alias("batch")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    current = rows.groupBy(key).agg(F.max_by(value, "batch").cast(value_type).alias(value))
    current.write.mode("errorifexists").parquet(f"{table}_base/upto={upto}")
    (spark.range(1).select(F.lit(upto).cast("bigint").alias("base"))
     .write.mode("errorifexists").parquet(f"{table}_base_commit/upto={upto}"))
    return upto


# ------------------------------------------------------------------ words

def start_word_count(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain word counts of the corpus files landing in ``landing``.

    The table under ``table`` is read with :func:`read_word_count`.
    """
    counts = word_counts(_source(spark, landing, CORPUS_FILE_SCHEMA, files_per_batch))
    return (counts.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(upsert_batches(table)).start())


def read_word_count(spark: SparkSession, table: str) -> DataFrame:
    """word, cnt: the counts kept by :func:`start_word_count`."""
    return read_latest(spark, table, "word", "cnt")


# --------------------------------------------------------------- activity

def start_actions_per_user(spark: SparkSession, log: Log, landing: str, table: str,
                           quarantine: str, checkpoint: str,
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain per-user action counts of the log lines landing in ``landing``.

    ``log`` is the full listing of the log, used only to locate its first line,
    which is never counted; it is located once, when the query starts.  One query
    reads each landed file once: every micro-batch classifies its lines, writes the
    bad ones with their reason under ``quarantine/batch=<id>`` and adds the per-user
    counts of the valid ones under ``table/batch=<id>``.  A replayed batch rewrites
    its own folders with the same rows.  The table is the sum of its batches (see
    :func:`read_actions_per_user` and :func:`compact_sums`).
    """
    at = locate_first_line(log)
    lines = _source(spark, landing, LOG_LINE_SCHEMA, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        # the classified lines feed two writes; keep them so each line is parsed once
        parsed = classify(drop_first_line(log, batch, mask=False, at=at)).persist()
        try:
            bad = F.col("reason").isNotNull()
            (parsed.where(bad).select("file_id", "line_no", "line", "reason")
             .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
            counts = parsed.where(~bad).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_actions"))
            counts.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        finally:
            parsed.unpersist()

    return (lines.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).start())


def read_actions_per_user(spark: SparkSession, table: str) -> DataFrame:
    """user_id, n_actions: the counts kept by :func:`start_actions_per_user`."""
    return read_sums(spark, table, "user_id", "n_actions")


def _start_quarantine(data: DataFrame, quarantine: str, checkpoint: str) -> StreamingQuery:
    bad = bad_lines(data).select("file_id", "line_no", "line", "reason")
    return (bad.writeStream.outputMode("append").format("parquet")
            .option("path", quarantine).option("checkpointLocation", checkpoint).start())


CHANGE_COLUMNS = ["user_id", "before", "after"]

#: Groups of users whose counts are kept together; each costs one Python call in a micro-batch.
USER_GROUPS = 512


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """user_id, n: actions of each user in a batch of rows, so a busy user sends few rows on."""
    for batch in batches:
        users, n = np.unique(batch.column(0).to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(users, pa.int64()), pa.array(n, pa.int64())], names=["user_id", "n"])


def _count_changes(key, batches, state):
    """Per user and micro-batch: the count before and after this batch's actions.

    The state of a group of users is their sorted ids and their counts.
    """
    users, counts = (np.frombuffer(x, np.int64) for x in (state.get if state.exists else (b"", b"")))
    rows = pd.concat(batches).groupby("user_id")["n"].sum()
    touched, added = rows.index.to_numpy(np.int64), rows.to_numpy(np.int64)
    place = np.searchsorted(users, touched)
    known = np.isin(touched, users)
    before = np.zeros(len(touched), np.int64)
    before[known] = counts[place[known]]
    after = before + added
    counts = counts.copy()
    counts[place[known]] = after[known]
    users, counts = (np.insert(old, place[~known], new[~known]) for old, new in ((users, touched), (counts, after)))
    state.update((users.tobytes(), counts.tobytes()))
    yield pd.DataFrame(dict(zip(CHANGE_COLUMNS, (touched, before, after))))


def start_activity_report(spark: SparkSession, log: Log, landing: str, folder: str,
                          checkpoint: str, files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Maintain the activity report of the log lines landing in ``landing``.

    Each user's count is kept in the state store, in groups of users; every micro-batch emits, for the
    users it touched, the count before and after it.  Those changes upsert the
    per-user table ``folder/users`` and become histogram deltas (+1 user at the new
    count, -1 at the old one) stored under ``folder/deltas/batch=<id>``; the report
    after a batch is the sum of all deltas, which has one row per action count.  So
    a batch costs in proportion to its own lines and the histogram; of the users seen so
    far it only copies 16 bytes each.  Bad lines go to ``folder/quarantine``.
    """
    at = locate_first_line(log)
    lines = _source(spark, landing, LOG_LINE_SCHEMA, files_per_batch)
    data = drop_first_line(log, lines, mask=False, at=at)
    keyed = user_keys(data).where(F.col("user_id").isNotNull())
    counted = (keyed.select("user_id").mapInArrow(_partial_counts, "user_id long, n long")
               .withColumn("users", F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS))))
    changes = counted.groupBy("users").applyInPandasWithState(
        _count_changes, "user_id long, before long, after long", "ids binary, counts binary",
        "update", GroupStateTimeout.NoTimeout)
    users = upsert_batches(f"{folder}/users")

    def write(batch: DataFrame, batch_id: int) -> None:
        # the changes feed two writes; keep them so the state update runs once
        batch = batch.persist()
        try:
            users(batch.select("user_id", F.col("after").alias("n_actions")), batch_id)
            moves = batch.select(F.inline(F.array(
                F.struct(F.col("after").alias("n_actions"), F.lit(1).cast("bigint").alias("d")),
                F.struct(F.col("before").alias("n_actions"), F.lit(-1).cast("bigint").alias("d")))))
            (moves.where(F.col("n_actions") > 0).groupBy("n_actions").agg(F.sum("d").alias("d"))
             .write.mode("overwrite").parquet(f"{folder}/deltas/batch={batch_id}"))
        finally:
            batch.unpersist()
        (_report_from_deltas(spark, folder)
         .write.mode("overwrite").parquet(f"{folder}/reports/batch={batch_id}"))

    counting = (changes.writeStream.outputMode("update")
                .option("checkpointLocation", f"{checkpoint}/report")
                .foreachBatch(write).start())
    return [counting, _start_quarantine(data, f"{folder}/quarantine", f"{checkpoint}/quarantine")]


def _summed_rows(spark: SparkSession, path: str, key: str, value: str,
                 upto: int | None = None) -> DataFrame | None:
    """key, value rows of an additive table: its latest base plus later batches."""
    parts = []
    base_upto = _latest_base(spark, path)
    if base_upto is not None:
        parts.append(spark.read.parquet(f"{path}_base/upto={base_upto}").select(key, value))
    batches = read_parquet_or_none(spark, path)
    if batches is not None:
        if base_upto is not None:
            batches = batches.where(F.col("batch") > base_upto)
        if upto is not None:
            batches = batches.where(F.col("batch") <= upto)
        parts.append(batches.select(key, value))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_sums(spark: SparkSession, path: str, key: str, value: str,
              key_type: str = "bigint") -> DataFrame:
    """key, value: the sum per key of an additive table written batch by batch."""
    rows = _summed_rows(spark, path, key, value)
    if rows is None:
        return spark.createDataFrame([], f"{key} {key_type}, {value} bigint")
    return rows.groupBy(key).agg(F.sum(value).cast("bigint").alias(value))


def compact_sums(spark: SparkSession, path: str, key: str, value: str) -> int | None:
    """Fold the batches of an additive table into one base, but for the newest.

    The newest batch may still be being written.

    The base ``<path>_base/upto=<n>`` holds one summed row per key and is committed
    by ``<path>_base_commit/upto=<n>``, written last; reads then skip the folded
    batches.  Returns ``n``, or None when there is nothing to fold.
    """
    batches = read_parquet_or_none(spark, path)
    if batches is None:
        return None
    upto = _newest_complete(batches)
    base_upto = _latest_base(spark, path)
    if upto is None or (base_upto is not None and upto <= base_upto):
        return None
    summed = _summed_rows(spark, path, key, value, upto).groupBy(key).agg(
        F.sum(value).cast("bigint").alias(value))
    summed.write.mode("errorifexists").parquet(f"{path}_base/upto={upto}")
    (spark.range(1).select(F.lit(upto).cast("bigint").alias("base"))
     .write.mode("errorifexists").parquet(f"{path}_base_commit/upto={upto}"))
    return upto


def _report_from_deltas(spark: SparkSession, folder: str) -> DataFrame:
    hist = (read_sums(spark, f"{folder}/deltas", "n_actions", "d").where(F.col("d") > 0)
            .select("n_actions", F.col("d").alias("n_users")))
    return report_lines(hist)


def compact_report(spark: SparkSession, folder: str) -> int | None:
    """Fold the histogram deltas written so far into one base (one row per count)."""
    return compact_sums(spark, f"{folder}/deltas", "n_actions", "d")


def read_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """ord, line of the latest report kept by :func:`start_activity_report`, by ord."""
    reports = read_parquet_or_none(spark, f"{folder}/reports")
    if reports is None:
        return _report_from_deltas(spark, folder)
    latest = reports.agg(F.max("batch")).scalar()
    return reports.where(F.col("batch") == latest).select("ord", "line").orderBy("ord")
