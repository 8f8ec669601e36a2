"""Text inputs: files stored as table rows, and folders of text files.

A corpus table holds whole files (``file_id``, ``content``); its lines are cut
with Spark expressions, so each file is split by the task that reads its row.
Folders of plain text are read with Spark's text source, either as a corpus (one
row per file) or as a log (one row per line with its file and line number), so the
jobs run the same over raw files as over tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.fields import kv_key, kv_value
from tallyspark.functions.text import drop_last, ends_a_line, line_parts, strip_bom
from tallyspark.session import broadcast_if_bounded, reliable_checkpoint
from tallyspark.sources.tables import Log


def file_lines(files: DataFrame, content: str = "content", keep: tuple[str, ...] = ("file_id",),
               positions: bool = True) -> DataFrame:
    """One row per line of each stored file: the ``keep`` columns, line_no, line.

    line_no counts from 1 within the file (left out without ``positions``).  Lines
    follow :func:`tallyspark.functions.text.split_lines`: one leading byte-order
    mark is dropped, CR LF, CR and LF end lines, a final terminator adds no line
    and an empty file has none.  Each step is its own projection, so a file is
    split once and never copied whole; only ``keep`` and ``content`` are read.
    """
    keep = list(keep)
    text = files.select(*keep, strip_bom(content).alias("_text"))
    parts = text.select(*keep, line_parts("_text").alias("_parts"), ends_a_line("_text").alias("_drop"))
    lines = drop_last("_parts", "_drop")
    if not positions:
        return parts.select(*keep, F.explode(lines).alias("line"))
    return parts.select(*keep, F.posexplode(lines).alias("pos", "line")).select(
        *keep, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``: one ``line`` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as a corpus table: file_id, path, landed_at, content.

    Each file is one row with its whole text (``wholetext``), so terminators and a
    byte-order mark reach :func:`file_lines` untouched.  file_id is a 64-bit hash of
    the path and landed_at the file's modification time.  Spark's file scan skips
    zero-byte files, so they get no row (they hold no lines either).
    """
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("content"),
    )


def read_text_log(spark: SparkSession, path: str) -> Log:
    """Tab-separated log files under ``path`` as a :class:`Log` of files and lines.

    Every line gets its file (file_id, a 64-bit hash of the path) and its line_no
    from 1 within the file.  Lines are numbered without sorting: each split of a
    file is counted once, the counts of earlier splits of the same file give the
    split's offset, and each line adds its place inside the split.  The small table
    of splits is checkpointed so the numbering holds across retries.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        # the scan gives an encoded URI, whose order differs from that of the path
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = reliable_checkpoint(raw.groupBy("path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"), F.max("_modified").alias("_modified")))
    n_blocks = blocks.count()
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    lookup = broadcast_if_bounded(offsets, n_blocks, row_bytes=256)
    lines = raw.join(lookup, ["path", "_block"]).select(
        F.xxhash64("path").alias("file_id"),
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "line")
    files = blocks.groupBy("path").agg(F.max("_modified").alias("_modified")).select(
        F.xxhash64("path").alias("file_id"), "path",
        F.col("_modified").cast("timestamp_ntz").alias("landed_at"),
        F.lit(None).cast("string").alias("exporter"))
    return Log(files=files, lines=lines)


def read_kv_text(spark: SparkSession, path: str, key: str = "word",
                 value: str = "cnt") -> DataFrame:
    """Key/value text part files read back as typed columns.

    Each line splits at its last tab: the text before it is the key (it may be
    empty or hold tabs), the text after it the value as BIGINT.  A line without a
    tab, or with a value that is not a number, fails the query.
    """
    line = F.col("value")
    raw = kv_value(line)
    number = raw.try_cast("bigint")
    checked = F.when(raw.rlike(r"\A[0-9]+\z") & number.isNotNull(), number).otherwise(
        F.raise_error(F.concat(F.lit("not a key<TAB>count line: "), F.substring(line, 1, 200))).cast("bigint"))
    return spark.read.text(path).select(kv_key(line).alias(key), checked.alias(value))
