"""Writing results as text part files, guarding destinations, and reading written
files back with the position of every line.

Key/value text is ``key<TAB>value`` per line, unquoted and unescaped, written with
Spark's text writer (the CSV writer would quote empty keys and keys with tabs).
Writes replace the destination folder: the old folder is removed first, as a rerun
of the job must leave only its own output.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.fields import kv_line
from tallyspark.functions.text import BOM
from tallyspark.operators.aggregates import running_offsets
from tallyspark.session import broadcast_if_bounded, reliable_checkpoint


def _location(spark: SparkSession, path: str, encoded: bool = False) -> str:
    """The absolute path part of a path or URI, without ``..``, for comparing locations.

    The file system resolves relative paths.  Scheme and authority are dropped: refusing too
    much is the safe side of this check.  ``encoded`` says that ``path`` is a URI as Spark
    lists input files, with ``%20`` for a space.
    """
    jvm = spark._jvm
    found = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if encoded else path)
    if not found.isAbsolute():
        found = found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found)
    return found.toUri().normalize().getPath().rstrip("/") or "/"


def guard_destination(dest: str, *inputs: DataFrame) -> None:
    """Refuse a destination folder that holds, or is, a file any input reads.

    Overwriting a folder that the same job reads would delete the input before it
    is read, so such a write fails before anything is removed.
    """
    for df in inputs:
        spark = df.sparkSession
        target = _location(spark, dest)
        files = df.inputFiles()
        name = target.rpartition("/")[2]
        for folder in {f.rpartition("/")[0] for f in files}:
            source = _location(spark, folder, encoded=True) if folder.partition(":")[2].strip("/") else "/"
            if f"{source}/".startswith(f"{target.rstrip('/')}/"):
                raise ValueError(f"refusing to write to {dest}: it holds input files in {source}")
            if source == target.rpartition("/")[0] and any(
                    _location(spark, f, encoded=True) == target for f in files if unquote(f).endswith(f"/{name}")):
                raise ValueError(f"refusing to write to {dest}: it is an input file")


def _checked_text(value: Column, what: str) -> Column:
    bad = value.isNull() | value.contains("\n") | value.contains("\r")
    return F.when(~bad, value).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is NULL or holds a line break: "),
                               F.coalesce(F.substring(value, 1, 200), F.lit("NULL")))))


def _write_text(line: Column, df: DataFrame, dest: str) -> None:
    """Write ``line`` of every row to the text folder ``dest``.

    Readers drop one byte-order mark at the start of a file.  A first line that begins with
    that character gets a second one, so that reading returns it as it was.
    """
    first_of_file = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    rows = df.select(line.alias("value"))
    marked = F.when(first_of_file & F.col("value").startswith(BOM), F.concat(F.lit(BOM), "value"))
    rows.select(F.coalesce(marked, "value").alias("value")).write.mode("overwrite").text(dest)


def write_lines(lines: DataFrame, dest: str, column: str = "line",
                guard: tuple[DataFrame, ...] = ()) -> None:
    """Write one text line per row to ``dest``, replacing what was there."""
    guard_destination(dest, lines, *guard)
    _write_text(F.col(column), lines, dest)


def kv_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``line`` = key<TAB>value per row; a NULL key, or one with a line break, fails."""
    return df.select(kv_line(_checked_text(F.col(key), "key"), F.col(value)).alias("line"))


def write_kv_text(df: DataFrame, key: str, value: str, dest: str,
                  sort: bool = False, guard: tuple[DataFrame, ...] = ()) -> None:
    """Write ``key<TAB>value`` part files to ``dest``, replacing the folder.

    With ``sort``, rows are range-partitioned and sorted by ``key`` (numbers
    numerically, strings by UTF-8 bytes), so the part files read in name order
    are in key order.
    """
    guard_destination(dest, df, *guard)
    rows = df.orderBy(key) if sort else df
    _write_text(F.col("line"), kv_lines(rows, key, value), dest)


def read_indexed_text(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text part files under ``path`` with its position.

    Returns idx and line: idx counts from 0 over the files in name order and,
    within each file, from its start.  Lines are numbered without sorting them:
    each split of each file is counted once, the counts are turned into offsets
    over the (few) splits, and each line adds its place inside its split.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = raw.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    blocks = reliable_checkpoint(blocks)
    n_blocks = blocks.count()
    blocks = running_offsets(blocks, ["_file", "_block"], "_n", "_offset", n_rows=n_blocks)
    lookup = broadcast_if_bounded(blocks.select("_file", "_block", "_offset", "_first"), n_blocks,
                                  row_bytes=256)
    return raw.join(lookup, ["_file", "_block"]).select(
        (F.col("_offset") + F.col("_id") - F.col("_first")).alias("idx"), "line")
