"""Input order of a log stored as files and lines: the first line, its removal,
and gap-free line numbers.

The input order of a log is the path order of its files, then ``line_no`` within a
file.  These operators do not sort the log: each aggregates it down to one row per
file, orders those rows, and maps the result back onto the lines.  The one
exception is numbering the lines of files whose line numbers have gaps, which
range-partitions just those lines so that no file lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.aggregates import global_positions, running_offsets
from tallyspark.session import broadcast_if_bounded, reliable_checkpoint
from tallyspark.sources.tables import Log

#: Files at the head of the listing among which the first line is looked for at first.
PROBED_FILES = 8


def file_stats(log: Log) -> DataFrame:
    """One row per file that has lines: file_id, path, n_lines, min_no, max_no.

    A partial aggregate over two narrow columns of the lines, then a join of two
    tables of one row per file each.
    """
    per_file = log.lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_no").alias("min_no"),
        F.max("line_no").alias("max_no"),
    )
    return per_file.join(log.files.select("file_id", "path"), "file_id")


def first_line(log: Log) -> DataFrame:
    """A one-row DataFrame: file_id and line_no of the first line of the log.

    Both are NULL when the log has no lines.  Only files that hold lines compete,
    so an empty first file is skipped.
    """
    per_file = log.lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    first = per_file.join(log.files.select("file_id", "path"), "file_id").agg(
        F.min(F.struct("path", "file_id", "line_no")).alias("first"))
    return first.select(F.col("first.file_id").alias("file_id"),
                        F.col("first.line_no").alias("line_no"))


def is_first_line(log: Log, at: tuple[int, int] | None = None) -> Column:
    """A predicate on line rows: true only for the first line of the log.

    The first line is located once, when the query is built, so the predicate is a plain
    comparison per row with no join.  Long-running jobs (streams, repeated incremental runs)
    pass ``at`` = (file_id, line_no), found earlier with :func:`locate_first_line`.
    """
    file_id, line_no = locate_first_line(log) if at is None else at
    if file_id is None:
        return F.lit(False)
    hit = (F.col("file_id") == F.lit(file_id)) & (F.col("line_no") == F.lit(line_no))
    return F.coalesce(hit, F.lit(False))


def locate_first_line(log: Log) -> tuple[int | None, int | None]:
    """(file_id, line_no) of the first line of the log; (None, None) when it has none.

    The first line lies in the first file, by path, that holds lines.  A few files at the
    head of the listing are probed with a filter on their ids that reaches the Parquet scan;
    only when none of them holds a line is the whole log aggregated.
    """
    head = [r.file_id for r in log.files.orderBy("path", "file_id").select("file_id").limit(PROBED_FILES).collect()]
    only = F.col("file_id").isin(head)
    for part in (Log(files=log.files.where(only), lines=log.lines.where(only)), log):
        row = first_line(part).first()
        if row is not None and row.file_id is not None:
            return row.file_id, row.line_no
    return None, None


def drop_first_line(log: Log, lines: DataFrame | None = None, mask: bool = True,
                    at: tuple[int, int] | None = None) -> DataFrame:
    """All lines but the first of the whole log: file_id, line_no, line.

    With ``mask`` (the default) the dropped line is also masked to NULL, so a
    filter that a caller adds later, and that the optimizer may evaluate before
    the removal, still never sees its text; strict parsing relies on it.  Without
    it the plan is a single filter, which suits lenient parsing.  Header-like
    lines elsewhere stay.  ``lines`` may be a subset of the log's lines (for
    example those of newly landed files); the first line is still the first of the
    whole log, given by ``at`` when already located (see :func:`is_first_line`).
    """
    first = is_first_line(log, at)
    source = log.lines if lines is None else lines
    if not mask:
        return source.where(~first).select("file_id", "line_no", "line")
    return (
        source
        .select("file_id", "line_no",
                F.when(first, F.lit(None).cast("string")).otherwise(F.col("line")).alias("line"),
                first.alias("_first"))
        .where(~F.col("_first"))
        .drop("_first")
    )


def line_index(log: Log) -> DataFrame:
    """Every line of the log with ``idx``, its position from 0 in input order.

    Returns idx, file_id, line_no and line.  Per-file line counts (one row per
    file, checkpointed) give each file's offset by a running sum in path order.  In
    a file whose line numbers have no gaps a line's position is
    ``line_no - min(line_no)``, so those lines are never sorted or shuffled.  Lines
    of files with gaps, if any, are numbered by a range-partitioned global sort,
    which spreads even a very large file over many tasks.
    """
    stats = reliable_checkpoint(file_stats(log).withColumn(
        "dense", F.col("max_no") - F.col("min_no") + 1 == F.col("n_lines")))
    n_files = stats.count()
    stats = reliable_checkpoint(running_offsets(stats, ["path", "file_id"], "n_lines", "offset", n_rows=n_files))
    gappy = stats.where(~F.col("dense"))
    n_gappy = gappy.count()
    dense_lookup = broadcast_if_bounded(
        stats.where(F.col("dense")).select("file_id", "offset", "min_no"), n_files)
    dense = log.lines.join(dense_lookup, "file_id").select(
        (F.col("offset") + F.col("line_no") - F.col("min_no")).alias("idx"), "file_id", "line_no", "line")
    if n_gappy == 0:
        return dense
    gappy_lookup = broadcast_if_bounded(gappy.select("file_id", "path", "offset"), n_gappy, row_bytes=256)
    ranked = global_positions(log.lines.join(gappy_lookup, "file_id"), ["path", "line_no"], "_pos")
    # a line's place inside its file is its rank minus the rank of the file's first line
    first_pos = ranked.groupBy("file_id").agg(F.min("_pos").alias("_start"))
    gaps = ranked.join(broadcast_if_bounded(first_pos, n_gappy), "file_id").select(
        (F.col("offset") + F.col("_pos") - F.col("_start")).alias("idx"), "file_id", "line_no", "line")
    return dense.unionByName(gaps)
