"""A stored count table kept up to date run by run, without rewriting it.

Layout under a root folder, all Parquet:

- ``counts/run=<n>/``  the partial counts (key, n) contributed by run n
- ``extra/<name>/run=<n>/``  side outputs of run n, such as quarantined lines
- ``files/run=<n>/``   the file ids run n merged; written last, it commits the run

A run counts only once its ``files`` folder exists, so a run that died halfway is
ignored and its folders are never read.

:meth:`CountStore.compact` folds all committed runs into one: it writes the summed
table and the merged file list under ``base/run=<n>/`` and commits with the marker
``base_commit/run=<n>/``; reads then combine only the latest base and the runs after
it, so their cost stays bounded however many runs came before.  Runs are numbered by their start time in
milliseconds, so a new run never reuses the folders of a dead one.  The
current table is the sum of the committed partial counts per key, which is what an
upsert of added counts leaves.  Runs never delete or rewrite earlier folders.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import broadcast_if_bounded, reliable_checkpoint
from tallyspark.sources.tables import read_parquet_or_none


class CountStore:
    """Per-key counts merged from files, each file at most once.

    ``key`` and ``value`` name the columns of the stored table, for example
    ``word``/``cnt`` or ``user_id``/``n_actions``.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, key_type: str, value: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.key_type = key_type
        self.value = value

    # -- reading
    def _latest_base(self) -> int | None:
        marks = read_parquet_or_none(self.spark, f"{self.root}/base_commit")
        if marks is None:
            return None
        return marks.agg(F.max("run")).first()[0]

    def _all_committed(self) -> DataFrame:
        files = read_parquet_or_none(self.spark, f"{self.root}/files")
        if files is None:
            return self.spark.createDataFrame([], "run bigint")
        return files.select(F.col("run").cast("bigint")).distinct()

    def committed_runs(self) -> DataFrame:
        """One row per committed run after the latest base: ``run``."""
        runs = self._all_committed()
        base = self._latest_base()
        return runs if base is None else runs.where(F.col("run") > base)

    def _next_run(self) -> int:
        """A run number above every committed run and base, from the clock when it can."""
        last = self._all_committed().agg(F.max("run")).first()[0]
        base = self._latest_base()
        floor = max(x for x in (last, base, -1) if x is not None) + 1
        return max(time.time_ns() // 1_000_000, floor)

    def _base(self, part: str) -> DataFrame | None:
        base = self._latest_base()
        if base is None:
            return None
        return self.spark.read.parquet(f"{self.root}/base/run={base}/{part}")

    def merged_files(self) -> DataFrame:
        """One row per merged file: ``file_id``."""
        files = read_parquet_or_none(self.spark, f"{self.root}/files")
        recent = (self.spark.createDataFrame([], "file_id bigint") if files is None
                  else self._committed(files).select("file_id"))
        base = self._base("files")
        return recent if base is None else base.select("file_id").unionByName(recent)

    def _committed(self, df: DataFrame) -> DataFrame:
        runs = self.committed_runs()
        return df.join(broadcast_if_bounded(runs, runs.count()), "run", "left_semi")

    def table(self) -> DataFrame:
        """The stored table: key and value, the sum of all committed partial counts."""
        counts = read_parquet_or_none(self.spark, f"{self.root}/counts")
        parts = [] if counts is None else [self._committed(counts).select(self.key, "n")]
        base = self._base("counts")
        if base is not None:
            parts.append(base.select(self.key, F.col(self.value).alias("n")))
        if not parts:
            return self.spark.createDataFrame([], f"{self.key} {self.key_type}, {self.value} bigint")
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return rows.groupBy(self.key).agg(F.sum("n").cast("bigint").alias(self.value))

    def compact(self) -> int | None:
        """Fold the latest base and all runs after it into a new base.

        Returns the new base number, or None when there is nothing to fold.  The
        folded runs stay on disk but are no longer read.
        """
        if self.committed_runs().isEmpty():
            return None
        run = self._next_run()
        self.table().write.mode("errorifexists").parquet(f"{self.root}/base/run={run}/counts")
        self.merged_files().write.mode("errorifexists").parquet(f"{self.root}/base/run={run}/files")
        (self.spark.range(1).select(F.lit(run).cast("bigint").alias("base"))
         .write.mode("errorifexists").parquet(f"{self.root}/base_commit/run={run}"))
        return run

    def extra(self, name: str) -> DataFrame | None:
        """A side output of every committed run, folded or not; None when none wrote one."""
        df = read_parquet_or_none(self.spark, f"{self.root}/extra/{name}")
        if df is None:
            return None
        runs = self._all_committed()
        return df.join(broadcast_if_bounded(runs, runs.count()), "run", "left_semi").drop("run")

    # -- writing
    def merge(self, files: DataFrame,
              count_new: Callable[[DataFrame], DataFrame],
              extras: Callable[[DataFrame], dict[str, DataFrame]] | None = None) -> int | None:
        """Merge the files of ``files`` (a DataFrame with ``file_id``) not merged before.

        ``count_new`` maps the new file ids to partial counts (key, n); ``extras``
        may map them to side outputs.  Both receive the new file ids with a
        broadcast hint when their counted number allows it.  Returns the committed
        run number, or None when every file was merged already, in which case
        nothing is written.
        """
        merged = self.merged_files()
        new_files = reliable_checkpoint(files.select("file_id").distinct().join(merged, "file_id", "left_anti"))
        n_new = new_files.count()
        if n_new == 0:
            return None
        new_files = broadcast_if_bounded(new_files, n_new)
        run = self._next_run()
        partial = count_new(new_files).select(F.col(self.key), F.col("n").cast("bigint"))
        partial.write.mode("errorifexists").parquet(f"{self.root}/counts/run={run}")
        for name, df in (extras(new_files) if extras else {}).items():
            df.write.mode("errorifexists").parquet(f"{self.root}/extra/{name}/run={run}")
        new_files.write.mode("errorifexists").parquet(f"{self.root}/files/run={run}")
        return run
