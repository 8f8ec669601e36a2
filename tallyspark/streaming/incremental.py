"""Incremental jobs: merge the counts of newly landed files into a stored table.

Each run reads only the files it has not merged before (an anti-join of the input
listing against the store's merged-file list), counts them, and commits the
partial counts as a new run of a :class:`~tallyspark.streaming.stores.CountStore`.
A rerun over merged files finds nothing new and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.activity import valid_actions_per_user
from tallyspark.operators.lines import drop_first_line, locate_first_line
from tallyspark.operators.parse import bad_lines, user_keys
from tallyspark.plans.words import spread, word_counts
from tallyspark.sources.tables import Log
from tallyspark.streaming.stores import CountStore


def word_count_store(spark: SparkSession, root: str) -> CountStore:
    """The stored word counts under ``root``: word, cnt."""
    return CountStore(spark, root, key="word", key_type="string", value="cnt")


def actions_store(spark: SparkSession, root: str) -> CountStore:
    """The stored per-user action counts under ``root``: user_id, n_actions."""
    return CountStore(spark, root, key="user_id", key_type="bigint", value="n_actions")


def _only(df: DataFrame, new_files: DataFrame) -> DataFrame:
    return df.join(new_files, "file_id", "left_semi")


def merge_word_counts(store: CountStore, corpus: DataFrame) -> int | None:
    """Merge the word counts of the corpus files (rows of ``corpus``) not merged yet.

    Copies of a file have their own file_id and are counted again.
    """
    def count_new(new_files: DataFrame) -> DataFrame:
        return word_counts(spread(_only(corpus, new_files), scan=corpus)).withColumnRenamed("cnt", "n")

    return store.merge(corpus.select("file_id"), count_new)


def merge_actions(store: CountStore, log: Log, files: DataFrame) -> int | None:
    """Merge the per-user counts of the log files in ``files`` not merged yet.

    Bad data lines are left out of the counts and kept in the run's
    ``quarantine`` side output (file_id, line_no, line, reason).  The first line of
    the whole log is never counted, whichever run holds its file; it is located
    once per run.
    """
    at = locate_first_line(log)

    def data(new_files: DataFrame) -> DataFrame:
        return drop_first_line(log, _only(log.lines, new_files), mask=False, at=at)

    def count_new(new_files: DataFrame) -> DataFrame:
        return valid_actions_per_user(user_keys(data(new_files))).withColumnRenamed("n_actions", "n")

    def extras(new_files: DataFrame) -> dict[str, DataFrame]:
        quarantine = bad_lines(data(new_files)).select("file_id", "line_no", "line", "reason")
        return {"quarantine": quarantine}

    return store.merge(files.select("file_id"), count_new, extras)
