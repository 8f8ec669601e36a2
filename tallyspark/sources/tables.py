"""Reading the job inputs from a folder of Parquet tables.

Each table is one Parquet dataset named ``<table>.parquet`` under a folder.  Only
the columns a job selects are read, and filters on them reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Log:
    """An action log stored as a listing of files and the lines of those files.

    ``files``: file_id, path, landed_at, exporter - one row per file; the input
    order of the log is path order.  ``lines``: file_id, line_no, line - one row per
    line; within a file, line_no gives the order.
    """

    files: DataFrame
    lines: DataFrame


def read_log(spark: SparkSession, tables_dir: str) -> Log:
    """The action log of a folder: tables ``log_files`` and ``log_lines``."""
    return Log(files=read_table(spark, tables_dir, "log_files"),
               lines=read_table(spark, tables_dir, "log_lines"))


def read_clean_log(spark: SparkSession, tables_dir: str) -> Log:
    """The log whose exporter takes bad lines out: ``clean_log_files`` and ``clean_log_lines``."""
    return Log(files=read_table(spark, tables_dir, "clean_log_files"),
               lines=read_table(spark, tables_dir, "clean_log_lines"))


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text corpus of a folder: table ``corpus_files``, one row per file."""
    return read_table(spark, tables_dir, "corpus_files")


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed activity reports of a folder: table ``report_lines``."""
    return read_table(spark, tables_dir, "report_lines")
