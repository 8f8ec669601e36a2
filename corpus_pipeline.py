"""From raw documents to training batches.

Five stages, each over all that the one before it kept: drop documents of low quality,
remove repeated lines, keep one of each group of near duplicates, blank out secrets, and
pack what is left into batches.  Each stage takes (spark, docs, tables_dir) and returns a
DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import line_dedup, packing, quality, secret_scan, simhash
from tallyspark.llm.tables import read_table
from tallyspark.session import reliable_checkpoint, work_dir


def recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier, learnt from the labels, does not reject."""
    return quality.keep_good(docs, quality.fit_on_tables(spark, tables_dir, docs))


def fresh_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier one; those left without text go."""
    return recounted(line_dedup.drop_repeated_lines(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most two bits."""
    return simhash.one_of_each_group(docs, words=3, radius=2)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts blanked out."""
    return recounted(secret_scan.redact(docs, secret_scan.fit(docs)))


def batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ranges of all documents, packed into training batches."""
    return packing.pack(reliable_checkpoint(packing.with_lengths(docs)))


STAGES = [
    ("quality", good_documents),
    ("lines", fresh_lines),
    ("near_duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("packing", batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn; what each returns is written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
