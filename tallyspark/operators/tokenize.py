"""Tokenizing lines and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import tokens


def tokenize(lines: DataFrame, with_pos: bool = True) -> DataFrame:
    """One row per token occurrence of each line.

    Keeps every input column but ``line`` and adds ``pos`` (the token's place in
    its line, from 0; only when ``with_pos``) and ``word``.  Tokens follow
    :func:`tallyspark.functions.text.tokens`.
    """
    keep = [c for c in lines.columns if c != "line"]
    if with_pos:
        return lines.select(*keep, F.posexplode(tokens("line")).alias("pos", "word")).select(
            *keep, F.col("pos").cast("bigint").alias("pos"), "word")
    return lines.select(*keep, F.explode(tokens("line")).alias("word"))


def count_words(token_rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``cnt`` per word (and per ``by`` columns): the number of its occurrences."""
    return token_rows.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))
