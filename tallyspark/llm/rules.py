"""Quality rules: plain text counts and a language score, as DataFrame expressions only.

The score compares two multinomial models over hashed words and word pairs: one of trusted
documents and one of the whole corpus.  A text's score is its log-likelihood ratio divided
by the number of its n-grams, so texts of any length share one threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import free_name, read_table
from tallyspark.session import broadcast_if_bounded

#: White space, as characters and as a pattern for what separates words.
SPACE, GAP = " \t\n\x0b\x0c\r", "[ \\t-\\r]+"

SYMBOL = "[#*$%&|<>]"

#: Words in a window whose repetition counts.
WINDOW = 5

#: Rules: a text fails with fewer words, or a larger percentage of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 10, 20

#: Hash buckets of the two models, and the score below which a text is dropped.
BUCKETS, THRESHOLD = 1 << 16, -0.25


def words(text: Column) -> Column:
    """The words of a text; none for a null one."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, GAP))


def bucket(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")


def text_counts(df: DataFrame, text_col: str, prefix: str) -> DataFrame:
    """Add the columns words, word_chars, n_symbols, n_dup_lines and n_repeat_words, after ``prefix``."""
    p = prefix
    lines = F.filter(F.split(text_col, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    df = df.withColumn(f"{p}words", words(F.col(text_col)))
    word = F.col(f"{p}words")
    windows = F.when(F.size(word) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(word) - WINDOW), lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(WINDOW)])))
    df = df.withColumns({f"{p}windows": windows, f"{p}lines": lines})
    window = F.col(f"{p}windows")
    repeats = F.size(F.array_distinct(window)) < F.size(window)
    df = df.withColumn(f"{p}sorted", F.when(repeats, F.array_sort(
        F.transform(window, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    order = F.col(f"{p}sorted")
    again = F.filter(order, lambda x, n: (x["h"] == F.get(order, n - 1)["h"]).eqNullSafe(True)
                     | (x["h"] == F.get(order, n + 1)["h"]).eqNullSafe(True))
    covered = F.aggregate(
        F.array_sort(F.transform(again, lambda x: x["i"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
        lambda a, i: F.struct(i.alias("last"), (a["total"] + F.least(F.lit(WINDOW), i - a["last"])).alias("total")),
        lambda a: a["total"])
    return df.withColumns({
        f"{p}word_chars": F.length(F.array_join(word, "")).cast("long"),
        f"{p}n_symbols": F.coalesce(F.regexp_count(text_col, F.lit(SYMBOL)), F.lit(0)).cast("long"),
        f"{p}n_dup_lines": F.coalesce(F.size(f"{p}lines") - F.size(F.array_distinct(f"{p}lines")), F.lit(0)).cast("long"),
        f"{p}n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop(f"{p}windows", f"{p}lines", f"{p}sorted")


def bucket_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """How often the words and word pairs of all texts fall into each hash bucket: (bucket, n).

    The last word of a text has no pair and counts twice.
    """
    listed = texts.select(words(F.col(text_col)).alias("w"))
    following = F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0)))
    pairs = listed.select(F.explode(F.arrays_zip(F.col("w").alias("a"), following.alias("b"))).alias("z"))
    grams = pairs.select(F.explode(F.array(bucket(F.col("z.a")), bucket(F.col("z.a"), F.col("z.b")))).alias("bucket"))
    return grams.groupBy("bucket").agg(F.count("*").alias("n"))


def weights(corpus: DataFrame, trusted: DataFrame, text_col: str = "text") -> DataFrame:
    """One row with an array of each bucket's log-likelihood ratio, trusted over corpus.

    Both models are smoothed by one count for each bucket, so their size is fixed.
    """
    spark = corpus.sparkSession
    both = [bucket_counts(df, text_col).select("bucket", F.lit(i).alias("side"), "n")
            for i, df in enumerate((corpus, trusted))]
    every = spark.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"), F.lit(0).alias("side"), F.lit(0).cast("long").alias("n"))
    counts = (reduce(DataFrame.union, [*both, every]).groupBy("bucket")
              .agg(*[(F.sum(F.when(F.col("side") == i, F.col("n")).otherwise(0)) + 1).alias(f"n{i}") for i in (0, 1)]))
    listed = counts.agg(F.array_sort(F.collect_list(F.struct("bucket", "n0", "n1"))).alias("c"),
                        F.sum("n0").alias("all0"), F.sum("n1").alias("all1"))
    return listed.select(F.transform(
        "c", lambda x: F.log(x["n1"] / F.col("all1")) - F.log(x["n0"] / F.col("all0"))).alias("weights"))


def judge(df: DataFrame, corpus: DataFrame, trusted: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts, the language score and the verdict to every row.

    New columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    score and kept; columns of ``df`` with such names are replaced.  A text fails the rules
    with under 10 words or with over 20% of its words in five-word windows that occur twice
    or more; it is kept if it doesn't and its score is at least the threshold.  Null and
    empty texts have no words and fail.  ``corpus`` and ``trusted`` need the text column; an
    empty trusted table gives scores near zero.
    """
    p = free_name(df, "judged_")
    counted = text_counts(df, text_col, p)
    word, ratio = F.col(f"{p}words"), weights(corpus, trusted, text_col).scalar()
    counted = counted.withColumn(f"{p}weights", ratio)
    total = F.aggregate(F.sequence(F.lit(0), F.size(word) - 1), F.lit(0.0), lambda a, i: a
                        + F.get(f"{p}weights", bucket(F.get(word, i)))
                        + F.get(f"{p}weights", bucket(F.get(word, i), F.get(word, i + 1))))
    n, repeated = F.size(word), F.col(f"{p}n_repeat_words")
    failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n)
    judged = counted.withColumn(f"{p}score", F.when(n > 0, total / (2 * n)).otherwise(0.0))
    names = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    added = {"n_words": n.cast("long"), **{c: F.col(p + c) for c in names}, "base_failed": failed,
             "score": F.col(f"{p}score"), "kept": ~failed & (F.col(f"{p}score") >= THRESHOLD)}
    return judged.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in added],
                         *[value.alias(name) for name, value in added.items()])


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents labelled as good."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id")
    return docs.join(broadcast_if_bounded(good, good.count()), "doc_id", "left_semi")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and verdict of every document, against the documents labelled as good."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    trusted = trusted_documents(docs, read_table(spark, tables_dir, "labels"))
    return judge(docs, docs, trusted).drop("text")
