"""Grouping of spelling variants: words that are one edit away from a far commoner word.

A word's letters, each with its number of occurrences, form a binary vector.  One inserted,
deleted or replaced letter changes at most two of its bits, so the letters are dealt into
parts, and what is left after dropping as many parts as bits may differ is a signature: words
one edit apart share at least one.  They also share either their first or their last half,
whose text joins the signature and keeps common letter sets from meeting in one group.  An
equi-join on signatures finds the candidates, and the edit distance verifies each.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import reliable_checkpoint

#: A word: letters of the Latin alphabet, with accented ones up to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]+"

#: Shortest words that are compared, and fewest occurrences of a word.
LEAST_LETTERS, LEAST_COUNT = 6, 5

#: A word stands for its near words that occur at most one RATIO-th as often.
RATIO = 5

#: Parts that the letters are dealt into, where two bits of the vector may differ and where one may.
PARTS = {2: 4, 1: 3}


def words_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each word of each text, with A-Z in lower case, in a new column ``word``.

    The text column is left out, other columns pass through (but for one named ``word``).  A
    null text has no words.
    """
    keep = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "word")]
    lower = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(*keep, F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def common_words(words: DataFrame, letters: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of every word with at least so many letters and occurrences."""
    return (words.where(F.length("word") >= letters).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= count))


def _signatures(word: Column, span: Column, bits: int) -> Column:
    """Signatures of a word for partners with which it may differ in ``bits`` bits.

    ``span`` is the length of the shorter one of the two words.
    """
    parts = PARTS[bits]
    letters = F.array_sort(F.split(word, ""))

    def without(dropped: tuple[int, ...]) -> Column:
        return F.array_join(F.filter(letters, lambda c: ~F.pmod(F.ascii(c), F.lit(parts)).isin(*dropped)), "")

    kept = [without(dropped) for dropped in combinations(range(parts), bits)]
    half = F.floor(span / 2).cast("int")
    halves = [F.substring(word, F.lit(1), half), F.substring(word, F.length(word) - span + half + 1, span)]
    return F.array(*(F.xxhash64(F.lit(side), span, text, F.lit(part), rest)
                     for side, text in enumerate(halves) for part, rest in enumerate(kept)))


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two distinct words one edit apart, both ways round.

    ``words`` has one row for each word, with its count ``n``.
    """
    def keyed(span: Column, bits: int, word: str, n: str) -> DataFrame:
        return words.select(F.explode(_signatures(F.col("word"), span, bits)).alias("signature"),
                            F.col("word").alias(word), F.col("n").alias(n))

    length = F.length("word")
    one_edit = F.levenshtein("word", "near", 1) == 1
    replaced = keyed(length, 2, "word", "n").join(keyed(length, 2, "near", "near_n"), "signature").where(
        (F.col("word") < F.col("near")) & one_edit)
    inserted = keyed(length, 1, "word", "n").join(keyed(length - 1, 1, "near", "near_n"), "signature").where(one_edit)
    # two words may share several signatures
    pairs = replaced.unionByName(inserted).groupBy("word", "near").agg(F.first("n").alias("n"), F.first("near_n").alias("near_n"))
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                            F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the end of each chain of forms.

    Each step follows twice as many links as the one before.  Counts grow along a chain, so
    it has an end, after a number of links that grows with the logarithm of the corpus.
    """
    roots = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = reliable_checkpoint(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return roots


def variant_forms(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """What each word most likely is a variant of.

    ``words`` has the columns word, distinct and not null, and n, its occurrences; others are
    ignored.  Returns word, form, root, n, n_near, form_n for each: ``form`` is the commonest
    of the ``n_near`` words one edit away (the first in code-point order among equals), if it
    occurs at least ``ratio`` times as often, else null.  ``root`` follows forms to the last
    one and is the word itself if it has none.  No words give no rows.
    """
    words = reliable_checkpoint(words.select("word", F.col("n").cast("long").alias("n")))
    best = near_pairs(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    common_enough = -F.col("best.minus") >= ratio * F.col("n")
    found = reliable_checkpoint(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common_enough, F.col("best.near")).alias("form"),
        F.when(common_enough, -F.col("best.minus")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
