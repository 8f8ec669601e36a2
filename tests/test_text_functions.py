"""Line splitting and tokenizing on small rows built here, including odd ones."""

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.text import split_lines, tokens

TOKEN_CASES = [
    ("to be or to be", ["to", "be", "or", "to", "be"]),
    ("War war war,", ["War", "war", "war,"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("мир Мир", ["мир", "Мир"]),
    ("\t", ["\t"]),
    ("  a  b  ", ["", "", "a", "", "b"]),
    ("a b", ["a b"]),
    ("é é", ["é", "é"]),
]


def test_tokens_of_each_line(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(TOKEN_CASES)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", tokens("line").alias("t")).collect()}
    for i, (line, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, (line, got[i], want)


def test_tokens_match_java_split_rule_on_all_short_strings(spark):
    """Every string of up to five characters from {a, space, tab} against the rule:
    split on spaces, drop trailing empty strings, and an empty line is one empty token."""
    import itertools

    def java_like(s):
        if s == "":
            return [""]
        parts = s.split(" ")
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    strings = ["".join(p) for n in range(6) for p in itertools.product("a \t", repeat=n)]
    df = spark.createDataFrame([(s,) for s in strings], "line string")
    got = {r.line: r.t for r in df.select("line", tokens("line").alias("t")).collect()}
    assert len(got) == len(strings)
    for s in strings:
        assert got[s] == java_like(s), repr(s)


@pytest.mark.parametrize("content,want", [
    ("\ufeffa\r\nb\rc\n\nd\n", ["a", "b", "c", "", "d"]),
    ("", []),
    ("\n", [""]),
    ("a", ["a"]),
    ("a\r\n", ["a"]),
    ("a\r\r\n", ["a", ""]),
    ("\ufeff", []),
    ("\ufeff\ufeffx", ["\ufeffx"]),
    ("a\n\n", ["a", ""]),
    ("  \n\t", ["  ", "\t"]),
])
def test_split_lines(spark, content, want):
    got = spark.createDataFrame([(content,)], "c string").select(split_lines("c").alias("l")).first().l
    assert got == want


def test_nine_line_word_count_in_byte_order(spark):
    from tallyspark.operators.tokenize import count_words, tokenize
    lines = spark.createDataFrame([(1, i + 1, line) for i, (line, _) in enumerate(TOKEN_CASES[:9])],
                                  "file_id long, line_no long, line string")
    counts = count_words(tokenize(lines, with_pos=False)).orderBy("word")
    got = [[r.word, r.cnt] for r in counts.collect()]
    assert got == [["", 3], ["War", 1], ["a", 3], ["a\tb", 1], ["b", 1], ["be", 2], ["or", 1],
                   ["to", 2], ["war", 1], ["war,", 1], ["Мир", 1], ["мир", 1]]
    assert counts.agg(F.sum("cnt")).first()[0] == sum(len(t) for _, t in TOKEN_CASES[:9])
