"""Phrase search and collocations on small texts made up for the test."""

import random

import pytest

from tallyspark.plans import phrases


def plain_places(lines, phrase):
    words = phrase.rstrip(" ").split(" ")
    for file_id, line_no, line in lines:
        held = line.rstrip(" ").split(" ")
        for pos in range(len(held) - len(words) + 1):
            if held[pos:pos + len(words)] == words and (line.rstrip(" ") or not line):
                yield phrase, file_id, line_no, pos


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    r = random.Random(5)
    files = [(n, "\n".join(" ".join(r.choice(["a", "b", "ab", "é", "é", ""]) for _ in range(r.randrange(9)))
                           for _ in range(12))) for n in range(6)]
    df = spark.createDataFrame([*files, (8, ""), (9, "a a a a")], "file_id long, content string")
    dest = str(tmp_path_factory.mktemp("index") / "phrases")
    phrases.write_phrase_index(df, dest)
    lines = [(file_id, n, line) for file_id, text in [*files, (9, "a a a a")]
             for n, line in enumerate(text.removesuffix("\n").split("\n"), 1)]
    return spark.read.parquet(dest), lines


def test_places_match_a_plain_scan(spark, corpus):
    index, lines = corpus
    r = random.Random(6)
    wanted = {" ".join(r.choice(["a", "b", "ab", "é", ""]) for _ in range(r.randrange(1, 6))) for _ in range(80)}
    wanted = {p for p in wanted if p.rstrip(" ")} | {"a a", "a a a", "zzz", "a zzz b", "b a  "}
    df = spark.createDataFrame([(p,) for p in [*wanted, *wanted, None, "", "  "] if p != ""], "phrase string")
    found = sorted(map(tuple, phrases.find_phrases(index, df).collect()))
    assert found == sorted(place for p in wanted for place in plain_places(lines, p))


def test_no_phrases_and_no_files(spark, corpus, scratch):
    none = spark.createDataFrame([], "phrase string")
    assert phrases.find_phrases(corpus[0], none).collect() == []
    phrases.write_phrase_index(spark.createDataFrame([], "file_id long, content string"), f"{scratch}/empty")
    some = spark.createDataFrame([("a",), ("a b",)], "phrase string")
    assert phrases.find_phrases(spark.read.parquet(f"{scratch}/empty"), some).collect() == []


def test_only_pairs_that_chance_does_not_explain(spark):
    lines = ["new york"] * 6 + ["the the the"] * 30 + ["the york", "new the"] * 2 + ["", " x"]
    found = phrases.collocations(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {(r.first_word, r.second_word, r.n_pairs) for r in found} == {("new", "york", 6), ("the", "the", 60)}
    assert phrases.collocations(spark.createDataFrame([], "line string")).collect() == []
