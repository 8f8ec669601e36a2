"""Word-count jobs over a small corpus built here, with odd files: a byte-order
mark, CR and CR LF terminators, no final terminator, an empty file, a copy, and
composed versus decomposed accents."""

import datetime

from pyspark.sql import functions as F

from tallyspark.plans.words import (
    corpus_lines,
    corpus_tokens,
    file_word_counts,
    token_totals,
    word_counts,
)
from tallyspark.operators.aggregates import sum_by_key

FILES = [
    (1, "c/a.txt", "\ufeffto be\r\nor  not\r\n"),
    (2, "c/b.txt", "\u00e9 e\u0301\r\r  \rlast"),
    (3, "c/empty.txt", ""),
    (4, "c/a (copy).txt", "\ufeffto be\r\nor  not\r\n"),
    (5, "c/c.txt", "\n\n a\tb  \n"),
]


def corpus(spark):
    day = datetime.datetime(2015, 5, 1)
    return spark.createDataFrame([(f, p, day, c) for f, p, c in FILES],
                                 "file_id long, path string, landed_at timestamp_ntz, content string")


def brute_tokens():
    out = []
    for fid, _, content in FILES:
        text = content[1:] if content.startswith("\ufeff") else content
        lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        if text == "" or text.endswith("\n") or text.endswith("\r"):
            lines = lines[:-1]
        for no, line in enumerate(lines, 1):
            if line == "":
                toks = [""]
            elif line.rstrip(" ") == "":
                toks = []
            else:
                toks = line.rstrip(" ").split(" ")
            out += [(fid, no, pos, t) for pos, t in enumerate(toks)]
    return out


def test_tokens_match_brute_force(spark):
    got = sorted(map(tuple, corpus_tokens(corpus(spark)).collect()))
    assert got == sorted(brute_tokens())


def test_word_counts_and_laws(spark):
    c = corpus(spark)
    toks = brute_tokens()
    want = {}
    for _, _, _, w in toks:
        want[w] = want.get(w, 0) + 1
    got = {r.word: r.cnt for r in word_counts(c).collect()}
    assert got == want
    assert got["\u00e9"] == 1 and got["e\u0301"] == 1
    per_file = file_word_counts(c)
    totals = {r.word: r.total for r in sum_by_key(per_file, "word", "cnt").collect()}
    assert totals == want
    copy = sorted((r.word, r.cnt) for r in per_file.where(F.col("file_id") == 4).collect())
    orig = sorted((r.word, r.cnt) for r in per_file.where(F.col("file_id") == 1).collect())
    assert copy == orig


def test_token_totals_include_empty_files(spark):
    c = corpus(spark)
    got = {r.file_id: (r.n_lines, r.n_tokens, r.n_empty) for r in token_totals(c).collect()}
    lines = {}
    for fid, no, _ in [tuple(r) for r in corpus_lines(c).collect()]:
        lines[fid] = lines.get(fid, 0) + 1
    want = {}
    for fid, _, _ in FILES:
        toks = [t for t in brute_tokens() if t[0] == fid]
        want[fid] = (lines.get(fid, 0), len(toks), sum(1 for t in toks if t[3] == ""))
    assert got == want
    assert got[3] == (0, 0, 0)
