"""Jobs over raw text files: a tab-separated log and a corpus written here.

The log lines are made up for the tests (a header, repeats, an empty timestamp, a
stray quote, extra fields and several spellings of one user key).
"""

import os

from pyspark.sql import functions as F

from tallyspark.operators import activity as act
from tallyspark.operators.lines import line_index
from tallyspark.plans.activity import strict_actions
from tallyspark.plans.words import count_text, word_counts
from tallyspark.sources.text import read_text_corpus, read_text_log
from tests.test_log import LINES


def write(folder, name, text, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_tsv_log_over_two_files(spark, scratch):
    folder = os.path.join(scratch, "log")
    write(folder, "part-0.tsv", "\n".join(LINES[:3]) + "\n")
    write(folder, "part-1.tsv", "\n".join(LINES[3:]) + "\n")
    log = read_text_log(spark, folder)
    per_user = act.actions_per_user(strict_actions(log))
    assert sorted(map(tuple, per_user.collect())) == [(-9, 1), (7, 3), (8, 2), (10, 1)]
    report = [r.line for r in act.report_lines(act.activity_histogram(per_user)).collect()]
    assert report == ["uniq users 4", "sessions sizes distrib:", "1\t2", "2\t1", "3\t1"]


def test_line_numbers_hold_across_splits(spark, scratch):
    folder = os.path.join(scratch, "big")
    sizes = {"a.tsv": 2500, "b.tsv": 40, "c.tsv": 1700}
    for name, n in sizes.items():
        write(folder, name, "".join(f"{name}\t{i}\t{i % 13}\n" for i in range(1, n + 1)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        log = read_text_log(spark, folder)
        rows = log.lines.join(log.files, "file_id").select("path", "line_no", "line").collect()
        for r in rows:
            name, pos, _ = r.line.split("\t")
            assert r.path.endswith(name) and int(pos) == r.line_no
        assert len(rows) == sum(sizes.values())
        idx = sorted((r.idx, r.line) for r in line_index(log).collect())
        want = [f"{name}\t{i}\t{i % 13}" for name in sorted(sizes) for i in range(1, sizes[name] + 1)]
        assert [line for _, line in idx] == want and [i for i, _ in idx] == list(range(len(want)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_text_corpus_keeps_terminators_and_marks(spark, scratch):
    folder = os.path.join(scratch, "corpus")
    write(folder, "a.txt", "\ufeffto be\r\nor  not\r\n")
    write(folder, "b.txt", "to\rbe\n\n")
    write(folder, "empty.txt", "")
    corpus = read_text_corpus(spark, folder)
    got = {r.word: r.cnt for r in word_counts(corpus).collect()}
    assert got == {"to": 2, "be": 2, "or": 1, "": 2, "not": 1}
    # one row per file with its whole text; zero-byte files are skipped by the
    # file scan, and they hold no lines
    assert corpus.count() == 2
    assert corpus.where(F.col("content").endswith("\r\n")).count() == 1
    assert corpus.where(F.col("content").startswith("\ufeff")).count() == 1


def test_log_files_are_ordered_by_their_true_path(spark, scratch):
    folder = os.path.join(scratch, "odd names")
    for name in ("a!b.tsv", "a b.tsv", "a+b%20.tsv"):
        write(folder, name, f"{name}\n")
    rows = line_index(read_text_log(spark, folder)).orderBy("idx").collect()
    assert [r.line for r in rows] == ["a b.tsv", "a!b.tsv", "a+b%20.tsv"]


def test_one_large_text_file_is_counted_by_many_tasks(spark, scratch):
    folder = os.path.join(scratch, "large")
    write(folder, "all.txt", "\ufeff\ufeffto be\n" + "or  not\n" * 3000)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 3
        got = {r.word: r.cnt for r in count_text(spark, folder, os.path.join(scratch, "counts")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {"\ufeffto": 1, "be": 1, "or": 3000, "": 3000, "not": 3000}
