"""Incremental merges and streaming counts over small corpora and logs built here."""

import datetime
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tallyspark.operators.tokenize import count_words, tokenize
from tallyspark.plans.words import corpus_lines
from tallyspark.streaming import streams
from tallyspark.streaming.incremental import (
    actions_store,
    merge_actions,
    merge_word_counts,
    word_count_store,
)
from tests.test_log import BAD, LINES, make_log


def corpus(spark, n):
    day = datetime.datetime(2015, 5, 1)
    rows = [(i, f"c/{i}.txt", day + datetime.timedelta(days=i), f"w{i % 3} x  y\nx{i}\n") for i in range(n)]
    return spark.createDataFrame(rows, "file_id long, path string, landed_at timestamp_ntz, content string")


def exact_counts(df):
    return sorted(map(tuple, count_words(tokenize(corpus_lines(df), with_pos=False)).collect()))


def test_merges_are_idempotent_and_compaction_keeps_the_table(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = word_count_store(spark, root)
    c = corpus(spark, 9)
    assert merge_word_counts(store, c.where(F.col("file_id") < 4)) is not None
    assert merge_word_counts(store, c) is not None
    assert merge_word_counts(store, c) is None
    assert sorted(map(tuple, store.table().collect())) == exact_counts(c)
    assert store.compact() is not None
    assert sorted(map(tuple, store.table().collect())) == exact_counts(c)
    assert merge_word_counts(store, c) is None
    bigger = corpus(spark, 12)
    assert merge_word_counts(store, bigger) is not None
    assert sorted(map(tuple, store.table().collect())) == exact_counts(bigger)


def test_first_line_never_counted_whichever_run_holds_it(spark):
    log = make_log(spark, [(1, "log/b.tsv", ["x\tt\t5", "y\tt\t5"]),
                           (2, "log/a.tsv", LINES + BAD[:3]),
                           (3, "log/c.tsv", [])])
    store = actions_store(spark, tempfile.mkdtemp(prefix="store-"))
    merge_actions(store, log, log.files.where(F.col("file_id") == 1))
    merge_actions(store, log, log.files)
    merge_actions(store, log, log.files)
    got = sorted(map(tuple, store.table().collect()))
    assert got == [(-9, 1), (5, 2), (7, 3), (8, 2), (10, 1)]
    quarantine = store.extra("quarantine")
    assert sorted(r.line for r in quarantine.collect()) == sorted(BAD[:3])
    assert store.compact() is not None
    assert sorted(map(tuple, store.table().collect())) == got
    assert sorted(r.line for r in store.extra("quarantine").collect()) == sorted(BAD[:3])


def test_streaming_counts_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    c = corpus(spark, 6)
    landing = os.path.join(root, "landing")
    c.where(F.col("file_id") < 2).write.parquet(landing + "/a")
    q = streams.start_word_count(spark, landing + "/*", f"{root}/table", f"{root}/ckpt", 1)
    q.processAllAvailable()
    q.stop()
    assert streams.compact_latest(spark, f"{root}/table", "word", "cnt") is not None
    c.where(F.col("file_id") >= 2).write.parquet(landing + "/b")
    q = streams.start_word_count(spark, landing + "/*", f"{root}/table", f"{root}/ckpt", 1)
    q.processAllAvailable()
    q.stop()
    assert sorted(map(tuple, streams.read_word_count(spark, f"{root}/table").collect())) == exact_counts(c)
    assert streams.compact_latest(spark, f"{root}/table", "word", "cnt") is not None
    assert streams.compact_latest(spark, f"{root}/table", "word", "cnt") is None
    assert sorted(map(tuple, streams.read_word_count(spark, f"{root}/table").collect())) == exact_counts(c)


def test_streaming_report_follows_every_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    log = make_log(spark, [(1, "log/a.tsv", LINES[:4]), (2, "log/b.tsv", LINES[4:] + BAD[:2]),
                           (3, "log/c.tsv", ["q\tt\t7", "q\tt\t11"])])
    landing = os.path.join(root, "landing")
    log.lines.where(F.col("file_id") == 1).write.parquet(landing + "/1")
    qs = streams.start_activity_report(spark, log, landing + "/*", f"{root}/out", f"{root}/ckpt", 1)
    for q in qs:
        q.processAllAvailable()
    first = [r.line for r in streams.read_activity_report(spark, f"{root}/out").collect()]
    assert first == ["uniq users 1", "sessions sizes distrib:", "3\t1"]
    for q in qs:
        q.stop()
    assert streams.compact_report(spark, f"{root}/out") is not None
    for fid in (2, 3):
        log.lines.where(F.col("file_id") == fid).write.parquet(landing + f"/{fid}")
    qs = streams.start_activity_report(spark, log, landing + "/*", f"{root}/out", f"{root}/ckpt", 1)
    for q in qs:
        q.processAllAvailable()
    for q in qs:
        q.stop()
    got = [r.line for r in streams.read_activity_report(spark, f"{root}/out").collect()]
    # user 7: 4 lines, user 8: 2, users -9, 10, 11: 1 each
    assert got == ["uniq users 5", "sessions sizes distrib:", "1\t3", "2\t1", "4\t1"]
    assert streams.compact_report(spark, f"{root}/out") is not None
    assert [r.line for r in streams._report_from_deltas(spark, f"{root}/out").collect()] == got
    bad = spark.read.parquet(f"{root}/out/quarantine")
    assert sorted(r.line for r in bad.collect()) == sorted(BAD[:2])


def test_counts_of_a_group_of_users_change_in_one_call():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state = State()
    first = [pd.DataFrame({"user_id": [9, -3, 9], "n": [2, 1, 1]}), pd.DataFrame({"user_id": [9], "n": [4]})]
    found = [df.to_numpy().tolist() for df in streams._count_changes((0,), iter(first), state)]
    assert found == [[[-3, 0, 1], [9, 0, 7]]]
    found = [df.to_numpy().tolist() for df in streams._count_changes((0,), iter([pd.DataFrame({"user_id": [5, 9, 12], "n": [1, 1, 3]})]), state)]
    assert found == [[[5, 0, 1], [9, 7, 8], [12, 0, 3]]]


def test_streaming_user_counts_read_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    log = make_log(spark, [(1, "log/a.tsv", LINES[:4]), (2, "log/b.tsv", LINES[4:] + BAD[:3])])
    landing = os.path.join(root, "landing")
    log.lines.where(F.col("file_id") == 1).write.parquet(landing + "/1")
    q = streams.start_actions_per_user(spark, log, landing + "/*", f"{root}/table",
                                       f"{root}/bad", f"{root}/ckpt", 1)
    q.processAllAvailable()
    q.stop()
    assert streams.compact_sums(spark, f"{root}/table", "user_id", "n_actions") is not None
    log.lines.where(F.col("file_id") == 2).write.parquet(landing + "/2")
    q = streams.start_actions_per_user(spark, log, landing + "/*", f"{root}/table",
                                       f"{root}/bad", f"{root}/ckpt", 1)
    q.processAllAvailable()
    q.stop()
    got = sorted(map(tuple, streams.read_actions_per_user(spark, f"{root}/table").collect()))
    assert got == [(-9, 1), (7, 3), (8, 2), (10, 1)]
    bad = spark.read.parquet(f"{root}/bad")
    assert sorted(r.line for r in bad.collect()) == sorted(BAD[:3])


def test_folding_leaves_a_batch_that_is_still_written(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    schema = "user_id long, n_actions long"
    for batch in (0, 1):
        spark.createDataFrame([(1, 2)], schema).write.parquet(f"{root}/t/batch={batch}")
    assert streams.compact_sums(spark, f"{root}/t", "user_id", "n_actions") == 0
    assert streams.compact_sums(spark, f"{root}/t", "user_id", "n_actions") is None
    spark.createDataFrame([(2, 9)], schema).write.mode("append").parquet(f"{root}/t/batch=1")
    found = streams.read_sums(spark, f"{root}/t", "user_id", "n_actions").collect()
    assert sorted(map(tuple, found)) == [(1, 4), (2, 9)]
