"""Key/value text round trips, destination guards and positions of written lines."""

import os

import pytest
from pyspark.errors import PySparkException

from tallyspark.sources.sinks import (
    guard_destination,
    read_indexed_text,
    write_kv_text,
    write_lines,
)
from tallyspark.sources.text import read_kv_text, read_text_lines

COUNTS = [["", 3], ["War", 1], ["a", 3], ["a\tb", 1], ["b", 1], ["be", 2], ["or", 1],
          ["to", 2], ["war", 1], ["war,", 1], ["Мир", 1], ["мир", 1], ["\"q\"", 4], ["x\t", 2]]


def counts_df(spark):
    return spark.createDataFrame([tuple(c) for c in COUNTS], "word string, cnt long")


def test_kv_round_trip_keeps_empty_keys_and_tabs(spark, scratch):
    dest = os.path.join(scratch, "wc")
    write_kv_text(counts_df(spark).repartition(3), "word", "cnt", dest)
    raw = sorted(r.line for r in read_text_lines(spark, dest).collect())
    assert raw == sorted(f"{w}\t{c}" for w, c in COUNTS)
    back = sorted(map(tuple, read_kv_text(spark, dest).collect()))
    assert back == sorted(map(tuple, COUNTS))


@pytest.mark.parametrize("key", [None, "a\nb", "a\rb"])
def test_kv_sink_rejects_null_keys_and_line_breaks(spark, scratch, key):
    df = spark.createDataFrame([("ok", 1), (key, 2)], "word string, cnt long")
    with pytest.raises(PySparkException, match="NULL or holds a line break"):
        write_kv_text(df, "word", "cnt", os.path.join(scratch, "bad"))


def test_sorted_output_positions_follow_byte_order(spark, scratch):
    dest = os.path.join(scratch, "sorted")
    write_kv_text(counts_df(spark).repartition(4), "word", "cnt", dest, sort=True)
    got = sorted((r.idx, r.line) for r in read_indexed_text(spark, dest).collect())
    words = sorted((w.encode("utf-8"), c) for w, c in COUNTS)
    assert got == [(i, f"{w.decode('utf-8')}\t{c}") for i, (w, c) in enumerate(words)]


def test_numeric_keys_sort_numerically(spark, scratch):
    dest = os.path.join(scratch, "hist")
    hist = spark.createDataFrame([(n, 1) for n in (10, 9, 100, 1, 2)], "n_actions long, n_users long")
    write_kv_text(hist.repartition(3), "n_actions", "n_users", dest, sort=True)
    got = [r.line for r in read_indexed_text(spark, dest).orderBy("idx").collect()]
    assert got == ["1\t1", "2\t1", "9\t1", "10\t1", "100\t1"]


def test_positions_over_many_files_and_splits(spark, scratch):
    dest = os.path.join(scratch, "many")
    os.makedirs(dest)
    n_lines = 0
    expect = []
    for f in range(5):
        lines = [f"file{f}-line{i}-" + "x" * (i % 7) for i in range(300 * (f + 1))]
        with open(os.path.join(dest, f"part-{f:05d}.txt"), "w") as out:
            out.write("\n".join(lines) + "\n")
        expect += lines
        n_lines += len(lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r.idx, r.line) for r in read_indexed_text(spark, dest).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(expect))


def test_guard_refuses_a_folder_holding_an_input(spark, scratch):
    src = os.path.join(scratch, "in")
    write_lines(spark.createDataFrame([("a",), ("b",)], "line string"), src)
    df = read_text_lines(spark, src)
    with pytest.raises(ValueError, match="refusing"):
        guard_destination(src, df)
    with pytest.raises(ValueError, match="refusing"):
        guard_destination(scratch, df)
    with pytest.raises(ValueError, match="refusing"):
        write_lines(df, src)
    assert sorted(r.line for r in read_text_lines(spark, src).collect()) == ["a", "b"]
    guard_destination(os.path.join(scratch, "in2"), df)


def test_second_write_replaces_the_first(spark, scratch):
    dest = os.path.join(scratch, "out")
    write_kv_text(spark.createDataFrame([(i, i) for i in range(50)], "k long, v long"), "k", "v", dest)
    write_kv_text(spark.createDataFrame([(7, 1)], "k long, v long"), "k", "v", dest)
    assert [r.line for r in read_text_lines(spark, dest).collect()] == ["7\t1"]


@pytest.mark.parametrize("a,b", [
    ("file:/tmp/x/part-0", "/tmp/x/part-0"), ("file:///tmp/x/", "/tmp/x"),
    ("hdfs://nn:8020/data/x", "/data/x"), ("s3a://bucket/data//x", "/data/x"),
])
def test_locations_compare_without_scheme(spark, a, b):
    from tallyspark.sources.sinks import _location
    assert _location(spark, a) == _location(spark, b)


@pytest.mark.parametrize("name", ["my data", "plain"])
def test_destinations_are_compared_as_real_folders(spark, scratch, name):
    source = os.path.join(scratch, name)
    spark.range(3).write.parquet(f"{source}/part one")
    df = spark.read.parquet(f"{source}/part one")
    for dest in (source, f"{source}/part one", os.path.relpath(source), f"{source}/other/../part one/", f"file:{source}"):
        with pytest.raises(ValueError, match="refusing"):
            guard_destination(dest, df)
    guard_destination(f"{source}/part", df)
    assert df.count() == 3


def test_leading_marks_survive_reading_back(spark, scratch):
    lines = ["\ufeffone", "\ufefftwo", "", "\ufeff", "three"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    for parts in (1, 5):
        dest = os.path.join(scratch, f"marks-{parts}")
        write_lines(df.repartition(parts), dest)
        assert sorted(r.line for r in read_text_lines(spark, dest).collect()) == sorted(lines)
    dest = os.path.join(scratch, "marked-words")
    write_kv_text(df.selectExpr("line word", "1L cnt"), "word", "cnt", dest, sort=True)
    assert sorted(r.word for r in read_kv_text(spark, dest).collect()) == sorted(lines)
