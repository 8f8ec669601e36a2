"""Header drop, parsing, counting and reports over small action logs built here.

The log lines are made up for the tests: a header, a repeated line, an empty
timestamp, a stray quote, extra fields and several spellings of one user key.
"""

import datetime
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyspark.operators import activity as act
from tallyspark.operators.lines import drop_first_line, first_line, line_index
from tallyspark.operators.parse import bad_lines, classify
from tallyspark.plans.activity import file_summary, lenient_actions, strict_actions
from tallyspark.sources.tables import Log

LINES = ["id\tts\tuser", "1\tt1\t7", "1\tt1\t7", "2\t\t007", "3\t\"t\t+8\textra",
         "4\tt4\t8\t\t", "5\tt5\t-9", "6\tt6\t10"]
BAD = ["", "1\tt", "1\tt\t", "1\tt\t\tx", "1\tt\t 7", "1\tt\t7.0", "id\tts\tuser",
       "1\tt\t9223372036854775808", "1\tt\t٣", "1\tt\tNULL", "1\tt\t-"]


def make_log(spark, files):
    """files: list of (file_id, path, [lines]) -> Log."""
    day = datetime.datetime(2015, 5, 1)
    listing = spark.createDataFrame(
        [(fid, path, day, None) for fid, path, _ in files],
        "file_id long, path string, landed_at timestamp_ntz, exporter string")
    rows = [(fid, i + 1, line) for fid, _, lines in files for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, line string")
    return Log(files=listing, lines=lines)


def one_file(spark, lines=LINES):
    return make_log(spark, [(10, "log/a.tsv", lines)])


def two_files(spark, lines=LINES):
    # the second file in path order gets the smaller file_id, so id order is not path order
    return make_log(spark, [(99, "log/a.tsv", lines[:3]), (5, "log/b.tsv", lines[3:])])


@pytest.mark.parametrize("build", [one_file, two_files])
def test_fixture_results(spark, build):
    log = build(spark)
    actions = strict_actions(log)
    per_user = act.actions_per_user(actions)
    assert sorted(map(tuple, per_user.collect())) == [(-9, 1), (7, 3), (8, 2), (10, 1)]
    assert act.unique_users(per_user).first().n_users == 4
    hist = act.activity_histogram(per_user)
    assert sorted(map(tuple, hist.collect())) == [(1, 2), (2, 1), (3, 1)]
    report = [r.line for r in act.report_lines(hist).collect()]
    assert report == ["uniq users 4", "sessions sizes distrib:", "1\t2", "2\t1", "3\t1"]
    assert sorted(r.action_ts for r in actions.collect()) == ["", "\"t", "t1", "t1", "t4", "t5", "t6"]


def test_only_the_first_line_of_the_whole_log_is_dropped(spark):
    log = make_log(spark, [(1, "log/b.tsv", ["x\tt\t1", "id\tts\tuser"]),
                           (2, "log/a.tsv", ["id\tts\tuser", "y\tt\t2"]),
                           (3, "log/0-empty.tsv", [])])
    first = first_line(log).first()
    assert (first.file_id, first.line_no) == (2, 1)
    kept = sorted((r.file_id, r.line_no) for r in drop_first_line(log).collect())
    assert kept == [(1, 1), (1, 2), (2, 2)]


def test_header_only_log_gives_no_users(spark):
    log = one_file(spark, LINES[:1])
    per_user = act.actions_per_user(strict_actions(log))
    assert per_user.count() == 0
    assert act.unique_users(per_user).first().n_users == 0
    assert act.activity_histogram(per_user).count() == 0
    assert [r.line for r in act.report_lines(act.activity_histogram(per_user)).collect()] == [
        "uniq users 0", "sessions sizes distrib:"]


def test_empty_log(spark):
    log = make_log(spark, [(1, "log/a.tsv", [])])
    assert drop_first_line(log).count() == 0
    assert line_index(log).count() == 0


@pytest.mark.parametrize("bad", BAD)
def test_each_bad_line_fails_the_strict_job(spark, bad):
    log = one_file(spark, LINES + [bad])
    with pytest.raises(PySparkException, match="bad log line"):
        act.actions_per_user(strict_actions(log)).collect()
    with pytest.raises(PySparkException, match="bad log line"):
        strict_actions(log).count()


def test_filters_and_joins_never_see_the_header(spark):
    log = two_files(spark)
    actions = strict_actions(log)
    assert actions.where(F.col("user_id") == 7).count() == 3
    users = spark.createDataFrame([(8,)], "user_id long")
    assert actions.join(users, "user_id").count() == 2
    assert actions.where(F.col("user_id") > 0).select("user_id").distinct().count() == 3


def test_reasons(spark):
    log = one_file(spark, LINES + BAD)
    got = {r.line: r.reason for r in bad_lines(drop_first_line(log)).collect()}
    assert got == {
        "": "too_few_fields", "1\tt": "too_few_fields", "1\tt\t": "bad_user_id",
        "1\tt\t\tx": "bad_user_id", "1\tt\t 7": "bad_user_id", "1\tt\t7.0": "bad_user_id",
        "id\tts\tuser": "bad_user_id", "1\tt\t9223372036854775808": "user_id_out_of_range",
        "1\tt\t٣": "bad_user_id", "1\tt\tNULL": "bad_user_id", "1\tt\t-": "bad_user_id",
    }
    valid = lenient_actions(log)
    assert valid.count() == len(LINES) - 1


def test_extremes_of_the_key_range(spark):
    log = one_file(spark, ["h", "a\tt\t9223372036854775807", "a\tt\t-9223372036854775808",
                           "a\tt\t+0009223372036854775807"])
    got = sorted(r.user_id for r in strict_actions(log).collect())
    assert got == [-9223372036854775808, 9223372036854775807, 9223372036854775807]


def test_null_line_gives_null_fields_without_failing(spark):
    lines = spark.createDataFrame([(1, 1, None), (1, 2, "a\tt\t5")], "file_id long, line_no long, line string")
    from tallyspark.operators.parse import extract_fields
    got = sorted(extract_fields(lines).collect(), key=lambda r: r.line_no)
    assert (got[0].user_id, got[0].action_ts) == (None, None)
    assert got[1].user_id == 5


def test_line_index_over_uneven_files_and_gaps(spark):
    log = make_log(spark, [(3, "log/c.tsv", ["c1", "c2"]), (1, "log/a.tsv", ["a1", "a2", "a3"]),
                           (2, "log/b.tsv", []), (4, "log/d.tsv", ["d1"])])
    got = sorted((r.idx, r.line) for r in line_index(log).collect())
    assert got == [(0, "a1"), (1, "a2"), (2, "a3"), (3, "c1"), (4, "c2"), (5, "d1")]
    gappy = Log(files=log.files, lines=log.lines.withColumn(
        "line_no", F.when(F.col("file_id") == 1, F.col("line_no") * 10).otherwise(F.col("line_no"))))
    got = sorted((r.idx, r.line) for r in line_index(gappy).collect())
    assert got == [(0, "a1"), (1, "a2"), (2, "a3"), (3, "c1"), (4, "c2"), (5, "d1")]


def test_file_summary_counts(spark):
    log = make_log(spark, [(1, "log/a.tsv", LINES[:4]), (2, "log/b.tsv", LINES[4:] + BAD[:2]),
                           (3, "log/c.tsv", [])])
    got = {r.file_id: (r.n_lines, r.n_data, r.n_bad, r.n_users) for r in file_summary(log).collect()}
    assert got == {1: (4, 3, 0, 1), 2: (6, 6, 2, 3), 3: (0, 0, 0, 0)}


def test_classify_keeps_every_line(spark):
    log = one_file(spark, LINES + BAD)
    c = classify(drop_first_line(log))
    assert c.count() == len(LINES) - 1 + len(BAD)
    assert c.where(F.col("reason").isNull()).count() == len(LINES) - 1


def test_running_offsets_split_over_runs_match_one_window(spark):
    from tallyspark.operators.aggregates import running_offsets
    rows = [(f"p{i:04d}", i, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "path string, file_id long, n long")
    one = {r.file_id: r.offset for r in running_offsets(df, ["path", "file_id"], "n").collect()}
    many = {r.file_id: r.offset for r in running_offsets(df, ["path", "file_id"], "n", rows_per_task=37).collect()}
    want, acc = {}, 0
    for p, fid, n in sorted(rows):
        want[fid] = acc
        acc += n
    assert one == want and many == want


def test_global_positions_spread_a_hot_group(spark):
    from tallyspark.operators.aggregates import global_positions
    rows = [(1 if i % 3 else 2, 1000 - i) for i in range(1000)]
    df = spark.createDataFrame(rows, "g long, k long")
    got = sorted((r.pos, r.g, r.k) for r in global_positions(df, ["g", "k"], partitions=7).collect())
    want = [(i, g, k) for i, (g, k) in enumerate(sorted(rows))]
    assert got == want


def test_ingest_writes_actions_and_quarantine(spark, scratch):
    from tallyspark.plans.activity import ingest, read_ingested, read_quarantine
    log = two_files(spark, LINES + BAD[:4])
    actions, quarantine = ingest(log, os.path.join(scratch, "ingest"))
    got = sorted(r.user_id for r in read_ingested(spark, actions).collect())
    assert got == [-9, 7, 7, 7, 8, 8, 10]
    bad = {r.line: r.reason for r in read_quarantine(spark, quarantine).collect()}
    assert bad == {"": "too_few_fields", "1\tt": "too_few_fields", "1\tt\t": "bad_user_id",
                   "1\tt\t\tx": "bad_user_id"}
    ingest(log, os.path.join(scratch, "ingest"))
    assert read_ingested(spark, actions).count() == 7



def test_ingest_of_a_clean_log_has_an_empty_quarantine(spark, scratch):
    from tallyspark.plans.activity import ingest, read_ingested, read_quarantine
    actions, quarantine = ingest(one_file(spark), os.path.join(scratch, "clean"))
    assert read_ingested(spark, actions).count() == len(LINES) - 1
    assert read_quarantine(spark, quarantine).count() == 0


def test_locate_first_line_past_empty_files(spark):
    from tallyspark.operators.lines import locate_first_line
    files = [(i, f"log/{i:03d}.tsv", []) for i in range(5)] + [(99, "log/100.tsv", ["h", "x\tt\t1"])]
    log = make_log(spark, files)
    assert locate_first_line(log) == (99, 1)
    assert locate_first_line(make_log(spark, [(1, "a", [])])) == (None, None)
    assert locate_first_line(make_log(spark, [(5, "b", ["x"]), (6, "a", ["h", "y"])])) == (6, 1)


def test_later_filters_never_see_the_dropped_line(spark):
    header = LINES[0]
    log = two_files(spark, LINES + [header])
    for mask in (True, False):
        kept = drop_first_line(log, mask=mask)
        copies = kept.where(F.col("line") == header).collect()
        assert [(r.file_id, r.line_no) for r in copies] == [(5, len(LINES) - 2)]
        assert kept.where(F.col("line_no") == 1).where(F.col("file_id") == 99).count() == 0
