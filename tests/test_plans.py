"""Plan checks: the jobs keep their work in the JVM, combine partial counts before
every grouping shuffle, read only the columns they use, and never order raw lines
in one partition."""

import contextlib
import io
import re

import pytest

from tallyspark.plans import activity, words
from tallyspark.sources.tables import read_corpus, read_log


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def jobs(sf):
    return {
        "valid_histogram": lambda spark: activity.valid_activity_histogram_job(spark, sf),
        "summary": lambda spark: activity.activity_summary_job(spark, sf),
        "file_summary": lambda spark: activity.log_file_summary_job(spark, sf),
        "validation": lambda spark: activity.log_validation_job(spark, sf),
        "strict_report": lambda spark: activity.activity_report_job(spark, sf),
        "word_counts": lambda spark: words.word_counts(read_corpus(spark, sf)),
        "token_totals": lambda spark: words.token_totals(read_corpus(spark, sf)),
        "unique_estimate": lambda spark: activity.approx_unique_users_job(spark, sf),
    }


NAMES = sorted(jobs("").keys())


@pytest.mark.parametrize("name", NAMES)
def test_no_python_and_partial_aggregation(spark, sf001, name):
    plan = plan_of(jobs(sf001)[name](spark))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)
    finals = len(re.findall(r"Functions \[\d+\]: \[(?!partial_)(?:count|sum|min|max|hll_sketch_agg|hll_union_agg)", plan))
    partials = len(re.findall(r"partial_(?:count|sum|min|max|hll_sketch_agg|hll_union_agg)", plan))
    # a job that aggregates nothing has nothing to shuffle either
    assert partials >= finals and (finals > 0 or "Exchange" not in plan)


def window_inputs(plan):
    """For each Window node of the plan tree, the operator names beneath it."""
    tree = plan.split("\n\n")[0].splitlines()
    found = []
    for i, line in enumerate(tree):
        if re.search(r"\bWindow \(", line):
            depth = len(line) - len(line.lstrip(" :+-"))
            below = []
            for later in tree[i + 1:]:
                if len(later) - len(later.lstrip(" :+-")) <= depth:
                    break
                below.append(later.strip(" :+-").split(" (")[0])
            found.append(below)
    return found


@pytest.mark.parametrize("name", NAMES)
def test_windows_run_over_aggregated_rows_only(spark, sf001, name):
    plan = plan_of(jobs(sf001)[name](spark))
    for below in window_inputs(plan):
        ops = [op for op in below if op.startswith(("HashAggregate", "Scan"))]
        assert ops and ops[0].startswith("HashAggregate"), below


def test_lenient_counting_reads_three_columns_and_parses_once(spark, sf001):
    plan = plan_of(activity.valid_activity_histogram_job(spark, sf001))
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,line:string>" in plan
    main = plan.split("===== Subqueries =====")[0]
    assert main.count("RLIKE") == 1


def test_report_from_ingested_actions_reads_only_the_key(spark, sf001, scratch):
    log = read_log(spark, sf001)
    actions, _ = activity.ingest(log, scratch + "/ingest")
    per_user = activity.act.actions_per_user(activity.read_ingested(spark, actions))
    plan = plan_of(per_user)
    assert "ReadSchema: struct<user_id:bigint>" in plan


def test_corpus_scan_reads_only_content(spark, sf001):
    plan = plan_of(words.word_counts(read_corpus(spark, sf001)))
    assert "ReadSchema: struct<content:string>" in plan


def test_header_drop_is_a_filter_not_a_join(spark, sf001):
    plan = plan_of(activity.lenient_per_user(read_log(spark, sf001)))
    assert "Join" not in plan and "Subqueries" not in plan
    assert plan.split("\n\n")[0].count("Scan parquet") == 1


def test_sorted_output_sorts_aggregated_rows(spark, sf001):
    plan = plan_of(words.word_counts(read_corpus(spark, sf001)).orderBy("word"))
    tree = plan.split("\n\n")[0].splitlines()
    names = [line.strip(" :+-").split(" (")[0] for line in tree]
    sort_at = names.index("Sort")
    below = names[sort_at + 1:]
    ops = [op for op in below if op.startswith(("HashAggregate", "Generate", "Scan"))]
    assert ops[0].startswith("HashAggregate")
    assert "rangepartitioning" in plan
