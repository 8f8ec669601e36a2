"""The strict jobs over a stored log without bad lines."""

import duckdb

from tallyspark.plans import activity, reports

USERS_SQL = """
WITH l AS (SELECT line, row_number() OVER (ORDER BY path, line_no) AS n
           FROM '{0}/clean_log_lines.parquet' JOIN '{0}/clean_log_files.parquet' USING (file_id))
SELECT CAST(split_part(line, chr(9), 3) AS BIGINT) AS user_id, count(*) FROM l WHERE n > 1 GROUP BY 1
"""


def test_strict_jobs_agree_with_sql(spark, sf001):
    users = duckdb.connect().execute(USERS_SQL.format(sf001)).fetchall()
    assert sorted(map(tuple, activity.actions_per_user_job(spark, sf001).collect())) == sorted(users)
    counts = [n for _, n in users]
    expected = [(-1, f"uniq users {len(users)}"), (0, "sessions sizes distrib:")]
    expected += [(n, f"{n}\t{counts.count(n)}") for n in sorted(set(counts))]
    assert [tuple(r) for r in activity.activity_report_job(spark, sf001).collect()] == expected
    assert activity.tsv_scan_job(spark, sf001).count() == sum(counts)


def test_written_report_reads_back_as_the_histogram(spark, sf001):
    hist = sorted(map(tuple, activity.activity_histogram_job(spark, sf001).collect()))
    total = sum(n for _, n in hist)
    got = sorted(map(tuple, reports.activity_report_text_job(spark, sf001).collect()))
    assert got == [(i, n_actions, n_users, total) for i, (n_actions, n_users) in enumerate(hist, 3)]
