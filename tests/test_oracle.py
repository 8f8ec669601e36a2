"""Every job with reference SQL returns exactly the rows the SQL states (sf0.01)."""

import os

import pytest

from tallyspark.plans import activity, phrases, reports, users, words
from tests.helpers import assert_same, duck

CASES = [
    (words.text_scan_job, words.TEXT_SCAN_SQL),
    (words.tokenize_job, words.TOKENIZE_SQL),
    (words.word_count_job, words.WORD_COUNT_SQL),
    (words.file_word_counts_job, words.FILE_WORD_COUNTS_SQL),
    (words.sum_by_key_job, words.WORD_TOTALS_SQL),
    (words.corpus_token_totals_job, words.CORPUS_TOKEN_TOTALS_SQL),
    (words.word_frequency_histogram_job, words.WORD_FREQUENCY_HISTOGRAM_SQL),
    (words.frequent_words_approx_job, words.FREQUENT_WORDS_SQL),
    (words.file_ingest_job, words.STORED_LINES_SQL),
    (words.kv_text_sink_job, words.WORD_COUNT_LINES_SQL),
    (words.kv_text_scan_job, words.WORD_COUNT_SQL),
    (words.sorted_word_output_job, words.SORTED_WORD_LINES_SQL),
    (activity.line_index_job, activity.LINE_INDEX_SQL),
    (activity.drop_first_line_job, activity.DATA_LINES_SQL),
    (activity.log_validation_job, activity.BAD_LINES_SQL),
    (activity.log_ingest_job, activity.VALID_ACTIONS_SQL),
    (activity.valid_activity_histogram_job, activity.VALID_HISTOGRAM_SQL),
    (activity.activity_report_quarantine_job, activity.VALID_REPORT_SQL),
    (activity.sort_by_key_job, activity.SORTED_HISTOGRAM_LINES_SQL),
    (activity.overwrite_output_job, activity.VALID_HISTOGRAM_LINES_SQL),
    (activity.log_file_summary_job, activity.LOG_FILE_SUMMARY_SQL),
    (activity.activity_summary_job, activity.ACTIVITY_SUMMARY_SQL),
    (users.user_sessions_job, users.USER_SESSIONS_SQL),
    (users.user_retention_job, users.USER_RETENTION_SQL),
    (users.popular_queries_job, users.POPULAR_QUERIES_SQL),
    (users.active_users_job, users.ACTIVE_USERS_SQL),
    (phrases.phrase_search_job, phrases.PHRASE_SEARCH_SQL),
    (phrases.collocations_job, phrases.COLLOCATIONS_SQL),
    (words.file_keywords_job, words.FILE_KEYWORDS_SQL),
    (reports.report_scan_job, reports.REPORT_BUCKETS_SQL),
    (reports.report_check_job, reports.REPORT_CHECK_SQL),
    (reports.histogram_profile_job, reports.HISTOGRAM_PROFILE_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


ODD_CASES = [c for c in CASES if c[0] in (
    words.word_count_job, words.text_scan_job, words.corpus_token_totals_job,
    activity.line_index_job, activity.log_validation_job, activity.log_file_summary_job,
    activity.activity_report_quarantine_job, reports.report_check_job, users.user_sessions_job,
    users.popular_queries_job, users.active_users_job, phrases.phrase_search_job, words.file_keywords_job)]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_results_do_not_depend_on_row_order(spark, data_root, job, sql):
    """The odd tables hold rows in another order (and odd rows where a table has them)."""
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), duck(odd), sql)
