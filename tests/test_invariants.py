"""Laws that tie the jobs together, checked over the sf0.01 tables."""

from pyspark.sql import functions as F

from tallyspark.plans import activity, words
from tallyspark.sources.tables import read_corpus, read_log


def test_word_totals_agree(spark, sf001):
    corpus = read_corpus(spark, sf001)
    counts = words.word_counts(corpus)
    totals = words.token_totals(corpus).agg(F.sum("n_tokens"), F.sum("n_empty"), F.sum("n_lines")).first()
    assert counts.agg(F.sum("cnt")).first()[0] == totals[0]
    assert counts.where(F.col("word") == "").first().cnt == totals[1]
    assert words.corpus_lines(corpus).count() == totals[2]
    hist = words.word_frequency_histogram_job(spark, sf001)
    law = hist.agg(F.sum("n_words"), F.sum(F.col("cnt") * F.col("n_words"))).first()
    assert law[0] == counts.count() and law[1] == totals[0]


def test_activity_totals_agree(spark, sf001):
    log = read_log(spark, sf001)
    hist = activity.valid_activity_histogram_job(spark, sf001)
    law = hist.agg(F.sum("n_users"), F.sum(F.col("n_actions") * F.col("n_users"))).first()
    summary = activity.activity_summary_job(spark, sf001).first()
    n_bad = activity.log_validation_job(spark, sf001).count()
    assert law[0] == summary.n_users
    assert law[1] == summary.n_actions == log.lines.count() - 1 - n_bad
    files = activity.log_file_summary_job(spark, sf001).agg(
        F.sum("n_lines"), F.sum("n_data"), F.sum("n_bad")).first()
    assert files[0] == log.lines.count() and files[1] == files[0] - 1 and files[2] == n_bad


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    got = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got.append((
                sorted(map(tuple, words.word_counts(read_corpus(spark, sf001)).collect())),
                sorted(map(tuple, activity.valid_activity_histogram_job(spark, sf001).collect())),
                [tuple(r) for r in activity.activity_report_quarantine_job(spark, sf001).collect()],
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got[0] == got[1]
