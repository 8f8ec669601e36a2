"""Phrases and pairs of words in a text corpus.

The phrase index holds one row for each token of the corpus: the word, the word after it, and
where it stands.  Rows are sorted by word and next word over all files of the index, so the
column encodings of Parquet store positions as small differences, and a search reads only the
row groups whose range of words holds one it looks for.  A phrase is looked up by its rarest
pair of neighbouring words, and the other pairs are then checked at the places found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.fields import field, parse_key
from tallyspark.functions.text import tokens
from tallyspark.operators.lines import drop_first_line
from tallyspark.plans.activity import LOG_CTES_SQL
from tallyspark.plans.users import QUERY_FIELD
from tallyspark.plans.words import CORPUS_CTES_SQL, corpus_lines, spread
from tallyspark.session import reliable_checkpoint, work_dir
from tallyspark.sources.sinks import guard_destination
from tallyspark.sources.tables import Log, read_corpus, read_log

PLACE = ["file_id", "line_no", "pos"]

#: Encodings that store sorted positions as differences.
INDEX_OPTIONS = {"parquet.writer.version": "PARQUET_2_0"}

#: Log-likelihood ratio that chance exceeds in one pair of twenty, and fewest occurrences of a pair.
LEAST_SCORE, LEAST_PAIRS = 3.84, 5


def followed_tokens(lines: DataFrame) -> DataFrame:
    """Every token with the next one of its line, NULL for the last.

    Keeps every input column but ``line`` and adds pos, word and next.
    """
    keep = [c for c in lines.columns if c != "line"]
    cut = lines.select(*keep, tokens("line").alias("_words"))
    pairs = F.transform("_words", lambda word, i: F.struct(word.alias("word"), F.get("_words", i + 1).alias("next")))
    return cut.select(*keep, F.posexplode(pairs).alias("pos", "_pair")).select(
        *keep, F.col("pos").cast("bigint").alias("pos"), "_pair.word", "_pair.next")


# ------------------------------------------------------------ phrase search

def write_phrase_index(corpus: DataFrame, dest: str) -> None:
    """Write the index of a corpus table to ``dest``, replacing what is there.

    Ranges of words are split by place, so a very common word is spread over many files.
    """
    guard_destination(dest, corpus)
    order = ["word", "next", *PLACE]
    (followed_tokens(corpus_lines(spread(corpus))).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").options(**INDEX_OPTIONS).parquet(dest))


def find_phrases(index: DataFrame, phrases: DataFrame, text_col: str = "phrase") -> DataFrame:
    """Every place where a phrase stands: text_col, file_id, line_no and pos of its first token.

    ``index`` is the table written by :func:`write_phrase_index`.  A phrase is split into
    tokens like a line of text and stands within one line.  Repeated phrases count once;
    those that are NULL or without tokens are nowhere.
    """
    distinct = reliable_checkpoint(phrases.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("phrase")).distinct())
    split = distinct.withColumn("words", tokens("phrase"))
    single = split.where(F.size("words") == 1).select("phrase", F.get("words", F.lit(0)).alias("word"))
    of_one = single.join(index, "word").select("phrase", *PLACE)

    def pair_at(i):
        return F.struct(i.cast("bigint").alias("at"), F.get("words", i).alias("word"), F.get("words", i + 1).alias("next"))

    longer = split.where(F.size("words") > 1).select(
        "phrase", F.transform(F.sequence(F.lit(0), F.size("words") - 2), pair_at).alias("pairs"))
    pairs = longer.select("phrase", "pairs", F.inline("pairs"))
    wanted = pairs.select("word", "next").distinct()
    found = index.select("word", "next").join(wanted, ["word", "next"]).groupBy("word", "next").agg(F.count(F.lit(1)).alias("n"))
    # a pair that stands nowhere rules its phrase out
    anchors = reliable_checkpoint(
        pairs.join(found, ["word", "next"], "left").groupBy("phrase").agg(
            F.first("pairs").alias("pairs"), F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "word", "next")).alias("rarest"))
        .where("rarest.n > 0").select("phrase", "pairs", "rarest.at", "rarest.word", "rarest.next"))
    places = anchors.join(index, ["word", "next"]).select(
        "phrase", "file_id", "line_no", (F.col("pos") - F.col("at")).alias("pos"),
        F.filter("pairs", lambda p: p["at"] != F.col("at")).alias("others"))
    of_two = places.where(F.size("others") == 0).select("phrase", *PLACE)
    checked = (places.where(F.size("others") > 0)
               .select("phrase", "file_id", "line_no", F.col("pos").alias("start"), F.size("others").alias("n"), F.inline("others"))
               .withColumn("pos", F.col("start") + F.col("at")))
    of_more = (checked.join(index, [*PLACE, "word", "next"]).groupBy("phrase", "file_id", "line_no", "start")
               .agg(F.count(F.lit(1)).alias("right"), F.first("n").alias("n")).where("right = n")
               .select("phrase", "file_id", "line_no", F.col("start").alias("pos")))
    return of_one.unionByName(of_two).unionByName(of_more).withColumnRenamed("phrase", text_col)


def search_queries(log: Log) -> DataFrame:
    """user_id, query of every valid data line that holds a search query."""
    line = F.col("line")
    return drop_first_line(log, mask=False).select(
        parse_key(line).alias("user_id"), field(line, QUERY_FIELD).alias("query")).where("user_id is not null and query != ''")


# ------------------------------------------------------------- collocations

def collocations(lines: DataFrame, least_pairs: int = LEAST_PAIRS, least_score: float = LEAST_SCORE) -> DataFrame:
    """first_word, second_word, n_pairs, score of neighbours that chance doesn't explain.

    The score is the log-likelihood ratio of the pair's occurrences.  Empty tokens form no
    pairs.  Pairs are counted before anything else, so later steps see each pair once.
    """
    pairs = followed_tokens(lines.select("line")).where("word != '' and next != ''")
    counts = reliable_checkpoint(pairs.groupBy("word", "next").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    firsts = counts.groupBy("word").agg(F.sum("n").alias("a"))
    seconds = counts.groupBy("next").agg(F.sum("n").alias("b"))
    n, a, b, all_pairs = F.col("n"), F.col("a"), F.col("b"), F.lit(total)

    def part(seen, by_chance):
        return F.when(seen > 0, seen * F.log(seen / by_chance)).otherwise(0.0)

    share_a, share_b = a.cast("double") / all_pairs, b.cast("double") / all_pairs
    score = 2 * (part(n, share_a * b) + part(a - n, share_a * (all_pairs - b))
                 + part(b - n, share_b * (all_pairs - a)) + part(all_pairs - a - b + n, (1 - share_a) * (all_pairs - b)))
    return (counts.where(n >= least_pairs).join(firsts, "word").join(seconds, "next")
            .where(n.cast("decimal(19,0)") * all_pairs > a.cast("decimal(19,0)") * b)
            .select(F.col("word").alias("first_word"), F.col("next").alias("second_word"), n.alias("n_pairs"), score.alias("score"))
            .where(F.col("score") >= least_score))


# ------------------------------------------------------ jobs over a folder

def phrase_search_job(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """query, file_id, line_no, pos: every place of the corpus where a search query of the log stands.

    The index is written to ``dest`` and can answer other phrases later.
    """
    dest = dest or work_dir(spark, "phrase_index")
    write_phrase_index(read_corpus(spark, tables_dir), dest)
    return find_phrases(spark.read.parquet(dest), search_queries(read_log(spark, tables_dir)), "query")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of words that stand side by side more often than chance explains."""
    return collocations(corpus_lines(spread(read_corpus(spark, tables_dir))))


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

PHRASE_SEARCH_SQL = CORPUS_CTES_SQL + "," + LOG_CTES_SQL.strip().removeprefix("WITH") + """,
phrases AS (
    SELECT DISTINCT f.fs[6] AS query FROM valid JOIN fields f USING (file_id, line_no) WHERE f.fs[6] != ''),
phrase_tokens AS (
    SELECT query, string_split(rtrim(query, ' '), ' ') AS words FROM phrases WHERE rtrim(query, ' ') != '')
SELECT p.query, t.file_id, t.line_no, t.pos
FROM phrase_tokens p JOIN tokens t ON t.word = p.words[1] JOIN line_tokens l USING (file_id, line_no)
WHERE list_slice(l.toks, t.pos + 1, t.pos + len(p.words)) = p.words
"""

COLLOCATIONS_SQL = CORPUS_CTES_SQL + """,
pairs AS (
    SELECT a.word AS first_word, b.word AS second_word, count(*)::DOUBLE AS n
    FROM tokens a JOIN tokens b ON a.file_id = b.file_id AND a.line_no = b.line_no AND b.pos = a.pos + 1
    WHERE a.word != '' AND b.word != '' GROUP BY ALL),
counted AS (
    SELECT *, sum(n) OVER (PARTITION BY first_word) AS a, sum(n) OVER (PARTITION BY second_word) AS b, sum(n) OVER () AS total
    FROM pairs),
scored AS (
    SELECT *, 2 * (n * ln(n / (a * b / total))
        + CASE WHEN a > n THEN (a - n) * ln((a - n) / (a * (total - b) / total)) ELSE 0 END
        + CASE WHEN b > n THEN (b - n) * ln((b - n) / (b * (total - a) / total)) ELSE 0 END
        + CASE WHEN total - a - b + n > 0
            THEN (total - a - b + n) * ln((total - a - b + n) / ((total - a) * (total - b) / total)) ELSE 0 END) AS score
    FROM counted)
SELECT first_word, second_word, n::BIGINT AS n_pairs, score
FROM scored WHERE n >= 5 AND n * total > a * b AND score >= 3.84
"""
