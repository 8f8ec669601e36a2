"""Word-count jobs over a text corpus stored as one row per file.

Lines and tokens are cut with Spark expressions in the task that reads a file's
row; counting is a hash aggregate with a partial phase, so the hottest words are
combined inside each task before the shuffle.  Written outputs are unquoted
``word<TAB>count`` text part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import tokens
from tallyspark.operators import sketches
from tallyspark.operators.aggregates import histogram, sum_by_key
from tallyspark.operators.tokenize import count_words, tokenize
from tallyspark.session import work_dir
from tallyspark.sources.sinks import read_indexed_text, write_kv_text, write_lines
from tallyspark.sources.tables import read_corpus
from tallyspark.sources.text import file_lines, read_kv_text, read_text_lines


# -------------------------------------------------------- over a corpus table

def spread(files: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread the file rows over all task slots when the scan yields fewer splits.

    A small corpus stored in one row group is read by one task; splitting it into
    lines and tokens is the costly part, so the rows (not the tokens) are spread
    first.  A large corpus already has more splits than slots and is left as is.
    ``scan`` is the plain table scan to count splits on, when ``files`` is derived
    from it (counting on a plain scan plans it without running anything).
    """
    slots = files.sparkSession.sparkContext.defaultParallelism
    if (scan if scan is not None else files).rdd.getNumPartitions() < slots:
        return files.repartition(slots)
    return files


def corpus_lines(corpus: DataFrame) -> DataFrame:
    """file_id, line_no (from 1), line of every line of every corpus file."""
    return file_lines(corpus.select("file_id", "content"))


def corpus_tokens(corpus: DataFrame, with_pos: bool = True) -> DataFrame:
    """file_id, line_no, [pos,] word: one row per token occurrence."""
    return tokenize(corpus_lines(corpus), with_pos=with_pos)


def word_counts(corpus: DataFrame) -> DataFrame:
    """word, cnt over the whole corpus; copies of a file count again."""
    lines = file_lines(corpus, keep=(), positions=False)
    return count_words(lines.select(F.explode(tokens("line")).alias("word")))


def file_word_counts(corpus: DataFrame) -> DataFrame:
    """file_id, word, cnt: occurrences of each word in each file."""
    return count_words(corpus_tokens(corpus, with_pos=False).select("file_id", "word"), by=("file_id",))


def token_totals(corpus: DataFrame) -> DataFrame:
    """Per corpus file: file_id, path, n_lines, n_tokens, n_empty.

    Lines are measured where they are cut (token count, and empty tokens as the
    count minus the count without empties), summed per file with partial
    aggregation, and joined to the file listing so that empty files get zeros.
    Only file_id and path are read a second time.
    """
    lines = file_lines(corpus, keep=("file_id",), positions=False)
    toks = lines.select("file_id", tokens("line").alias("_toks"))
    per_file = toks.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.size("_toks")).alias("n_tokens"),
        F.sum(F.size("_toks") - F.size(F.array_remove("_toks", ""))).alias("n_empty"),
    )
    return corpus.select("file_id", "path").join(per_file, "file_id", "left").select(
        "file_id", "path",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_tokens", "n_empty")])


def keywords(corpus: DataFrame, per_file: DataFrame, top: int = 20) -> DataFrame:
    """file_id, rank, word, cnt, n_files, score: the words that set each file apart.

    ``per_file`` holds the word counts of ``corpus`` (:func:`file_word_counts`).  A word's
    score is its count in the file times the logarithm of all files over the files that hold
    it.  Scores rank after rounding to 6 decimals; ties go to the smaller word by bytes.
    """
    held = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    n_corpus = corpus.agg(F.count(F.lit(1))).scalar()
    scored = per_file.join(held, "word").withColumn("score", F.col("cnt") * F.log(n_corpus / F.col("n_files")))
    order = Window.partitionBy("file_id").orderBy(F.desc(F.round("score", 6)), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("file_id", F.col("rank").cast("bigint").alias("rank"), "word", "cnt", "n_files", "score")


def count_text(spark: SparkSession, path: str, dest: str) -> DataFrame:
    """Count the tokens of the text file or folder at ``path`` into sorted ``word<TAB>cnt`` text.

    Many tasks read one large file, each a range of it that ends at a line break.  ``dest``
    is replaced, and the written counts are returned.
    """
    lines = read_text_lines(spark, path)
    write_kv_text(count_words(lines.select(F.explode(tokens("line")).alias("word"))), "word", "cnt", dest,
                  sort=True, guard=(lines,))
    return read_kv_text(spark, dest)


# ------------------------------------------------------ jobs over a folder

def text_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_id, line_no, line of every corpus line."""
    return corpus_lines(spread(read_corpus(spark, tables_dir)))


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_id, line_no, pos, word of every token occurrence."""
    return corpus_tokens(spread(read_corpus(spark, tables_dir)))


def file_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_id, word, cnt per corpus file."""
    return file_word_counts(spread(read_corpus(spark, tables_dir)))


def sum_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, total: per-file counts added up per word."""
    per_file = file_word_counts(spread(read_corpus(spark, tables_dir)))
    return sum_by_key(per_file, "word", "cnt", out="total")


def corpus_token_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_id, path, n_lines, n_tokens, n_empty per corpus file."""
    return token_totals(spread(read_corpus(spark, tables_dir)))


def word_frequency_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cnt, n_words: how many distinct words occur exactly cnt times."""
    return histogram(word_counts(spread(read_corpus(spark, tables_dir))), "cnt", "n_words")


def file_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 words that set each corpus file apart from the rest."""
    corpus = read_corpus(spark, tables_dir)
    return keywords(corpus, file_word_counts(spread(corpus)))


def frequent_words_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, est_cnt of every word holding at least 0.1% of all tokens."""
    counts = word_counts(spread(read_corpus(spark, tables_dir)))
    return sketches.heavy_hitters(counts, "word", "cnt", 1, 1000)


def word_count_job(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Count every token of the corpus and write sorted ``word<TAB>cnt`` text.

    The output folder is replaced, and refused when it holds an input file.  The
    written files are read back, so the result is what was written.
    """
    dest = dest or work_dir(spark, "word_count")
    corpus = read_corpus(spark, tables_dir)
    write_kv_text(word_counts(spread(corpus)), "word", "cnt", dest, sort=True, guard=(corpus,))
    return read_kv_text(spark, dest)


def kv_text_sink_job(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Write the word counts as unquoted key/value lines and return the raw lines."""
    dest = dest or work_dir(spark, "kv_text_sink")
    corpus = read_corpus(spark, tables_dir)
    write_kv_text(word_counts(spread(corpus)), "word", "cnt", dest, guard=(corpus,))
    return read_text_lines(spark, dest)


def kv_text_scan_job(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Write the word counts as key/value text, then parse every part file back."""
    dest = dest or work_dir(spark, "kv_text_scan")
    corpus = read_corpus(spark, tables_dir)
    write_kv_text(word_counts(spread(corpus)), "word", "cnt", dest, guard=(corpus,))
    return read_kv_text(spark, dest)


def sorted_word_output_job(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Write counts sorted by word bytes; return idx, line as positioned in the files."""
    dest = dest or work_dir(spark, "sorted_word_output")
    corpus = read_corpus(spark, tables_dir)
    write_kv_text(word_counts(spread(corpus)), "word", "cnt", dest, sort=True, guard=(corpus,))
    return read_indexed_text(spark, dest)


def file_ingest_job(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Copy every corpus line into a text folder and read the stored lines back."""
    dest = dest or work_dir(spark, "file_ingest")
    corpus = read_corpus(spark, tables_dir)
    write_lines(corpus_lines(spread(corpus)), dest, guard=(corpus,))
    return read_text_lines(spark, dest)


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.  Each
# states what one job returns, independently of the Spark code; the tests compare
# the two.

#: Common table expressions: corpus lines, their tokens and the word counts.
CORPUS_CTES_SQL = r"""
WITH corpus_text AS (
    SELECT file_id, path,
           CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS content
    FROM corpus_files),
corpus_parts AS (
    SELECT file_id, path, content, regexp_split_to_array(content, '\r\n|\r|\n') AS parts
    FROM corpus_text),
corpus_line_lists AS (
    SELECT file_id, path,
           CASE WHEN content = '' THEN []::VARCHAR[]
                WHEN suffix(content, chr(10)) OR suffix(content, chr(13))
                    THEN list_slice(parts, 1, len(parts) - 1)
                ELSE parts END AS lines
    FROM corpus_parts),
lines AS (
    SELECT file_id, unnest(generate_series(1, len(lines))) AS line_no, unnest(lines) AS line
    FROM corpus_line_lists),
line_tokens AS (
    SELECT file_id, line_no,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM lines),
tokens AS (
    SELECT file_id, line_no, unnest(generate_series(0, len(toks) - 1)) AS pos, unnest(toks) AS word
    FROM line_tokens),
wc AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
"""

TEXT_SCAN_SQL = CORPUS_CTES_SQL + "SELECT file_id, line_no, line FROM lines"

TOKENIZE_SQL = CORPUS_CTES_SQL + "SELECT file_id, line_no, pos, word FROM tokens"

WORD_COUNT_SQL = CORPUS_CTES_SQL + "SELECT word, cnt FROM wc"

FILE_WORD_COUNTS_SQL = CORPUS_CTES_SQL + (
    "SELECT file_id, word, count(*) AS cnt FROM tokens GROUP BY file_id, word")

WORD_TOTALS_SQL = CORPUS_CTES_SQL + (
    "SELECT word, sum(n)::BIGINT AS total FROM "
    "(SELECT file_id, word, count(*) AS n FROM tokens GROUP BY file_id, word) GROUP BY word")

CORPUS_TOKEN_TOTALS_SQL = CORPUS_CTES_SQL + """
SELECT c.file_id, c.path,
       coalesce(l.n_lines, 0)::BIGINT AS n_lines,
       coalesce(t.n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(t.n_empty, 0)::BIGINT AS n_empty
FROM corpus_files c
LEFT JOIN (SELECT file_id, count(*) AS n_lines FROM lines GROUP BY file_id) l USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n_tokens, count(*) FILTER (WHERE word = '') AS n_empty
           FROM tokens GROUP BY file_id) t USING (file_id)
"""

WORD_FREQUENCY_HISTOGRAM_SQL = CORPUS_CTES_SQL + (
    "SELECT cnt, count(*) AS n_words FROM wc GROUP BY cnt")

FREQUENT_WORDS_SQL = CORPUS_CTES_SQL + (
    "SELECT word, cnt AS est_cnt FROM wc WHERE cnt * 1000 >= (SELECT sum(cnt) FROM wc)")

STORED_LINES_SQL = CORPUS_CTES_SQL + "SELECT line FROM lines"

WORD_COUNT_LINES_SQL = CORPUS_CTES_SQL + "SELECT word || chr(9) || cnt AS line FROM wc"

SORTED_WORD_LINES_SQL = CORPUS_CTES_SQL + (
    "SELECT row_number() OVER (ORDER BY word) - 1 AS idx, word || chr(9) || cnt AS line FROM wc")

FILE_KEYWORDS_SQL = CORPUS_CTES_SQL + """,
per_file AS (SELECT file_id, word, count(*) AS cnt FROM tokens GROUP BY file_id, word),
held AS (SELECT word, count(*) AS n_files FROM per_file GROUP BY word),
scored AS (
    SELECT file_id, word, cnt, n_files,
           cnt * ln((SELECT count(*) FROM corpus_files) / n_files) AS score
    FROM per_file JOIN held USING (word))
SELECT file_id, row_number() OVER w AS rank, word, cnt, n_files, score
FROM scored
WINDOW w AS (PARTITION BY file_id ORDER BY round(score, 6) DESC, word)
QUALIFY rank <= 20
"""
