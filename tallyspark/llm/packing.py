"""Packing of documents into batches of a fixed token budget with little padding.

Long documents are cut into pieces of at most the context length.  Each piece is padded to
the upper bound of its length bucket; dynamic programming over the global histogram of
lengths picks the bounds that need the fewest padding tokens.  Within a bucket, pieces are
numbered in shares of a few hundred batches, so no task sees a whole bucket, and a batch
takes as many pieces as the budget allows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.subwords import WordModel, word_and_marks
from tallyspark.llm.tables import map_texts, read_table, tokenizer_file
from tallyspark.session import reliable_checkpoint

#: Tokens in a piece at most, tokens in a batch with its padding, and length buckets.
CONTEXT, BUDGET, BUCKETS = 2048, 32_768, 12

#: Full batches in a share of a bucket, about; only the last batch of a share isn't full.
SHARE_BATCHES = 32


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least padding in all.

    ``lengths`` are distinct and ascending.  cost[k][j] is the least number of padded tokens
    for the j shortest lengths in k ranges; each step tries every start of the last range.
    """
    size = len(lengths)
    if not size:
        return []
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost = np.full(size + 1, np.inf)
    cost[0] = 0
    starts = []
    for _ in range(min(buckets, size)):
        new, start = cost.copy(), np.full(size + 1, -1)
        for j in range(1, size + 1):
            total = cost[:j] + (before[j] - before[:j]) * lengths[j - 1]
            i = int(total.argmin())
            if total[i] < new[j]:
                new[j], start[j] = total[i], i
        starts.append(start)
        cost = new
    bounds, j = [], size
    for start in reversed(starts):
        if start[j] >= 0:
            bounds.append(int(lengths[j - 1]))
            j = start[j]
    return bounds[::-1]


def pack(df: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens", context: int = CONTEXT,
         budget: int = BUDGET, buckets: int = BUCKETS) -> DataFrame:
    """Assign every piece of every document to a batch.

    Returns (id_col, piece, first_token, n_tokens, padded_to, batch_id, slot).  ``padded_to``
    is the bucket's bound; a batch holds pieces of one bucket, ``slot`` counts them from 0,
    and padded_to times their number is within ``budget`` (which must be at least
    ``context``).  Documents with a null or zero length have no tokens and no piece.  Null
    ids are packed like others; repeated rows are packed once each.
    """
    if budget < context:
        raise ValueError("the budget must hold one piece of the context length")
    length = F.col(length_col).cast("long")
    pieces = (df.where(length > 0).select(F.col(id_col).alias("id"), length.alias("length"))
              .select("id", "length", F.posexplode(F.expr(f"sequence(0L, length - 1, {context}L)")).alias("piece", "first_token"))
              .withColumn("n", F.least(F.lit(context), F.col("length") - F.col("first_token"))))
    # at most one row for each length up to the context length
    histogram = pieces.groupBy("n").agg(F.count("*").alias("pieces")).orderBy("n").toPandas()
    lengths, counts = histogram["n"].to_numpy(), histogram["pieces"].to_numpy()
    bounds = best_bounds(lengths, counts, buckets)
    bucket, shares, low = F.lit(context), F.lit(1), 0
    for bound in reversed(bounds):
        low = max([0, *[b for b in bounds if b < bound]])
        held = int(counts[(lengths > low) & (lengths <= bound)].sum())
        bucket = F.when(F.col("n") <= bound, F.lit(bound)).otherwise(bucket)
        shares = F.when(F.col("n") <= bound, F.lit(-(-held // (SHARE_BATCHES * (budget // bound))))).otherwise(shares)
    dealt = pieces.select("id", "piece", "first_token", "n", bucket.alias("padded_to"), shares.alias("shares")).withColumn(
        "share", F.pmod(F.xxhash64("id", "piece"), F.col("shares")))
    order = Window.partitionBy("padded_to", "share").orderBy("id", "piece")
    at, room = F.row_number().over(order) - 1, F.floor(F.lit(budget) / F.col("padded_to")).cast("int")
    return dealt.withColumns({"at": at, "room": room}).select(
        F.col("id").alias(id_col), "piece", "first_token", F.col("n").alias("n_tokens"), "padded_to",
        F.concat_ws("-", "padded_to", "share", F.floor(F.col("at") / F.col("room"))).alias("batch_id"),
        F.pmod("at", "room").alias("slot"))


class TokenCounter:
    """Counts the tokens of whole texts in a byte-level BPE vocabulary of the tokenizers library.

    Where single spaces and line breaks separate the words, each word with the space before it
    is encoded alone, and a line break between two words is one token.  Such texts are cut
    there, and each distinct piece is counted once.  Other texts are encoded whole.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = WordModel(spec)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def lengths(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(map(len, found), np.int64, len(texts))

    def word_lengths(self, words: list[str]) -> np.ndarray:
        """Tokens of words of letters, each with a space before it."""
        found = self.model.encode(words)
        return self.lengths([" " + word for word in words]) if found is None else found[1]

    def piece_lengths(self, pieces: pa.Array) -> np.ndarray:
        """Tokens of pieces with the space before them, or the line break that they begin with.

        Pieces with other white space at an end, or without text, can't be counted alone and get -1.
        """
        first = pc.starts_with(pieces, "\n")
        text = pc.ascii_ltrim(pieces, "\n")
        word, marks = word_and_marks(text)
        letters = pc.and_not(pc.utf8_is_alpha(word), first)
        alone = pc.and_not(pc.and_not(pc.equal(text, pc.utf8_trim_whitespace(text)), pc.equal(text, "")), letters)
        words, marks = word.filter(letters).dictionary_encode(), marks.filter(letters).dictionary_encode()
        out = np.full(len(pieces), -1, np.int64)
        out[letters.to_numpy(zero_copy_only=False)] = (
            self.word_lengths(words.dictionary.to_pylist())[words.indices.to_numpy()]
            + self.lengths(marks.dictionary.to_pylist())[marks.indices.to_numpy()])
        out[alone.to_numpy(zero_copy_only=False)] = self.lengths(
            [piece if piece[0] == "\n" else " " + piece for piece in pieces.filter(alone).to_pylist()])
        return out

    def counts(self, texts: list[str]) -> list[int]:
        if not texts:
            return []
        # a line break is put before each text, too
        lines = pc.replace_substring(pa.array(["\n" + text for text in texts], pa.large_string()), "\n", " \n")
        cut = pc.split_pattern(pc.utf8_slice_codeunits(lines, 1), " ")
        pieces = cut.flatten().dictionary_encode()
        found = self.piece_lengths(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = cut.offsets.to_numpy()[:-1]
        out = np.add.reduceat(found, starts) - 1
        whole = np.minimum.reduceat(found, starts) < 0
        for token in self.added:
            whole |= pc.match_substring(lines, token.replace("\n", " \n")).to_numpy(zero_copy_only=False)
        at = np.flatnonzero(whole)
        out[at] = self.lengths([texts[i] for i in at.tolist()])
        return out.tolist()


_COUNTERS: dict[int, TokenCounter] = {}


def _counter(spec: str) -> TokenCounter:
    """The counter of a vocabulary, kept by each Python worker from task to task."""
    key = hash(spec)
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = TokenCounter(spec)
    return _COUNTERS[key]


def with_lengths(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens) of every document, in tokens of the byte-level BPE vocabulary."""
    with open(tokenizer_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        counter = _counter(spec.value)
        return lambda texts: [counter.counts(texts)]

    return map_texts(docs.select("doc_id", "text"), "text", make, "n_tokens long").select("doc_id", "n_tokens")


def packing_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their batches."""
    return pack(reliable_checkpoint(with_lengths(read_table(spark, tables_dir, "documents"), tokenizer_dir)))
