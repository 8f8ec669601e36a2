"""Quality classifier: gradient-boosted trees over statistics of whole texts.

Trees learn from all labelled rows, with features cut into histogram bins; of many rows, tasks
add up the histograms that each level of a tree needs.  A trained model is a handful of flat arrays; scoring walks all rows
of a batch down a tree at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import free_name, map_texts, read_table
from tallyspark.session import reliable_checkpoint

#: Labelled documents that the driver adds up itself, at most; tasks do it for more.
LOCAL_ROWS = 20_000

TREES, DEPTH, BINS, RATE, LEAST_LEAF, SHRINK = 60, 4, 64, 0.2, 10, 1.0
QUANTILES = np.linspace(0, 1, BINS + 1)[1:-1]

#: Rows in a shared table, as arrays of numbers, and trees after which their scores are stored anew.
BLOCK, KEPT_TREES = "bins binary, labels binary, score binary", 10

#: Characters that rarely stand in prose.
SYMBOLS = b"#*$%&|<>{}[]\\^~=_@+"


def text_statistics(text: str) -> list[float]:
    """Numbers that tell prose from junk: shares of kinds of characters, words and lines."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * 17
    size, n = len(data), len(words)
    bytes_ = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = bytes_[65:91].sum(), bytes_[97:123].sum()
    counts = Counter(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    symbols = sum(bytes_[b] for b in SYMBOLS)
    return [
        np.log1p(size), size / n, len(counts) / n, max(counts.values()) / n,
        upper / size, upper / max(upper + lower, 1), bytes_[48:58].sum() / size,
        symbols / size, bytes_[124] / n, bytes_[33] / n, (bytes_[44] + bytes_[46]) / n,
        bytes_[128:].sum() / size, bytes_[32] / size,
        len(lines) / n, len(set(lines)) / len(lines), max(map(len, counts)) / 100,
        len({*zip(words, words[1:])}) / max(n - 1, 1),
    ]


@dataclass
class BoostedTrees:
    """Trees of equal depth, one after the other in flat arrays.

    Inner node i of a tree has the children 2i + 1 and 2i + 2; a row goes to the second if
    its feature is above the node's limit.
    """

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > limit[node])
            total += leaf[node - (2 ** DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


@dataclass
class Tree:
    """A tree over binned features; the row goes to a node's second child if its bin is above the cut."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray


class Rows:
    """Labelled rows with the score that the trees so far give them."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray, score: np.ndarray):
        self.bins, self.labels, self.score = bins, labels, score

    def nodes(self, tree: Tree, depth: int) -> np.ndarray:
        node, at = np.zeros(len(self.labels), np.int64), np.arange(len(self.labels))
        for _ in range(depth):
            node = 2 * node + 1 + (self.bins[tree.feature[node], at] > tree.cut[node])
        return node - (2 ** depth - 1)

    def add(self, tree: Tree) -> None:
        self.score = self.score + tree.leaf[self.nodes(tree, DEPTH)]

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-self.score))
        return self.labels - chance, chance * (1 - chance)

    def sums(self, tree: Tree, level: int) -> np.ndarray:
        """Slopes, curvatures and numbers of rows, added up by feature, node of the level and bin."""
        nodes, node = 2 ** level, self.nodes(tree, level) * BINS
        return np.stack([[np.bincount(node + row, w, nodes * BINS).reshape(nodes, BINS) for row in self.bins] for w in (*self.weights(), None)])

    def leaf_sums(self, tree: Tree, last: np.ndarray) -> list[np.ndarray]:
        """Slopes and curvatures of each leaf; ``last`` has the running sums of the level above."""
        node = self.nodes(tree, DEPTH)
        return [np.bincount(node, w, 2 ** DEPTH) for w in self.weights()]


class SharedRows:
    """The same over a table of blocks of rows: each task adds up its own, the driver adds the tasks' sums."""

    def __init__(self, blocks: DataFrame):
        self.blocks, self.new = blocks, []

    def add(self, tree: Tree) -> None:
        self.new.append(tree)
        if len(self.new) == KEPT_TREES:
            self.blocks, self.new = reliable_checkpoint(self.blocks.mapInArrow(partial(rescored, trees=self.new), BLOCK)), []

    def sums(self, tree: Tree, level: int) -> np.ndarray:
        parts = self.blocks.mapInArrow(partial(block_sums, trees=self.new, tree=tree, level=level), "sums binary").collect()
        return sum(np.frombuffer(part.sums) for part in parts).reshape(3, -1, 2 ** level, BINS)

    def leaf_sums(self, tree: Tree, last: np.ndarray) -> np.ndarray:
        """The running sums on both sides of each cut, which spares another pass over the rows."""
        node = np.arange(2 ** (DEPTH - 1))
        cut, feature = tree.cut[-len(node):], tree.feature[-len(node):]
        left = last[:2, feature, node, np.minimum(cut, BINS - 1)]
        return np.stack([left, last[:2, 0, :, -1] - left], axis=2).reshape(2, -1)


def read_blocks(batches: Iterator[pa.RecordBatch], trees: list[Tree]) -> Iterator[Rows]:
    for batch in batches:
        for bins, labels, score in zip(*(column.to_pylist() for column in batch.columns)):
            labels = np.frombuffer(labels)
            rows = Rows(np.frombuffer(bins, np.uint8).reshape(-1, len(labels)), labels, np.frombuffer(score))
            for tree in trees:
                rows.add(tree)
            yield rows


def as_block(rows: Rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"bins": [rows.bins.astype(np.uint8).tobytes()], "labels": [rows.labels.tobytes()], "score": [rows.score.tobytes()]})


def rescored(batches: Iterator[pa.RecordBatch], trees: list[Tree]) -> Iterator[pa.RecordBatch]:
    return map(as_block, read_blocks(batches, trees))


def block_sums(batches: Iterator[pa.RecordBatch], trees: list[Tree], tree: Tree, level: int) -> Iterator[pa.RecordBatch]:
    total = None
    for rows in read_blocks(batches, trees):
        sums = rows.sums(tree, level)
        total = sums if total is None else total + sums
    if total is not None:
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})


def binned(rows: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)])


def first_score(ones: float, size: int) -> float:
    """Log-odds of the smoothed share of label 1."""
    share = (ones + 1) / (size + 2)
    return float(np.log(share / (1 - share)))


def boost(rows: Rows | SharedRows, cuts: list[np.ndarray], base: float) -> BoostedTrees:
    """Trees grown level by level, each from the sums over all rows."""
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    trees, limits = [], []
    for _ in range(TREES):
        tree, limit = Tree(np.zeros(inner, int), np.full(inner, BINS), np.zeros(leaves)), np.full(inner, np.inf)
        for level in range(DEPTH):
            first, nodes = 2 ** level - 1, 2 ** level
            sums = rows.sums(tree, level).cumsum(axis=3)
            best = np.full(nodes, 1e-6)
            for f, (g, h, n) in enumerate(sums.swapaxes(0, 1)):
                right_g, right_h, right_n = g[:, -1:] - g, h[:, -1:] - h, n[:, -1:] - n
                gain = g ** 2 / (h + SHRINK) + right_g ** 2 / (right_h + SHRINK) - g[:, -1:] ** 2 / (h[:, -1:] + SHRINK)
                gain[(n < LEAST_LEAF) | (right_n < LEAST_LEAF)] = 0
                top = gain.argmax(axis=1)
                for i in np.flatnonzero(gain[np.arange(nodes), top] > best):
                    best[i], tree.cut[first + i] = gain[i, top[i]], top[i]
                    tree.feature[first + i], limit[first + i] = f, cuts[f][top[i]]
        slope, curve = rows.leaf_sums(tree, sums)
        tree.leaf[:] = RATE * slope / (curve + SHRINK)
        rows.add(tree)
        trees.append(tree)
        limits.append(limit)
    return BoostedTrees(base, np.array([t.feature for t in trees]), np.array(limits), np.array([t.leaf for t in trees]))


def constant(base: float) -> BoostedTrees:
    inner = 2 ** DEPTH - 1
    return BoostedTrees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))


def train(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Boosted trees for 0/1 ``labels``; without both labels the score is their smoothed share."""
    base = first_score(labels.sum(), len(labels))
    if len(np.unique(labels)) < 2:
        return constant(base)
    cuts = [np.unique(np.quantile(column, QUANTILES)) for column in rows.T]
    return boost(Rows(binned(rows, cuts), labels, np.full(len(labels), base)), cuts, base)


def train_shared(table: DataFrame, size: int) -> BoostedTrees:
    """The same from the columns label and statistics of a table of any size; bins end at approximate quantiles of all rows."""
    width = len(text_statistics(""))
    found = table.agg(F.sum("label"), *[F.percentile_approx(F.col("statistics")[f], QUANTILES.tolist(), 10_000) for f in range(width)]).first()
    base = first_score(found[0], size)
    if found[0] in (0, size):
        return constant(base)
    cuts = [np.unique(column) for column in found[1:]]

    def blocks(batches):
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(1).flatten().to_numpy().reshape(-1, width)
                yield as_block(Rows(binned(rows, cuts), batch.column(0).to_numpy(), np.full(len(rows), base)))

    few = table.sparkSession.sparkContext.defaultParallelism
    return boost(SharedRows(reliable_checkpoint(table.select("label", "statistics").coalesce(few).mapInArrow(blocks, BLOCK))), cuts, base)


def with_statistics(df: DataFrame, text_col: str, name: str) -> DataFrame:
    return map_texts(df, text_col, lambda: lambda texts: [[text_statistics(t) for t in texts]],
                     f"`{name}` array<double>")


def fit(df: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
        local_rows: int = LOCAL_ROWS) -> BoostedTrees:
    """A model of the 0/1 column ``label_col`` of ``labels``, from all documents that have a label.

    Rows whose id or label is null are left out, as are labels without a document.  Without any
    labelled document every text scores 0.5.  Up to ``local_rows`` documents are added up by the
    driver, more by tasks.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label")))
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # the statistics are far smaller than the texts, so they are what the join moves
    table = reliable_checkpoint(with_statistics(texts, "text", "statistics").select("id", "statistics").join(known, "id"))
    size = table.count()
    if size > local_rows:
        return train_shared(table, size)
    found = table.toPandas().sort_values(["id", "label"])
    rows = np.array(found["statistics"].tolist(), float).reshape(size, len(text_statistics("")))
    return train(rows, found["label"].to_numpy())


def score(df: DataFrame, model: BoostedTrees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the chance, from 0 to 1, that a whole text has label 1; a null text counts as empty."""
    def make():
        return lambda texts: [model.score(np.array([text_statistics(t) for t in texts]).reshape(len(texts), -1))]

    return map_texts(df, text_col, make, f"`{score_col}` double")


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the ids, by a checksum of their text; models never learn from them."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_tables(spark: SparkSession, tables_dir: str, df: DataFrame | None = None) -> BoostedTrees:
    docs = read_table(spark, tables_dir, "documents") if df is None else df
    return fit(docs, read_table(spark, tables_dir, "labels").where(~held_out()), "quality")


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit_on_tables(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def keep_good(df: DataFrame, model: BoostedTrees, text_col: str = "text") -> DataFrame:
    """The rows whose text scores 0.5 or more, with their columns unchanged."""
    name = free_name(df, "score")
    return score(df, model, text_col, name).where(F.col(name) >= 0.5).drop(name)
