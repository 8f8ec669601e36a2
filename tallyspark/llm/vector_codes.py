"""Compression of vectors to a few bytes by codebooks, one for each part of a vector.

Vectors are scaled to whole numbers and cut into parts.  Each part position has a codebook,
refined by Lloyd's rounds: every part takes its nearest entry, and every entry moves to the
mean of its parts.  Each row keeps its entries and exact distances between rounds.  A part
whose entry stayed where it was compares that distance with the entries that moved; only
the other parts look at the whole codebook.  Whole numbers make every distance and mean exact,
so results don't depend on how rows are dealt over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.llm.tables import read_table
from tallyspark.session import reliable_checkpoint

#: Whole numbers in one unit of a component, parts of a vector, entries of a codebook, rounds.
SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4

#: Scaled components are held within this, so that sums of squares fit into 64 bits.
LARGEST = 1 << 27

#: Below this, sums of squares are also exact in floating point, which is much faster.
EXACT = 1 << 22


def scaled(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """floor(scale * x) of each component."""
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows (n, d) to entries (k, d)."""
    if max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0)) * rows.shape[1] ** 0.5 <= EXACT:
        rows, entries = rows.astype(np.float64), entries.astype(np.float64)
    squares = (rows ** 2).sum(axis=1)[:, None] + (entries ** 2).sum(axis=1) - 2 * (rows @ entries.T)
    return squares.astype(np.int64)


def reassign(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray,
             error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code, error) of the nearest entry of each row; the lower of equally near ones.

    ``code`` and ``error`` are those before the entries marked in ``moved`` changed; a code
    of -1 stands for none.
    """
    code, error = code.copy(), error.copy()
    scan = (code < 0) | moved[code]
    if scan.any():
        near = distances(rows[scan], entries)
        code[scan] = near.argmin(axis=1)
        error[scan] = near.min(axis=1)
    changed, kept = np.flatnonzero(moved), np.flatnonzero(~scan)
    if len(changed) and len(kept):
        near = distances(rows[kept], entries[changed])
        best, least = changed[near.argmin(axis=1)], near.min(axis=1)
        better = (least < error[kept]) | ((least == error[kept]) & (best < code[kept]))
        code[kept[better]], error[kept[better]] = best[better], least[better]
    return code, error


#: Rows between rounds: the other columns of the table, the scaled vector, and the entry and
#: squared distance of each of its parts.
STATE = ["rest", "scaled", "codes", "errors"]
STATE_TYPES = "scaled array<int>, codes array<int>, errors array<long>"


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    """A column of lists of equal length as whole numbers, one row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.int64)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def _unassigned(valid: DataFrame, rest: list[str], vector_col: str, dims: int, parts: int, scale: int) -> DataFrame:
    """State rows of vectors that have no entries yet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            none = np.full((len(rows), parts), -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(scaled(rows, scale), pa.int32()), _lists(none, pa.int32()), _lists(none, pa.int64())],
                names=STATE)

    given = valid.where(F.size(vector_col) == dims).select(F.struct(*rest).alias("rest"), vector_col)
    return given.mapInArrow(run, StructType([given.schema["rest"], *StructType.fromDDL(STATE_TYPES)]))


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The state rows with each part's nearest entry, now that some entries have moved."""
    parts, _, width = books.shape
    shared = state.sparkSession.sparkContext.broadcast((books, moved))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        for batch in batches:
            if batch.num_rows:
                rows, codes, errors = (_matrix(batch.column(name), batch.num_rows) for name in STATE[1:])
                found = [reassign(rows[:, p * width:(p + 1) * width], books[p], moved[p], codes[:, p], errors[:, p])
                         for p in range(parts)]
                codes, errors = (np.stack(part, axis=1) for part in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rest"), batch.column("scaled"), _lists(codes, pa.int32()), _lists(errors, pa.int64())],
                    names=STATE)

    return state.mapInArrow(run, state.schema)


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry that has parts moved to their mean, rounded down."""
    parts, entries, width = books.shape
    sums = [f"s{i}" for i in range(width)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows, codes = (_matrix(batch.column(name), batch.num_rows) for name in ("scaled", "codes"))
                for p in range(parts):
                    counts[p] += np.bincount(codes[:, p], minlength=entries)
                    np.add.at(totals[p], codes[:, p], rows[:, p * width:(p + 1) * width])
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *totals[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "n", *sums])

    found = state.select("scaled", "codes").mapInArrow(
        partial, "part long, entry long, n long, " + ", ".join(f"{s} long" for s in sums))
    # one row for each entry of each codebook
    rows = found.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ["n", *sums])).collect()
    books = books.copy()
    for part, entry, n, *total in rows:
        books[part, entry] = [s // n for s in total]
    return books


def compress(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they point into.

    The DataFrame has the given columns but for the vector, and ``code``, two hexadecimal
    digits for each part, and ``error``, the squared distance between the scaled vector and
    its entries (columns of these names are replaced).  Codebooks start as the parts of the
    vectors with the smallest ids; with fewer vectors than ``entries`` they are smaller.

    Vectors that are null or hold null or non-finite components are dropped, as are those
    whose length differs from that of the vector with the smallest id.  ``parts`` must divide
    that length, and ``entries`` be 256 at most.  Repeated rows stay.  Without vectors the
    result is empty.
    """
    if entries > 256:
        raise ValueError("codes have two hexadecimal digits for each part")
    rest = [c for c in df.columns if c != vector_col and c.lower() not in ("code", "error")]
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = df.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    smallest = valid.orderBy(id_col, vector_col)
    head = smallest.select(F.size(vector_col)).first()
    if head is None:
        empty = df.limit(0).select(*rest, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    dims = head[0]
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    first = smallest.where(F.size(vector_col) == dims).select(vector_col).limit(entries).collect()
    start = scaled(np.array([r[0] for r in first]), scale)
    books = np.ascontiguousarray(start.reshape(len(start), parts, -1).transpose(1, 0, 2))

    state, held = _unassigned(valid, rest, vector_col, dims, parts, scale), None
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds):
        state = _assigned(state, books, moved).persist()
        new = _means(state, books)
        moved, books = (new != books).any(axis=2), new
        if held is not None:
            held.unpersist()
        held = state
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    coded = reliable_checkpoint(_assigned(state, books, moved).select(
        "rest.*", F.array_join(digits, "").alias("code"),
        F.aggregate("errors", F.lit(0).cast("long"), lambda a, b: a + b).alias("error")))
    if held is not None:
        held.unpersist()
    return coded, books


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code with its error, the total error of its label, and a digest of the codebooks."""
    coded, books = compress(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
