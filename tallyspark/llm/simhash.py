"""SimHash fingerprints and groups of documents whose fingerprints nearly agree.

Every pair of distinct fingerprints that can be within the radius is compared exactly.
Two fingerprints that differ in at most r bits agree in full on one of r + 1 blocks of
bits, so only fingerprints that share a block meet.  They meet in tiles: numpy takes the
exclusive-or of two tiles and counts its bits, and skips tile pairs whose population
counts are further apart than the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components, spanning_links
from tallyspark.llm.runs import run_bounds, whole_runs
from tallyspark.llm.tables import free_name, map_texts, read_table
from tallyspark.session import reliable_checkpoint

#: Fingerprints compared at once, and most that one task takes from a block's value.
TILE, SHARE = 256, 1024


def fingerprint(text: str, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  A
    bit is set if more than half of the shingles' hashes (XXH64, seed 42) have it; repeated
    shingles count each time.  A text of fewer words is one shingle; without words it is 0.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(parts) - words + 1)].tolist()
    ends = ends[min(words, len(parts)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[s:e], 42) for s, e in zip(starts, ends)], np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(df: DataFrame, text_col: str, words: int, name: str) -> DataFrame:
    return map_texts(df, text_col, lambda: lambda texts: [[fingerprint(t, words) for t in texts]],
                     f"`{name}` long")


def compare_tiles(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``values`` that are within ``radius`` bits of each other."""
    counts = np.bitwise_count(values)
    order = np.argsort(counts, kind="stable")
    values, counts = values[order], counts[order].astype(int)
    left, right = [values[:0]], [values[:0]]
    for i in range(0, len(values), TILE):
        a = values[i:i + TILE]
        most = counts[min(i + TILE, len(values)) - 1] + radius
        for j in range(i, len(values), TILE):
            if counts[j] > most:
                break
            b = values[j:j + TILE]
            x, y = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
            x, y = x[a[x] != b[y]], y[a[x] != b[y]]
            p, q = spanning_links(a[x], b[y])
            left.append(p)
            right.append(q)
    return spanning_links(np.concatenate(left), np.concatenate(right))


def compare_runs(keys: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys; the many short runs are compared together."""
    starts, ends = run_bounds(keys)
    left, right = [], []
    for s, e in zip(starts.tolist(), ends.tolist()) if len(keys) and (ends - starts).max() > 32 else ():
        if e - s > 32:
            a, b = compare_tiles(values[s:e], radius)
            left.append(a)
            right.append(b)
    short = np.repeat(ends - starts, ends - starts) <= 32
    keys, values = keys[short], values[short]
    for step in range(1, 32):
        same = keys[step:] == keys[:-step]
        if not same.any():
            break
        near = same & (np.bitwise_count(values[step:] ^ values[:-step]) <= radius)
        near &= values[step:] != values[:-step]
        left.append(values[:-step][near])
        right.append(values[step:][near])
    if not left:
        return values[:0], values[:0]
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all that differ in at most ``radius`` bits.

    ``prints`` has one long column, without repeats.  A block value that very many
    fingerprints share is dealt out as pairs of shares, so no task takes all of them.
    """
    (name,) = prints.columns
    width = -(-64 // (radius + 1))
    blocks = F.array(*[
        F.shiftrightunsigned(F.shiftleft(F.col(name), max(0, 64 - width * (i + 1))), 64 - width + max(0, width * (i + 1) - 64))
        .bitwiseXOR(F.lit(i << 57)) for i in range(radius + 1)])
    rows = prints.select(F.col(name).alias("value"), F.explode(blocks).alias("block"))
    crowded = (rows.groupBy("block").agg(F.count("*").alias("n")).where(F.col("n") > SHARE)
               .select("block", F.ceil(F.col("n") / SHARE).cast("int").alias("shares")))
    share = F.pmod(F.xxhash64("value"), F.col("shares")).cast("int")
    dealt = (rows.join(crowded, "block", "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
             .withColumn("own", share)
             .withColumn("other", F.explode(F.expr("sequence(0, shares - 1)")))
             .select(F.when(F.col("shares") == 1, F.col("block"))
                     .otherwise(F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other"))).alias("tile"),
                     "value"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches):
            keys, values = (table.column(i).to_numpy() for i in (0, 1))
            a, b = spanning_links(*compare_runs(keys, values.view(np.uint64), radius))
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long")


def near_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                radius: int = 2) -> DataFrame:
    """Fingerprint and group of every row: (id_col, fingerprint, component_id).

    Rows are linked if their fingerprints differ in at most ``radius`` bits (under 32), and
    a group holds all rows that links can reach; ``component_id`` is its smallest id, or null
    if all its ids are.  Null and empty texts have fingerprint 0 and form groups like others.
    Repeated rows give repeated results; an empty table gives an empty one.
    """
    text = free_name(df.select(id_col), "text")
    rows = df.select(F.col(id_col), F.col(text_col).alias(text))
    mark = free_name(rows, "fingerprint_bits")
    prints = reliable_checkpoint(with_fingerprints(rows, text, words, mark).select(F.col(id_col).alias("id"), F.col(mark).alias("bits")))
    distinct = prints.groupBy("bits").agg(F.min("id").alias("least"))
    roots = connected_components(near_links(distinct.select("bits"), radius))
    rooted = distinct.join(roots, distinct.bits == roots.node, "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(smallest, "root").select(F.col("bits").alias("group_bits"), "component_id")
    return prints.join(groups, prints.bits == groups.group_bits).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                      radius: int = 2) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, with its columns.

    Rows with one id but different texts are told apart by their texts; a null id comes first.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    groups = near_groups(df.select(row.alias("row"), text_col), "row", text_col, words, radius)
    stays = groups.where(F.col("row") == F.col("component_id")).groupBy("row").agg(F.count("*").alias("copies")).select(
        F.col("row.id").alias("stays_id"), F.col("row.text").alias("stays_text"), "copies")
    joined = df.join(stays, df[id_col].eqNullSafe(stays["stays_id"]) & (F.xxhash64(text_col) == stays["stays_text"]))
    repeated = joined.where("copies > 1").dropDuplicates(["stays_id", "stays_text"])
    return joined.where("copies = 1").union(repeated).drop("stays_id", "stays_text", "copies")


def simhash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id of its near-duplicate group."""
    return near_groups(read_table(spark, tables_dir, "documents"), words=3, radius=2)
