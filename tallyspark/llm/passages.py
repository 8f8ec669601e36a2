"""Exact removal of passages that repeat anywhere in a corpus, by suffix arrays.

A string of the given length is looked for only where it could repeat.  Each such window of
a text is represented by the smallest hash of the short strings in it, its anchor: equal
windows have equal anchors at the same place.  Windows whose anchor occurs once in the
corpus can't repeat.  The others form segments, the texts around their anchors; equal
segments are one with a count, and those with the same anchor go to one shard.  Each shard
is sorted by an induced suffix sort, and its common prefixes tell which windows repeat.
Where an anchor has more segments than a shard holds, hashes of its whole windows are counted
instead, which no single task has to hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.runs import whole_runs
from tallyspark.llm.suffixes import common_prefixes, suffix_array
from tallyspark.llm.tables import free_name, read_table, small_batches
from tallyspark.session import reliable_checkpoint

#: Bytes of a string that must not repeat, and of the short strings that anchors are made of.
LENGTH, SHORT = 200, 40

#: Bytes of text handled at once, and of segments in one suffix array, about.
BLOCK, SHARD = 1 << 20, 2 << 20

BASE = 0x9E3779B97F4A7C15 | 1


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def anchored(data: np.ndarray, ends: np.ndarray, length: int, forth: np.ndarray, back: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows with a common anchor: their first and last start and the anchor's hash.

    ``data`` holds texts that end at ``ends``; no window crosses an end.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none.view(np.uint64)
    total = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * back[:len(data)]))
    hashes = (total[SHORT:] - total[:-SHORT]) * forth[:len(data) - SHORT + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    place = np.arange(len(hashes), dtype=np.uint64)
    least = hashes >> np.uint64(31) << np.uint64(31) | place
    wide, span = length - SHORT + 1, 1
    while span * 2 <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wide:
        least = np.minimum(least[:len(least) - (wide - span)], least[wide - span:])
    anchor = (least & np.uint64((1 << 31) - 1)).astype(np.int64)
    text = np.searchsorted(ends, np.arange(len(anchor)), "right")
    whole = np.arange(len(anchor)) + length <= ends[text]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[whole[first]], last[whole[first]]
    return first, last, hashes[anchor[first]]


def anchor_rows(length: int, whole: bool):
    """A partition function from (key, size, text) to anchors, alone or with their segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forth, back = powers(BASE, BLOCK * 2 + length), powers(pow(BASE, -1, 1 << 64), BLOCK * 2 + length)
        for batch in small_batches(batches, BLOCK // 2):
            keys, sizes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            pieces = []
            for n, text in enumerate(batch.column(2).cast(pa.binary()).to_pylist()):
                pieces += [(n, at, text[at:at + BLOCK + length - 1]) for at in range(0, max(len(text) - length + 1, 0), BLOCK)]
            while pieces:
                taken, held = 0, 0
                while taken < len(pieces) and (not taken or held + len(pieces[taken][2]) <= BLOCK * 2):
                    held += len(pieces[taken][2])
                    taken += 1
                part, pieces = pieces[:taken], pieces[taken:]
                joined = b"".join(p[2] for p in part)
                ends = np.cumsum([len(p[2]) for p in part])
                first, last, hashes = anchored(np.frombuffer(joined, np.uint8), ends, length, forth, back)
                columns = {"anchor": hashes.view(np.int64)}
                if whole:
                    owner = np.searchsorted(ends, first, "right")
                    shift = np.array([p[1] for p in part]) - np.append(0, ends[:-1])
                    row = np.array([p[0] for p in part])[owner]
                    digest = xxhash.xxh64_intdigest
                    marks = np.fromiter((digest(joined[s:e + length]) for s, e in zip(first.tolist(), last.tolist())), np.uint64, len(first))
                    columns |= {"segment": marks.view(np.int64), "key": np.array(keys)[row], "size": np.array(sizes, np.int32)[row],
                                "low": (first + shift[owner]).astype(np.int32), "high": (last + shift[owner]).astype(np.int32)}
                yield pa.RecordBatch.from_pydict(columns)
    return run


def repeated_starts(segments: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each segment, the ranges (first, last) of starts whose windows occur in another one too."""
    sizes = np.array([len(s) for s in segments])
    text = np.frombuffer(b"\0".join(segments), np.uint8).astype(np.int32) + 2
    starts = np.cumsum(sizes + 1) - sizes - 1
    text[starts[1:] - 1] = 1
    text = np.append(text, 0)
    order = suffix_array(text)
    shared = common_prefixes(text, order)
    repeats = shared >= length
    repeats[order[:-1]] |= shared[order[1:]] >= length
    out = []
    for start, size in zip(starts.tolist(), sizes.tolist()):
        marked = np.flatnonzero(np.diff(np.concatenate([[0], repeats[start:start + size - length + 1], [0]])))
        out.append(list(zip(marked[::2].tolist(), (marked[1::2] - 1).tolist())))
    return out


def shard_rows(length: int):
    """A partition function from (anchor, segment, bytes), sorted by anchor, to repeated starts."""
    def emit(rows):
        found = repeated_starts([r[2] for r in rows], length)
        listed = [[{"first": a, "last": b} for a, b in ranges] for ranges in found]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array(listed, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
            names=["anchor", "segment", "starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for table in whole_runs(small_batches(batches, SHARD)):
            new = [*{(a, s): (a, s, b) for a, s, b in zip(*(c.to_pylist() for c in table.columns))}.values()]
            rows += new
            held += sum(len(r[2]) for r in new)
            if held >= SHARD:
                yield emit(rows)
                rows, held = [], 0
        if rows:
            yield emit(rows)
    return run


def segment_rows(length: int, text: int):
    """A partition function from rows that end in a list of wanted segments to the segments' bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [(w["anchor"], w["segment"], data[w["low"]:w["high"] + length])
                    for data, wanted in zip(batch.column(text).cast(pa.binary()).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())
                    for w in wanted]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                                                 names=["anchor", "segment", "data"])
    return run


def window_rows(length: int):
    """A partition function from (anchor, segment, bytes) to a hash of each window: (window, anchor, segment, start)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in small_batches(batches, BLOCK):
            datas = batch.column(2).to_pylist()
            counts = np.array([len(data) - length + 1 for data in datas], int)
            marks = np.fromiter((digest(data[i:i + length]) for data, n in zip(datas, counts) for i in range(n)), np.uint64, counts.sum())
            starts = np.arange(len(marks)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_pydict({
                "window": marks.view(np.int64), "anchor": np.repeat(batch.column(0).to_numpy(), counts),
                "segment": np.repeat(batch.column(1).to_numpy(), counts), "start": starts.astype(np.int32)})
    return run


def repeated_passages(df: DataFrame, text_col: str, key_col: str, size_col: str, length: int) -> DataFrame:
    """Byte ranges that repeat, for each distinct text: (key, size, ranges).

    ``ranges`` lists the (first, last) starts of repeated strings in no particular order.
    Segments are cut from rows with all columns of ``df``, so that a later join of ``df`` by
    key and size reuses the same shuffle.
    """
    texts = df.select(F.col(key_col).alias("key"), F.col(size_col).alias("size"), F.col(text_col).alias("text"))
    long = texts.where(F.col("size") >= length)
    fields = "anchor long, segment long, key long, size int, low int, high int"
    common = long.mapInArrow(anchor_rows(length, False), "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    places = reliable_checkpoint(long.mapInArrow(anchor_rows(length, True), fields).join(common.select("anchor"), "anchor", "left_semi"))
    segments = places.groupBy("anchor", "segment").agg(F.count("*").alias("n"), F.min(F.struct("key", "size", "low", "high")).alias("at"))
    several = segments.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    most = SHARD // (2 * length)

    def cut(anchors: DataFrame) -> DataFrame:
        wanted = (segments.join(anchors, "anchor", "left_semi").groupBy(F.col("at.key").alias("k"), F.col("at.size").alias("s"))
                  .agg(F.collect_list(F.struct("anchor", "segment", F.col("at.low").alias("low"), F.col("at.high").alias("high"))).alias("w")))
        return (df.join(wanted, (df[key_col] == wanted["k"]) & (df[size_col] == wanted["s"])).select(*[df[c] for c in df.columns], "w")
                .mapInArrow(segment_rows(length, df.columns.index(text_col)), "anchor long, segment long, data binary"))

    sorted_ = cut(several.where(F.col("kinds") <= most)).repartition("anchor").sortWithinPartitions("anchor")
    found = sorted_.mapInArrow(shard_rows(length), "anchor long, segment long, starts array<struct<first: int, last: int>>")
    windows = cut(several.where(F.col("kinds") > most)).mapInArrow(window_rows(length), "window long, anchor long, segment long, start int")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    crowded = (windows.join(again, "window", "left_semi").groupBy("anchor", "segment")
               .agg(F.collect_list(F.struct(F.col("start").alias("first"), F.col("start").alias("last"))).alias("starts")))
    whole = segments.where("n > 1").select("anchor", "segment", F.array(F.struct(
        F.lit(0).alias("first"), (F.col("at.high") - F.col("at.low")).alias("last"))).alias("starts"))
    repeats = whole.union(found.where(F.size("starts") > 0)).union(crowded)
    return (places.join(repeats, ["anchor", "segment"]).select("key", "size", "low", F.explode("starts").alias("x"))
            .groupBy("key", "size").agg(F.collect_set(F.struct((F.col("low") + F.col("x.first")).alias("first"),
                                                               (F.col("low") + F.col("x.last")).alias("last"))).alias("ranges")))


def remove_passages(df: DataFrame, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Adds n_bytes, removed (ranges of bytes taken out, (start, end) with the end exclusive, in
    order) and kept (the remaining bytes; they may cut a character).  Strings are judged on
    the texts as they are, overlapping ones count, and none crosses two texts.  Texts that are
    null or shorter than ``length`` lose nothing; all copies of a repeated row lose all.  The
    added columns replace those with their names.
    """
    names = ["n_bytes", "removed", "kept"]
    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in names])
    key, size, text = free_name(df, "text_key"), free_name(df, "text_size"), F.coalesce(F.col(text_col), F.lit(""))
    keyed = df.withColumns({key: F.xxhash64(text), size: F.octet_length(text)})
    found = repeated_passages(keyed, text_col, key, size, length)
    ready = (keyed.join(found, (keyed[key] == found["key"]) & (keyed[size] == found["size"]), "left")
             .select(*[keyed[c] for c in keyed.columns], found["ranges"].alias(free_name(keyed, "ranges"))))
    given = df.columns
    whole, columns = given.index(text_col), len(given)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, removed, kept = [], [], []
            for data, ranges in zip(batch.column(whole).cast(pa.binary()).to_pylist(), batch.column(columns + 2).to_pylist()):
                runs, parts, at, data = [], [], 0, data or b""
                for first, end in sorted((r["first"], r["last"] + length) for r in ranges or []):
                    if runs and first <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], end)
                    else:
                        runs.append({"start": first, "end": end})
                for run in runs:
                    parts.append(data[at:run["start"]])
                    at = run["end"]
                sizes.append(len(data))
                removed.append(runs)
                kept.append(b"".join(parts) + data[at:])
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:columns], pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                names=[*given, *names])

    from pyspark.sql.types import StructType

    added = StructType.fromDDL("n_bytes long, removed array<struct<start: int, end: int>>, kept binary")
    return ready.mapInArrow(cut, StructType(df.schema.fields + added.fields))


def passage_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes that repeat in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    total = F.aggregate("removed", F.lit(0).cast("long"), lambda a, x: a + x["end"] - x["start"])
    return remove_passages(docs).select("doc_id", "n_bytes", total.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                                        F.sha2("kept", 256).alias("kept_sha256"))
