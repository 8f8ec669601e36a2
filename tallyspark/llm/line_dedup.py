"""Fuzzy line deduplication: of all lines that say nearly the same, one stays.

Each line gets a MinHash signature over its character shingles.  Lines that agree in one
band of the signature, and not too little in the rest of it, become candidates; the exact
Jaccard similarity of their shingle sets decides.  Distributed union-find turns the links into groups, and the first line of
each group stays.  Exact copies are one line from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.runs import run_bounds, whole_runs
from tallyspark.llm.tables import read_table, small_batches
from tallyspark.session import reliable_checkpoint

#: Characters in a shingle, and the least similarity of two lines that are linked.
SHINGLE, SIMILARITY = 5, 0.8

#: Bands of the signature and hashes in a band: lines with a similarity of 0.8 share a band
#: in 99.8% of cases, those with 0.2 in 2%.
BANDS, ROWS = 12, 4

#: Half the characters of the candidates compared by one call, where a short line counts as
#: LEAST_CHARACTERS, since time grows with the pairs of lines.
SHARE_CHARACTERS, LEAST_CHARACTERS = 1 << 20, 1 << 10

#: A sketch is two numbers: one holds the last bit of each hash of the signature and, above them,
#: a quarter of the line's length, the other the hashes' last bit but one.  By these bits, lines
#: with a similarity of 0.8 differ in 7 of 48 hashes on average and hardly ever in more than 20;
#: unlike lines that share a band differ in about 32.  The number of unlike lines in a band grows
#: with the corpus, so a sketch has to tell nearly all of them apart.  Signatures of lines under
#: 60 characters vary a little more, so those may differ in more hashes.
SIGNED = np.uint64((1 << BANDS * ROWS) - 1)
MOST_DIFFERENT, SHORT_DIFFERENT, FEW_CHARACTERS = 20, 24, 60

#: Runs of up to so many lines have all their pairs of sketches compared at once.
SHORT_RUN = 512

#: Bits of the filter that holds back the texts of lines without a candidate, and its parts.
FILTER_BITS, FILTER_PARTS = 1 << 27, 64

#: Lines of white space only don't count.
SPACE = " \t\n\x0b\x0c\r"


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the shingles at every character of the joined lines, and each line's range.

    Hashes at a line's last characters reach into the next line and lie outside its range.
    """
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(np.uint64)
    values = codes[:len(codes) - SHINGLE + 1].copy()
    for i in range(1, SHINGLE):
        values *= np.uint64(0x100000001B3)
        values += codes[i:len(codes) - SHINGLE + 1 + i]
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    ends = np.cumsum(sizes)
    return values, ends - sizes, ends - SHINGLE + 1


def signatures(lines: list[str]) -> np.ndarray:
    """MinHash signatures of lines that each hold a whole shingle, a row for each.

    One hash for each shingle: its upper part picks a place in the signature and its lower
    part competes there.  An empty place takes the value of another one, chosen by the place
    and the same for all lines.
    """
    size = BANDS * ROWS
    values, starts, ends = shingle_hashes(lines)
    lengths = np.diff(np.append(starts, len(values)))
    place = values >> np.uint64(32)
    place *= np.uint64(size)
    place >>= np.uint64(32)
    place = place.view(np.int64)
    place += np.repeat(np.arange(len(starts)) * size, lengths)
    lower = values.astype(np.uint32)
    # the largest value never wins a place
    for i in range(SHINGLE - 1):
        lower[ends[:-1] + i] = 2 ** 32 - 1
    flat = np.full(len(starts) * size, 2 ** 32 - 1, np.uint32)
    np.minimum.at(flat, place, lower)
    out = flat.reshape(-1, size)
    empty = out == 2 ** 32 - 1
    other = np.random.default_rng(3)
    full = out.copy()
    while empty.any():
        source = other.integers(0, size, size)
        take = empty & (out[:, source] != 2 ** 32 - 1)
        full[take] = out[:, source][take]
        empty &= ~take
    return full


def new_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, str]]:
    """The lines of texts by their id, those that hold a shingle, mostly once for each task."""
    seen: set[int] = set()
    for batch in small_batches(batches, 1 << 17):
        lines = {}
        for text in batch.column(0).to_pylist():
            for line in (text or "").split("\n"):
                if len(line) >= SHINGLE and (key := xxhash.xxh64_intdigest(line.encode(), 42)) not in seen:
                    lines[key] = line
        if lines:
            if len(seen) < 1_000_000:
                seen.update(lines)
            yield lines


def filter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, bits) with a bit for each line id, from (part, id) rows; an id's lowest bits are its part."""
    parts: dict[int, np.ndarray] = {}
    for batch in batches:
        part, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        for n in np.unique(part).tolist():
            bits = parts.setdefault(n, np.zeros(FILTER_BITS // FILTER_PARTS, bool))
            bits[ids[part == n] % np.uint64(FILTER_BITS) // np.uint64(FILTER_PARTS)] = True
    for n, bits in parts.items():
        yield pa.RecordBatch.from_pydict({"part": pa.array([n], pa.int64()), "bits": [np.packbits(bits).tobytes()]})


def id_filter(ids: DataFrame) -> np.ndarray:
    """Packed bits, of a fixed number, that are set for each id and for few others.

    They spare a join most rows that have no match.  With over a hundred million ids more
    rows pass, which costs time but changes no result.
    """
    rows = (ids.select(F.pmod("id", F.lit(FILTER_PARTS)).alias("part"), "id").repartition("part")
            .mapInArrow(filter_parts, "part long, bits binary").collect())
    out = np.zeros((FILTER_PARTS, FILTER_BITS // FILTER_PARTS // 8), np.uint8)
    for row in rows:
        out[row.part] = np.frombuffer(row.bits, np.uint8)
    return out


def passes(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which unsigned ids may be among those of the filter."""
    place = (ids % np.uint64(FILTER_BITS) // np.uint64(FILTER_PARTS)).astype(np.int64)
    return (bits[(ids % np.uint64(FILTER_PARTS)).astype(np.int64), place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, line) of the lines of texts, once each: those with one of the ids, and a few others."""
    shared = docs.sparkSession.sparkContext.broadcast(id_filter(ids))

    def run(batches):
        for lines in new_lines(batches):
            found = np.fromiter(lines, np.uint64, len(lines))
            kept = pa.array(passes(shared.value, found))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(list(lines.values()), pa.string())],
                                             names=["id", "line"]).filter(kept)

    return docs.select("text").mapInArrow(run, "id long, line string").repartition("id").dropDuplicates(["id"])


def sketches(signed: np.ndarray, lines: list[str]) -> np.ndarray:
    """The sketches of lines with these signatures, a column for each."""
    out = np.zeros((2, len(lines)), np.uint64)
    out[0] = np.fromiter((min(len(line) // 4, 65535) for line in lines), np.uint64, len(lines)) << np.uint64(BANDS * ROWS)
    for bit in range(2):
        packed = np.zeros((len(lines), 8), np.uint8)
        packed[:, :BANDS * ROWS // 8] = np.packbits(signed >> np.uint32(bit) & np.uint32(1), axis=1, bitorder="little")
        out[bit] |= packed.view("<u8").ravel()
    return out


def sketch_columns(table: pa.Table, names: list[str]) -> np.ndarray:
    return np.stack([table.column(name).to_numpy().view(np.uint64) for name in names])


def lengths(sketch: np.ndarray) -> np.ndarray:
    return (sketch[0] >> np.uint64(BANDS * ROWS)).astype(np.int64) * 4


def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether lines with these sketches may be similar."""
    differ = np.bitwise_or.reduce(a ^ b, axis=0) & SIGNED
    return np.bitwise_count(differ) <= np.where(np.minimum(lengths(a), lengths(b)) < FEW_CHARACTERS, SHORT_DIFFERENT, MOST_DIFFERENT)


def band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(band value, line id, both numbers of its sketch) from texts."""
    for lines in new_lines(batches):
        signed = signatures(list(lines.values()))
        parts = signed.reshape(-1, BANDS, ROWS).astype(np.uint64)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
        for i in range(ROWS):
            keys = (keys ^ parts[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(31)
        ids = np.repeat(np.fromiter(lines, np.uint64, len(lines)), BANDS)
        sketch = np.repeat(sketches(signed, list(lines.values())), BANDS, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (keys.ravel(), ids, *sketch)], names=["band", "id", "sketch", "next_bits"])


def alike_in_runs(sketch: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first row of each row's group: rows with close sketches, directly or through others.

    Each row is compared with those after it up to its end.
    """
    rows, step, left, right = np.arange(len(ends)), 0, [], []
    while len(rows):
        step += 1
        rows = rows[rows + step < ends[rows]]
        linked = rows[close(sketch[:, rows], sketch[:, rows + step])]
        left.append(linked)
        right.append(linked + step)
    a, b = (np.concatenate(x) if x else np.zeros(0, int) for x in (left, right))
    group = np.arange(len(ends))
    while True:
        least, smaller = np.minimum(group[a], group[b]), group.copy()
        np.minimum.at(smaller, a, least)
        np.minimum.at(smaller, b, least)
        smaller = smaller[smaller]
        if (smaller == group).all():
            return group
        group = smaller


def alike_in_long_run(sketch: np.ndarray) -> np.ndarray:
    """The same groups for one long run: rows leave the search once reached, so like rows cost little."""
    group, left = np.arange(sketch.shape[1]), np.arange(sketch.shape[1])
    while len(left):
        first, reached, left = left[0], left[:1], left[1:]
        while len(reached) and len(left):
            near = close(sketch[:, reached[:16], None], sketch[:, None, left]).any(axis=0)
            group[left[near]] = first
            reached, left = np.concatenate([reached[16:], left[near]]), left[~near]
    return group


def candidate_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(set, id, sketch, share, shares) of the lines that share a band value, from (band, id, sketch) rows sorted by band and id.

    A sketch takes up all columns after the id.

    Lines whose sketches differ too much are told apart.  A set is named after its smallest
    line, so the sets that one line has in several bands become one.  Sets with much text
    are cut into numbered shares.
    """
    for table in whole_runs(batches):
        bands, ids, names = table.column(0).to_numpy(), table.column(1).to_numpy(), table.column_names[2:]
        first = np.concatenate([[True], (bands[1:] != bands[:-1]) | (ids[1:] != ids[:-1])])
        bands, ids, sketch = bands[first], ids[first], sketch_columns(table, names)[:, first]
        starts, ends = run_bounds(bands)
        sizes = ends - starts
        long = sizes > SHORT_RUN
        group = alike_in_runs(sketch, np.repeat(np.where(long, 0, ends), sizes))
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            group[start:end] = start + alike_in_long_run(sketch[:, start:end])
        characters = np.bincount(group, np.maximum(lengths(sketch), LEAST_CHARACTERS), len(ids))[group]
        shares = np.where(characters > 2 * SHARE_CHARACTERS, 2 ** np.ceil(np.log2(np.maximum(characters / SHARE_CHARACTERS, 1))), 1).astype(np.int64)
        several = np.bincount(group, minlength=len(ids))[group] > 1
        if several.any():
            yield pa.RecordBatch.from_pydict({"set": ids[group][several], "id": ids[several],
                                              **{name: x[several].view(np.int64) for name, x in zip(names, sketch)},
                                              "share": (ids % shares)[several].astype(np.int32), "shares": shares[several].astype(np.int32)})


def paired_shares(members: DataFrame) -> DataFrame:
    """The same rows with large sets dealt out as the unions of any two of their shares."""
    others = F.when(F.col("shares") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("shares") - 1), lambda x: x != F.col("share")))
    pair = F.xxhash64("set", "shares", F.least("share", "other"), F.greatest("share", "other"))
    return members.withColumn("other", F.explode(others)).withColumn(
        "set", F.when(F.col("shares") == 1, F.col("set")).otherwise(pair)).drop("share", "shares", "other")


def shingle_sets(lines: list[str]) -> tuple[list[np.ndarray], int]:
    """Each line's distinct shingles, numbered from 0 over all lines, and how many there are in all."""
    values, starts, ends = shingle_hashes(lines)
    sizes = ends - starts
    bounds = np.cumsum(sizes)
    inside = np.arange(bounds[-1]) + np.repeat(starts - bounds + sizes, sizes)
    distinct, numbers = np.unique(values[inside], return_inverse=True)
    of_lines = np.sort(numbers + np.repeat(np.arange(len(lines)) * len(distinct), sizes))
    of_lines = of_lines[np.append(True, of_lines[1:] != of_lines[:-1])]
    line, numbers = np.divmod(of_lines, len(distinct))
    return np.split(numbers, np.searchsorted(line, np.arange(1, len(lines)))), len(distinct)


def similar_links(ids: list[int], sketch: np.ndarray, shingles: list[np.ndarray], marked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all lines whose shingle sets are similar enough.

    A line that has been reached is not compared with other reached ones.  ``marked`` has a
    place for each shingle, all of them false before and after.
    """
    left, links, sizes = list(range(len(ids))), [], list(map(len, shingles))
    (last, second), few = (sketch & SIGNED).tolist(), (lengths(sketch) < FEW_CHARACTERS).tolist()
    while left:
        reached = [left.pop()]
        for i in reached:
            if not left:
                break
            a, x, y, short, others = sizes[i], last[i], second[i], few[i], []
            marked[shingles[i]] = True
            for j in left:
                b = sizes[j]
                if ((x ^ last[j]) | (y ^ second[j])).bit_count() <= (SHORT_DIFFERENT if short or few[j] else MOST_DIFFERENT) and min(a, b) >= SIMILARITY * max(a, b) and (
                        common := np.count_nonzero(marked[shingles[j]])) >= SIMILARITY * (a + b - common):
                    links.append((ids[i], ids[j]))
                    reached.append(j)
                else:
                    others.append(j)
            marked[shingles[i]] = False
            left = others
    return links


def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) of similar lines, from (set, id, line, sketch) rows sorted by set."""
    for table in whole_runs(small_batches(batches, 1 << 20)):
        ids, links = table.column(1).to_pylist(), []
        sketch = sketch_columns(table, ["sketch", "next_bits"])
        shingles, size = shingle_sets(table.column(2).to_pylist())
        marked = np.zeros(size, bool)
        for start, end in zip(*(x.tolist() for x in run_bounds(table.column(0).to_numpy()))):
            at = {ids[n]: n for n in range(start, end)}
            links += similar_links(list(at), sketch[:, list(at.values())], [shingles[n] for n in at.values()], marked)
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines of each document repeat an earlier one: (id_col, n_lines, removed), a row for each id.

    ``removed`` lists line numbers from 0, in order; ``n_lines`` counts lines with more than
    white space, the only ones that can be removed.  Lines are separated by line feeds.  Of
    each group of similar lines the one in the document with the smallest id stays, and there
    the first.  Lines shorter than a shingle match exact copies only.  Rows that share an id,
    null included, count as one document with equal lines; documents without text have no
    lines.
    """
    docs = df.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = (docs.select("doc", F.posexplode(F.split("text", "\n")).alias("n", "line"))
             .where(F.btrim("line", F.lit(SPACE)) != "").select("doc", "n", F.xxhash64("line").alias("id")))
    firsts = lines.groupBy("id").agg(F.min(F.struct("doc", "n")).alias("first"), F.count(F.lit(1)).alias("places"))
    bands = docs.select("text").mapInArrow(band_rows, "band long, id long, sketch long, next_bits long")
    members = reliable_checkpoint(bands.repartition("band").sortWithinPartitions("band", "id")
                                  .mapInArrow(candidate_sets, "set long, id long, sketch long, next_bits long, share int, shares int").distinct())
    # the same partitions serve the removal of copies and the join
    links = (paired_shares(members.join(texts_of(docs, members), "id")).select("set", "id", "line", "sketch", "next_bits").repartition("set").sortWithinPartitions("set", "id")
             .mapInArrow(verified, "a long, b long"))
    roots = connected_components(links)
    # a line that stands in one place and is like no other stays there
    grouped = reliable_checkpoint(firsts.join(roots, firsts.id == roots.node, "left").where("places > 1 or root is not null")
                                  .select("id", "first", F.coalesce("root", "id").alias("root")))
    stays = grouped.groupBy("root").agg(F.min("first").alias("stays"))
    kept = grouped.join(stays, "root").select(F.col("id").alias("line_id"), "stays")
    judged = lines.join(kept, lines.id == kept.line_id, "left").select(
        "doc", "n", F.when(F.col("stays").isNotNull() & ~F.struct("doc", "n").eqNullSafe(F.col("stays")), F.col("n")).alias("gone"))
    found = judged.groupBy("doc").agg(F.count_distinct("n").alias("n_lines"), F.array_sort(F.collect_set("gone")).alias("removed"))
    return (docs.select("doc").distinct().join(found.withColumnRenamed("doc", "with_lines"), F.col("doc").eqNullSafe(F.col("with_lines")), "left")
            .select(F.col("doc").alias(id_col), F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce("removed", F.array().cast("array<int>")).alias("removed")))


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without repeated lines; those left without text go, others keep their columns.

    Documents that had no text to begin with go as well.
    """
    removed = (repeated_lines(df, id_col, text_col).where(F.size("removed") > 0)
               .select(F.col(id_col).alias("with_removed"), F.col("removed").alias("lines_removed")))
    numbers = removed["lines_removed"]
    kept = F.array_join(F.filter(F.split(df[text_col], "\n"), lambda _, n: ~F.array_contains(numbers, n)), "\n")
    text = F.when(numbers.isNull(), df[text_col]).otherwise(kept)
    joined = df.join(removed, df[id_col].eqNullSafe(removed["with_removed"]), "left")
    return (joined.select(*[text.alias(c) if c == text_col else df[c] for c in df.columns])
            .where(F.btrim(text_col, F.lit(SPACE)) != ""))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every document that repeat, exactly or nearly, a line elsewhere in the corpus."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
