"""Token ids of a corpus in compact binary files, in document order.

Ids are coded by Simple-8b: each 64-bit word holds as many ids of equal width as fit into 60
bits, and a selector in its top four bits says how many.  An id wider than that is escaped: its
word holds its place in a list of full 64-bit values at the end.  Words start anew every
BLOCK ids, and the places of those blocks are stored, so any range of ids can be decoded
without the ids before it.

Each row of the stored table is a chunk of whole documents that follow each other:

| column | meaning |
| --- | --- |
| part, chunk | the file's place in the corpus, and the chunk's place in the file |
| first_id | ids in the file before this chunk |
| docs, sizes | the documents' keys, and their numbers of ids |
| blocks | place in ``words`` of the first word of each block; last, the end of the coded words |
| words | little-endian 64-bit words: the coded ones, then the escaped ids |
"""

from __future__ import annotations

import json
import sys
from array import array
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.subwords import WordModel, word_and_marks
from tallyspark.llm.tables import read_table, small_batches, tokenizer_file
from tallyspark.session import broadcast_if_bounded, reliable_checkpoint, work_dir

#: Ids in a word for each selector from 1 on; their widths are 60 bits divided by this.
#: Selector 0 marks an escaped id.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
PACKED = np.array((1, *COUNTS))

#: Ids in a block, and in a chunk at least, unless the file ends.
BLOCK, CHUNK = 1024, 1 << 18

STORED = ("part int, chunk int, first_id long, docs array<long>, sizes array<long>, "
          "blocks array<int>, words binary")


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(blocks, words) of unsigned 64-bit ids, as stored."""
    ids = np.asarray(ids, np.uint64)
    size = len(ids)
    ends = np.minimum(np.arange(BLOCK, size + BLOCK, BLOCK), size)
    padded = np.concatenate([ids, np.zeros(COUNTS[0], np.uint64)])
    # bits of the widest id in a window that grows to each selector's count
    widest = np.zeros(size + COUNTS[0], np.uint8)
    for shift in (32, 16, 8, 4, 2, 1):
        wide = padded >> widest.astype(np.uint64) >= np.uint64(1) << np.uint64(shift)
        widest[wide] += shift
    widest += padded > 0
    bits, reach = widest.copy(), 1
    selector = np.where(bits[:size] <= 60, len(COUNTS), 0).astype(np.uint8)
    for s in range(len(COUNTS) - 1, 0, -1):
        count = COUNTS[s - 1]
        while reach < count:
            np.maximum(widest[:size], bits[reach:size + reach], out=widest[:size])
            reach += 1
        fits = widest[:size] <= 60 // count
        if not fits.any():
            break
        selector[fits] = s
    steps = PACKED[selector].tolist()
    starts, blocks, at = [], [], 0
    for end in ends.tolist():
        blocks.append(len(starts))
        while at < end:
            starts.append(at)
            at += steps[at]
        at = end
    blocks.append(len(starts))
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    # a word may reach into the next block; those ids are coded again there, and these ignored
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, count in enumerate(COUNTS, 1):
        at = np.flatnonzero(chosen == s)
        for i in range(count if len(at) else 0):
            words[at] |= padded[starts[at] + i] << np.uint64(i * (60 // count))
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return np.array(blocks, np.int32), np.concatenate([words, ids[starts[escaped]]])


def unpack_ids(blocks: np.ndarray, words: np.ndarray, first: int, last: int) -> np.ndarray:
    """Ids number ``first`` to ``last`` (exclusive) of a packed array that holds them."""
    if first >= last:
        return np.zeros(0, np.uint64)
    low, high = first // BLOCK, (last - 1) // BLOCK + 1
    coded = words[blocks[low]:blocks[high]]
    chosen = (coded >> np.uint64(60)).astype(np.int64)
    counts = PACKED[chosen]
    before = np.concatenate([[0], np.cumsum(counts)])
    # each block's ids begin at a multiple of BLOCK, over what the last word before it left there
    block_words = blocks[low:high] - blocks[low]
    lengths = np.diff(np.append(block_words, len(coded)))
    at = before[:-1] + np.repeat(np.arange(high - low) * BLOCK - before[block_words], lengths)
    out = np.zeros((high - low) * BLOCK + COUNTS[0], np.uint64)
    for s, count in enumerate(COUNTS, 1):
        of = np.flatnonzero(chosen == s)
        room = BLOCK - at[of] % BLOCK
        for i in range(count if len(of) else 0):
            inside = of[room > i]
            width = np.uint64(60 // count)
            out[at[inside] + i] = coded[inside] >> np.uint64(i) * width & (np.uint64(1) << width) - np.uint64(1)
    of = np.flatnonzero(chosen == 0)
    out[at[of]] = words[blocks[-1] + (coded[of] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out[first - low * BLOCK:last - low * BLOCK]


class Encoder:
    """Token ids of whole texts by the tokenizers library.

    Vocabularies that mark the ends of words drop white space, lower-case A-Z and encode each run
    of letters alone.  Such texts are cut at spaces and line breaks, and pieces that occur more
    than once are encoded once.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = WordModel(spec) if json.loads(spec)["model"].get("end_of_word_suffix") else None
        # letters that become a letter and a mark, which joins the marks after it
        self.parted = "[" + "".join(c for c in map(chr, range(sys.maxunicode)) if c.isalpha() and not normalize("NFC", c).lower().isalpha()) + "]"

    def library_ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", f.ids).tobytes() for f in found]

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters one after the other, and how many each has; one may be empty."""
        held = [word for word in words if word]
        # ASCII words are in lower case already
        wide = [i for i, word in enumerate(held) if not word.isascii()]
        if wide:
            for i, word in zip(wide, self.tokenizer.normalizer.normalize_str(" ".join([held[i] for i in wide])).split(" ")):
                held[i] = word
        found = self.model.encode(held)
        if found is None:
            return self.other_ids(words)
        sizes = np.array([word != "" for word in words], np.int64)
        sizes[sizes > 0] = found[1]
        return found[0], sizes

    def other_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.library_ids(texts)
        return np.frombuffer(b"".join(found), np.uint32), np.array([len(f) // 4 for f in found], np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each text."""
        if self.model is None:
            return self.library_ids(texts)
        cut = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        pieces = cut.flatten().dictionary_encode()
        # each piece is a word and the marks after it, or no word and other text
        distinct = pieces.dictionary
        word, marks = word_and_marks(distinct)
        letters = pc.and_not(pc.utf8_is_alpha(word), pc.match_substring_regex(word, self.parted))
        words, others = (c.dictionary_encode() for c in (
            pc.ascii_lower(pc.if_else(letters, word, "")), pc.if_else(letters, marks, distinct)))
        found = [self.word_ids(words.dictionary.to_pylist()), self.other_ids(others.dictionary.to_pylist())]
        ids, sizes = (np.concatenate(both) for both in zip(*found))
        sizes = sizes.astype(np.int32)
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        parts = np.stack([words.indices.to_numpy(), others.indices.to_numpy() + len(words.dictionary)], axis=1)
        used = parts[pieces.indices.to_numpy()].ravel()
        lengths = sizes[used]
        ends = np.cumsum(lengths, dtype=np.int32)
        joined = ids[np.repeat(starts[used] - ends + lengths, lengths) + np.arange(lengths.sum(), dtype=np.int32)]
        bounds = np.append(0, ends)[cut.offsets.to_numpy() * parts.shape[1]].tolist()
        return [joined[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


_ENCODERS: dict[int, Encoder] = {}


def _encoder(spec: str) -> Encoder:
    """The encoder of a vocabulary, kept by each Python worker from task to task."""
    key = hash(spec)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(spec)
    return _ENCODERS[key]


def _chunk(part: int, number: int, first: int, docs: list, ids: list) -> tuple[list, int]:
    """A stored row, and the number of ids in it."""
    joined = np.concatenate(ids)
    blocks, words = pack_ids(joined)
    return [part, number, first, docs, [len(i) for i in ids], blocks, words.astype("<u8").tobytes()], len(joined)


def write_token_files(docs: DataFrame, dest: str, vocabulary: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and store its ids under ``dest``, in ascending order of ``id_col``.

    ``vocabulary`` is the path of a JSON file of the tokenizers library, read by Spark's
    driver.  ``end_id`` is appended to each document.  A null or empty text has no other ids.
    Rows with a null key come first; those with equal keys are in order of a hash of their
    text.  Other columns are ignored.  ``dest`` must not exist.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    with open(vocabulary, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    columns = to_arrow_schema(StructType.fromDDL(STORED))
    end = b"" if end_id is None else array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        part, number, first, held, keys, ids = 0, 0, 0, 0, [], []

        def stored():
            row, size = _chunk(part, number, first, keys, ids)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, columns)], schema=columns), size

        for batch in small_batches(batches):
            part = batch.column(2)[0].as_py()
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for key, packed in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                keys.append(key)
                ids.append(np.frombuffer(packed + end, "<u4"))
                held += len(ids[-1])
                if held >= CHUNK:
                    out, size = stored()
                    yield out
                    number, first, held, keys, ids = number + 1, first + size, 0, [], []
        if keys:
            yield stored()[0]

    key = F.col(id_col).cast("long")
    # texts are sorted, not ids: finding the ranges reads the input once more, and should encode nothing
    order = docs.select(key.alias("key"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    ranges = order.repartitionByRange("key", "hash").sortWithinPartitions("key", "hash")
    rows = ranges.select("key", "text", F.spark_partition_id().alias("part"))
    rows.mapInArrow(encode, STORED).write.parquet(dest)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id_col, start, n_tokens, ids) of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are packed little-endian
    unsigned 32-bit integers.
    """
    stored = spark.read.schema(STORED).parquet(path)
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    # one row for each written file
    before = reliable_checkpoint(sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                blocks, words = np.array(row["blocks"]), np.frombuffer(row["words"], "<u8")
                ends = np.cumsum(row["sizes"])
                ids = unpack_ids(blocks, words, 0, int(ends[-1])).astype("<u4")
                starts = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["docs"], pa.int64()),
                    pa.array(starts + row["first_id"], pa.int64()), pa.array(row["sizes"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["part", "doc", "start", "n_tokens", "ids"])

    rows = stored.mapInArrow(decode, "part int, doc long, start long, n_tokens long, ids binary")
    return rows.join(broadcast_if_bounded(before, before.count()), "part").select(
        F.col("doc").alias(id_col), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_files_job(spark: SparkSession, tables_dir: str, dest: str | None = None,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place and checksum in the token files written from the document table."""
    dest = dest or work_dir(spark, "token_files")
    docs = read_table(spark, tables_dir, "documents")
    write_token_files(docs, dest, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return read_token_files(spark, dest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
