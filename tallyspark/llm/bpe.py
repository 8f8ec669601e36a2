"""Byte-level BPE encoding and decoding of whole text columns.

A text is cut at added tokens, then into words; the bytes of each word are merged pair
by pair in the order of merge rank.  Pending pairs wait in a priority queue of
(rank, position) over a doubly linked list of symbols; an entry whose pair has changed
since it was queued is stale and skipped.  Decoding concatenates the vocabulary's byte
strings.  Both work on single rows, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
import json
from array import array

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import map_texts, read_table, tokenizer_file

#: The word pattern of byte-level BPE vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded words in each table of a Python worker; longer words are always merged anew.
CACHE_WORDS, CACHE_CHARS = 200_000, 40


class _Irregular(Exception):
    """White space other than single spaces between words."""


def byte_chars() -> dict[int, str]:
    """The printable character that vocabulary files write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take, in order, the code
    points from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Words(dict):
    """Token ids by word.

    A full table becomes the old one, from which words that still occur are taken over.
    """

    def __init__(self, make):
        super().__init__()
        self.make, self.old = make, {}

    def __missing__(self, word: str) -> bytes:
        packed = self.old.get(word)
        if packed is None:
            packed = self.make(word)
        if len(word) <= CACHE_CHARS:
            if len(self) >= CACHE_WORDS:
                self.old = dict(self)
                self.clear()
            self[word] = packed
        return packed


class ByteBpe:
    """One vocabulary, from the text of its JSON file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        chars = byte_chars()
        to_byte = {c: b for b, c in chars.items()}
        vocab = data["model"]["vocab"]
        self.byte_ids = [vocab[chars[b]] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[left] << 32 | vocab[right]] = (rank, vocab[left + right])
        self.strings = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.strings |= {i: content.encode() for content, i in self.added.items()}
        self.find_words = regex.compile(WORDS).findall
        longest_first = sorted(self.added, key=len, reverse=True)
        self.find_added = (regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
                           if self.added else None)
        self.line_break = array("I", [self.byte_ids[10]]).tobytes()
        self.words = _Words(lambda word: array("I", self.merge(word)).tobytes())
        self.pieces = _Words(self.encode_piece)

    def merge(self, word: str) -> list[int]:
        """The token ids of one word."""
        ids = [self.byte_ids[b] for b in word.encode()]
        merges, size = self.merges, len(ids)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = []
        for i in range(size - 1):
            if found := merges.get(ids[i] << 32 | ids[i + 1]):
                queue.append(found[0] << 32 | i)
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if ids[i] < 0 or j >= size:
                continue
            found = merges.get(ids[i] << 32 | ids[j])
            if found is None or found[0] != entry >> 32:
                continue
            ids[i], ids[j] = found[1], -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if found := merges.get(ids[i] << 32 | ids[k]):
                    heapq.heappush(queue, found[0] << 32 | i)
            h = before[i]
            if h >= 0 and (found := merges.get(ids[h] << 32 | ids[i])):
                heapq.heappush(queue, found[0] << 32 | h)
        return [i for i in ids if i >= 0]

    def encode_words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.find_words(text)))

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a word and the single space before it, which ``piece`` leaves out.

        Every boundary between a word and a single space before another one is also a token
        boundary, so such a text can be cut at its spaces.  A piece that is empty or begins
        or ends with white space shows that a text isn't of this kind.
        """
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Irregular
        return self.encode_words(" " + piece)

    def encode_line(self, line: str) -> bytes:
        first, *rest = line.split(" ")
        if first and first[-1].isspace():
            raise _Irregular
        return self.encode_words(first) + b"".join(map(self.pieces.__getitem__, rest))

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without added tokens.

        A line break between two characters that aren't white space is a token of its own,
        so lines are encoded one by one.
        """
        try:
            lines = text.split("\n")
            if len(lines) > 1 and any(not x or x[0].isspace() or x[-1].isspace() for x in lines):
                raise _Irregular
            return self.line_break.join(map(self.encode_line, lines))
        except _Irregular:
            return self.encode_words(text)

    def encode(self, text: str) -> bytes:
        """Token ids as packed little-endian unsigned 32-bit integers."""
        if not any(content in text for content in self.added):
            return self.encode_plain(text)
        out = []
        for n, part in enumerate(self.find_added.split(text)):
            out.append(array("I", [self.added[part]]).tobytes() if n % 2 else self.encode_plain(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that aren't UTF-8 become U+FFFD."""
        strings = self.strings
        return b"".join([strings[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode(errors="replace")


_LOADED: dict[int, ByteBpe] = {}


def _load(spec: str) -> ByteBpe:
    """The vocabulary, parsed once in each Python worker."""
    key = hash(spec)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(spec)
    return _LOADED[key]


def _shared_spec(spark: SparkSession, path: str):
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(df: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of every whole text, packed as little-endian 32-bit integers.

    ``vocabulary`` is the path of a byte-level BPE file in the tokenizers library's JSON
    format, read on the driver.  A null or empty text has no ids.  Added tokens that occur
    in a text become their single id.  ``ids_col`` must be a new name; other columns pass
    through, and repeated rows stay.
    """
    spec = _shared_spec(df.sparkSession, vocabulary)

    def make():
        bpe = _load(spec.value)
        return lambda texts: [[bpe.encode(t) for t in texts]]

    return map_texts(df, text_col, make, f"`{ids_col}` binary")


def decode(df: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of packed token ids; null ids give an empty text."""
    spec = _shared_spec(df.sparkSession, vocabulary)

    def make():
        bpe = _load(spec.value)
        return lambda packed: [[bpe.decode(p or b"") for p in packed]]

    return map_texts(df, ids_col, make, f"`{text_col}` string")


def bpe_round_trip_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    vocabulary = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = encode(docs, vocabulary).drop("text")
    return decode(ids, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
