"""Token files: exact round trips of packed ids, and of texts against the tokenizers library."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm import token_files
from tallyspark.llm.tables import tokenizer_file


@pytest.mark.parametrize("size", [0, 1, 59, 60, 61, 1023, 1024, 1025, 7000])
@pytest.mark.parametrize("largest", [0, 1, 49_407, 2**32 - 1, 2**60 - 1, 2**60, 2**64 - 1])
def test_packed_ids_come_back(size, largest):
    r = np.random.default_rng(size)
    ids = r.integers(0, largest, size, np.uint64, endpoint=True)
    ids >>= np.where(r.random(size) < 0.5, r.integers(0, 64, size), 0).astype(np.uint64)
    blocks, words = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(blocks, words, 0, size) == ids).all()
    for first, last in np.sort(r.integers(0, size + 1, (10, 2))).tolist():
        assert (token_files.unpack_ids(blocks, words, first, last) == ids[first:last]).all()


def test_small_ids_share_words():
    assert len(token_files.pack_ids(np.ones(1020, np.uint64))[1]) == 17


@pytest.mark.parametrize("chunk", [1, 40, 1 << 18])
def test_files_hold_the_documents_in_order(spark, scratch, monkeypatch, chunk):
    monkeypatch.setattr(token_files, "CHUNK", chunk)
    vocabulary = tokenizer_file("word_bpe_49k.json")
    texts = [None, "", " \n", "One two, three's!", "x" * 3000, "é é 中 <|endoftext|>", "same", "same", "word " * 2000]
    keys = [5, -4, None, 3, 2, 9, 7, 7, 2**40]
    df = spark.createDataFrame([(t, k, "x", "y") for t, k in zip(texts, keys)], "text string, id long, part string, ids string")
    token_files.write_token_files(df.repartition(4), f"{scratch}/ids", vocabulary, end_id=1, id_col="id")
    found = token_files.read_token_files(spark, f"{scratch}/ids", id_col="id").orderBy("start").collect()
    library = Tokenizer.from_file(vocabulary)
    start = 0
    for row, (key, text) in zip(found, sorted(zip(keys, texts), key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.id, row.start, row.n_tokens) == (key, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_no_documents_give_no_rows(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(df, f"{scratch}/none", tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, f"{scratch}/none").collect() == []


def test_words_encoded_together_equal_whole_texts():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    texts = ["", "İ!? a", "The the, THE\nété! Été don't", "á e\t1x (b)..", "<|endoftext|> ÉTÉ,,", " \n "]
    assert encoder.encode(texts) == encoder.library_ids(texts)


def test_letters_that_fall_into_a_letter_and_a_mark():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    texts = ["\ufb1d. \ufb1d", "\u0958!? \u0130,", "e\u0301. \u2126."]
    assert encoder.encode(texts) == encoder.library_ids(texts)
