"""Words that go to the BPE model together: the same tokens as alone."""

import random

import pytest
from tokenizers import Tokenizer

from tallyspark.llm import subwords
from tallyspark.llm.tables import tokenizer_file


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_one_call_encodes_dozens_of_words(monkeypatch, name):
    r = random.Random(5)
    # made-up words
    words = ["".join(r.choice("aeinrstéß") for _ in range(r.randrange(1, 12))) for _ in range(1000)]
    with open(tokenizer_file(name), encoding="utf-8") as f:
        spec = f.read()
    model, library, given = subwords.WordModel(spec), Tokenizer.from_str(spec), []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer = model.tokenizer
    monkeypatch.setattr(model, "tokenizer", Recorder())
    ids, sizes = model.encode(words)
    alone = [library.encode(" " + word, add_special_tokens=False).ids for word in words]
    assert ids.tolist() == [i for found in alone for i in found]
    assert sizes.tolist() == [len(found) for found in alone]
    assert len(given) <= len(words) / 24
