"""Token ids of many words at once, by the BPE model of a byte-level vocabulary.

The tokenizers library prepares and encodes each word of a text for itself, which costs more
than its merges do.  Here some dozens of words go to the model as one, without a gap.  The
first or the last character of each word shows that it's the word's border, and no token of the
vocabulary reaches over such a character, so each word is merged as if it were alone.
"""

from __future__ import annotations

import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyspark.llm.bpe import byte_chars

#: Words that go to the model together; time grows a little faster than their length.
TOGETHER = 32

#: Distance from a character to the one that stands for it at the end of a word.
LAST = 0x1000

#: The ASCII marks at the end of a piece of text.
MARKS = r"(?P<marks>[!-/:-@\[-`{-~]*)$"


def word_and_marks(pieces: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Pieces of text without the marks at their ends, and those marks; a word of letters is encoded apart from them."""
    return pc.ascii_rtrim(pieces, string.punctuation), pc.extract_regex(pieces, MARKS).field(0)


class WordModel:
    """Encodes words that are not empty, hold no white space and need no other preparation.

    Vocabularies without a suffix for the ends of words write a space before each word.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer, models

        model = json.loads(spec)["model"]
        self.suffix = suffix = model.get("end_of_word_suffix") or ""

        def marked(token: str) -> str:
            stem = token.removesuffix(suffix)
            return token if stem == token or not stem else stem[:-1] + chr(ord(stem[-1]) + LAST)

        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.tokenizer = Tokenizer(models.BPE(
            vocab={marked(token): i for token, i in model["vocab"].items()}, merges=[(marked(a), marked(b)) for a, b in merges],
            cache_capacity=0))
        self.chars = np.array([ord(char) for _, char in sorted(byte_chars().items())], np.uint32)
        space = chr(self.chars[ord(" ")])
        self.at_border = np.zeros(max(model["vocab"].values()) + 1, bool)
        self.at_border[[i for token, i in model["vocab"].items()
                        if (token.endswith(suffix) if suffix else token.startswith(space))]] = True

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of all words one after the other, and how many each has; None if a token reaches over a border."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        data = np.frombuffer((" " + " ".join(words)).encode(), np.uint8)
        codes, starts = self.chars[data], np.flatnonzero(data == ord(" "))
        if self.suffix:
            codes[np.append(starts[1:], len(data)) - 1] += LAST
            codes, starts = np.delete(codes, starts), starts - np.arange(len(starts))
        text, cuts = codes.tobytes().decode("utf-32-le"), [*starts[::TOGETHER].tolist(), len(codes)]
        found = self.tokenizer.encode_batch_fast([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(f.ids for f in found), np.uint32)
        borders = np.flatnonzero(self.at_border[ids])
        if len(borders) != len(words):
            return None
        return ids, np.diff(borders, prepend=-1) if self.suffix else np.diff(borders, append=len(ids))
