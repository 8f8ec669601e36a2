"""Spelling variants against a plain comparison of all pairs of words."""

import random

import pytest

from tallyspark.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_forms(counts, ratio):
    found = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        found[word] = (best if best and counts[best] >= ratio * n else None, len(others))
    rows = set()
    for word, (form, n_near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, counts[word], n_near, counts.get(form)))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_forms_match_a_comparison_of_all_pairs(spark, seed):
    r = random.Random(seed)
    # made-up words over few letters, so that many are near each other, and changed copies of them
    words = {"".join(r.choice("abcé") for _ in range(r.randrange(5, 9))) for _ in range(150)} | {"aaaaaa", "aaaaaaa", "ÿaaaaa"}
    for word in sorted(words)[:60]:
        at = r.randrange(len(word))
        words.add(r.choice([word[:at] + word[at + 1:], word[:at] + "z" + word[at:], word[:at] + "z" + word[at + 1:]]))
    counts = {w: r.choice([5, 5, 6, 30, 31, 200, 2000]) for w in words}
    df = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n int, near string")
    assert set(map(tuple, spelling.variant_forms(df, ratio=5).collect())) == plain_forms(counts, 5)


def test_chains_end_at_the_commonest_word(spark):
    chain = ["abcdefgh", "abcdefgx", "abcdefxx", "abcdexxx", "abcdxxxx", "abcxxxxx"]
    df = spark.createDataFrame([(w, 5 * 6 ** i) for i, w in enumerate(chain)], "word string, n long")
    assert {r.root for r in spelling.variant_forms(df).collect()} == {chain[-1]}


def test_words_are_runs_of_letters_with_ascii_in_lower_case(spark):
    docs = spark.createDataFrame([(1, "Ünder-WAY x1y Āb"), (2, None), (3, ""), (None, "a a")], "doc_id long, text string")
    rows = sorted(map(tuple, spelling.words_of(docs).collect()), key=repr)
    assert rows == sorted([(1, "Ünder"), (1, "way"), (1, "x"), (1, "y"), (1, "b"), (None, "a"), (None, "a")], key=repr)


def test_rare_and_short_words_are_left_out(spark):
    rows = [("commonword",)] * 5 + [("rareword",)] * 4 + [("short",)] * 9 + [(None,)] * 9
    found = spelling.common_words(spark.createDataFrame(rows, "word string"))
    assert list(map(tuple, found.collect())) == [("commonword", 5)]
    assert spelling.variant_forms(found.limit(0)).collect() == []
