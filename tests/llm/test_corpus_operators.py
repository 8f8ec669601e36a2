"""Every text operator on odd rows, and each against a plain version of its result."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm import bpe, line_dedup, neighbours, packing, passages, quality, rules, secret_scan, simhash, suffixes
from tallyspark.llm.components import connected_components
from tallyspark.llm.tables import tokenizer_file

#: Columns whose names clash with those that the operators add or use inside.
EXTRA = "ids string, score string, spans string, removed string, kept string, n_words string, key string, size string, Text_ string"
SCHEMA = f"doc_id long, text string, {EXTRA}"


def frame(spark, texts, ids=None):
    rows = [(i if ids is None else ids[i], t, *["x"] * 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentences(seed, n, words=12):
    """Made-up sentences for the tests."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("abcdefghij") for _ in range(r.randrange(2, 8))) for _ in range(300)]
    return [" ".join(r.choice(vocabulary) for _ in range(words)) for _ in range(n)]


LONG = " ".join(sentences(1, 3000))
ODD = [None, "", " \n\t ", "a", "é x", LONG, "one two three four five six seven eight nine ten", "same text\nsame text", "same text\nsame text"]
ODD_IDS = [5, 4, None, 3, 2, 1, 0, 7, 7]


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD, ODD_IDS).cache()


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


def untrained():
    return quality.train(np.zeros((0, 17)), np.zeros(0)), secret_scan.train(np.zeros((0, 65), np.uint8), np.zeros(0))


def operators(vocabulary):
    trees, net = untrained()
    return {
        "encode": lambda d: bpe.encode(d, vocabulary),
        "decode": lambda d: bpe.decode(bpe.encode(d, vocabulary), vocabulary),
        "score": lambda d: quality.score(d, trees),
        "find_secrets": lambda d: secret_scan.find_secrets(d, net),
        "redact": lambda d: secret_scan.redact(d, net),
        "near_groups": simhash.near_groups,
        "judge": lambda d: rules.judge(d, d, d.limit(0)),
        "remove_passages": passages.remove_passages,
        "pack": lambda d: packing.pack(d.withColumn("n_tokens", F.length("text")), context=100, budget=400),
        "repeated_lines": line_dedup.repeated_lines,
        "drop_repeated_lines": line_dedup.drop_repeated_lines,
        "one_of_each_group": simhash.one_of_each_group,
    }


#: Operators whose result has a row for each given row.
ROW_BY_ROW = {"encode", "decode", "score", "find_secrets", "redact", "near_groups", "judge", "remove_passages"}


@pytest.mark.parametrize("name", sorted(operators("")))
def test_odd_rows_and_empty_tables(spark, odd, vocabulary, name):
    run = operators(vocabulary)[name]
    found = run(odd).collect()
    if name in ROW_BY_ROW:
        assert len(found) == len(ODD)
    assert run(odd.limit(0)).collect() == []


def test_bpe_matches_the_tokenizers_library(spark, vocabulary):
    r = random.Random(4)
    pool = [*"abc  \n\t'st.,!19é中\U0001f600́", "<|endoftext|>", " the", "\x85", "\x1c", "  \n "]
    texts = ["".join(r.choice(pool) for _ in range(r.randrange(30))) for _ in range(500)] + [LONG, "x" * 5000]
    library = Tokenizer.from_file(vocabulary)
    rows = bpe.decode(bpe.encode(frame(spark, texts), vocabulary), vocabulary).select("doc_id", "ids", "decoded").collect()
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == texts[row.doc_id]


def union_of(n, linked):
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if group[i] != group[j] and linked(i, j):
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    return group


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6])
def test_near_links_connect_what_brute_force_connects(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "SHARE", 50)
    r = random.Random(radius)
    centres = [r.getrandbits(64) for _ in range(20)]
    values = {0}
    for _ in range(600):
        value = r.choice(centres) if r.random() < 0.8 else r.getrandbits(64)
        for _ in range(r.randrange(9)):
            value ^= 1 << r.randrange(64)
        values.add(value)
    values = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "v long"), radius)
    found = {row.node: row.root for row in connected_components(links).collect()}
    group = union_of(len(values), lambda i, j: ((values[i] ^ values[j]) & (2 ** 64 - 1)).bit_count() <= radius)
    least = {g: min(v for v, h in zip(values, group) if h == g) for g in set(group)}
    assert all(found.get(v, v) == least[g] for v, g in zip(values, group))


def test_fingerprint_follows_its_definition():
    text = "The  quick brown\tFox É"
    words = ["the", "quick", "brown", "fox", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(3)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(text, 3) % 2 ** 64 == bits
    assert simhash.fingerprint(" \n", 3) == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 90)] + [(7, 7), (None, 3), (2000, 2001), (2001, 2000)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(61)}, **{1000 + i: 1000 for i in range(90)}, 2000: 2000, 2001: 2000}


def test_suffix_array_and_common_prefixes(monkeypatch):
    r = random.Random(6)
    for buckets in (1024, 3):
        monkeypatch.setattr(suffixes, "BUCKETS", buckets)
        for _ in range(300):
            part = [r.randrange(1, r.choice([2, 3, 20])) for _ in range(r.randrange(50))]
            text = np.array(part + part[:r.randrange(30)] + part + [0])
            order = suffixes.suffix_array(text)
            assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
            shared = suffixes.common_prefixes(text, order)
            for a, b in zip(order[1:], order[:-1]):
                assert shared[a] == len(os.path.commonprefix([text[a:].tolist(), text[b:].tolist()]))


def test_passages_are_removed_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 1500)
    r, parts = random.Random(8), sentences(8, 12, 15) + ["ab" * 90, "ü" * 70]
    texts = ["".join(r.choice(parts)[r.randrange(20):] for _ in range(r.randrange(60))) for _ in range(40)] + ["", None, "z" * 61, LONG]
    length, seen = 60, {}
    datas = [(t or "").encode() for t in texts]
    for data in datas:
        for i in range(len(data) - length + 1):
            seen[data[i:i + length]] = seen.get(data[i:i + length], 0) + 1
    rows = passages.remove_passages(frame(spark, texts), length=length).select("doc_id", "n_bytes", "removed", "kept").collect()
    for row in rows:
        data = datas[row.doc_id]
        gone = {j for i in range(len(data) - length + 1) if seen[data[i:i + length]] > 1 for j in range(i, i + length)}
        assert row.n_bytes == len(data)
        assert bytes(row.kept) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert {j for x in row.removed for j in range(x.start, x.end)} == gone


def test_a_passage_with_many_surroundings_is_never_sorted_at_once(spark, monkeypatch):
    length, shard, sort = 60, 4000, passages.repeated_starts

    def bounded(segments, length):
        assert sum(map(len, segments)) < 2 * shard
        return sort(segments, length)

    monkeypatch.setattr(passages, "SHARD", shard)
    monkeypatch.setattr(passages, "repeated_starts", bounded)
    own, footer = sentences(24, 600, 10), sentences(25, 1, 20)[0][:75]
    texts = [own[i] + footer[i % 3 * 8:] + own[i + 300] for i in range(300)]
    seen = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    for row in passages.remove_passages(frame(spark, texts), length=length).select("doc_id", "kept").collect():
        text = texts[row.doc_id]
        gone = {j for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for j in range(i, i + length)}
        assert row.kept.decode() == "".join(c for i, c in enumerate(text) if i not in gone)


def test_similar_lines_go_and_the_first_stays(spark):
    lines = sentences(9, 30, 20)
    changed = [line[:-1] + "?" for line in lines[:10]]
    texts = ["\n".join(lines), "\n".join(["ab", *changed, "\n", "new words that stand alone here"]), lines[3] + "\nab\nab"]
    found = {row.doc_id: (row.n_lines, row.removed) for row in line_dedup.repeated_lines(frame(spark, texts)).collect()}
    assert found == {0: (30, []), 1: (12, list(range(1, 11))), 2: (3, [0, 1, 2])}
    kept = {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: "ab\n\n\nnew words that stand alone here"}


def test_many_lines_of_one_template(spark):
    ids = pa.array(range(20000), pa.int64())
    sketch = pa.array([(100 << 48) + i % 1000 for i in range(20000)], pa.int64())
    batch = pa.RecordBatch.from_arrays([pa.array([7] * 20000, pa.int64()), ids, sketch], names=["band", "id", "sketch"])
    listed = [*line_dedup.candidate_sets(iter([batch]))]
    assert sum(b.num_rows for b in listed) == 20000
    shares = [r for b in listed for r in b.to_pylist() if r["id"] % 999 == 0]
    assert shares[0]["shares"] == 32
    rows = spark.createDataFrame([(r["set"], r["id"], r["share"], r["shares"]) for r in shares], "set long, id long, share int, shares int")
    together = {}
    for row in line_dedup.paired_shares(rows).collect():
        together.setdefault(row.set, set()).add(row.id)
    assert all(any({a, b} <= s for s in together.values()) for a in range(0, 20000, 999) for b in range(0, 20000, 999))
    template = sentences(26, 1, 20)[0]
    found = line_dedup.repeated_lines(frame(spark, ["\n".join(f"{template} {i}" for i in range(1200))])).collect()
    assert [(r.n_lines, r.removed) for r in found] == [(1200, [*range(1, 1200)])]


def shingle_set(line):
    return {line[i:i + line_dedup.SHINGLE] for i in range(len(line) - line_dedup.SHINGLE + 1)}


def test_similar_lines_become_candidates():
    """Pairs at every similarity from 0.8 on, of 20 to 250 characters, made up for the test."""
    r, pairs = random.Random(31), []
    while len(pairs) < 3000:
        line = "".join(r.choice("abcdefghijklmnop ") for _ in range(r.randrange(20, 250)))
        other = list(line)
        for _ in range(r.randrange(1, 2 + len(line) // 40)):
            other[r.randrange(len(other))] = r.choice("xyz")
        a, b = shingle_set(line), shingle_set("".join(other))
        if len(a & b) >= 0.8 * len(a | b):
            pairs.append((line, "".join(other)))
    texts = pa.RecordBatch.from_pydict({"text": [line for pair in pairs for line in pair]})
    rows = pa.Table.from_batches(line_dedup.band_rows(iter([texts]))).sort_by([("band", "ascending"), ("id", "ascending")])
    sets = {}
    for batch in line_dedup.candidate_sets(iter(rows.combine_chunks().to_batches())):
        for row in batch.to_pylist():
            sets.setdefault(row["id"], set()).add(row["set"])
    ids = [[np.uint64(xxhash.xxh64_intdigest(line.encode(), 42)).view(np.int64).item() for line in pair] for pair in pairs]
    found = sum(bool(sets.get(a, set()) & sets.get(b, set())) for a, b in ids)
    assert found >= 0.995 * len(pairs)


def test_numbered_shingles_have_the_overlaps_of_the_lines():
    r = random.Random(9)
    lines = ["".join(r.choice("ab") for _ in range(r.randrange(5, 40))) for _ in range(60)]
    numbered, size = line_dedup.shingle_sets(lines)
    assert size == len(set().union(*map(shingle_set, lines)))
    for line, numbers in zip(lines, numbered):
        assert len({*numbers.tolist()}) == len(numbers)
        for other, others in zip(lines, numbered):
            assert len(np.intersect1d(numbers, others)) == len(shingle_set(line) & shingle_set(other))


def test_short_unlike_lines_are_told_apart():
    lines = [line[:45] for line in sentences(22, 300)]
    sketch = line_dedup.sketches(line_dedup.signatures(lines), lines)
    assert not line_dedup.close(sketch[:, :150], sketch[:, 150:]).any()
    longer = [line + "s" for line in lines]
    assert line_dedup.close(sketch, line_dedup.sketches(line_dedup.signatures(longer), longer)).all()


def test_unlike_lines_in_one_band_are_told_apart():
    """Lines of unrelated characters, made up for the test; a large corpus puts hundreds of them in one band."""
    r = random.Random(34)
    lines = ["".join(r.choice("abcdefghijklmnop ") for _ in range(r.randrange(100, 300))) for _ in range(2000)]
    rows = pa.Table.from_batches(line_dedup.band_rows(iter([pa.RecordBatch.from_pydict({"text": lines})])))
    one_band = rows.filter(np.arange(rows.num_rows) % line_dedup.BANDS == 0).set_column(0, "band", pa.array([7] * 2000, pa.int64())).sort_by("id")
    listed = [*line_dedup.candidate_sets(iter(one_band.combine_chunks().to_batches()))]
    assert sum(b.num_rows for b in listed) < 100


def test_repeated_lines_equal_a_comparison_of_all_pairs(spark):
    r, lines = random.Random(32), sentences(33, 60, 15)
    texts = []
    for _ in range(40):
        chosen = [r.choice(lines) for _ in range(4)]
        texts.append("\n".join(x if r.random() < 0.5 else x.replace(" ", r.choice([" ", "  ", " ."]), 1) for x in chosen))
    at = [(doc, n, line) for doc, text in enumerate(texts) for n, line in enumerate(text.split("\n"))]
    group = list(range(len(at)))
    for i, (_, _, x) in enumerate(at):
        for j in range(i):
            a, b = shingle_set(x), shingle_set(at[j][2])
            if group[i] != group[j] and len(a & b) >= line_dedup.SIMILARITY * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    expected = {doc: [n for i, (d, n, _) in enumerate(at) if d == doc and group[i] != i] for doc in range(len(texts))}
    assert {row.doc_id: row.removed for row in line_dedup.repeated_lines(frame(spark, texts)).collect()} == expected


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_and_score(spark):
    r = random.Random(10)
    good = sentences(11, 60, 30)
    texts = good + [" ".join(r.choice(["spam#", "buy|", "now", "x", "\n", "y\n"]) for _ in range(r.randrange(60))) for _ in range(60)]
    docs = frame(spark, texts)
    rows = rules.judge(docs, docs, docs.where("doc_id < 60")).collect()
    for row in rows:
        counts = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert counts == plain_counts(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert row.kept == (row.doc_id < 60)


def test_every_good_document_is_trusted(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 25_000, 1).otherwise(0).alias("quality"))
    assert rules.trusted_documents(docs, labels.union(labels)).count() == 25_000


def test_secrets_found_by_patterns(spark):
    # made-up credentials for this test
    texts = ["x password: 'abcdefghijkl' y", "TOKEN=short secret=abc=def=ghi=jkl", "AKIA" + "B7" * 7 + " AKIA1", "é" * 3 + " 0123456789abcdef0", "tokén=abcdefghijkl"]
    net = untrained()[1]
    found = {row.doc_id: [tuple(x) for x in row.spans] for row in secret_scan.find_secrets(frame(spark, texts), net).collect()}
    assert found == {0: [("assign", 2, 25)], 1: [("assign", 12, 34)], 2: [("access", 0, 18)], 3: [("hex", 4, 21)], 4: []}
    clean = {row.doc_id: row.text for row in secret_scan.redact(frame(spark, texts), net).collect()}
    assert clean[0] == "x [secret]' y" and clean[4] == texts[4]


def test_network_tells_random_strings_from_words():
    r = random.Random(12)
    # made-up keys and compound words for this test
    keys = ["".join(r.choice("0123456789abcdef") for _ in range(r.randrange(20, 40))) for _ in range(600)]
    plain = ["".join(r.choice(["the", "tion", "heit", "ver", "and"]) for _ in range(r.randrange(5, 9))) for _ in range(600)]
    views = [secret_scan.view("so " + x + " on", 3, 3 + len(x)) for x in keys + plain]
    labels = np.repeat([1.0, 0.0], 600)
    train = np.arange(1200) % 3 > 0
    net = secret_scan.train(np.frombuffer(b"".join(views), np.uint8).reshape(1200, -1)[train], labels[train])
    chance = net.chance([v for v, t in zip(views, train) if not t])
    right = (chance >= net.threshold) == labels[~train].astype(bool)
    assert right.mean() > 0.95


def made_up_tokens(seed, n):
    """Random strings in the form of tokens, made up for the tests."""
    r = random.Random(seed)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    return ["".join(r.choice(letters) for _ in range(r.randrange(20, 40))) for _ in range(n)]


def compounds(seed, n):
    r = random.Random(seed)
    return ["".join(r.choice(["the", "tion", "heit", "ver", "and", "/"]) for _ in range(r.randrange(7, 12))) for _ in range(n)]


def test_network_sees_the_end_of_a_long_candidate():
    before = compounds(17, 3000)
    found = [secret_scan.view(b + x + " on", len(b), len(b + x)) for b, x in zip(before, made_up_tokens(15, 1500) + compounds(15, 1500))]
    net = secret_scan.train(np.frombuffer(b"".join(found), np.uint8).reshape(3000, -1), np.repeat([1.0, 0.0], 1500))
    path = "/".join(["the", "verheit", "andtion"] * 8) + "/"
    texts = ["so " + path + x + " on" for x in ["", *made_up_tokens(16, 20)]]
    spans = secret_scan.all_spans(texts, net)
    assert spans[0] == [] and sum(s == [(3, 3, len(t) - 3)] for s, t in zip(spans, texts)) >= 19
    assert b"what follows" in secret_scan.views("x" * 100 + " what follows it", 0, 100)[-1]


def test_network_learns_from_assigned_values(spark):
    tokens, plain = made_up_tokens(18, 1300), compounds(19, 1000)
    # made-up credentials for this test; most tokens stand without a name
    texts = [f"so {p} on, password={t} on, so {u} on" for p, t, u in zip(plain, tokens, tokens[300:])]
    net = secret_scan.fit(frame(spark, texts))
    bare = [f"so {t} on" for t in made_up_tokens(20, 200)]
    assert sum(len(s) == 1 for s in secret_scan.all_spans(bare, net)) >= 180
    assert sum(map(len, secret_scan.all_spans([f"so {p} on" for p in compounds(21, 200)], net))) <= 10


def test_network_learns_from_every_finding(spark, monkeypatch):
    # made-up credentials for this test
    texts = [f"so {p} on, password={t} on" for p, t in zip(compounds(24, 7000), made_up_tokens(25, 7000))]
    found = secret_scan.findings(frame(spark, texts)).distinct()
    seen, calibrate = [], secret_scan.calibrate
    monkeypatch.setattr(secret_scan, "calibrate", lambda net, logit, truth, counts: (seen.append(counts.sum()), calibrate(net, logit, truth, counts)))
    net = secret_scan.fit(frame(spark, texts), share_views=4000)
    assert seen == [found.where("pmod(finding, 4) = 0").select("finding", "label").distinct().count()] and seen[0] > 3000
    bare = [f"so {t} on" for t in made_up_tokens(26, 200)]
    assert sum(len(s) == 1 for s in secret_scan.all_spans(bare, net)) >= 180


def test_threshold_recalls_secrets_that_score_low():
    # made-up: a tenth of the secrets have the form of plain words
    found = [secret_scan.view(x, 0, len(x)) for x in made_up_tokens(22, 3600) + compounds(23, 8400)]
    rows, labels = np.frombuffer(b"".join(found), np.uint8).reshape(12000, -1), np.repeat([1.0, 0.0], [4000, 8000])
    apart = np.arange(12000) % 3 == 0
    net = secret_scan.train(rows[~apart], labels[~apart])
    held = net.chance([v for v, a, y in zip(found, apart, labels) if a and y])
    assert (held >= 0.5).mean() < 0.95 < (held >= net.threshold).mean()


def test_length_bounds_are_optimal():
    r = random.Random(13)
    for _ in range(50):
        lengths = sorted(r.sample(range(1, 40), r.randrange(1, 8)))
        counts = [r.randrange(1, 9) for _ in lengths]

        def padded(bounds):
            return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))

        best = min(padded([b for i, b in enumerate(lengths) if m >> i & 1]) for m in range(1 << len(lengths))
                   if m >> (len(lengths) - 1) & 1 and m.bit_count() <= 3)
        assert padded(packing.best_bounds(np.array(lengths), np.array(counts), 3)) == best


def test_batches_hold_every_token_within_the_budget(spark):
    docs = spark.range(700).select(F.col("id").alias("doc_id"), (F.col("id") * 37 % 450).alias("n_tokens"))
    rows = packing.pack(docs, context=200, budget=1000, buckets=4).toPandas()
    assert rows.groupby("doc_id").n_tokens.sum().to_dict() == {i: i * 37 % 450 for i in range(700) if i * 37 % 450}
    batches = rows.groupby("batch_id").agg(n=("slot", "size"), top=("slot", "max"), bound=("padded_to", "max"), low=("padded_to", "min"))
    assert (batches.n * batches.bound <= 1000).all() and (batches.top == batches.n - 1).all() and (batches.bound == batches.low).all()
    assert (rows.n_tokens <= rows.padded_to).all()


def test_all_neighbouring_words_count_as_pairs():
    assert quality.text_statistics("a b c a b d")[-1] == 4 / 5
    assert quality.text_statistics("a")[-1] == 0


def test_quality_learns_from_every_label(spark, monkeypatch):
    monkeypatch.setattr(quality, "TREES", 12)
    # made-up texts; only one in ten is junk, and each kind of junk is told by another statistic
    texts = [t if i % 10 else ["#$% " * 9, "AB CD " * 9, "77 123 " * 9][i // 10 % 3] + t[:20] for i, t in enumerate(sentences(21, 900))]
    docs = frame(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 10 > 0).cast("int").alias("quality"))
    alone, shared = (quality.fit(docs, labels, "quality", local_rows=n) for n in (900, 50))
    assert shared.base == alone.base == quality.first_score(810, 900)
    rows = np.array([quality.text_statistics(t) for t in texts])
    assert np.abs(alone.score(rows) - shared.score(rows)).max() < 0.1
    assert ((shared.score(rows) >= 0.5) == (np.arange(900) % 10 > 0)).all()
    one_kind = quality.fit(docs, labels.withColumn("quality", F.lit(1)), "quality", local_rows=50)
    assert one_kind.score(rows[:1]) == pytest.approx(901 / 902)


def test_quality_on_held_out_labels(spark, sf001):
    found = quality.document_quality_job(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    held = found[found.held_out]
    assert (held.predicted == held.quality).mean() > 0.93


def test_neighbours_recall_order_and_unusable_vectors(spark):
    rng = np.random.default_rng(14)
    centres = rng.standard_normal((20, 16))
    vectors = (centres[np.arange(3000) % 20] + rng.standard_normal((3000, 16)) * 0.5) * rng.uniform(0.5, 2, (3000, 1))
    vectors[10] = vectors[30] = vectors[50]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    rows += [(4000, None), (4001, [0.0] * 16), (4002, [float("nan")] * 16), (4003, [None] * 16), (4004, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 10 or vec_id >= 4000"), k=10, least=900, share=0.1).toPandas()
    assert set(found.query_id) == set(range(10, 3000, 20))
    hits = 0
    for query, part in found.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len({*np.lexsort((np.arange(3000), -scores))[:10].tolist()} & {*part.vec_id})
        assert np.allclose(part.score, scores[part.vec_id]) and part.score.is_monotonic_decreasing
    assert hits >= 0.9 * len(found)
    assert neighbours.nearest(table.limit(0), table.limit(0)).collect() == []


def test_digests_of_documents(spark, odd, vocabulary):
    rows = bpe.encode(odd, vocabulary).select("text", F.sha2("ids", 256).alias("d")).collect()
    assert all(r.d == hashlib.sha256(b"").hexdigest() for r in rows if not r.text)


def test_quality_without_labelled_documents_scores_a_half(spark):
    docs, labels = frame(spark, ["some text", ""]), spark.createDataFrame([], "doc_id long, quality int")
    for model in (quality.fit(docs, labels, "quality"), quality.fit(docs.limit(0), labels, "quality")):
        assert {r.chance for r in quality.score(docs, model, score_col="chance").collect()} == {0.5}
        assert quality.keep_good(docs, model).count() == 2


def test_token_counts_equal_those_of_the_encoder(spark, vocabulary):
    r = random.Random(8)
    pool = ["word", "Straße", "don't", "x1", "中文", "e\u0301", "<|endoftext|>", "...", "end.", "\xa0", "", "\n", "\t", "ﬁn,", "abcdefghij" * 9]
    texts = [" ".join(r.choice(pool) for _ in range(r.randrange(40))) for _ in range(300)] + [None, "", LONG, LONG.replace(" ", "\n")]
    with open(vocabulary, encoding="utf-8") as f:
        counter = packing.TokenCounter(f.read())
    library = Tokenizer.from_file(vocabulary)
    texts = [t or "" for t in texts]
    for part in (texts[:100], texts[100:]):
        assert counter.counts(part) == [len(library.encode(t, add_special_tokens=False).ids) for t in part]


def test_candidates_go_on_beside_pattern_matches():
    # made-up tokens around a hexadecimal string
    token = "Zk3vQ9xW1bT7mR5pL8sD2fGh"
    text = f"see {token}/0123456789abcdef0123/{token} now"
    found, others = secret_scan.pattern_spans(text)
    assert [text[a:b] for a, _, b in found] == ["0123456789abcdef0123"]
    assert [text[a:b].strip("/") for a, b in others] == [token, token]
