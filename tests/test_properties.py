"""Property checks of lines, tokens, fields and key/value lines against plain
Python models, over many generated strings (spaces, tabs, CR, LF, a byte-order
mark, signs, digits, Cyrillic and accents)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.functions.fields import field, kv_key, kv_line, kv_value, parse_key, parse_reason
from tallyspark.functions.text import split_lines, tokens

ALPHABET = st.sampled_from(list("ab \t\r\n\ufeff+-07\u00e9\u0301\u043c\u0416\"."))
TEXT = st.text(alphabet=ALPHABET, max_size=24)


def model_lines(content):
    text = content[1:] if content.startswith("\ufeff") else content
    if text == "":
        return []
    out, cur, i = [], [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\r":
            out.append("".join(cur))
            cur = []
            if i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
        elif ch == "\n":
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    if not (text.endswith("\n") or text.endswith("\r")):
        out.append("".join(cur))
    return out


def model_tokens(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_reason(line):
    fs = line.split("\t")
    if len(fs) < 3:
        return "too_few_fields"
    key = fs[2]
    body = key[1:] if key[:1] in ("+", "-") else key
    if body == "" or not all(c in "0123456789" for c in body):
        return "bad_user_id"
    if not -(2 ** 63) <= int(key) <= 2 ** 63 - 1:
        return "user_id_out_of_range"
    return None


FAST = settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_lines_and_tokens_match_the_model(spark, contents):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(contents)], "i int, c string")
    rows = df.select("i", split_lines("c").alias("lines")).collect()
    for r in rows:
        assert r.lines == model_lines(contents[r.i]), repr(contents[r.i])
    flat = [ln for c in contents for ln in model_lines(c)]
    if flat:
        ldf = spark.createDataFrame([(i, ln) for i, ln in enumerate(flat)], "i int, line string")
        for r in ldf.select("i", tokens("line").alias("t")).collect():
            assert r.t == model_tokens(flat[r.i]), repr(flat[r.i])


KEYS = st.one_of(
    st.integers(min_value=-(2 ** 64), max_value=2 ** 64).map(str),
    st.text(alphabet=st.sampled_from(list("+-0123456789 .x٣\t")), max_size=22),
)


@FAST
@given(st.lists(st.tuples(TEXT, KEYS, st.booleans()), min_size=1, max_size=30))
def test_field_parsing_matches_the_model(spark, rows):
    lines = [f"id\t{ts.replace(chr(9), ' ')}\t{key}" + ("\textra" if more else "")
             for ts, key, more in rows]
    lines += ["", "x", "x\ty"]
    df = spark.createDataFrame([(i, ln) for i, ln in enumerate(lines)], "i int, line string")
    got = df.select("i", parse_reason("line").alias("r"), parse_key("line").alias("k"),
                    field("line", 1).alias("ts")).collect()
    for r in got:
        line = lines[r.i]
        want = model_reason(line)
        assert r.r == want, repr(line)
        if want is None:
            assert r.k == int(line.split("\t")[2])
            assert r.ts == line.split("\t")[1]
        else:
            assert r.k is None


@FAST
@given(st.lists(st.tuples(st.text(alphabet=st.sampled_from(list("ab\t é\"")), max_size=10),
                          st.integers(min_value=0, max_value=10 ** 12)), min_size=1, max_size=30))
def test_kv_lines_round_trip(spark, pairs):
    df = spark.createDataFrame(pairs, "k string, v long")
    back = df.select(kv_line("k", "v").alias("line")).select(
        kv_key("line").alias("k"), kv_value("line").cast("long").alias("v")).collect()
    assert sorted(map(tuple, back)) == sorted(pairs)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10 ** 6), st.integers(0, 50)),
                min_size=1, max_size=200, unique_by=lambda r: (r[0], r[1])),
       st.integers(1, 40), st.integers(1, 9))
def test_numbering_helpers_match_a_plain_sort(spark, rows, rows_per_task, partitions):
    from tallyspark.operators.aggregates import global_positions, running_offsets
    df = spark.createDataFrame(rows, "g long, k long, n long")
    ordered = sorted(rows)
    want_offsets, acc = {}, 0
    for g, k, n in ordered:
        want_offsets[(g, k)] = acc
        acc += n
    got = running_offsets(df, ["g", "k"], "n", rows_per_task=rows_per_task).collect()
    assert {(r.g, r.k): r.offset for r in got} == want_offsets
    pos = global_positions(df, ["g", "k"], partitions=partitions).collect()
    assert {(r.g, r.k): r.pos for r in pos} == {(g, k): i for i, (g, k, _) in enumerate(ordered)}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.text(alphabet=st.sampled_from(list("ab\t 7")), max_size=30),
                         min_size=1, max_size=120), min_size=1, max_size=4),
       st.sampled_from([256, 1024, 4096]))
def test_text_log_line_numbers_over_random_splits(spark, files, split_bytes):
    import os
    import tempfile

    from tallyspark.sources.text import read_text_log

    folder = tempfile.mkdtemp(prefix="tsv-")
    want = set()
    for i, lines in enumerate(files):
        name = os.path.join(folder, f"f{i}.tsv")
        with open(name, "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in lines))
        want |= {(f"f{i}.tsv", no, line) for no, line in enumerate(lines, 1)}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        log = read_text_log(spark, folder)
        rows = log.lines.join(log.files, "file_id").select("path", "line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r.path.rsplit("/", 1)[1], r.line_no, r.line) for r in rows}
    assert len(rows) == sum(len(f) for f in files)
    assert got == want
