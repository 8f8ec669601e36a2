"""Misspelt queries and query flow against plain versions (queries made up for the test)."""

import random
from collections import Counter

import pytest

from tallyspark.plans import searches
from tallyspark.sources.tables import Log


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("seed", range(3))
def test_spellings_match_a_comparison_of_all_pairs(spark, seed):
    r = random.Random(seed)
    queries = {"".join(r.choice("абc ") for _ in range(r.randrange(1, 12))) for _ in range(150)} | {"x" * 900}
    for query in sorted(queries):
        changed = list(query)
        for _ in range(r.randrange(3)):
            at = r.randrange(len(changed) + 1)
            changed[at:at + r.randrange(2)] = r.choice(["", "z", "б"])
        queries.add("".join(changed) or "q")
    users = {q: r.choice([1, 1, 2, 5, 5, 9]) for q in queries}
    expected = set()
    for query, n in users.items():
        near = [(edits(query, q), -m, q) for q, m in users.items() if m > n and abs(len(q) - len(query)) < 3 and len(query) >= 6]
        distance, _, meant = min([x for x in near if x[0] <= 2], default=(0, 0, query))
        expected.add((query, n, meant, distance))
    found = searches.spellings(spark.createDataFrame(list(users.items()), "query string, n_users long"))
    assert set(map(tuple, found.collect())) == expected


def log_of(spark, rows):
    """A log of (user, time, query) rows over two files, the second one first in the listing."""
    lines = [(7, 1, "header")]
    lines += [(n % 2 * 2 + 7, n + 2, f"{n}\t2015-05-01 {time}\t{user}\t\t\t{query}") for n, (user, time, query) in enumerate(rows)]
    files = [(9, "b"), (7, "a")]
    return Log(files=spark.createDataFrame(files, "file_id long, path string"),
               lines=spark.createDataFrame(lines, "file_id long, line_no long, line string"))


def test_steps_stay_within_sessions(spark):
    rows = [(1, "10:00:00", "x"), (1, "10:00:00", "y"), (1, "10:00:59", "x"), (1, "10:29:00", ""), (1, "10:58:00", "z"),
            (1, "11:28:01", "x"), (2, "10:00:00", "x"), (2, "10:05:00", "x"), (2, "10:06:00", "w"), (3, "09:00:00", "alone")]
    queries, steps = searches.query_steps(log_of(spark, rows))
    assert {r.query for r in queries.collect()} == {"x", "y", "z", "w", "alone"}
    assert {(r.query, r.next, r.n) for r in steps.collect()} == {("x", "y", 1), ("y", "x", 1), ("x", "z", 1), ("x", "w", 1)}


@pytest.mark.parametrize("kind", ["random", "two ways", "no steps"])
def test_ranks_match_plain_iteration(spark, kind):
    r = random.Random(1)
    names = [f"q{n}" for n in range(30)]
    steps = Counter()
    if kind == "random":
        steps.update((a, b) for a, b in (r.sample(names[:25], 2) for _ in range(90)))
    elif kind == "two ways":  # shares that swing between two queries never settle
        steps.update({("q0", "q1"): 3, ("q1", "q0"): 1, ("q2", "q3"): 1})
    ranks = dict.fromkeys(names, 1 / 30)
    out = Counter()
    for (a, _), n in steps.items():
        out[a] += n
    for _ in range(300):
        lost = sum(v for q, v in ranks.items() if not out[q])
        new = dict.fromkeys(names, 0.15 / 30 + 0.85 * lost / 30)
        for (a, b), n in steps.items():
            new[b] += 0.85 * ranks[a] * n / out[a]
        ranks = new
    found = searches.flow_rank(spark.createDataFrame([(q,) for q in names], "query string"),
                               spark.createDataFrame([(a, b, n) for (a, b), n in steps.items()], "query string, next string, n long")).collect()
    assert len(found) == 30
    for row in found:
        assert row["rank"] == pytest.approx(ranks[row.query], rel=1e-3)
        assert row.n_steps == sum(n for (_, b), n in steps.items() if b == row.query)


def test_no_queries_have_no_ranks(spark):
    none = spark.createDataFrame([], "query string"), spark.createDataFrame([], "query string, next string, n long")
    assert searches.flow_rank(*none).collect() == []
