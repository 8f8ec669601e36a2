"""Dated list entries against a plain check of every entry."""

import datetime

from tallyspark.llm.url_lists import filter_urls

CAPTURES = [
    (1, "https://a.bad.com/x", "2024-01-05"), (2, "http://A.bad.com:80/", "2024-02-05"), (3, "https://u@bad.com./", "2024-03-05"),
    (4, "https://good.bad.com/", "2024-01-05"), (5, "nothing", "2024-01-05"), (6, None, None), (7, "https://notbad.com", "2024-01-05"),
    (8, "https://bad.com", None), (8, "https://bad.com", None), (9, "https://a.bad.com/y", "2024-01-01"),
]
ENTRIES = [
    ("Bad.com", "block", "2024-01-01", True), ("bad.com", "block", "2024-02-01", False), ("bad.com", "block", "2024-03-01", True),
    ("bad.com", "block", "2024-03-01", True), ("good.bad.com", "allow", "2023-01-01", True), (None, "block", "2024-01-01", True),
    ("com", "allow", "2023-01-01", True),
]


def day(text):
    return text and datetime.datetime.fromisoformat(text)


def test_entries_hold_between_their_dates(spark):
    captures = spark.createDataFrame([(i, u, day(t)) for i, u, t in CAPTURES], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([(d, a, day(t), on) for d, a, t, on in ENTRIES], "domain string, action string, dated timestamp, added boolean")
    rows = filter_urls(captures, entries).collect()
    assert len(rows) == len(CAPTURES)
    assert {r.page_id for r in rows if not r.kept} == {1, 3, 9}
    assert {r.page_id: r.allowed_by for r in rows}[4] == "good.bad.com"
    assert filter_urls(captures.limit(0), entries).collect() == []
    assert all(r.kept for r in filter_urls(captures, entries.limit(0)).collect())


def test_addresses_in_brackets_are_hosts_of_their_own(spark):
    urls = ["http://[2001:db8::1]/", "http://u@[2001:DB8::2]:80/", "http://[::ffff:1.2.3.4]", "http://[broken/"]
    captures = spark.createDataFrame([(i, u, day("2024-01-05")) for i, u in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([(d, "block", day("2024-01-01"), True) for d in ("[2001:db8::1]", "4]")],
                                    "domain string, action string, dated timestamp, added boolean")
    rows = {r.page_id: r for r in filter_urls(captures, entries).collect()}
    assert [rows[i].host for i in range(3)] == ["[2001:db8::1]", "[2001:db8::2]", "[::ffff:1.2.3.4]"]
    assert [rows[i].kept for i in range(4)] == [False, True, True, True]
