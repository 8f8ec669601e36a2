"""Repeated log lines are dropped as files arrive, whatever the batches (rows made up for the test)."""

import random
from datetime import datetime, timedelta

from tallyspark.sources.tables import Log
from tallyspark.streaming import dedup


def plain_new_lines(rows):
    """(file_id, line_no) of lines that repeat no line of the week before."""
    last, kept = {}, set()
    for file_id, line_no, line, landed_at in rows:
        search_id = line.split("\t")[0]
        if not search_id or search_id not in last or landed_at - last[search_id] > timedelta(days=7):
            kept.add((file_id, line_no))
        last[search_id] = landed_at
    return kept


def test_batches_and_a_restart_change_nothing(spark, scratch):
    r = random.Random(2)
    landed, rows, files = datetime(2015, 4, 25), [], []
    for file_id in range(14):
        landed += timedelta(hours=r.choice([0, 5, 60, 84, 168]), microseconds=r.choice([0, 1]))
        files.append((file_id, f"f{file_id:02}", landed))
        for line_no in range(1, 25):
            rows.append((file_id, line_no, f"{r.choice(['', *range(12)])}\t2015-01-01 00:00:00\t{line_no}", landed))
    log = Log(files=spark.createDataFrame(files, "file_id long, path string, landed_at timestamp_ntz"),
              lines=spark.createDataFrame(rows, dedup.ARRIVED_LINE_SCHEMA))
    for n, sizes in enumerate([(14,), (1, 3, 4, 6)]):
        root, first = f"{scratch}/{n}", 0
        for size in sizes:
            batch = [row for row in rows if first <= row[0] < first + size]
            r.shuffle(batch)
            spark.createDataFrame(batch, dedup.ARRIVED_LINE_SCHEMA).write.mode("append").parquet(f"{root}/landing")
            queries = dedup.start_deduplicated_log(
                spark, log, f"{root}/landing", f"{root}/table", f"{root}/bad", f"{root}/checkpoint")
            for query in queries:
                query.processAllAvailable()
                query.stop()
            first += size
        found = [(row.file_id, row.line_no) for row in dedup.read_deduplicated_log(spark, f"{root}/table").collect()]
        assert len(found) == len(set(found))
        assert set(found) == plain_new_lines(rows[1:])  # the first line is the header
