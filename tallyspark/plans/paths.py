"""Paths through the categories that many users' searches follow.

A user follows a path when their searches hold its categories in order, with any others in
between.  Whether they do depends on a few searches only, so a user's searches are joined into
one short text of categories: first those of each day, then the days.  A busy user's days go
to different tasks, and long texts are thinned as they grow.  From then on each user is one
row that is never dealt out again; tasks count the paths of their users and only pass on the
counts.  A longer path is only looked for when the shorter ones it is made of are common.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.fields import TAB, field
from tallyspark.operators.lines import drop_first_line
from tallyspark.operators.parse import valid_actions
from tallyspark.plans.users import CATEGORY_FIELD, action_time
from tallyspark.session import broadcast_if_bounded, reliable_checkpoint
from tallyspark.sources.tables import Log, read_log

#: A path is common when one user in so many follows it.
ONE_IN = 10

#: Categories in a path at most; ``thin`` and ``Follower`` know no longer ones.
LONGEST = 4

#: Searches of a user that are kept as they are; more are thinned.
ROOM = 2000


def category_visits(log: Log) -> DataFrame:
    """user_id, category, place: the searches with a category and a readable time; places sort in time order."""
    paths = broadcast_if_bounded(log.files.select("file_id", "path"), log.files.count(), row_bytes=256)
    visited = drop_first_line(log, mask=False).withColumn("category", field(F.col("line"), CATEGORY_FIELD))
    return (valid_actions(visited).withColumn("at", action_time(F.col("action_ts")))
            .where("at is not null and category != ''").join(paths, "file_id")
            .select("user_id", "category", F.struct("at", "path", "line_no").alias("place")))


def thin(visited: list[str]) -> list[str]:
    """Fewer categories in the same order that hold the same paths of up to four.

    The first two steps of a path can be taken as early as possible, the last two as late as
    possible.  So a search is only needed if, since the one before it in its category, some
    category came for the first time, or the same holds when read backwards.
    """
    needed = set()
    for places in (range(len(visited)), range(len(visited) - 1, -1, -1)):
        met: dict[str, int] = {}  # how many categories had come when each last came
        for at in places:
            if met.get(visited[at], -1) < len(met):
                needed.add(at)
                met.setdefault(visited[at], 0)
                met[visited[at]] = len(met)
    return [visited[at] for at in sorted(needed)]


def _join_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of (user_id, part, visited) rows with equal user and part."""
    key, held, room = None, [], ROOM

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        schema, done = batch.schema, []
        for user, part, visited in zip(*(column.to_pylist() for column in batch.columns)):
            if key != (user, part):
                if key:
                    done.append((*key, TAB.join(held)))
                key, held, room = (user, part), [], ROOM
            held += visited.split(TAB)
            if len(held) > room:
                held = thin(held)
                room = max(ROOM, 2 * len(held))
        if done:
            yield table(done)
    if key:
        yield table([(*key, TAB.join(held))])


def _joined(rows: DataFrame) -> DataFrame:
    """user_id, part, visited: the texts of each user and part in order of ``place`` as one."""
    together = rows.repartition("user_id", "part").sortWithinPartitions("user_id", "part", "place").select("user_id", "part", "visited")
    return together.mapInArrow(_join_rows, together.schema)


class Follower:
    """Tells which of many paths of equal length a user follows."""

    def __init__(self, paths: list[tuple[str, ...]]):
        self.codes = {c: n for n, c in enumerate(sorted({c for path in paths for c in path}))}
        size = len(self.codes)
        steps = np.array([[self.codes[c] for c in path] for path in paths]).T
        # where a path's first one or two steps end, and where its other one or two begin
        self.head = steps[0] * (size + 1) + (steps[1] if len(steps) > 2 else size)
        self.tail = steps[-1] * (size + 1) + (steps[-2] if len(steps) > 3 else size)
        self.never = np.iinfo(np.int32).max
        self.reached = np.full((size, size + 1), self.never, np.int32)
        self.left = np.full((size, size + 1), -1, np.int32)

    def follows(self, visited: list[str]) -> np.ndarray:
        """For each path, whether the categories hold it."""
        places = [self.codes[c] for c in visited if c in self.codes]
        first = {c: at for at, c in reversed([*enumerate(places)])}
        last = {c: at for at, c in enumerate(places)}
        for table, ends, order, none in ((self.reached, first, range(len(places) - 1, -1, -1), self.never),
                                         (self.left, last, range(len(places)), -1)):
            nearest = np.full(table.shape[1], none, np.int32)
            for at in order:
                code = places[at]
                nearest[code] = at
                if ends[code] == at:
                    table[code] = nearest
                    table[code, -1] = at
        found = self.reached.ravel()[self.head] < self.left.ravel()[self.tail]
        self.reached[[*first]] = self.never
        self.left[[*first]] = -1
        return found


def _users_of(users: DataFrame, paths: list[tuple[str, ...]]) -> DataFrame:
    """path, n_users: how many users follow each path."""
    shared = users.sparkSession.sparkContext.broadcast(paths)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        follower, counts = Follower(shared.value), np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for visited in batch.column(0).to_pylist():
                counts += follower.follows(visited.split(TAB))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([TAB.join(shared.value[i]) for i in found], pa.string()), pa.array(counts[found])],
                                         names=["path", "n_users"])

    # one category alone makes no path
    moving = users.select("visited").where(F.col("visited").contains(TAB))
    return moving.mapInArrow(count, "path string, n_users long").groupBy("path").agg(F.sum("n_users").alias("n_users"))


def common_paths(visits: DataFrame, one_in: int = ONE_IN, part: Column | None = None) -> DataFrame:
    """path, n_steps, n_users, share of every path of two to four categories that enough users follow.

    ``visits`` has user_id, category and place, which must be distinct within a user.  No two
    neighbours of a path are equal.  ``path`` joins its categories by tabs, which they can't
    hold.  ``part`` is a whole number that never falls as places rise; a user's parts are
    joined by different tasks.  Spark's driver holds the common paths, at most ``one_in``
    times as many as a user follows on average, and those to try next.
    """
    part = (F.lit(0) if part is None else part).cast("long")
    parts = _joined(visits.select("user_id", part.alias("part"), "place", F.col("category").alias("visited")))
    users = reliable_checkpoint(_joined(parts.select("user_id", F.lit(0).cast("long").alias("part"), F.col("part").alias("place"), "visited")))
    everyone = users.count()

    def common(counts: DataFrame) -> DataFrame:
        return reliable_checkpoint(counts.where(F.col("n_users") * one_in >= everyone))

    visited = users.select(F.explode(F.array_distinct(F.split("visited", TAB))).alias("path"))
    known = common(visited.groupBy("path").agg(F.count(F.lit(1)).alias("n_users")))
    found = known.select("path", F.lit(1).cast("long").alias("n_steps"), "n_users")
    for n_steps in range(2, LONGEST + 1):
        shorter = [tuple(row.path.split(TAB)) for row in known.select("path").toLocalIterator()]
        after = defaultdict(list)
        for path in shorter:
            after[path[:-1]].append(path[-1])
        longer = [(*path, c) for path in shorter for c in after[path[1:]] if c != path[-1]]
        if not longer:
            break
        known = common(_users_of(users, longer))
        found = found.unionByName(known.select("path", F.lit(n_steps).cast("long").alias("n_steps"), "n_users"))
    return found.where("n_steps > 1").withColumn("share", F.col("n_users") / everyone)


def category_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paths through the categories that at least a tenth of the users follow."""
    return common_paths(category_visits(read_log(spark, tables_dir)), part=F.unix_date(F.col("place.at").cast("date")))
