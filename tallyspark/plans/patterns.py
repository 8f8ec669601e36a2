"""Patterns in how users act: the tail of their action counts, and bursts of activity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.activity import activity_histogram
from tallyspark.operators.lines import drop_first_line
from tallyspark.operators.parse import valid_actions
from tallyspark.plans.activity import lenient_per_user
from tallyspark.plans.users import action_time
from tallyspark.session import reliable_checkpoint
from tallyspark.sources.tables import Log, read_log

#: Share of all users that a tail holds at least.
LEAST_TAIL = 0.1

#: Terms that the sum of a tail adds up one by one before a closed form takes over.
TERMS = 30

#: Scores below this are rounding errors.
LEAST_SCORE = 1e-9


# --------------------------------------------------------------- power law

def tail_sum(exponent: complex | float, start: np.ndarray) -> np.ndarray:
    """The sum of k ** -exponent over all whole k from ``start`` on (Euler and Maclaurin's formula)."""
    start = np.asarray(start, float)
    total = sum((start + i) ** -exponent for i in range(TERMS))
    x = start + TERMS
    return total + x ** -exponent * (
        x / (exponent - 1) + 0.5 + exponent / (12 * x) - exponent * (exponent + 1) * (exponent + 2) / (720 * x ** 3))


def fit_tail(counts: np.ndarray, users: np.ndarray) -> tuple[float, float]:
    """(exponent, distance) of the likeliest power law over ``counts``, distinct, ascending, at least two."""
    start, n = counts[0], users.sum()
    mean_log = (users * np.log(counts)).sum() / n

    def expected_log(exponent: float) -> float:
        # the derivative of the logarithm of the sum, exact thanks to a tiny imaginary step
        step = 1e-20
        whole = tail_sum(complex(exponent, step), start)
        return float(-whole.imag / step / whole.real)

    low, high = 1.0, 2.0
    while expected_log(high) > mean_log:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if expected_log(middle) > mean_log else (low, middle)
    exponent = (low + high) / 2
    reached = users.cumsum() / n
    # the model is furthest from the users at a count that occurs or just before the next one
    at = 1 - tail_sum(exponent, counts + 1) / tail_sum(exponent, start)
    before = 1 - tail_sum(exponent, counts[1:]) / tail_sum(exponent, start)
    return exponent, float(max(np.abs(reached - at).max(), np.abs(reached[:-1] - before).max()))


def activity_tail(hist: DataFrame, least_tail: float = LEAST_TAIL) -> DataFrame:
    """n_min, exponent, n_tail, distance of the power law that fits the tail of a histogram best.

    ``hist`` has n_users for each n_actions.  Every count whose tail holds enough users and
    two different counts is tried as its beginning; tasks share these fits.  The one with the
    smallest distance wins, the smallest count among equals.  No such count gives no row.
    """
    spark = hist.sparkSession
    hist = reliable_checkpoint(hist)
    # one row for each distinct count, at most about the square root of twice the number of actions
    rows = hist.select("n_actions", "n_users").orderBy("n_actions").toPandas()
    counts, users = rows["n_actions"].to_numpy(np.int64), rows["n_users"].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast((counts, users))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, users = shared.value
        for batch in batches:
            found = []
            for start in batch["n_actions"]:
                tail = counts >= start
                exponent, distance = fit_tail(counts[tail], users[tail])
                found.append((start, exponent, users[tail].sum(), distance))
            yield pd.DataFrame(found, columns=["n_min", "exponent", "n_tail", "distance"])

    left = users[::-1].cumsum()[::-1]
    starts = counts[:-1][left[:-1] >= least_tail * users.sum()].tolist()
    tried = spark.createDataFrame([(n,) for n in starts], "n_actions long").repartition(max(1, min(len(starts), 200)))
    fits = tried.mapInPandas(fit, "n_min long, exponent double, n_tail long, distance double")
    return fits.orderBy("distance", "n_min").limit(1)


# ------------------------------------------------------------------ bursts

class _Burst:
    """The bursts of one user, from scores of gaps in time order.

    A burst is worth its scores less a fixed cost.  The running sum of scores is followed like
    a price with a trading fee: a burst opens at the lowest point once the sum has risen by
    more than the cost, and ends at the highest point once it has fallen by more than that.
    """

    def __init__(self, cost: float, at: int):
        self.cost, self.sum, self.open = cost, 0.0, False
        self.low = self.high = (0.0, at, 0)

    def add(self, score: float, at: int, action: int) -> tuple | None:
        """Take the next action; returns (started, ended, n_actions) of a burst that is over."""
        self.sum += score
        here, done = (self.sum, at, action), None
        if self.open:
            if self.sum > self.high[0]:
                self.high = here
            elif self.high[0] - self.sum > self.cost:
                done, self.open, self.low = self.close(), False, here
        elif self.sum - self.low[0] > self.cost:
            self.open, self.high = True, here
        elif self.sum <= self.low[0]:
            self.low = here
        return done

    def close(self) -> tuple | None:
        if self.open and self.high[0] - self.low[0] - self.cost >= LEAST_SCORE:
            return self.low[1], self.high[1], self.high[2] - self.low[2] + 1
        return None


def bursts(actions: DataFrame) -> DataFrame:
    """user_id, started, ended, n_actions of the periods in which users were unusually active.

    ``actions`` has user_id and ``at``.  With n gaps in T seconds, a run of gaps scores the sum
    of ln 2 - gap * n / T, how much better twice the user's mean rate explains them, less ln n.
    A user's bursts are the runs, apart from each other, with the highest total.

    Actions of one second are combined first, so a user has at most one row for each second of
    the log.  Tasks read these rows in order and hold one user's running sum at a time.
    """
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("at")).alias("second")
    seconds = actions.groupBy("user_id", second).agg(F.count(F.lit(1)).alias("n"))
    user = Window.partitionBy("user_id")
    rows = (seconds.withColumns({"gaps": F.sum("n").over(user) - 1,
                                 "length": F.max("second").over(user) - F.min("second").over(user)})
            .where("length > 0").select("user_id", "second", "n", "gaps", "length")
            .sortWithinPartitions("user_id", "second"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, burst, last, action = None, None, 0, 0
        for batch in batches:
            found = []
            for user_id, second, n, gaps, length in zip(*(c.to_pylist() for c in batch.columns)):
                if user_id != user or burst is None:
                    if burst is not None:
                        found.append((user, burst.close()))
                    user, burst, action = user_id, _Burst(float(np.log(gaps)), second), 0
                else:
                    action += 1
                    found.append((user, burst.add(np.log(2) - (second - last) * gaps / length, second, action)))
                if n > 1:
                    action += n - 1
                    found.append((user, burst.add((n - 1) * np.log(2), second, action)))
                last = second
            yield _burst_rows(found)
        if burst is not None:
            yield _burst_rows([(user, burst.close())])

    found = rows.mapInArrow(follow, "user_id long, started long, ended long, n_actions long")
    shown = [F.date_format(F.timestamp_add("SECOND", c, F.lit("1970-01-01").cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss").alias(c)
             for c in ("started", "ended")]
    return found.select("user_id", *shown, "n_actions")


def _burst_rows(found: list[tuple]) -> pa.RecordBatch:
    rows = [(user, *burst) for user, burst in found if burst]
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["user_id", "started", "ended", "n_actions"])


# ------------------------------------------------------ jobs over a folder

def activity_tail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tail of the users' action counts begins, and the power law that it follows."""
    return activity_tail(activity_histogram(lenient_per_user(read_log(spark, tables_dir))))


def distinct_actions(log: Log) -> DataFrame:
    """user_id, at of every valid data line with a readable time; lines that are the same count once."""
    lines = drop_first_line(log, mask=False).select("line").groupBy("line").agg(F.lit(1).alias("_one")).drop("_one")
    return (valid_actions(lines).select("user_id", action_time(F.col("action_ts")).alias("at"))
            .where(F.col("at").isNotNull()))


def user_bursts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a user was far more active than on average."""
    return bursts(distinct_actions(read_log(spark, tables_dir)))
