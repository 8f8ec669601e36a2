"""How search queries relate: misspelt ones and commoner ones, and queries that lead to others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.fields import field
from tallyspark.operators.lines import drop_first_line
from tallyspark.operators.parse import valid_actions
from tallyspark.plans.phrases import search_queries
from tallyspark.plans.users import PAUSE_MINUTES, QUERY_FIELD, action_time
from tallyspark.session import broadcast_if_bounded, reliable_checkpoint
from tallyspark.sources.tables import Log, read_log

#: Characters in the shortest query that can be misspelt.
LEAST_LENGTH = 6

#: Share of a query's rank that it passes on, and relative error at which the ranks are done.
PASSED_ON, TOLERANCE = 0.85, 1e-5


# ---------------------------------------------------------------- spellings

def _thirds(length: Column) -> list[tuple[Column, Column]]:
    """Start (from 0) and length of the three parts of a text of a given length."""
    sizes = [F.floor((length + i) / 3).cast("int") for i in range(3)]
    return [(F.lit(0), sizes[0]), (sizes[0], sizes[1]), (sizes[0] + sizes[1], sizes[2])]


def _part(text: Column, length: Column, number: int, start: Column, size: Column) -> Column:
    return F.struct(length.alias("length"), F.lit(number).alias("part"), F.substring(text, start + 1, size).alias("text"))


def _own_parts(text: Column) -> Column:
    """The three parts of a text, as join keys."""
    length = F.length(text)
    return F.array(*(_part(text, length, i, start, size) for i, (start, size) in enumerate(_thirds(length))))


def _possible_parts(text: Column) -> Column:
    """Parts that texts within two edits may share with this one.

    Two edits leave one of the other text's three parts whole.  The edits before it shift it
    by one place each at most, and those after it must make up for the rest of the
    difference in length.
    """
    keys = []
    for longer in range(-2, 3):
        length = F.length(text) - longer
        for i, (start, size) in enumerate(_thirds(length)):
            for shift in range(max(-i, longer - (2 - i)), min(i, longer + (2 - i)) + 1):
                keys.append(F.when(start + shift >= 0, _part(text, length, i, start + shift, size)))
    return F.array_compact(F.array(*keys))


def spellings(queries: DataFrame) -> DataFrame:
    """query, n_users, meant, distance: the commoner query that each one most likely stands for.

    ``queries`` has one row for each query with its n_users.  ``meant`` is the nearest query
    with more users within two edits; ties go to more users, then to the smaller text by
    bytes.  Without one, and for very short queries, it is the query itself.
    """
    rare = queries.where(F.length("query") >= LEAST_LENGTH).select(
        "query", "n_users", F.explode(_possible_parts(F.col("query"))).alias("part"))
    common = queries.where(F.length("query") >= LEAST_LENGTH - 2).select(
        F.col("query").alias("meant"), F.col("n_users").alias("meant_users"), F.explode(_own_parts(F.col("query"))).alias("part"))
    near = (rare.join(common, "part").where("meant_users > n_users")
            .withColumn("distance", F.levenshtein("query", "meant", 2)).where("distance > 0"))
    best = near.groupBy("query").agg(
        F.min(F.struct("distance", (-F.col("meant_users")).alias("fewer"), "meant")).alias("best"))
    return queries.join(best, "query", "left").select(
        "query", "n_users", F.coalesce("best.meant", "query").alias("meant"),
        F.coalesce("best.distance", F.lit(0)).cast("bigint").alias("distance"))


# --------------------------------------------------------------- query flow

def query_steps(log: Log) -> tuple[DataFrame, DataFrame]:
    """(query) of every distinct query, and (query, next, n): how often one led to the next in a session.

    Actions are put in order within each minute of a user, and then minutes by their first and
    last queries, so a busy user is spread over many tasks.  Actions without a query are
    skipped, but keep a session going.
    """
    n_files = log.files.count()
    paths = broadcast_if_bounded(log.files.select("file_id", "path"), n_files, row_bytes=256)
    line = F.col("line")
    searched = F.when(field(line, QUERY_FIELD) != "", field(line, QUERY_FIELD))
    actions = (valid_actions(drop_first_line(log, mask=False).withColumn("query", searched))
               .select("file_id", "line_no", "user_id", "query", action_time(F.col("action_ts")).alias("at"))
               .where(F.col("at").isNotNull()).join(paths, "file_id")
               .select("user_id", F.date_trunc("minute", "at").alias("minute"), "query",
                       F.struct("at", "path", "line_no").alias("place")))
    minutes = actions.groupBy("user_id", "minute").agg(
        F.min("place.at").alias("started"), F.max("place.at").alias("ended"),
        F.min(F.when(F.col("query").isNotNull(), F.struct("place", "query")))["query"].alias("first"),
        F.max(F.when(F.col("query").isNotNull(), F.struct("place", "query")))["query"].alias("last"))
    by_minute = Window.partitionBy("user_id").orderBy("minute")
    pause = F.col("started") - F.lag("ended").over(by_minute)
    opens = F.when(pause > F.make_dt_interval(mins=F.lit(PAUSE_MINUTES)), 1).otherwise(0)
    earlier = Window.partitionBy("user_id", "session").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    between = (minutes.withColumn("opens", opens).withColumn("session", F.sum("opens").over(by_minute))
               .select(F.last("last", ignorenulls=True).over(earlier).alias("query"), F.col("first").alias("next")))
    within = actions.where("query is not null").select(
        "query", F.lead("query").over(Window.partitionBy("user_id", "minute").orderBy("place")).alias("next"))
    steps = (within.unionByName(between).where("query != next")
             .groupBy("query", "next").agg(F.count(F.lit(1)).alias("n")))
    return actions.where("query is not null").select("query").distinct(), steps


def flow_rank(queries: DataFrame, steps: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """query, n_steps, rank: how strongly steps lead to each query; the ranks sum to 1.

    The rank is that of a reader who follows a step from the current query with the chance
    ``passed_on`` and else, or where there is none, goes to any query.  It is proportional to
    the sum of what arrives in 0, 1, 2 ... steps when every query sends 1.  Once all of what
    arrives shrinks by the same ratio from one step to the next, the rest is a geometric series.
    """
    steps = reliable_checkpoint(steps)
    out = steps.groupBy("query").agg(F.sum("n").alias("all"))
    links = reliable_checkpoint(steps.join(out, "query").select("query", "next", (passed_on * F.col("n") / F.col("all")).alias("share")))
    incoming = steps.groupBy(F.col("next").alias("query")).agg(F.sum("n").alias("n_steps"))
    one = F.lit(1.0)
    state = reliable_checkpoint(queries.join(incoming, "query", "left").select(
        "query", F.coalesce("n_steps", F.lit(0)).alias("n_steps"), one.alias("sum"), one.alias("arrived")))
    mass = state.count()
    while mass:
        arriving = links.join(state.select("query", "arrived"), "query").groupBy(F.col("next").alias("query")).agg(
            F.sum(F.col("share") * F.col("arrived")).alias("new"))
        state = reliable_checkpoint(state.join(arriving, "query", "left").select(
            "query", "n_steps", (F.col("sum") + F.coalesce("new", F.lit(0.0))).alias("sum"),
            F.coalesce("new", F.lit(0.0)).alias("arrived"), F.col("arrived").alias("before")))
        new_mass = state.agg(F.sum("arrived")).first()[0]
        ratio, mass = new_mass / mass, new_mass
        off = F.abs(F.col("arrived") - ratio * F.col("before")) / F.col("sum")
        if state.agg(F.max(off)).first()[0] <= tolerance:
            state = state.withColumn("sum", F.col("sum") + F.col("arrived") * (ratio / (1 - ratio)))
            break
    total = state.agg(F.sum("sum")).first()[0]
    return state.select("query", "n_steps", (F.col("sum") / F.lit(total)).alias("rank"))


# ------------------------------------------------------ jobs over a folder

def query_spellings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search query with the commoner query it most likely stands for."""
    made = search_queries(read_log(spark, tables_dir)).distinct()
    return spellings(reliable_checkpoint(made.groupBy("query").agg(F.count(F.lit(1)).alias("n_users"))))


def query_flow_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search query with the steps that lead to it and its rank."""
    return flow_rank(*query_steps(read_log(spark, tables_dir)))
