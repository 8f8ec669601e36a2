"""Jobs about what users do: their sessions, their return on later days, and the search
queries they make.

All of them read the valid data lines of the action log; bad lines are left out.  Times are
read from the text field as they stand, without a time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.fields import field, parse_key
from tallyspark.operators.aggregates import histogram
from tallyspark.operators.lines import drop_first_line
from tallyspark.plans.activity import LOG_CTES_SQL, lenient_actions
from tallyspark.session import reliable_checkpoint, work_dir
from tallyspark.sources.sinks import write_kv_text
from tallyspark.sources.tables import Log, read_log

QUERY_FIELD = 5
CATEGORY_FIELD = 7

#: A time as the exporters write it; digits after a dot are ignored.
TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

#: A longer pause than this ends a session.  Sessions are joined from slots of this length.
PAUSE_MINUTES = 30


def action_time(text: Column) -> Column:
    """The time of an action to the second, NULL when the text holds no real date and time."""
    return F.when(text.rlike(TIME_TEXT), F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def timed_actions(log: Log) -> DataFrame:
    """user_id, at of every valid data line with a readable time."""
    return (lenient_actions(log).select("user_id", action_time(F.col("action_ts")).alias("at"))
            .where(F.col("at").isNotNull()))


def sessions(actions: DataFrame) -> DataFrame:
    """user_id, started, ended, n_actions of every session in (user_id, at) rows.

    Actions of a user in the same half hour of the clock are never more than half an hour
    apart, so they are combined before the shuffle.  A user then has at most 48 rows a day,
    however many actions they made, and only those are put in order.
    """
    slot = (F.unix_date(F.col("at").cast("date")) * 48 + F.hour("at") * 2
            + F.floor(F.minute("at") / PAUSE_MINUTES))
    slots = actions.groupBy("user_id", slot.alias("slot")).agg(
        F.min("at").alias("started"), F.max("at").alias("ended"), F.count(F.lit(1)).alias("n"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("started") - F.lag("ended").over(by_time)
    opens = F.when(pause > F.make_dt_interval(mins=F.lit(PAUSE_MINUTES)), 1).otherwise(0)
    numbered = slots.withColumn("opens", opens).withColumn("session", F.sum("opens").over(by_time))
    return numbered.groupBy("user_id", "session").agg(
        F.min("started").cast("string").alias("started"), F.max("ended").cast("string").alias("ended"),
        F.sum("n").alias("n_actions")).drop("session")


def retention(actions: DataFrame) -> DataFrame:
    """cohort_day, day_offset, n_users, share: users of a first day who are active again later.

    Works on one row per user and day.
    """
    days = actions.groupBy("user_id", F.col("at").cast("date").alias("day")).agg(F.lit(1).alias("_one"))
    cohort = F.min("day").over(Window.partitionBy("user_id"))
    counts = (days.select("day", cohort.alias("cohort_day"))
              .groupBy("cohort_day", F.datediff("day", "cohort_day").cast("bigint").alias("day_offset"))
              .agg(F.count(F.lit(1)).alias("n_users")))
    everyone = F.max("n_users").over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "day_offset", "n_users", (F.col("n_users") / everyone).alias("share"))


def active_users(actions: DataFrame) -> DataFrame:
    """day, n_day, n_week, n_month: users active on a day, and in the 7 and 28 days that end with it.

    A user counts from each active day until the period has passed or the next active day
    takes over, so each user and day adds one arrival and one departure however long the
    period is.  The running sums go over one row for each day.
    """
    day = F.col("day")
    days = actions.groupBy("user_id", F.col("at").cast("date").alias("day")).agg(F.lit(1).alias("_one"))
    following = days.select("day", F.lead("day").over(Window.partitionBy("user_id").orderBy("day")).alias("next"))
    changes = []
    for length in (1, 7, 28):
        leaves = F.least("next", F.date_add("day", length))
        changes += [F.struct(day, F.lit(length).alias("length"), F.lit(1).alias("change")),
                    F.struct(leaves.alias("day"), F.lit(length).alias("length"), F.lit(-1).alias("change"))]
    per_day = reliable_checkpoint(following.select(F.inline(F.array(*changes))).groupBy("day").agg(
        F.max(F.when(F.col("change") > 0, day)).alias("active"),
        *(F.coalesce(F.sum(F.when(F.col("length") == n, F.col("change"))), F.lit(0)).alias(f"c{n}") for n in (1, 7, 28))))
    calendar = per_day.agg(F.min("active").alias("first"), F.max("active").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")
    return calendar.join(per_day, "day", "left").select(
        "day", *(F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(name)
                 for c, name in (("c1", "n_day"), ("c7", "n_week"), ("c28", "n_month"))))


def popular_queries(log: Log, top: int = 10) -> DataFrame:
    """category_id, rank, query, n_users, n_searches: the queries that the most users made.

    Ties go to more searches, then to the smaller query text by bytes.  Searches are counted
    per user first, so neither a busy user nor a common query lands whole in one task.
    """
    line = F.col("line")
    searches = drop_first_line(log, mask=False).select(
        parse_key(line).alias("user_id"), field(line, QUERY_FIELD).alias("query"),
        field(line, CATEGORY_FIELD).alias("category_id"))
    made = searches.where("user_id is not null and query != '' and category_id != ''")
    per_user = made.groupBy("category_id", "query", "user_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_user.groupBy("category_id", "query").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_searches"))
    order = Window.partitionBy("category_id").orderBy(F.desc("n_users"), F.desc("n_searches"), "query")
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("category_id", F.col("rank").cast("bigint").alias("rank"), "query", "n_users", "n_searches")


# ------------------------------------------------------ jobs over a folder

def user_sessions_job(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Every session of every user; writes how many sessions have each size to ``dest``."""
    dest = dest or work_dir(spark, "user_sessions")
    log = read_log(spark, tables_dir)
    found = reliable_checkpoint(sessions(timed_actions(log)))
    write_kv_text(histogram(found, "n_actions", "n_sessions"), "n_actions", "n_sessions", dest,
                  sort=True, guard=(log.files, log.lines))
    return found


def user_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first day of users: how many are active again each number of days later."""
    return retention(timed_actions(read_log(spark, tables_dir)))


def active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active on each day, and in the week and the four weeks up to it."""
    return active_users(timed_actions(read_log(spark, tables_dir)))


def popular_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten search queries of each category that the most users made."""
    return popular_queries(read_log(spark, tables_dir))


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

#: Common table expression: valid actions with a readable time.
TIMED_CTES_SQL = LOG_CTES_SQL + r""",
timed AS (
    SELECT user_id, try_cast(replace(substr(action_ts, 1, 19), 'T', ' ') AS TIMESTAMP) AS acted
    FROM valid
    WHERE regexp_full_match(action_ts, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?')
      AND try_cast(replace(substr(action_ts, 1, 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL)
"""

USER_SESSIONS_SQL = TIMED_CTES_SQL + """,
marked AS (
    SELECT user_id, acted, CASE WHEN acted - lag(acted) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM timed WINDOW w AS (PARTITION BY user_id ORDER BY acted)),
numbered AS (
    SELECT user_id, acted, sum(opens) OVER (PARTITION BY user_id ORDER BY acted ROWS UNBOUNDED PRECEDING) AS session
    FROM marked)
SELECT user_id, strftime(min(acted), '%Y-%m-%d %H:%M:%S') AS started,
       strftime(max(acted), '%Y-%m-%d %H:%M:%S') AS ended, count(*) AS n_actions
FROM numbered GROUP BY user_id, session
"""

USER_RETENTION_SQL = TIMED_CTES_SQL + """,
firsts AS (SELECT user_id, min(acted)::DATE AS cohort_day FROM timed GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS users FROM firsts GROUP BY cohort_day)
SELECT cohort_day, date_diff('day', cohort_day, acted::DATE) AS day_offset,
       count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) / any_value(users) AS share
FROM timed JOIN firsts USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY 1, 2
"""

ACTIVE_USERS_SQL = TIMED_CTES_SQL + """,
days AS (SELECT DISTINCT user_id, acted::DATE AS day FROM timed),
calendar AS (
    SELECT unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM days)
SELECT c.day, count(DISTINCT CASE WHEN d.day = c.day THEN user_id END) AS n_day,
       count(DISTINCT CASE WHEN d.day > c.day - 7 THEN user_id END) AS n_week, count(DISTINCT user_id) AS n_month
FROM calendar c JOIN days d ON d.day BETWEEN c.day - 27 AND c.day
GROUP BY c.day
"""

POPULAR_QUERIES_SQL = LOG_CTES_SQL + """,
searches AS (
    SELECT v.user_id, f.fs[6] AS query, f.fs[8] AS category_id
    FROM classified v JOIN fields f USING (file_id, line_no)
    WHERE v.reason IS NULL AND f.fs[6] != '' AND f.fs[8] != ''),
totals AS (
    SELECT category_id, query, count(DISTINCT user_id) AS n_users, count(*) AS n_searches
    FROM searches GROUP BY category_id, query)
SELECT category_id, row_number() OVER w AS rank, query, n_users, n_searches
FROM totals
WINDOW w AS (PARTITION BY category_id ORDER BY n_users DESC, n_searches DESC, query)
QUALIFY rank <= 10
"""
