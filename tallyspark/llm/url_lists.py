"""URL filters: dated block and allow lists, applied as they were when a page was fetched.

Each list is a log of dated entries that add or remove a host or domain.  The log becomes
validity intervals, and an as-of join finds the entries that were active at a capture's
fetch time.  Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: After any moment that a capture can have.
ALWAYS = "9999-12-31"


def host(url: Column) -> Column:
    """The lower-case host of a URL without port, user and final dot; null if it has none.

    Addresses in brackets stay whole.
    """
    found = F.regexp_extract(F.lower(F.btrim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]+)", 1)
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def domains(name: Column) -> Column:
    """A host and all domains above it: a.b.c, b.c and c."""
    parts = F.when(name.startswith("["), F.array(name)).otherwise(F.split(name, r"\."))
    return F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))


def intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals (domain, action, valid_from, valid_to) of a log of list entries.

    ``entries`` has domain, action ('block' or 'allow'), dated (when the entry was published)
    and added (false if it takes the domain off the list).  An entry holds until the next one
    for its domain and action.  Of entries with the same date, an addition wins.  Rows with a
    null in any of these columns are ignored, as are repeated ones.
    """
    dated = (entries.select(F.lower("domain").alias("domain"), "action", F.col("dated").cast("timestamp").alias("valid_from"), "added")
             .dropna().groupBy("domain", "action", "valid_from").agg(F.max("added").alias("added")))
    log = Window.partitionBy("domain", "action").orderBy("valid_from")
    return (dated.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(log), F.lit(ALWAYS).cast("timestamp")))
            .where("added").drop("added"))


def filter_urls(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                time_col: str = "fetched_at") -> DataFrame:
    """Judge every capture: (id_col, url_col, time_col, host, blocked_by, allowed_by, kept).

    ``blocked_by`` and ``allowed_by`` are the longest domains that a list held at the fetch
    time, or null.  A capture is dropped if it is blocked and no allow entry is as long.
    Captures without a host or fetch time match nothing and are kept.

    Captures are first reduced to one row for each host and fetch time, so a host that holds
    much of the crawl costs no more than its distinct fetch times.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                           F.col(time_col).cast("timestamp").alias("at"), host(F.col(url_col)).alias("host"))
    visits = rows.where("host is not null and at is not null").groupBy("host", "at").agg(F.lit(1).alias("one"))
    asked = visits.select("host", "at", F.explode(domains(F.col("host"))).alias("domain"))
    active = asked.join(intervals(entries), "domain").where("at >= valid_from and at < valid_to")
    longest = [F.max_by(F.when(F.col("action") == a, F.col("domain")), F.when(F.col("action") == a, F.length("domain"))).alias(n)
               for a, n in (("block", "blocked_by"), ("allow", "allowed_by"))]
    verdicts = active.groupBy("host", "at").agg(*longest)
    blocked = F.col("blocked_by").isNotNull() & (F.length("blocked_by") > F.coalesce(F.length("allowed_by"), F.lit(0)))
    return rows.join(verdicts, ["host", "at"], "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("at").alias(time_col), "host",
        "blocked_by", "allowed_by", (~blocked).alias("kept"))
