"""Parsing data lines of the action log into typed user actions.

A data line is valid when field 2 (from 0) exists and is an optional sign then
ASCII digits that fit a signed 64-bit integer; that value is the user key, so
``7``, ``+7`` and ``007`` are one user.  Field 1 is the action time, kept as text.
Fields after the third are ignored.

Two policies: ``strict`` fails the query on the first bad line it meets, as a
batch job that must not report over broken input; ``quarantine`` keeps valid lines
and sets bad ones aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.fields import (
    BAD_USER_ID,
    TOO_FEW_FIELDS,
    USER_ID_OUT_OF_RANGE,
    field,
    long_text_ok,
    parse_key,
    parse_reason,
)

USER_FIELD = 2
TIME_FIELD = 1


def _where(df: DataFrame) -> F.Column:
    if "file_id" in df.columns and "line_no" in df.columns:
        return F.concat(F.lit("at file "), F.col("file_id").cast("string"),
                        F.lit(" line "), F.col("line_no").cast("string"))
    return F.lit("")


def extract_fields(data_lines: DataFrame, key_field: int = USER_FIELD,
                   time_field: int = TIME_FIELD) -> DataFrame:
    """Typed actions of data lines, failing the query on any bad line.

    Keeps every column of the input but ``line`` and adds user_id (BIGINT) and
    action_ts (STRING).  A NULL line gives NULL fields and never fails.  The check
    runs as a filter, so even a bare row count meets every bad line; the key is
    then read with a plain cast, as the check already proved it well formed.
    """
    line = F.col("line")
    reason = parse_reason(line, key_field)
    message = F.concat(F.lit("bad log line ("), reason, F.lit(") "), _where(data_lines),
                       F.lit(": "), F.substring(line, 1, 200))
    ok = parse_key(line, key_field).isNotNull() | line.isNull()
    check = F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    keep = [c for c in data_lines.columns if c != "line"]
    return (
        data_lines
        .where(check)
        .select(*keep, field(line, key_field).try_cast("bigint").alias("user_id"),
                field(line, time_field).alias("action_ts"))
    )


def classify(data_lines: DataFrame, key_field: int = USER_FIELD,
             time_field: int = TIME_FIELD) -> DataFrame:
    """Every data line with its parse outcome.

    Adds user_id and action_ts (NULL for bad lines) and ``reason`` (NULL for valid
    lines): ``too_few_fields``, ``bad_user_id`` or ``user_id_out_of_range``.  The
    key text, its digit check and its cast are each projected once and reused, so
    no line is cut or matched twice.
    """
    line = F.col("line")
    keep = data_lines.columns
    cut = data_lines.select(*keep, field(line, key_field).alias("_key"),
                            field(line, time_field).alias("action_ts"))
    checked = cut.select(*keep, "_key", "action_ts",
                         long_text_ok(F.col("_key")).alias("_digits"),
                         F.col("_key").try_cast("bigint").alias("_num"))
    digits, num = F.col("_digits"), F.col("_num")
    reason = (
        F.when(line.isNull(), F.lit(None).cast("string"))
        .when(F.col("_key").isNull(), F.lit(TOO_FEW_FIELDS))
        .when(~digits, F.lit(BAD_USER_ID))
        .when(num.isNull(), F.lit(USER_ID_OUT_OF_RANGE))
    )
    return checked.select(*keep, F.when(digits, num).alias("user_id"), "action_ts", reason.alias("reason"))


def user_keys(data_lines: DataFrame, key_field: int = USER_FIELD) -> DataFrame:
    """One ``user_id`` per data line, NULL for bad lines; parsed once, not filtered.

    Feed it to :func:`tallyspark.operators.activity.valid_actions_per_user`, which
    drops the NULL group after aggregating.
    """
    return data_lines.select(parse_key(F.col("line"), key_field).alias("user_id"))


def valid_actions(data_lines: DataFrame, key_field: int = USER_FIELD,
                  time_field: int = TIME_FIELD) -> DataFrame:
    """Valid data lines as actions; bad lines are left out."""
    line = F.col("line")
    keep = [c for c in data_lines.columns if c != "line"]
    user_id = parse_key(line, key_field)
    return (
        data_lines
        .select(*keep, user_id.alias("user_id"), field(line, time_field).alias("action_ts"))
        .where(F.col("user_id").isNotNull())
    )


def bad_lines(data_lines: DataFrame, key_field: int = USER_FIELD) -> DataFrame:
    """Bad data lines with their reason: the input columns plus ``reason``."""
    return (
        data_lines.select("*", parse_reason(F.col("line"), key_field).alias("reason"))
        .where(F.col("reason").isNotNull())
    )
