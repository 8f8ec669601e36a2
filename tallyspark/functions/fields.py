"""Column expressions over tab-separated log lines and key/value text lines.

Fields are cut with ``substring_index``, which scans the UTF-8 bytes in place,
instead of splitting each line into an array.  Fields are numbered from 0 and
empty fields count, so ``a<TAB><TAB>b`` has three fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

#: A signed decimal long as text: optional sign, then ASCII digits only.
LONG_TEXT = r"\A[+-]?[0-9]+\z"

#: Reasons a data line fails parsing, in the order they are tested.
TOO_FEW_FIELDS = "too_few_fields"
BAD_USER_ID = "bad_user_id"
USER_ID_OUT_OF_RANGE = "user_id_out_of_range"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_fields(line: Column | str, n: int) -> Column:
    """True when the line has at least ``n`` tab-separated fields (n >= 1).

    Compares byte lengths, which UTF-8 strings know without scanning.
    """
    ln = _col(line)
    if n <= 1:
        return ln.isNotNull()
    return F.octet_length(F.substring_index(ln, TAB, n - 1)) < F.octet_length(ln)


def field(line: Column | str, i: int) -> Column:
    """Field ``i`` (from 0) of a tab-separated line, or NULL when it is missing."""
    ln = _col(line)
    value = F.substring_index(F.substring_index(ln, TAB, i + 1), TAB, -1)
    return F.when(has_fields(ln, i + 1), value)


def long_text_ok(text: Column) -> Column:
    """True when the text is an optional sign followed by ASCII digits."""
    return text.rlike(LONG_TEXT)


def parse_reason(line: Column | str, key_field: int = 2) -> Column:
    """Why a data line fails parsing, or NULL when it is valid (or NULL itself).

    ``too_few_fields`` when the key field is missing, ``bad_user_id`` when it is not
    a signed run of ASCII digits, ``user_id_out_of_range`` when it does not fit a
    signed 64-bit integer.
    """
    ln = _col(line)
    key = field(ln, key_field)
    return (
        F.when(ln.isNull(), F.lit(None).cast("string"))
        .when(~has_fields(ln, key_field + 1), F.lit(TOO_FEW_FIELDS))
        .when(~long_text_ok(key), F.lit(BAD_USER_ID))
        .when(key.try_cast("bigint").isNull(), F.lit(USER_ID_OUT_OF_RANGE))
    )


def parse_key(line: Column | str, key_field: int = 2) -> Column:
    """The key field of a line as BIGINT, NULL when the line is bad or NULL."""
    ln = _col(line)
    key = field(ln, key_field)
    return F.when(long_text_ok(key), key.try_cast("bigint"))


def kv_line(key: Column | str, value: Column | str) -> Column:
    """``key<TAB>value`` with nothing quoted or escaped."""
    return F.concat(_col(key), F.lit(TAB), _col(value).cast("string"))


def kv_key(line: Column | str) -> Column:
    """The text before the last tab of a key/value line; it may hold tabs."""
    ln = _col(line)
    return F.when(ln.contains(TAB),
                  ln.substr(F.lit(1), F.length(ln) - F.length(kv_value(ln)) - 1))


def kv_value(line: Column | str) -> Column:
    """The text after the last tab of a key/value line, NULL without a tab."""
    ln = _col(line)
    return F.when(ln.contains(TAB), F.substring_index(ln, TAB, -1))
