"""Column expressions used by the operators."""

from tallyspark.functions.fields import (
    BAD_USER_ID,
    TOO_FEW_FIELDS,
    USER_ID_OUT_OF_RANGE,
    field,
    has_fields,
    kv_key,
    kv_line,
    kv_value,
    parse_key,
    parse_reason,
)
from tallyspark.functions.text import split_lines, strip_bom, tokens

__all__ = [
    "BAD_USER_ID", "TOO_FEW_FIELDS", "USER_ID_OUT_OF_RANGE", "field", "has_fields",
    "kv_key", "kv_line", "kv_value", "parse_key", "parse_reason",
    "split_lines", "strip_bom", "tokens",
]
