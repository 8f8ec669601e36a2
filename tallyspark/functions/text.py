"""Column expressions over text: lines of a file and space-separated tokens.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The byte-order mark that may open a file; one leading copy is dropped.
BOM = "\ufeff"

#: Line terminators: CR LF counts as one, then a lone CR or LF.
LINE_BREAK = "\r\n?|\n"

#: The only token separator.
SPACE = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(content: Column | str) -> Column:
    """Drop one leading U+FEFF."""
    c = _col(content)
    return F.when(c.startswith(BOM), F.substring(c, 2, 2**31 - 1)).otherwise(c)


def line_parts(text: Column | str) -> Column:
    """``text`` split at every terminator, keeping a trailing empty part."""
    return F.split(_col(text), LINE_BREAK, -1)


def ends_a_line(text: Column | str) -> Column:
    """True when the last part of :func:`line_parts` is not a line: the text is
    empty or ends with a terminator."""
    t = _col(text)
    return (t == "") | t.endswith("\n") | t.endswith("\r")


def drop_last(parts: Column | str, drop: Column | str) -> Column:
    """``parts`` without its last element where ``drop`` holds."""
    p = _col(parts)
    return F.when(_col(drop), F.slice(p, 1, F.size(p) - 1)).otherwise(p)


def split_lines(content: Column | str) -> Column:
    """The lines of a whole file as ``array<string>``.

    One leading byte-order mark is dropped, lines end at CR LF, CR or LF, a final
    terminator adds no line and an empty file has no lines.  Blank lines become
    empty strings; every other character is kept.  Over many rows prefer
    :func:`tallyspark.sources.text.file_lines`, which projects each step once.
    """
    c = strip_bom(content)
    return drop_last(line_parts(c), ends_a_line(c))


def tokens(line: Column | str) -> Column:
    """The tokens of one line as ``array<string>``.

    Only U+0020 separates.  An empty line gives one empty token, a line of spaces
    gives none, and otherwise trailing spaces are removed and the rest is split at
    every space, keeping leading and inner empty tokens.  Tabs, punctuation, case
    and Unicode form stay as they are.
    """
    ln = _col(line)
    trimmed = F.rtrim(ln)
    return (
        F.when(ln == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SPACE, -1))
    )
