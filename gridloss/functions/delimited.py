"""Splitting one line of delimited text into fields, as Spark column expressions.

Feed files are delimited by one character, with optional double quotes: a quoted field may hold the
delimiter, and a doubled quote inside it stands for one quote.  Records never span
lines, so a line is parsed on its own with a regular expression; no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def field_pattern(delimiter: str | Column) -> Column:
    """Regex matching one delimiter followed by one field (group 1).

    A field is either a quoted run ending right before the next delimiter or the end
    of the line, or any text up to the next delimiter.  A quote that is never closed runs
    to the end of the line.  Quoted runs are matched without backtracking, so their length
    is not limited by the stack.
    """
    if isinstance(delimiter, str) and len(delimiter) != 1:
        raise ValueError(f"delimiter must be one character, got {delimiter!r}")
    pattern = r'<d>("[^"]*+(?:""[^"]*+)*+(?:"(?=<d>|\z)|\z)|[^<d>]*)'
    if isinstance(delimiter, str):
        return F.lit(pattern.replace("<d>", rf"\Q{delimiter}\E"))
    return F.replace(F.lit(pattern), F.lit("<d>"), F.concat(F.lit("\\Q"), delimiter, F.lit("\\E")))


def split_fields(line: Column, delimiter: str | Column = ";") -> Column:
    """array<string> of the fields of ``line``, quotes removed and doubled quotes undone.

    The delimiter may differ from row to row.  Values are not trimmed.  A NULL line gives NULL.
    """
    first = F.lit(delimiter) if isinstance(delimiter, str) else delimiter
    raw = F.regexp_extract_all(F.concat(first, line), field_pattern(delimiter), 1)
    quoted = F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    # Most lines have no quotes and need no pattern for them.
    return F.when(~line.contains('"'), F.split(line, F.concat(F.lit("\\Q"), first, F.lit("\\E")))).otherwise(quoted)


def strip_line(line: Column) -> Column:
    """Drop one trailing carriage return (CRLF files)."""
    return F.regexp_replace(line, r"\r\z", "")


def drop_bom(line: Column) -> Column:
    """Drop a leading UTF-8 byte order mark."""
    return F.regexp_replace(line, r"\A\x{FEFF}", "")
