"""Column expressions that pull the five Common Log Format fields out of a raw line.

A line looks like ``host ident user [dd/Mon/yyyy:HH:mm:ss -zzzz] "METHOD uri PROTOCOL" status bytes``.
Each field is matched against the whole line on its own, so one broken field does
not disturb the others. A text field that does not match is NULL and a numeric
field is 0; ``bad_fields`` names the fields that were defaulted, in column order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stamp such as 01/Feb/2026:03:04:05 -0400, in brackets; its content is not checked.
STAMP = r"[0-9]{2}/\w{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"

# Output column order; bad_fields lists names in this order.
FIELD_NAMES = ("host", "time_text", "uri", "status", "bytes")

# Formats for reading the time text as a calendar day and as an instant.
DAY_FORMAT = "dd/MMM/yyyy"
INSTANT_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _last(text: Column, pattern: str) -> Column:
    """Group 1 of the last place where ``pattern`` fits, over line breaks of any kind; NULL if none."""
    return F.nullif(F.regexp_extract(text, f"(?s)^.*{pattern}", 1), F.lit(""))


def raw_fields(line: Column) -> list[Column]:
    """The five fields before defaulting: NULL wherever a field is missing or unreadable."""
    after_quotes = F.substring_index(line, '"', -1)
    # The request's URI has a quote somewhere behind it, so only text before the last quote counts.
    # Cutting there first keeps long cut lines in linear time.
    before_quote = F.when(line.contains('"'), F.left(line, F.length(line) - F.length(after_quotes) - 1))
    status = _last(line, r'"\s++(\S++)')
    return [
        F.nullif(F.regexp_extract(line, r"^(\S++)\s", 1), F.lit("")).alias("host"),
        _last(line, rf"\[({STAMP})\]").alias("time_text"),
        _last(before_quote, r'"\w++\s++(\S++)').alias("uri"),
        F.when(status.rlike(r"^[+-]?[0-9]+\z"), status.try_cast("int")).alias("status"),
        F.regexp_extract(line, r"\s([0-9]++)\z", 1).try_cast("bigint").alias("bytes"),
    ]


def bad_fields(raw: dict[str, Column] | None = None) -> Column:
    """Names of the NULL raw fields, in column order; empty when the line is clean."""
    raw = raw or {name: F.col(name) for name in FIELD_NAMES}
    flags = [F.when(raw[name].isNull(), F.lit(name)) for name in FIELD_NAMES]
    return F.array_compact(F.array(*flags))


def defaulted(name: str) -> Column:
    """A raw field with its default applied (0 for status and bytes, NULL stays NULL for text)."""
    if name in ("status", "bytes"):
        return F.coalesce(F.col(name), F.lit(0).cast("int" if name == "status" else "bigint")).alias(name)
    return F.col(name)


def day_of(time_text: Column) -> Column:
    """Calendar date written in the time text (offset ignored); NULL when absent or invalid."""
    return F.try_to_date(F.substring(time_text, 1, 11), DAY_FORMAT)


def instant_of(time_text: Column) -> Column:
    """The request instant: local time shifted by its offset; NULL when absent or invalid."""
    return F.try_to_timestamp(time_text, F.lit(INSTANT_FORMAT))
