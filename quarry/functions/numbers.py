"""Column expressions that read a comma-separated line of numbers: ``label,f1,...,fd``.

A line is checked with one regular expression and converted with one array
cast, both compiled into Spark's generated code (no per-field lambdas).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a decimal number with optional sign, fraction and exponent, with
# surrounding whitespace allowed. NaN, infinity, empty and other text are not numbers.
# Quantifiers are possessive, so a line that fails to match is rejected in linear
# time instead of backtracking through every earlier field.
NUMBER = r"\s*+[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"
NUMBER_LIST_PATTERN = f"^{NUMBER}(?:,{NUMBER})*+$"

_INF = float("inf")


def without_trailing_empty_fields(line: Column) -> Column:
    return F.rtrim(line, F.lit(","))


def is_number_list(text: Column) -> Column:
    """True when every comma-separated field of ``text`` is a number (at least one field)."""
    return text.rlike(NUMBER_LIST_PATTERN)


def numbers(text: Column) -> Column:
    """The fields of a checked number list as doubles (the cast trims surrounding whitespace)."""
    return F.split(text, ",").try_cast("array<double>")


def all_finite(values: Column) -> Column:
    """False when a value overflowed to infinity (decimal text cannot produce NaN)."""
    return ~F.array_contains(values, F.lit(_INF)) & ~F.array_contains(values, F.lit(-_INF))
