"""k-gram expressions: every substring of k consecutive code points of a text value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kgram_pattern(k: int) -> str:
    """A regex whose group 1 is the k code points starting at each position.

    The lookahead lets matches overlap; the trailing ``.`` steps one whole code
    point, so a character outside the BMP never yields a half-character gram.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return f"(?s)(?=(.{{{k}}}))."


def kgrams(text: Column, k: int) -> Column:
    """Array of the k-grams of ``text``, overlaps included.

    A non-empty value shorter than k contributes itself once; empty and NULL
    values contribute nothing. Lengths are counted in code points.
    """
    grams = F.regexp_extract_all(text, F.lit(kgram_pattern(k)), 1)
    return (F.when(text.isNull() | (F.length(text) == 0), F.array().cast("array<string>"))
            .when(F.length(text) < k, F.array(text))
            .otherwise(grams))
