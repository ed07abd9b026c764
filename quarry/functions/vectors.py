"""Per-row vector arithmetic on ``array<double>`` columns of a known width ``d``.

Sums over the d positions are written out, so they compile into Spark's generated code. Products of
pairs grow with the square of d and use array functions instead, whose plan has one size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(x: Column, i: int) -> Column:
    return x.getItem(i)


def dot(x: Column, weights: list[float]) -> Column:
    """sum_j w_j * x[j]."""
    terms = [element(x, j) * F.lit(float(w)) for j, w in enumerate(weights)]
    total = F.lit(0.0)
    for t in terms:
        total = total + t
    return total


def pairwise_products(x: Column) -> Column:
    """All d*d ordered products: position i*d + j holds x[i]*x[j] (cross terms appear twice)."""
    return F.flatten(F.transform(x, lambda a: F.transform(x, lambda b: a * b)))


def poly2(x: Column) -> Column:
    """Degree-2 expansion without constant, d(d+3)/2 terms.

    For j in order: x_j, then x_i*x_j for i < j, then x_j^2; (x, y, z) gives
    x, x^2, y, xy, y^2, z, xz, yz, z^2 (the order of Spark ML's PolynomialExpansion).
    """
    return F.flatten(F.transform(x, lambda b, j: F.concat(
        F.array(b), F.transform(F.slice(x, 1, j + 1), lambda a: a * b))))
