"""Gradient descent on tens of thousands of features: which ranges two features of a point lie in.

A wide point has one feature for every two features i < j of a point and every range of i with every
range of j, 1 if the point lies in both and 0 if not. Just one feature per pair is 1, so wide points are never
built: a task looks up the weights of a row's pairs and adds its error to the same places. Each step is one
Spark job over the written ranges. Only vectors as long as the model reach the driver, never products of features.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.regression import LinearModel

# Ship the code with each task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGES = 20
TERMS = "range_pairs"
CELLS_AT_ONCE = 1 << 20
SPLITS = ("train", "val")


def with_ranges(points: DataFrame) -> DataFrame:
    """Adds ``ranges``: for each feature, which twentieth of 0 to 1 it lies in (values outside count as the ends)."""
    return points.withColumn("ranges", F.transform("features", lambda v: F.least(
        F.greatest(F.floor(v * RANGES), F.lit(0)), F.lit(RANGES - 1)).cast("int")))


def wide_size(d: int) -> int:
    return d * (d - 1) // 2 * RANGES * RANGES


def _places(ranges: pd.Series, d: int):
    """For some rows at a time: their positions in ``ranges`` and, row by row, the features that are 1."""
    first, second = np.triu_indices(d, 1)
    offsets = np.arange(len(first)) * RANGES * RANGES
    step = max(1, CELLS_AT_ONCE // max(1, len(first)))
    for start in range(0, len(ranges), step):
        of_rows = np.stack(ranges.iloc[start:start + step].to_numpy()).astype(np.int64)
        yield slice(start, start + len(of_rows)), offsets + of_rows[:, first] * RANGES + of_rows[:, second]


def _step_sums(weights: np.ndarray, mean: float, d: int):
    """Sums of one pass: the gradient (cells from 0), then squared error and rows of each split (cells below 0)."""
    def run(batches):
        gradient, errors = np.zeros(len(weights)), np.zeros(2 * len(SPLITS))
        for batch in batches:
            label = batch["label"].to_numpy(dtype=float) - mean
            split = batch["split"].to_numpy()
            for rows, places in _places(batch["ranges"], d):
                off = weights[places].sum(axis=1) - label[rows]
                for k, name in enumerate(SPLITS):
                    mine = split[rows] == name
                    errors[2 * k:2 * k + 2] += off[mine] @ off[mine], mine.sum()
                train = split[rows] == "train"
                gradient += np.bincount(places[train].ravel(), np.repeat(off[train], places.shape[1]), len(weights))
        cells = np.flatnonzero(gradient)
        yield pd.DataFrame({"cell": np.concatenate([cells, -1 - np.arange(len(errors))]).astype("int32"),
                            "value": np.concatenate([gradient[cells], errors])})
    return run


def wide_descent(points: DataFrame, d: int, mean: float, iterations: int = 50,
                 alpha: float = 1.0) -> tuple[np.ndarray, list[tuple[float | None, float | None]]]:
    """Full-batch descent from zero on the 'train' rows: w -= alpha * gradient / (n sqrt(i + 1)).

    ``points`` (label, ranges, split) is read once per step, so it should be a written table. The model
    predicts ``mean`` + w . x. Returns the final weights and each step's error on 'train' and 'val' (None
    without rows).
    """
    used = points.where(F.col("split").isin(*SPLITS)).select("label", "ranges", "split")
    weights, trace = np.zeros(wide_size(d)), []
    for i in range(iterations + 1):
        sums = used.mapInPandas(_step_sums(weights, mean, d), "cell int, value double").groupBy("cell").agg(
            F.sum("value").alias("value")).toPandas()
        cell, value = sums["cell"].to_numpy(), sums["value"].to_numpy()
        totals = np.zeros(2 * len(SPLITS))
        totals[-1 - cell[cell < 0]] = value[cell < 0]
        # A pass measures the weights of the step before and prepares the next.
        if i:
            trace.append(tuple(math.sqrt(sq / n) if n else None for sq, n in totals.reshape(-1, 2)))
        if i < iterations and totals[1]:
            weights = weights.copy()
            weights[cell[cell >= 0]] -= value[cell >= 0] * (alpha / (totals[1] * math.sqrt(i + 1)))
    return weights, trace


def predict_wide(model: LinearModel, points: DataFrame) -> DataFrame:
    """Adds ``prediction`` (of the shifted label) and ``year_pred`` to points with ``features``."""
    weights = np.array(model.weights)
    d = (1 + math.isqrt(1 + 8 * (len(weights) // RANGES ** 2))) // 2

    def score(ranges: pd.Series) -> pd.Series:
        parts = [weights[places].sum(axis=1) for _, places in _places(ranges, d)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    score.__annotations__ = {"ranges": pd.Series, "return": pd.Series}
    scored = with_ranges(points).withColumn(
        "prediction", F.pandas_udf(score, "double")("ranges") + F.lit(model.intercept))
    return scored.drop("ranges").withColumn("year_pred", F.col("prediction") + F.lit(model.offset))
