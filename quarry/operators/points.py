"""Labeled points from comma-separated song lines: parsing, label shift, splits and preparation.

A line ``year,f1,...,fd`` is a point with the year as label and the rest as
features. Split and fold membership are pure functions of the line number and a
seed (an md5 of ``"<seed>:<line_no>"``), so they do not change with
partitioning, reruns or the engine that computes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import all_finite, is_number_list, numbers, without_trailing_empty_fields

SPLITS = ("train", "val", "test")


def parse_points(lines: DataFrame, line_col: str = "line", key: str = "line_no") -> DataFrame:
    """Every line with ``valid``, ``label``, ``features`` and ``n_features`` (NULL when invalid).

    Trailing empty fields are dropped first; a line is valid when at least one
    field remains and every field is a finite decimal number.

    The parsed values come out of a one-row ``inline`` per line. Filters on
    generator outputs stay above the generator, so a later ``where(valid)`` does
    not get rewritten into the scan with the parse repeated inside it.
    """
    text = without_trailing_empty_fields(F.col(line_col))
    staged = lines.select(key, line_col, F.when(is_number_list(text), numbers(text)).alias("_nums"))
    nums = F.col("_nums")
    valid = nums.isNotNull() & all_finite(nums)
    parsed = F.struct(
        valid.alias("valid"),
        F.when(valid, nums[0]).alias("label"),
        F.when(valid, F.slice(nums, 2, F.size(nums) - 1)).alias("features"),
        F.when(valid, F.size(nums) - 1).alias("n_features"))
    return staged.select(key, line_col, F.inline(F.array(parsed)))


def valid_points(lines: DataFrame, on_error: str = "raise", key: str = "line_no") -> DataFrame:
    """Valid points (line_no, label, features, n_features).

    By default (``on_error='raise'``) the job fails at the first invalid line;
    ``'drop'`` leaves invalid lines out.
    """
    parsed = parse_points(lines, key=key)
    if on_error == "raise":
        message = F.concat(F.lit("unparsable point line "), F.col(key).cast("string"))
        parsed = parsed.where(F.when(~F.col("valid"), F.raise_error(message)).otherwise(F.lit(True)))
    elif on_error != "drop":
        raise ValueError("on_error must be 'raise' or 'drop'")
    return parsed.where("valid").select(key, "label", "features", "n_features")


def invalid_lines(lines: DataFrame, key: str = "line_no") -> DataFrame:
    """Lines that are not valid points (for a quarantine table)."""
    return parse_points(lines, key=key).where(~F.col("valid")).select(key, "line")


def label_range(points: DataFrame) -> DataFrame:
    """Smallest and largest label, before and after shifting by the smallest."""
    lo, hi = F.min("label"), F.max("label")
    return points.agg(lo.alias("min_label"), hi.alias("max_label"), (lo - lo).alias("min_shifted"),
                      (hi - lo).alias("max_shifted"))


def shift_labels(points: DataFrame) -> DataFrame:
    """Subtract the global smallest label; the offset is kept in column ``offset``."""
    offset = points.agg(F.min("label").alias("offset"))
    # One row: the broadcast side is a single value.
    return (points.crossJoin(F.broadcast(offset))
            .withColumn("label", F.col("label") - F.col("offset")))


def unit_hash(key: Column, salt: str) -> Column:
    """A uniform number in [0, 1) from an md5 of ``"<salt>:<key>"`` (first 32 bits)."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_bounds(weights: tuple[float, ...]) -> list[float]:
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(round(acc, 12))
    return bounds


def assign_split(points: DataFrame, weights: tuple[float, ...] = (0.8, 0.1, 0.1), seed: int = 42,
                 names: tuple[str, ...] = SPLITS, key: str = "line_no") -> DataFrame:
    """Adds ``split``: each row goes to exactly one named split, by hash of key and seed."""
    if len(weights) != len(names):
        raise ValueError("one weight per split name")
    u = unit_hash(F.col(key), str(seed))
    bounds = split_bounds(weights)
    chooser = F.when(u < F.lit(bounds[0]), F.lit(names[0]))
    for b, name in zip(bounds[1:-1], names[1:-1]):
        chooser = chooser.when(u < F.lit(b), F.lit(name))
    return points.withColumn("split", chooser.otherwise(F.lit(names[-1])))


def assign_fold(points: DataFrame, folds: int = 3, key: str = "line_no", name: str = "fold") -> DataFrame:
    """Adds an integer fold in [0, folds) from the key alone."""
    return points.withColumn(name, F.floor(unit_hash(F.col(key), "fold") * folds).cast("int"))


def split_audit(split_points: DataFrame, total_points: DataFrame) -> DataFrame:
    """Rows per split, their sum, the number of points and whether they agree."""
    per = split_points.agg(*[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in SPLITS])
    total = total_points.agg(F.count(F.lit(1)).alias("n_total"))
    n_sum = F.col("n_train") + F.col("n_val") + F.col("n_test")
    return (per.crossJoin(total)  # one row each
            .select("n_train", "n_val", "n_test", n_sum.alias("n_sum"), "n_total",
                    (n_sum == F.col("n_total")).alias("complete")))


@dataclass
class PreparedPoints:
    """Kept points (line_no, label, features, split), rejected lines, width and label offset.

    ``lines`` has every input line once, with the kept point's columns or the
    rejected line and its ``reason`` (NULL for kept points), for single-pass writes.
    """
    points: DataFrame
    rejected: DataFrame
    d: int
    offset: float
    lines: DataFrame | None = None


def prepare_points(lines: DataFrame, weights: tuple[float, ...] = (0.8, 0.1, 0.1),
                   seed: int = 42) -> PreparedPoints:
    """Parse, check width, shift labels and assign splits.

    The width d is the feature count of the valid point with the smallest
    line number; valid points of another width are rejected ('width'), invalid
    lines too ('unparsable'). Labels are shifted by the smallest kept label.
    One small aggregation (one row per distinct width) fixes d and the offset;
    everything else stays lazy.
    """
    parsed = parse_points(lines)
    per_width = (parsed.where("valid").groupBy("n_features")
                 .agg(F.min("line_no").alias("first"), F.min("label").alias("low")))
    pick = per_width.agg(F.min_by(F.struct("n_features", "low"), "first").alias("w")).first()
    if pick is None or pick["w"] is None:
        raise ValueError("no valid point in the input")
    d, offset = int(pick["w"]["n_features"]), float(pick["w"]["low"])
    keep = F.col("valid") & (F.col("n_features") == d)
    reason = F.when(~F.col("valid"), F.lit("unparsable")).when(~keep, F.lit("width"))
    every = assign_split(parsed.select(
        "line_no", F.when(keep, F.col("label") - F.lit(offset)).alias("label"),
        F.when(keep, F.col("features")).alias("features"),
        F.when(~keep, F.col("line")).alias("line"), reason.alias("reason")), weights, seed)
    every = every.withColumn("split", F.when(F.col("reason").isNull(), F.col("split")))
    points = every.where(F.col("reason").isNull()).select("line_no", "label", "features", "split")
    rejected = every.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return PreparedPoints(points, rejected, d, offset, every)


def prepare_text_points(lines: DataFrame, weights: tuple[float, ...] = (0.8, 0.1, 0.1),
                        seed: int = 42) -> tuple[DataFrame, int, float]:
    """Every line (place, file, line) as a point or a rejected line; then the width and the label offset.

    The width is that of the first valid line. Labels are shifted by the smallest kept one. The split
    depends on the seed and the numbers of the line alone, so equal songs are never parted.
    """
    parsed = parse_points(lines, key="place")
    per_width = parsed.where("valid").groupBy("n_features").agg(
        F.min("place").alias("first"), F.min("label").alias("low"))
    pick = per_width.agg(F.min_by(F.struct("n_features", "low"), "first").alias("w")).first()
    if pick["w"] is None:
        raise ValueError("no valid point in the input")
    d, offset = int(pick["w"]["n_features"]), float(pick["w"]["low"])
    keep = F.coalesce(F.col("valid") & (F.col("n_features") == d), F.lit(False))
    # Adding zero turns -0.0 into 0.0, so that equal numbers are written alike.
    song = F.transform(F.concat(F.array("label"), "features"), lambda x: x + F.lit(0.0)).cast("string")
    split = assign_split(parsed.withColumn("song", song), weights, seed, key="song")
    return split.select(
        F.when(keep, F.col("label") - F.lit(offset)).alias("label"),
        F.when(keep, F.col("features")).alias("features"), F.when(keep, F.col("split")).alias("split"),
        F.when(~keep, F.col("place.file_path")).alias("file"), F.when(~keep, F.col("line")).alias("line"),
        F.when(~F.col("valid"), "unparsable").when(~keep, "width").alias("reason")), d, offset


def feature_stats(points: DataFrame) -> DataFrame:
    """Per feature position: count, mean, sample standard deviation, min and max."""
    exploded = points.select(F.posexplode("features").alias("idx", "x"))
    return exploded.groupBy("idx").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min_value"), F.max("x").alias("max_value"))
