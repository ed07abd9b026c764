"""Finds for each missing path the existing path that it was probably meant to be.

Two paths with at most two edits between them share one of three pieces: cut the existing path into
three parts of about equal length, and two edits leave one part as it was, moved by at most two places.
So existing paths are joined by their parts, and only what meets there is compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most edits (inserted, deleted or replaced characters) between a missing path and its target.
MOST_EDITS = 2
PARTS = MOST_EDITS + 1


def _part(path: Column, length: Column, part: int, shift: int = 0) -> Column:
    """Key of a part of a path with ``length`` characters, looked for ``shift`` places further on."""
    start = F.floor(length * part / PARTS).cast("int")
    end = F.floor(length * (part + 1) / PARTS).cast("int")
    inside = (length >= 0) & (start + shift >= 0) & (end + shift <= F.length(path))
    return F.when(inside, F.xxhash64(length, F.lit(part), F.substring(path, start + shift + 1, end - start)))


def nearest_paths(missing: DataFrame, existing: DataFrame) -> DataFrame:
    """For each path of ``missing`` within MOST_EDITS of one in ``existing``: path, target, distance.

    ``existing`` has path and n_ok. Of equally near paths the one with most n_ok wins, then the smallest.
    """
    length = F.length("path")
    known = existing.select(
        F.col("path").alias("target"), "n_ok",
        F.explode(F.array(*(_part(F.col("path"), length, i) for i in range(PARTS)))).alias("part"))
    # A part that moved by s places has |s| edits before it and the rest of the length change behind it.
    looked_for = [
        _part(F.col("path"), length - longer, i, shift)
        for longer in range(-MOST_EDITS, MOST_EDITS + 1) for shift in range(-MOST_EDITS, MOST_EDITS + 1)
        if abs(shift) + abs(longer - shift) <= MOST_EDITS for i in range(PARTS)]
    asked = missing.select("path", F.explode(F.array_compact(F.array_distinct(F.array(*looked_for)))).alias("part"))
    edits = F.levenshtein("path", "target", MOST_EDITS)
    near = asked.join(known, "part").withColumn("distance", edits).where(F.col("distance") >= 0)
    return near.groupBy("path").agg(F.min(F.struct(
        "distance", (-F.col("n_ok")).alias("order"), "target")).alias("best")).select(
        "path", "best.target", "best.distance")


def redirect_map(parsed: DataFrame) -> DataFrame:
    """One row per path answered with 404 and never served: path, n_404, target, distance.

    Query strings don't count. ``target`` and ``distance`` are NULL where no existing path is near.
    """
    status = F.col("status")
    paths = parsed.where("uri is not null").groupBy(F.substring_index("uri", "?", 1).alias("path")).agg(
        F.count_if(status == 404).alias("n_404"), F.count_if(status.isin(200, 304)).alias("n_ok"))
    missing = paths.where("n_404 > 0 and n_ok = 0").select("path", "n_404")
    found = nearest_paths(missing, paths.where("n_ok > 0"))
    return missing.join(found, "path", "left").select("path", "n_404", "target", "distance")
