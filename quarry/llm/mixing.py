"""Mixes sources to target weights by systematic sampling.

A source's target divided by its size is the number of copies expected of each of its documents.
Documents are lined up within their source, the expected copies are summed along the line, one
random offset is added, and a document is emitted once for every integer that the sum passes.
Documents stand in order of size, so that each range of sizes is taken in proportion and the words
taken come near the target.

The running sum over a source is taken in pieces (a range of sizes and a part of the keys' hashes),
whose totals are summed first. A source with a third of all documents is then no task's burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Parts that the documents of one range of sizes are dealt to.
PARTS = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """One row per source: source, source_size, target.

    ``sizes`` has source and source_size. Sources take the weights in turn, by code point with null
    last, and together get ``share`` times all sizes. No target exceeds ``most`` times its source's
    size: the excess goes to the others by weight until none is above.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                     (turn % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(most))).alias("cap"))
    # All targets are weight * level, cut at the caps. Sorted by the level at which they reach
    # their cap, the sources that end up cut are those whose own level still fits the total.
    up_to = Window.orderBy("full", "source").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    ranked = weighted.withColumn("full", F.col("cap") / F.col("weight")).select(
        "*", total.alias("total"), F.sum("cap").over(up_to).alias("cut"),
        (F.sum("weight").over(everything) - F.sum("weight").over(up_to)).alias("open"))
    is_cut = F.col("cut") + F.col("full") * F.col("open") <= F.col("total")
    level = (F.col("total") - F.coalesce(F.max(F.when(is_cut, F.col("cut"))).over(everything), F.lit(0.0))
             ) / F.sum(F.when(~is_cut, F.col("weight"))).over(everything)
    return ranked.select(
        "source", "source_size",
        F.when(is_cut, F.col("cap")).otherwise(
            F.least("cap", F.col("weight") * level)).alias("target"))


def with_copies(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
                seed: int = 42, **targets) -> DataFrame:
    """One row per row of ``docs``: doc (all its columns), size, source_size, target, copies.

    Null and blank texts should have size 0. A null source is a source of its own. Rows that are
    repeated count each for itself. Equal input gives equal copies, however it is partitioned.
    """
    sized = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
                        docs[source].alias("source"), docs[key].alias("key"),
                        F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    sized = sized.withColumns({
        # A name for each source that joins without null.
        "name": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null")),
        "range": F.floor(F.log2(F.col("size") + 1) * 8).cast("int"),
        "piece": F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(PARTS)).cast("int")})
    pieces = sized.groupBy("name", "source", "range", "piece").agg(
        F.count("*").alias("rows"), F.sum("size").alias("words")).checkpoint()
    wanted = source_targets(
        pieces.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    along = Window.partitionBy("name").orderBy("range", "piece")
    placed = pieces.join(wanted.withColumn("name", name).drop("source"), "name").select(
        "name", "range", "piece", "source_size", "target",
        (F.sum("rows").over(along) - F.col("rows")).alias("before"))

    # The order within a piece ends in a hash of the whole row: ties are then between equal rows.
    order = Window.partitionBy("name", "range", "piece").orderBy(
        F.xxhash64("key", F.lit(seed + 1)), "key", F.xxhash64("doc"))
    place = F.col("before") + F.row_number().over(order)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    passed = F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)
    return sized.join(placed, ["name", "range", "piece"]).select(
        "doc", "size", "source_size", "target", passed.cast("long").alias("copies"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
        seed: int = 42, **targets) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns."""
    taken = with_copies(docs, F.regexp_count(docs[text], F.lit(WORD)), source, key, seed, **targets)
    return taken.where("copies > 0").select(
        "doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
