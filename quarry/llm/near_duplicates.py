"""Groups documents that are copies or near copies of each other.

Order MinHash: a document is its runs of five words, each labelled with how often it occurred
before, so that all are distinct. A sketch takes the few labelled runs with the least hashes and
hashes them in text order; two documents share it only if they have the same runs in the same
order. Documents that share sketches are candidates, and a banded alignment of their labelled runs
decides: two documents are linked if the aligned runs are at least ``similarity`` of all.

Within a bucket (all documents with one sketch) members are first compared with two of them, the one
that meets most others over all buckets and the one with the smallest key. That joins most copies at
a cost of two candidates for each member. Linked documents form groups.

Members of a bucket that is still in several groups, such as pages on one template, are then compared
across groups wherever they can be similar. Each lists its runs from rare to common. Two similar texts
share a run so early in both lists that enough runs are left behind it; texts that share no more than
their template don't, so they never become candidates.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import (
    WORD_BYTES, Words, hash_words, map_bytes, mix, slices, split_words, window_hashes,
)
from quarry.session import ensure_checkpoint_dir

SHINGLE = 5
SKETCHES = 24
#: Runs in a sketch. At a similarity of 0.8, 3 pairs in a million share none of 24 such sketches.
MINIMA = 4
#: Counters of runs, shared by runs whose hashes agree in their last bits.
COUNTERS = 2**20
#: Tolerance for rounding where numbers of runs are compared.
TINY = 1e-6


def labelled_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word runs, distinct within their row, and the offsets of the rows.

    A row with fewer words than a run has one shingle, a row without words none.
    """
    counts = words.counts
    hashes = hash_words(words.vocabulary)[words.codes]
    padded = np.insert(hashes, np.repeat(words.offsets[1:], SHINGLE - 1), np.uint64(1))
    starts = words.offsets[:-1] + np.arange(len(counts)) * (SHINGLE - 1)
    sizes = np.where(counts, np.maximum(counts - SHINGLE + 1, 1), 0)
    offsets = np.append(0, np.cumsum(sizes))
    rows = np.repeat(np.arange(len(counts)), sizes)
    runs = window_hashes(padded, SHINGLE)[np.arange(offsets[-1]) - offsets[rows] + starts[rows]]
    # Number the repeats of a run within its row.
    by_row = runs ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(by_row, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = by_row[order][1:] != by_row[order][:-1]
    first = np.flatnonzero(new)
    number = np.empty(len(order), np.uint64)
    number[order] = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return mix(runs + number * np.uint64(0xD6E8FEB86659FD93)), offsets


def order_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SKETCHES hashes for every row that has shingles, as a matrix."""
    sizes = np.diff(offsets)
    filled = np.flatnonzero(sizes)
    starts, sizes = offsets[filled], sizes[filled]
    out = np.empty((len(filled), SKETCHES), np.uint64)
    if not len(filled):
        return out
    last, owner = np.uint64(2**64 - 1), np.repeat(np.arange(len(filled)), sizes)
    for sketch in range(SKETCHES):
        ranks = (shingles ^ np.uint64(0xA0761D6478BD642F * (sketch + 1) % 2**64)) \
            * np.uint64(0xE7037ED1A0B428DB)
        ranks ^= ranks >> np.uint64(32)
        chosen = np.full((len(filled), MINIMA), len(shingles))
        for k in range(MINIMA):
            least = np.minimum.reduceat(ranks, starts)
            at = np.flatnonzero(ranks == np.repeat(least, sizes))
            at = at[ranks[at] != last]
            chosen[owner[at], k] = at
            ranks[at] = last
        chosen.sort(axis=1)
        picked = np.append(shingles, np.uint64(0))[chosen]
        value = np.full(len(filled), sketch + 1, np.uint64)
        for k in range(MINIMA):
            value = mix(value + picked[:, k])
        out[:, sketch] = value
    return out


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        part = part.filter(part.column("text").is_valid())
        words = split_words(map_bytes(part.column("text"), WORD_BYTES))
        shingles, offsets = labelled_shingles(words)
        sizes = np.diff(offsets)
        # The order of the shingles tells apart all texts that differ in a word.
        place = np.arange(len(shingles)) - np.repeat(offsets[:-1], sizes)
        sums = np.append(np.uint64(0), np.cumsum(mix(shingles + place.astype(np.uint64))))
        prints = np.diff(sums[offsets])
        blank = sizes == 0
        prints[blank] = hash_words(part.column("text").filter(pa.array(blank)))
        ends = np.cumsum(np.append(0, ~blank * SKETCHES)).astype(np.int32)
        sketches = order_sketches(shingles, offsets).ravel().view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [part.column("key"), pa.array(prints.view(np.int64)),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(sketches))],
            ["key", "print", "sketches"])


def aligned(a: np.ndarray, b: np.ndarray, similarity: float) -> float:
    """Share of distinct entries that align in order, of all; 0 if it is under ``similarity``."""
    least = ceil(similarity / (1 + similarity) * (len(a) + len(b)) - TINY)
    if min(len(a), len(b)) < least:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    # An alignment of enough entries leaves so few out that its places lie in a band.
    near = np.abs(i - j) <= max(len(a), len(b)) - least
    places = j[near][np.argsort(i[near])]
    n = len(places)
    if n >= least and (np.diff(places) < 0).any():
        ends: list[int] = []
        for place in places.tolist():
            k = bisect_left(ends, place)
            ends[k:k + 1] = [place]
        n = len(ends)
    share = n / max(1, len(a) + len(b) - n)
    return share if share >= similarity else 0.0


def _verify(similarity: float):
    def shingles(text: str) -> np.ndarray:
        return labelled_shingles(split_words(map_bytes(pa.array([text]), WORD_BYTES)))[0]

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            shares = []
            for hub, text, other in zip(batch.column("hub").to_pylist(), batch.column("hub_text"),
                                        batch.column("text"), strict=True):
                if known is None or hub != last:
                    last, known = hub, shingles(text.as_py())
                shares.append(aligned(known, shingles(other.as_py()), similarity))
            linked = np.array(shares) > 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("hub"), batch.column("key")], ["hub", "key"]).filter(pa.array(linked))
    return verify


def _count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counters that are not zero."""
    counts = None
    for part in slices(batches):
        runs, _ = labelled_shingles(split_words(map_bytes(part.column("text"), WORD_BYTES)))
        more = np.bincount((runs % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        counts = more if counts is None else counts + more
    if counts is not None:
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _early_runs(similarity: float, counts):
    """The runs of each text, from rare to common, that can be the first it shares with a similar one.

    ``behind`` counts the runs from this one on. Similar texts are at least ``similarity`` times as
    long as each other, so that many must be left. Runs that occur once are left out.
    """
    def early(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            runs, offsets = labelled_shingles(split_words(map_bytes(part.column("text"), WORD_BYTES)))
            sizes = np.diff(offsets)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            common = counts.value[(runs % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((runs, common, rows))
            behind = offsets[1:][rows] - np.arange(len(runs))
            taken = (behind >= similarity * sizes[rows] - TINY) & (common[order] > 1)
            rows = rows[taken]
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(rows)), part.column("root").take(pa.array(rows)),
                 pa.array(runs[order[taken]].view(np.int64)), pa.array(sizes[rows]),
                 pa.array(behind[taken])], ["key", "root", "run", "size", "behind"])
    return early


def pairs_across_groups(texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs (hub, key) of rows (key, text, root) with different roots that can be similar."""
    kind = texts.schema["key"].dataType.simpleString()
    counts = np.zeros(COUNTERS, np.int64)
    found = texts.mapInArrow(_count_runs, "counter long, n long").groupBy("counter").agg(
        F.sum("n").alias("n")).toArrow()
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    runs = texts.mapInArrow(
        _early_runs(similarity, texts.sparkSession.sparkContext.broadcast(counts)),
        f"key {kind}, root {kind}, run long, size long, behind long").checkpoint()

    # Of two similar texts the shorter one has enough runs behind for a partner of its own length.
    part = similarity / (1 + similarity)
    shorter = F.col("behind") >= 2 * part * F.col("size") - TINY
    shared = runs.groupBy("run").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.bool_or(shorter).alias("open"),
        F.mode("root").alias("main")).where("low < high and open").select("run", "main")
    runs = runs.join(shared, "run").select(
        "run", "key", "root", "size", "behind", shorter.alias("shorter"),
        (F.col("root") == F.col("main")).alias("in_main")).checkpoint()

    # Members of a run's largest group only meet the others, never each other.
    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        a, b = left.alias("a"), right.alias("b")
        enough = F.least("a.behind", "b.behind") >= part * (F.col("a.size") + F.col("b.size")) - TINY
        return a.join(b, (F.col("a.run") == F.col("b.run")) & (F.col("a.root") != F.col("b.root")) & enough) \
            .select(F.least("a.key", "b.key").alias("hub"), F.greatest("a.key", "b.key").alias("key"))

    return meet(runs.where("shorter and in_main"), runs.where("not in_main")).union(
        meet(runs.where("shorter and not in_main"), runs)).distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest key that each key of ``links`` (columns hub, key) is connected to: key, root.

    Alternates two steps until nothing changes: every key's larger neighbours, then its smaller
    ones, are tied to the smallest neighbour instead. Only minima are gathered, never neighbours.
    """
    edges = links.select(F.greatest("hub", "key").alias("key"), F.least("hub", "key").alias("root")) \
        .where("key > root").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("key"), F.col("key").alias("root")))
        least = both.groupBy("key").agg(F.least(F.min("root"), F.col("key")).alias("least"))
        large = both.where("root > key").join(least, "key").select(
            F.col("root").alias("key"), F.col("least").alias("root")).distinct().checkpoint()
        least = large.groupBy("key").agg(F.min("root").alias("least"))
        edges = large.join(least, "key").select(F.explode(F.array(
            F.struct("key", F.col("least").alias("root")),
            F.struct(F.col("root").alias("key"), F.col("least").alias("root")))).alias("edge")) \
            .select("edge.*").where("key > root").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("key", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def group_near_duplicates(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per document: key, group_id (the smallest key in its group), kept (key is group_id).

    Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased; texts with the
    same words are copies. Texts without words are copies if they are equal. A null text is in no
    group but its own. Rows with one key are one document and get one row.
    """
    folder = f"{ensure_checkpoint_dir(docs.sparkSession)}/apart-{uuid.uuid4().hex}"
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sketched = docs.mapInArrow(_sketch, f"key {kind}, print long, sketches array<long>") \
        .where("key is not null").checkpoint()
    firsts = sketched.groupBy("print").agg(F.min("key").alias("first"))
    settled = sketched.select("key", "print").join(firsts, "print").select("key", "first")
    leaders = sketched.join(firsts, "print").where("key = first").select("key", "sketches")

    entries = leaders.select("key", F.explode("sketches").alias("sketch"))
    crowds = entries.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1")
    entries = entries.join(crowds, "sketch").checkpoint()
    met = entries.groupBy("key").agg(F.sum("size").alias("met"))
    hubs = entries.join(met, "key").groupBy("sketch").agg(
        F.max_by("key", F.struct("met", F.xxhash64("key"))).alias("popular"),
        F.min("key").alias("smallest"))
    pairs = entries.join(hubs, "sketch").select(
        "key", F.explode(F.array("popular", "smallest")).alias("hub")).where("key != hub")
    pairs = pairs.select(F.least("key", "hub").alias("hub"), F.greatest("key", "hub").alias("key")) \
        .groupBy("hub", "key").count().select("hub", "key")

    texts = docs.where("text is not null")

    def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        return pairs.join(texts, "key").join(
            texts.select(F.col("key").alias("hub"), F.col("text").alias("hub_text")), "hub") \
            .select("hub", "key", "hub_text", "text") \
            .mapInArrow(_verify(similarity), f"hub {kind}, key {kind}")

    roots = connected(linked(pairs, texts))
    # In a bucket of two, all are compared by now.
    placed = entries.where("size > 2").join(roots, "key", "left").select(
        "sketch", "key", F.coalesce("root", "key").alias("root"))
    split = placed.groupBy("sketch").agg(F.min("root").alias("low"), F.max("root").alias("high")) \
        .where("low < high").select("sketch")
    # Spark knows the size of a written table, and doesn't shuffle all texts to join a small one.
    placed.join(split, "sketch").select("key", "root").distinct().write.parquet(folder)
    apart = texts.join(docs.sparkSession.read.parquet(folder), "key").select("key", "text", "root").checkpoint()
    if not apart.isEmpty():
        more = linked(pairs_across_groups(apart, similarity), apart.select("key", "text"))
        roots = connected(more.union(roots.select(F.col("root").alias("hub"), "key")))

    grouped = settled.groupBy("key").agg(F.min("first").alias("first")).join(
        roots.select(F.col("key").alias("first"), "root"), "first", "left").select(
        "key", F.coalesce("root", "first").alias("group_id"))
    return docs.select("key").distinct().join(grouped, "key", "left").select(
        F.col("key").alias(key), F.coalesce("group_id", "key").alias("group_id"),
        F.coalesce(F.col("group_id") == F.col("key"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that stay for their group.

    Rows with one key are one document: they stay or go together.
    """
    gone = group_near_duplicates(docs, similarity, key, text).where("not kept").select(
        F.col(key).alias("key"))
    return docs.join(gone, docs[key] == gone["key"], "left_anti")
