"""Passages that repeat an earlier document are found and removed.

Seed and extend:

1. Every document is reduced to anchors: each window of ``window`` words picks the least hash
   among its half-as-long word runs (winnowing), so equal windows pick equal anchors and about one
   word in thirteen starts one. Documents with the same words are settled here, by one of them.
2. Documents are joined on their anchors. Anchors of a single document, which are most, go.
3. Around the anchors that are left, the windows that picked them are compared across documents.
   Each window learns the smallest key that has it.
4. A match is extended to both sides, window by window, for as long as the same document has
   the next one too. What can't be extended further is a repeat.

Every step shuffles hashes, not pairs of documents, so that a passage shared by a third of all
documents costs one row for each of them. Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import (
    covered, hash_words, mix, ragged, slices, sliding_min, split_words, window_hashes, window_rows,
)
from quarry.session import ensure_checkpoint_dir


def _windows(words, window: int):
    """Rows, starts, hashes and anchors of all windows."""
    hashes = hash_words(words.vocabulary)[words.codes]
    starts, rows = window_rows(words, window)
    run = (window + 1) // 2
    anchors = sliding_min(window_hashes(hashes, run), window - run + 1)
    return starts, rows, window_hashes(hashes, window)[starts], anchors[starts]


def _distinct(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """The distinct values of each row, as lists of longs."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return ragged(values[new].view(np.int64), rows[new], n, pa.int64())


def _digest(window: int):
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            _, rows, _, anchors = _windows(words, window)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(_whole(words).view(np.int64)), pa.array(words.counts),
                 _distinct(rows, anchors, part.num_rows)],
                ["key", "words", "n_words", "anchors"])
    return digest


def _whole(words) -> np.ndarray:
    """A hash of all words of each row, in their order."""
    place = np.arange(len(words.codes)) - np.repeat(words.offsets[:-1], words.counts)
    hashes = mix(hash_words(words.vocabulary)[words.codes] + mix(place.astype(np.uint64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
    return mix(np.diff(sums[words.offsets]) + words.counts.astype(np.uint64))


def joined_words(words, keep: np.ndarray) -> pa.Array:
    """The marked words of each row, joined by single spaces."""
    before = np.concatenate([[0], np.cumsum(keep)])[words.offsets].astype(np.int32)
    kept = words.vocabulary.take(pa.array(words.codes[keep]))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(before), kept), " ")


def _match(window: int):
    """Windows that picked one of the row's shared anchors, each once."""
    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            part = part.filter(part.column("shared").is_valid())
            words = split_words(part.column("text"))
            _, rows, hashes, anchors = _windows(words, window)
            picked = _among(part.column("shared"), rows, anchors)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), _distinct(rows[picked], hashes[picked], part.num_rows)],
                ["key", "hashes"])
    return match


def _among(lists: pa.Array, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the list of its row."""
    owners = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    held = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    held = np.sort(held ^ mix(owners.astype(np.uint64)))
    values = values ^ mix(rows.astype(np.uint64))
    return np.searchsorted(held, values) < np.searchsorted(held, values, side="right")


def _earlier(lists: pa.Array, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where the row's list of (hash, first) has each hash, as a place in all lists; -1 if nowhere."""
    owners = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    held = lists.flatten().field("hash").to_numpy(zero_copy_only=False).view(np.uint64)
    held = held ^ mix(owners.astype(np.uint64))
    if not len(held):
        return np.full(len(hashes), -1)
    order = np.argsort(held)
    wanted = hashes ^ mix(rows.astype(np.uint64))
    at = order[np.minimum(np.searchsorted(held, wanted, sorter=order), len(held) - 1)]
    return np.where(held[at] == wanted, at, -1)


def _extended(words, window: int, earlier: pa.Array):
    """Repeats in order of their starts: rows, first words, ends (word numbers of the slice), first keys."""
    firsts = earlier.flatten().field("first")
    starts, rows, hashes, _ = _windows(words, window)
    at = _earlier(earlier, rows, hashes)
    # A document whose words are all those of an earlier one is one repeat.
    every = np.arange(len(words.counts))
    whole = _earlier(earlier, every, _whole(words))
    copies = (whole >= 0) & (words.counts >= window)
    hit = (at >= 0) & ~copies[rows]
    starts, rows, at = starts[hit], rows[hit], at[hit]
    codes = firsts.dictionary_encode().indices.to_numpy(zero_copy_only=False)[at]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(rows) != 0) | (np.diff(codes) != 0)
    last = np.append(new[1:], True)[:len(new)]
    rows = np.concatenate([rows[new], every[copies]])
    begins = np.concatenate([starts[new], words.offsets[:-1][copies]])
    ends = np.concatenate([starts[last] + window, words.offsets[1:][copies]])
    at = np.concatenate([at[new], whole[copies]])
    order = np.argsort(begins)
    return rows[order], begins[order], ends[order], firsts.take(pa.array(at[order]))


def _cut(window: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            rows, begins, ends, firsts = _extended(words, window, part.column("earlier"))
            gone = covered(len(words.codes), begins, ends - begins)
            before = np.concatenate([[0], np.cumsum(gone)])[words.offsets]
            spans = pa.StructArray.from_arrays(
                [pa.array(begins - words.offsets[rows]), pa.array(ends - words.offsets[rows]), firsts],
                ["start", "end", "first"])
            bounds = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(words.counts), pa.array(np.diff(before)),
                 joined_words(words, ~gone), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                ["key", "n_words", "n_removed", "kept", "repeats"])
    return cut


def remove_repeats(docs: DataFrame, window: int = 50, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per document: key, n_words, n_removed, kept (the words left, joined by spaces), repeats.

    Words lie between ASCII white space. A word goes if a window of ``window`` words that covers
    it also starts in a document with a smaller key. Windows are judged on the input, not on what
    is left. ``repeats`` lists what went, by start: words ``start`` to ``end`` (exclusive), every
    window of which has ``first`` as the smallest key that holds it. Repeats of different documents
    may overlap. A document with the same words as earlier ones is one repeat of the first of them.

    Null and blank texts have no words. Rows with one key are one document's rows: they don't
    remove words from each other. Rows without a key come back whole.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    digests = docs.mapInArrow(
        _digest(window), f"key {kind}, words long, n_words long, anchors array<long>",
    ).where(F.col("n_words") >= window).where("key is not null").drop("n_words").checkpoint()
    first = digests.groupBy("words").agg(F.min("key").alias("first"))
    settled = digests.join(first, "words")
    copies = settled.where("key > first").select("key", F.col("words").alias("hash"), "first")

    seeds = settled.where("key = first").select("key", F.explode("anchors").alias("anchor"))
    seeds = seeds.checkpoint()
    shared = seeds.groupBy("anchor").agg(
        F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("anchor")
    meeting = seeds.join(shared, "anchor").groupBy("key").agg(
        F.collect_set("anchor").alias("shared"))

    matches = docs.join(meeting, "key", "left").mapInArrow(
        _match(window), f"key {kind}, hashes array<long>",
    ).select("key", F.explode("hashes").alias("hash"))
    earliest = matches.groupBy("hash").agg(
        F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    repeated = matches.join(earliest, "hash").where("first < key").select("key", "hash", "first")

    earlier = repeated.union(copies).groupBy("key").agg(
        F.collect_set(F.struct("hash", "first")).alias("earlier"))
    return docs.join(earlier, "key", "left").withColumn("earlier", F.coalesce("earlier", F.array())) \
        .mapInArrow(_cut(window), f"key {kind}, n_words long, n_removed long, kept string, "
                                  f"repeats array<struct<start: long, end: long, first: {kind}>>") \
        .withColumnRenamed("key", key)
