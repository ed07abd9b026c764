"""Finds benchmark texts inside documents, with suffix arrays over the documents.

Documents are cut into shards of a few megabytes. A shard's suffix array lists the word positions
from which a benchmark text could start, sorted by the words that follow. Every suffix of every
benchmark text is then looked up by binary search; the range it finds holds all places where its
next ``window`` words occur. Places that follow one another in the document and in the benchmark
text alike are one match, as long as it can be, with its location in both.

Documents never move between machines: each task gets the benchmark, a stated set of texts, in
blocks of bounded size, and searches its own shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import WORD_BYTES, Words, covered, map_bytes, ragged, slices, split_words

#: Characters of benchmark text that one pass over a shard looks up.
BLOCK_CHARS = 20_000_000

MATCH = pa.struct([("item", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("item_start", pa.int64())])


class Patterns(NamedTuple):
    """The benchmark's windows: words as codes from 1 up, four bytes each, ready for comparison."""

    vocabulary: pa.Array
    windows: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    ids: list


class Matches(NamedTuple):
    """Longest verbatim matches: row and item, the words [start, end) of the shard, and the first word in the item."""

    rows: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    item_starts: np.ndarray


def make_patterns(ids: list, texts: list, window: int) -> Patterns:
    """All runs of ``window`` words, and each text with fewer words as a whole."""
    words = split_words(map_bytes(pa.array(texts, pa.string()), WORD_BYTES))
    codes = words.codes.astype(np.int64) + 1
    starts, sizes, items, places = [], [], [], []
    for item, (start, stop) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True)):
        size = min(window, stop - start)
        n = stop - start - size + 1 if size else 0
        starts.append(np.arange(start, start + n))
        sizes.append(np.full(n, size))
        items.append(np.full(n, item))
        places.append(np.arange(n))
    starts, sizes, items, places = (np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64)
                                    for x in (starts, sizes, items, places))
    return Patterns(words.vocabulary, _prefixes(codes, starts, sizes, window), sizes, items, places, ids)


def _prefixes(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, window: int) -> np.ndarray:
    """The next words of each start as one byte string that sorts like them; 0 fills up."""
    padded = np.concatenate([codes, np.zeros(window, np.int64)])
    steps = np.arange(window)
    taken = np.where(steps < sizes[:, None], padded[starts[:, None] + steps], 0)
    return np.ascontiguousarray(taken.astype(">u4")).view(f"S{4 * window}").ravel()


def _longest(rows: np.ndarray, starts: np.ndarray, which: np.ndarray, patterns: Patterns) -> Matches:
    """Joins window hits that move on by one word in both texts."""
    items, places = patterns.items[which], patterns.places[which]
    order = np.lexsort((starts, starts - places, items))
    rows, starts, items, places = (x[order] for x in (rows, starts, items, places))
    first = np.ones(len(starts), bool)
    first[1:] = ((np.diff(starts) != 1) | (np.diff(places) != 1) | (np.diff(items) != 0) | (np.diff(rows) != 0))
    last = np.append(first[1:], True)[:len(first)]
    return Matches(rows[first], items[first], starts[first], starts[last] + patterns.sizes[which[order][last]],
                   places[first])


def find(words: Words, patterns: Patterns, window: int) -> tuple[np.ndarray, Matches]:
    """Which words of the shard are hit, and the matches that hit them."""
    known = pc.index_in(words.vocabulary, value_set=patterns.vocabulary)
    codes = pc.fill_null(known, -1).to_numpy(zero_copy_only=False).astype(np.int64)[words.codes] + 1
    n = len(codes)
    if not n or not len(patterns.sizes):
        return np.zeros(n, bool), Matches(*[np.empty(0, np.int64)] * 5)
    # Suffixes end at unknown words and at the end of their document.
    at, breaks = np.arange(n), np.union1d(np.flatnonzero(codes == 0), words.offsets[1:])
    room = np.where(codes == 0, 0, breaks[np.searchsorted(breaks, at, side="right")] - at)
    starts = np.flatnonzero(room >= patterns.sizes.min())
    suffixes = _prefixes(codes, starts, np.minimum(room[starts], window), window)
    order = np.argsort(suffixes, kind="stable")
    starts, suffixes = starts[order], suffixes[order]

    low = np.searchsorted(suffixes, patterns.windows, side="left")
    # No word code starts with the byte 0xff, so this is the end of all that share the prefix.
    after = np.frombuffer(b"".join(
        p[:4 * s].ljust(4 * s, b"\0") + b"\xff" * (4 * (window - s))
        for p, s in zip(patterns.windows.tolist(), patterns.sizes.tolist(), strict=True)),
        f"S{4 * window}")
    high = np.searchsorted(suffixes, after, side="right")
    found = high - low
    which = np.repeat(np.arange(len(found)), found)
    places = starts[np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found)
                    + np.repeat(low, found)]
    matches = _longest(words.rows()[places], places, which, patterns)
    return covered(n, matches.starts, matches.ends - matches.starts), matches


def _spans(words: Words, hit: np.ndarray, n: int) -> tuple[pa.Array, pa.Array]:
    """Starts and ends of the runs of hit words, by row and counted from its first word."""
    rows = words.rows()
    edge = np.ones(len(hit), bool)
    edge[1:] = (hit[1:] != hit[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], len(hit))
    starts, ends = starts[hit[starts]], ends[hit[starts]]
    at = rows[starts]
    return tuple(ragged(x - words.offsets[at], at, n, pa.int64()) for x in (starts, ends))


def benchmark_blocks(benchmark: DataFrame, window: int, key: str = "item_id", text: str = "text",
                     most: int = BLOCK_CHARS) -> Iterator[Patterns]:
    """The benchmark in blocks of at most ``most`` characters, or a single longer text."""
    ids, texts, size = [], [], 0
    named = benchmark.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    for row in named.where("text is not null").toLocalIterator():
        if ids and size + len(row.text) > most:
            yield make_patterns(ids, texts, window)
            ids, texts, size = [], [], 0
        ids.append(row.key)
        texts.append(row.text)
        size += len(row.text)
    if ids:
        yield make_patterns(ids, texts, window)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per document: key, n_words, n_hit, starts, ends (of hit runs of words), items, matches.

    Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased. An item
    occurs where ``window`` of its consecutive words do, or all its words if it has fewer. ``items``
    has each occurring item's id once, as a string, sorted; items without an id aren't listed. ``matches``
    has every longest verbatim match: its item (null without an id), the words [start, end) of the document, and
    item_start, the first word in the item. Null and blank texts have no words, in documents and benchmark
    alike. Repeated rows are searched alike.
    """
    sc = docs.sparkSession.sparkContext
    blocks = [sc.broadcast(x) for x in benchmark_blocks(benchmark, window)]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            n, found = part.num_rows, [[] for _ in range(part.num_rows)]
            words = split_words(map_bytes(part.column("text"), WORD_BYTES))
            hit = np.zeros(len(words.codes), bool)
            for block in blocks:
                more, matches = find(words, block.value, window)
                hit |= more
                for row, item, start, end, place in zip(*(x.tolist() for x in matches), strict=True):
                    before = int(words.offsets[row])
                    found[row].append({"item": block.value.ids[item], "start": start - before,
                                       "end": end - before, "item_start": place})
            before = np.concatenate([[0], np.cumsum(hit)])[words.offsets]
            starts, ends = _spans(words, hit, n)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(words.counts), pa.array(np.diff(before)), starts, ends,
                 pa.array([sorted({m["item"] for m in x} - {None}) for x in found], pa.list_(pa.string())),
                 pa.array(found, pa.list_(MATCH))],
                ["key", "n_words", "n_hit", "starts", "ends", "items", "matches"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        search, f"key {kind}, n_words long, n_hit long, starts array<long>, ends array<long>, "
                "items array<string>, matches array<struct<item: string, start: long, end: long, item_start: long>>",
    ).withColumnRenamed("key", key)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                      text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark text occurs."""
    sc, place = docs.sparkSession.sparkContext, docs.columns.index(text)
    blocks = [sc.broadcast(x) for x in benchmark_blocks(benchmark, window)]

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, place):
            words = split_words(map_bytes(part.column(place), WORD_BYTES))
            clean = np.ones(part.num_rows, bool)
            for block in blocks:
                clean[find(words, block.value, window)[1].rows] = False
            yield part.filter(pa.array(clean))

    return docs.mapInArrow(keep, docs.schema)
