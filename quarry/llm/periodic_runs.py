"""Finds runs of words that repeat with a period, such as a sentence said four times in a row.

Blocks of 4, 8, 16 and more words start at every half of their length. Each block asks where it occurs
next within its own length: a suffix array over the words gives all its occurrences as one range, and
a wavelet tree over that range gives the next one. The distance is a candidate for a period, since a
block that occurs again so soon overlaps or touches its copy. The candidate is then extended both ways
to the longest run with that period.

A run of at least four periods always holds a whole block that is as long as its period or up to twice
as long, together with the block's next occurrence, and that occurrence is exactly one period away. So
no run is missed, however long its period is.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.passages import joined_words
from quarry.llm.words import covered, slices, split_words

#: The shortest blocks, in words; they find periods from one to four words.
LEAST_BLOCK = 4


class WaveletTree:
    """Answers for many ranges of an array at once what their next larger value is."""

    def __init__(self, values: np.ndarray, limit: int):
        """``values`` are from 0 to ``limit`` - 1."""
        self.levels = []
        for bit in range(int(limit).bit_length() - 1, -1, -1):
            zero = (values >> bit) & 1 == 0
            self.levels.append((bit, np.append(0, np.cumsum(zero))))
            values = np.concatenate([values[zero], values[~zero]])

    def successor(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """The least value above ``than`` in each range [low, high); -1 where there is none."""
        place = self._count_below(low, high, than + 1)
        found = place < high - low
        out = np.full(len(low), -1)
        out[found] = self._smallest(low[found], high[found], place[found])
        return out

    def _count_below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one, a, b = (value >> bit) & 1 == 1, zeros[low], zeros[high]
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def _smallest(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value at ``place`` in ascending order of each range."""
        out = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = place >= b - a
            out += one.astype(np.int64) << bit
            place = np.where(one, place - (b - a), place)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return out


def next_occurrences(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that occur again within their own length: their starts and the distances.

    The suffix array is sorted by prefixes of doubling length. Suffixes that share a prefix lie in one
    range, which later steps only reorder inside, so a block of that length knows its range at once.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols[order]
    rank, length = np.empty(n, np.int64), 1
    group = _group_starts(np.append(True, sorted_symbols[1:] != sorted_symbols[:-1])[:n])
    rank[order] = group
    # Places of the suffix array whose suffixes share their prefix with others.
    shared = np.arange(n)[_in_groups(group)]
    repeated, blocks = np.empty(0, np.int64), []
    while len(shared):
        suffixes = order[shared]
        if length >= LEAST_BLOCK:
            if length == LEAST_BLOCK:
                repeated = shared
            ends = np.append(np.flatnonzero(np.diff(rank[suffixes])) + 1, len(shared))
            asked = np.flatnonzero(suffixes % (length // 2) == 0)
            end = shared[ends[np.searchsorted(ends, asked, side="right")] - 1] + 1
            blocks.append((suffixes[asked], rank[suffixes[asked]], end, np.full(len(asked), length)))
        after = suffixes + length
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        keys = rank[suffixes] * (n + 1) + follow
        sort = np.argsort(keys, kind="stable")
        order[shared], keys = suffixes[sort], keys[sort]
        group = shared[_group_starts(np.append(True, keys[1:] != keys[:-1]))]
        rank[order[shared]] = group
        shared, length = shared[_in_groups(group)], length * 2
    if not blocks:
        return repeated, repeated
    starts, low, high, lengths = (np.concatenate(x) for x in zip(*blocks, strict=True))
    tree = WaveletTree(order[repeated], n + 1)
    after = tree.successor(np.searchsorted(repeated, low), np.searchsorted(repeated, high), starts)
    near = (after >= 0) & (after - starts <= lengths)
    return starts[near], (after - starts)[near]


def _group_starts(new: np.ndarray) -> np.ndarray:
    """For each entry, the place where its group starts."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _in_groups(group: np.ndarray) -> np.ndarray:
    """Which entries share their group with a neighbour."""
    same = group[1:] == group[:-1]
    return np.append(same, False) | np.append(False, same) if len(group) else np.empty(0, bool)


def _agreement(symbols: np.ndarray, start: int, shift: int, step: int) -> int:
    """How many symbols from ``start`` on, in direction ``step``, equal those ``shift`` behind them."""
    done, width = 0, 64
    while True:
        if step > 0:
            a = symbols[start + done:start + done + width]
            b = symbols[start + done + shift:start + done + shift + width]
            a = a[:len(b)]
        else:
            low = max(0, start - done - width + 1)
            a = symbols[low:start - done + 1][::-1]
            b = symbols[low + shift:start - done + 1 + shift][::-1]
        differs = a != b
        if differs.any():
            return done + int(np.argmax(differs))
        done += len(a)
        if len(a) < width:
            return done
        width *= 2


def periodic_runs(symbols: np.ndarray, exponent: int = 4, least: int = 6) -> np.ndarray:
    """All runs of ``least`` symbols and ``exponent`` periods or more: rows of start, length, period."""
    starts, periods = next_occurrences(symbols)
    order = np.lexsort((starts, periods))
    starts, periods = starts[order], periods[order]
    bounds = np.append(np.flatnonzero(np.append(True, periods[1:] != periods[:-1])[:len(periods)]),
                       len(periods))
    runs = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        period, places, at = int(periods[first]), starts[first:last].tolist(), 0
        while at < len(places):
            ahead = places[at] + _agreement(symbols, places[at], period, 1)
            start = places[at] - _agreement(symbols, places[at] - 1, period, -1) if places[at] else 0
            length = ahead + period - start
            if length >= max(least, exponent * period):
                runs.append((start, length, period))
            at = bisect_left(places, ahead, at + 1)
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def find_periodic_runs(docs: DataFrame, exponent: int = 4, least: int = 6, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, n_words, runs (start, length, period), collapsed.

    Words lie between ASCII white space and are numbered from 0. A run is a stretch of at least
    ``least`` words and ``exponent`` times its smallest period that can't be extended; runs may overlap.
    They come by start, then period. ``collapsed`` has the text's words, joined by single spaces, without
    those that only repeat: all of a run after its first period. Null and blank texts have no words and no runs.
    Repeated rows are searched alike.
    """
    if exponent < 4 or least < 6:
        raise ValueError("runs have at least 6 words and 4 periods")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            # A word counts as another one in each text, so no run leaves its text.
            symbols = words.rows() * max(1, len(words.vocabulary)) + words.codes
            runs = periodic_runs(symbols, exponent, least)
            rows = np.searchsorted(words.offsets, runs[:, 0], side="right") - 1
            gone = covered(len(symbols), runs[:, 0] + runs[:, 2], runs[:, 1] - runs[:, 2])
            fields = [pa.array(x) for x in (runs[:, 0] - words.offsets[rows], runs[:, 1], runs[:, 2])]
            ends = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(words.counts),
                 pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                     fields, ["start", "length", "period"])), joined_words(words, ~gone)],
                ["key", "n_words", "runs", "collapsed"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        search, f"key {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, "
                "collapsed string").withColumnRenamed("key", key)


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per row of ``found``: its longest run, and SHA-256 digests of all runs and of the rest.

    Ties between longest runs go to the smallest start, then to the smallest period. Without a run
    start, length, period and exponent_milli are null.
    """
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","),
        r["period"].cast("string"), F.lit("\n")))
    return found.withColumn("longest", F.when(F.size("runs") > 0, longest)).select(
        key, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.order")).alias("length"), F.col("longest.period").alias("period"),
        F.floor(-F.col("longest.order") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
