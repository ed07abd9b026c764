"""Words of many texts at once, as Arrow and NumPy arrays, for work inside tasks.

Spark hands a task its rows in Arrow batches. ``slices`` cuts them by bytes of text, so a task
holds a few megabytes at a time however long single texts are, and ``split_words`` turns a slice
into word codes that NumPy can work on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_FACTOR = 0x9E3779B97F4A7C15  # odd, so that multiplying by it can be undone modulo 2**64

_BYTES = np.arange(256, dtype=np.uint8)
#: A-Z become a-z; all else stays.
LOWER_BYTES = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: A-Z become a-z; digits, a-z and all beyond ASCII stay; the rest separates words.
WORD_BYTES = np.where((LOWER_BYTES >= 128) | ((LOWER_BYTES >= 97) & (LOWER_BYTES <= 122))
                      | ((LOWER_BYTES >= 48) & (LOWER_BYTES <= 57)), LOWER_BYTES, 32).astype(np.uint8)


class Words(NamedTuple):
    """Row r has the words vocabulary[codes[offsets[r]:offsets[r + 1]]]."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def slices(batches: Iterable[pa.RecordBatch], column: str | int = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with at most ``most`` bytes of text, or a single longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    # The process stays for later tasks, but shouldn't keep this one's memory.
    pa.default_memory_pool().release_unused()


def map_bytes(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """Replace each byte of the texts by its entry of a 256-byte table; nulls become empty.

    The table must leave bytes from 0x80 on as they are, so that UTF-8 stays valid.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, ""), pa.array([""], pa.string())])
    _, offsets, data = texts.buffers()
    data = table[np.frombuffer(data, np.uint8)] if data is not None else np.empty(0, np.uint8)
    return pa.StringArray.from_buffers(len(texts) - 1, offsets, pa.py_buffer(data))


def split_words(texts: pa.Array) -> Words:
    """Words between ASCII white space, unchanged; null and blank texts have none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets, flat = lists.offsets.to_numpy().astype(np.int64), lists.flatten()
    offsets = offsets - offsets[0]
    filled = pc.greater(pc.binary_length(flat), 0)
    if not pc.all(filled, min_count=0).as_py():
        before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
        offsets, flat = before[offsets], flat.filter(filled)
    coded = flat.dictionary_encode()
    return Words(offsets, coded.indices.to_numpy(), coded.dictionary)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive entries, built from windows of doubling length."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    block, width, out, done = hashes.astype(np.uint64), 1, np.zeros(n, np.uint64), 0
    while True:
        if size & width:
            out = out * np.uint64(pow(_FACTOR, width, 1 << 64)) + block[done:done + n]
            done += width
        if done == size:
            return mix(out)
        block = block[:-width] * np.uint64(pow(_FACTOR, width, 1 << 64)) + block[width:]
        width *= 2


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive entries."""
    if len(values) < size:
        return values[:0]
    width = 1
    while width * 2 <= size:
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    return np.minimum(values[:len(values) - (size - width)], values[size - width:])


def window_rows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` words lie inside one row: their first words and their rows."""
    rows = words.rows()
    n = max(0, len(rows) - size + 1)
    inside = np.flatnonzero(rows[:n] == rows[len(rows) - n:])
    return inside, rows[inside]


def covered(n: int, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Which of n words lie in [start, start + size) of any given span."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + sizes, -1)
    return np.cumsum(edges[:-1]) > 0


def ragged(values: np.ndarray, rows: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    """Lists of values by row; ``rows`` ascends."""
    ends = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))



def row_sums(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum over each row of a value that every vocabulary entry has."""
    sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(values[words.codes], dtype=np.int64)])
    return np.diff(sums[words.offsets])
