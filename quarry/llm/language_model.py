"""Scores texts by how well a byte model predicts them: prediction by partial matching.

The model is a trie of byte contexts. The next byte is looked up after the longest known context. If
it was never seen there, the model pays for an escape and goes on with a context shorter by one byte,
where bytes that the longer context would have predicted no longer count (symbol exclusion). An escape
is as likely as the share of different bytes among all that were seen in the context.

The trie can be as large as the corpus, so no task ever holds it all:

1. Texts are read once, in chunks. A chunk lists its distinct byte runs (a context and the byte behind
   it) and its distinct words, with their counts in texts to learn from, and keeps the texts beside it.
2. The counts are added up over all chunks. A branch of the trie, all runs that end in the same two
   context bytes, is enough to turn the runs' counts into probabilities, but for contexts of one byte
   and none, which are a table of at most 65,536 numbers.
3. Every chunk gets back the probabilities of its own runs, and adds them up along its texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.passages import joined_words
from quarry.llm.words import LOWER_BYTES, Words, hash_words, map_bytes, slices, split_words
from quarry.session import ensure_checkpoint_dir

#: Bytes in the longest context. A context and the next byte share one 64-bit number.
ORDER = 5
#: Stands for the end of a text, and fills the contexts at its start. UTF-8 never uses it.
END = 0xFF
#: Bytes of text in a chunk, or a single longer text.
CHUNK_BYTES = 32 << 20
#: Words are told from byte runs by this bit; a text's end counts as a word of its own.
WORD_BIT = 1 << 62
#: Added to each word's count in the word model.
SMOOTHING = 0.1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The size of each text in bytes, and all texts in a row."""
    texts = pa.concat_arrays([texts, pa.array([""], pa.string())])
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[:len(texts)]
    return np.diff(bounds), np.frombuffer(data or b"", np.uint8)[:bounds[-1]]


def byte_runs(sizes: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and each text's end, the byte with its context; and where texts start."""
    # Every text is preceded by a whole context of end marks, and followed by one mark.
    padded = sizes.astype(np.int64) + ORDER + 1
    ends = np.cumsum(padded)
    stream = np.full(int(ends[-1]) if len(ends) else 0, END, np.uint8)
    inside = np.ones(len(stream), bool)
    for k in range(ORDER):
        inside[ends - padded + k] = False
    predicted = inside.copy()
    inside[ends - 1] = False
    stream[inside] = data
    runs = np.zeros(max(0, len(stream) - ORDER), np.int64)
    for k in range(ORDER + 1):
        runs <<= 8
        runs |= stream[k:k + len(runs)]
    return runs[predicted[ORDER:]], np.cumsum(sizes + 1) - sizes - 1


def word_keys(words: Words) -> np.ndarray:
    """The key of each vocabulary entry."""
    return (hash_words(words.vocabulary) >> np.uint64(2)).astype(np.int64) | WORD_BIT


def _count(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count_slice(texts: pa.Array, words: Words, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct byte runs and words of some texts, with their counts in the texts to learn from."""
    runs, starts = byte_runs(*text_bytes(texts))
    sizes = np.diff(np.append(starts, len(runs)))
    marked = runs << 1 | np.repeat(learned, sizes)
    marked.sort()
    seen = np.append(0, np.cumsum(marked & 1))
    marked >>= 1
    first = np.flatnonzero(np.append(True, marked[1:] != marked[:-1])[:len(marked)])
    of_runs = np.diff(seen[np.append(first, len(marked))])
    of_words = np.bincount(words.codes[np.repeat(learned, words.counts)], minlength=len(words.vocabulary))
    return _count(np.concatenate([marked[first], word_keys(words), [WORD_BIT]]),
                  np.concatenate([of_runs, of_words, [learned.sum()]]))


def _read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of two kinds: some texts of a chunk, packed, and at its end all that the chunk looks up."""
    chunk, size, counted = TaskContext.get().partitionId() << 32, 0, []

    def row(keys, sizes, data, asked, counts) -> pa.RecordBatch:
        number = pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk]), keys, pa.array([sizes], number), pa.array([data], pa.binary()),
             pa.array([asked], number), pa.array([counts], number)],
            ["chunk", "keys", "sizes", "data", "asked", "counts"])

    def close() -> pa.RecordBatch:
        return row(pa.nulls(1, pa.list_(kind)), None, None,
                   *_count(*(np.concatenate(x) for x in zip(*counted, strict=True))))

    for part in slices(batches):
        kind = part.column("key").type
        words = split_words(map_bytes(part.column("text"), LOWER_BYTES))
        texts = joined_words(words, np.ones(len(words.codes), bool))
        learned = part.column("learned").to_numpy(zero_copy_only=False).astype(bool)
        if counted and size + texts.nbytes > CHUNK_BYTES:
            yield close()
            chunk, size, counted = chunk + 1, 0, []
        size += texts.nbytes
        counted.append(_count_slice(texts, words, learned))
        keys = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("key"))
        sizes, data = text_bytes(texts)
        yield row(keys, sizes, pa.compress(data.tobytes(), "zstd", asbytes=True), None, None)
    if counted:
        yield close()


def predict(runs: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The log10 probability of each run's last byte after the bytes before it.

    ``runs`` are distinct and share their last two context bytes; none that was learned is left out.
    ``pairs`` counts all pairs of a byte and the next one in the learned texts, as a flat table.
    """
    after_one = pairs.reshape(256, 256)[int(runs[0]) >> 8 & 0xFF]
    after_none = pairs.reshape(256, 256).sum(axis=0)
    learned = counts > 0
    out, settled, above = np.zeros(len(runs)), np.zeros(len(runs), bool), None
    for order in range(ORDER, -1, -1):
        mask = (1 << 8 * (order + 1)) - 1
        if order > 1:
            known, number = _count(runs[learned] & mask, counts[learned])
        else:
            table = after_one if order else after_none
            number = table[table > 0]
            known = np.flatnonzero(table) | (runs[0] & mask & ~0xFF)
        total, kinds = _by_context(known, number, runs & mask)
        if above is not None and len(above):
            # Bytes that the longer context had don't count here.
            excluded, n_excluded = _by_context(
                above, number[np.searchsorted(known, above & mask)], runs & ((mask << 8) | 0xFF))
            total, kinds = total - excluded, kinds - n_excluded
        found, at = _find(known, runs & mask)
        open_ = ~settled & (kinds > 0)
        hit, escape = open_ & found, open_ & ~found
        if len(number):
            out[hit] += np.log10(number[at[hit]] / (total + kinds)[hit])
        out[escape] += np.log10(kinds[escape] / (total + kinds)[escape])
        settled |= hit
        above = known
    out[~settled] -= np.log10(max(1, 256 - np.count_nonzero(after_none)))
    return out


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(known):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return known[at] == wanted, at


def _by_context(known: np.ndarray, number: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the context of each run, the sum of ``number`` over its known bytes, and how many they are."""
    contexts, kinds = np.unique(known >> 8, return_counts=True)
    if not len(contexts):
        return np.zeros(len(runs)), np.zeros(len(runs), np.int64)
    total = np.add.reduceat(number, np.cumsum(kinds) - kinds)
    found, at = _find(contexts, runs >> 8)
    return np.where(found, total[at], 0), np.where(found, kinds[at], 0)


def _probabilities(pairs: np.ndarray):
    def branch(table: pa.Table) -> pa.Table:
        runs = table.column("key").to_numpy()
        return pa.table({"key": runs, "value": predict(
            runs, table.column("n").to_numpy(), pairs).astype(np.float32)})
    return branch


def _score(size: float):
    """Adds up what is known of each text's byte runs and words."""
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, values = answers.column("key").to_numpy(), answers.column("value").to_numpy()
        order = np.argsort(keys)
        keys, values, out = keys[order], values[order].astype(float), []
        places = pd.Index(keys)
        for part in texts.to_batches(max_chunksize=1):
            sizes, n = part.column("sizes").flatten().to_numpy(), len(part.column("keys").flatten())
            data = pa.decompress(part.column("data")[0].as_buffer(), int(sizes.sum()), "zstd")
            runs, starts = byte_runs(sizes, np.frombuffer(data, np.uint8))
            total = np.add.reduceat(values[places.get_indexer(runs)], starts)
            offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
            words = split_words(pa.StringArray.from_buffers(n, offsets.buffers()[1], data))
            known, at = _find(keys, np.append(word_keys(words), WORD_BIT))
            worth = np.log10((np.where(known, values[at], 0) + SMOOTHING) / size)
            rows = words.rows()
            out.append(pa.table({
                "key": part.column("keys").flatten(), "n_tokens": words.counts + 1,
                "n_known": np.bincount(rows, known[words.codes], n).astype(np.int64) + int(known[-1]),
                "base_score": np.bincount(rows, worth[words.codes], n) + worth[-1], "score": total}))
        return pa.concat_tables(out)
    return score


def score_texts(docs: DataFrame, learned: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, n_tokens, n_known, train_tokens, base_score, score.

    The models learn from rows where ``learned`` is true. Words lie between ASCII white space, with A-Z
    lower-cased; each text ends in one more token. ``score`` is the log10 probability that the byte model
    gives to the words joined by single spaces, and to their end. ``base_score`` is that of a model of
    single words with a little added to all counts. ``n_known`` counts the tokens that were learned, and
    ``train_tokens`` all that the models learned from. Null and blank texts are an end alone. Repeated rows are
    learned from and scored each for itself. If there is nothing to learn from, all bytes are equally likely.
    """
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/language-model-{uuid.uuid4().hex}"
    kind = docs.schema[key].dataType.simpleString()
    docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                F.coalesce(learned, F.lit(False)).alias("learned")).mapInArrow(
        _read_chunks, f"chunk long, keys array<{kind}>, sizes array<long>, data binary, asked array<long>, "
                      "counts array<long>").write.option("compression", "zstd").parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    wanted = chunks.where("asked is not null").select(
        "chunk", F.explode(F.arrays_zip(F.col("asked").alias("key"), F.col("counts").alias("n"))).alias("x"))

    wanted.groupBy("x.key").agg(F.sum("x.n").alias("n")).write.option("compression", "zstd").parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    runs, words = counts.where(F.col("key") < WORD_BIT), counts.where(F.col("key") >= WORD_BIT)
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    pairs = np.zeros(1 << 16, np.int64)
    found = runs.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()

    size = tokens + SMOOTHING * (distinct + 1)
    values = runs.groupBy(F.shiftright("key", 8).bitwiseAND(0xFFFF).alias("branch")).applyInArrow(
        _probabilities(pairs), "key long, value float").union(
        words.where("n > 0").select("key", F.col("n").cast("float")))
    answers = wanted.select(F.col("chunk").alias("asked_by"), F.col("x.key").alias("key")).join(values, "key")
    scored = chunks.where("asked is null").select("chunk", "keys", "sizes", "data").groupBy("chunk").cogroup(
        answers.groupBy("asked_by")).applyInArrow(
        _score(size),
        f"key {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
