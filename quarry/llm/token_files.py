"""Token ids in Parquet files, packed by Simple-8b.

Simple-8b fills 64-bit words: the top four bits are a selector that says how many ids of how many
bits the other sixty hold, so frequent small ids take less room. A value that needs more than
sixty bits is escaped: its word holds an index into a list of whole values at the file row's end.

A file row is a run of whole documents with their keys and token counts. Its words come in blocks
of ``BLOCK`` ids with the first word's position of each, so blocks can be decoded alone, and all
words with one selector are decoded at once. Files are in ascending order of document keys.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.token_counts import load_tokenizer
from quarry.llm.words import LOWER_BYTES, Words, map_bytes, slices, split_words

#: Ids in a word by selector; each takes 60 // count bits. Selector 0 is the escape.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BLOCK = 8192
#: Distinct words whose ids a task remembers before it forgets those that it needed only once.
REMEMBERED = 700_000
#: Words that are encoded as one text.
TOGETHER = 500

_ROW = ("part int, first long, n_ids long, keys array<{}>, counts array<long>, "
        "blocks array<int>, words binary, escaped binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, first word of each block, and escaped values of non-negative 64-bit ids."""
    n, ids = len(ids), ids.astype(np.uint64)
    bits, at, firsts = np.frexp(ids.astype(np.float64))[1].astype(np.int8), np.arange(n), np.arange(0, n, BLOCK)
    ends = np.minimum(at - at % BLOCK + BLOCK, n)
    # How many ids from each position on fit in one word: try longer runs until none fits. A block is a
    # row with room behind it, so that its last runs don't reach into the next one.
    padded = np.append(bits, np.zeros(-n % BLOCK, np.int8)).reshape(-1, BLOCK)
    ahead = np.pad(padded, ((0, 0), (0, 60)))
    selectors, widest, width = np.where(padded > 60, 0, len(COUNTS) - 1), padded.copy(), 1
    for selector in range(len(COUNTS) - 2, 0, -1):
        while width < COUNTS[selector]:
            np.maximum(widest, ahead[:, width:width + BLOCK], out=widest)
            width += 1
        fits = widest <= 60 // width
        if not fits.any():
            break
        selectors[fits] = selector
    selectors = selectors.ravel()[:n]
    # All blocks go from word to word at once.
    after = np.minimum(at + np.maximum(COUNTS[selectors], 1), ends)
    begins, now, stops = np.zeros(n, bool), firsts, np.minimum(firsts + BLOCK, n)
    while len(now):
        begins[now] = True
        now = after[now]
        going = now < stops
        if not going.all():
            now, stops = now[going], stops[going]
    starts = np.flatnonzero(begins)
    chosen = selectors[starts]
    out, padded = chosen.astype(np.uint64) << np.uint64(60), np.append(ids, np.zeros(60, np.uint64))
    for selector in np.unique(chosen).tolist():
        mine = np.flatnonzero(chosen == selector)
        if selector == 0:
            out[mine] |= np.arange(len(mine)).astype(np.uint64)
            continue
        count = int(COUNTS[selector])
        for k in range(count):
            place = starts[mine] + k
            out[mine] |= np.where(place < ends[starts[mine]], padded[place], np.uint64(0)) \
                << np.uint64(k * (60 // count))
    return out, np.searchsorted(starts, firsts).astype(np.int32), ids[bits > 60]


def unpack(words: np.ndarray, blocks: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The n ids of all blocks."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    sizes = np.where(selectors == 0, 1, COUNTS[selectors])
    # A block's last word may have room left; the next block starts at its own first id.
    firsts = np.cumsum(sizes) - sizes
    block = np.searchsorted(blocks, np.arange(len(words)), side="right") - 1
    at = firsts - firsts[blocks][block] + block * BLOCK if len(words) else firsts
    out = np.zeros(n + 60, np.uint64)
    for choice in np.unique(selectors).tolist()[::-1]:
        mine = np.flatnonzero(selectors == choice)
        payload = words[mine] & np.uint64((1 << 60) - 1)
        if choice == 0:
            out[at[mine]] = escaped[payload.astype(np.int64)]
            continue
        bits = 60 // int(COUNTS[choice])
        mask = np.uint64((1 << bits) - 1)
        for k in range(int(COUNTS[choice])):
            # Room left over holds zeros and must not reach into the next block.
            target = at[mine] + k
            real = target < np.minimum((block[mine] + 1) * BLOCK, n)
            out[target[real]] = (payload[real] >> np.uint64(k * bits)) & mask
    return out[:n]


def gather(codes: np.ndarray, starts: np.ndarray, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces flat[starts[c]:starts[c + 1]] of all codes in a row, and where each one ends."""
    sizes = np.diff(starts)[codes]
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0)
                + np.repeat(starts[:-1][codes] - (ends - sizes), sizes)], ends


def split_marks(words: pa.Array) -> pa.Array:
    """Each word without the ASCII marks behind its last letter or digit, then those marks; A-Z lower-cased.

    Words stay whole, with no marks, if they may hold special tokens, which are told by their exact text,
    or end in a letter that the tokenizer takes apart: the accent it leaves is one token with the marks.
    """
    special = pc.match_substring(words, "<|")
    whole = pc.if_else(special, words, map_bytes(words, LOWER_BYTES))
    stems = pc.ascii_rtrim(whole, punctuation)
    sizes = pc.subtract(pc.binary_length(whole), pc.binary_length(stems)).to_numpy().copy()
    marked = np.flatnonzero(sizes)
    last = pc.utf8_normalize(pc.utf8_slice_codeunits(stems.take(pa.array(marked)), -1), "NFC")
    parted = pc.and_(pc.match_substring_regex(last, r"[\pL\pN]$"), pc.not_equal(last, "İ"))
    sizes[marked[~parted.to_numpy(zero_copy_only=False)]] = 0
    sizes[special.to_numpy(zero_copy_only=False)] = 0
    # Words and marks lie in a row already; only the places to cut are new.
    _, offsets, data = whole.buffers()
    ends = np.frombuffer(offsets, np.int32, len(whole) + 1, whole.offset * 4)
    cuts = np.append(ends[:1], np.column_stack([ends[1:] - sizes, ends[1:]]).ravel())
    return pa.StringArray.from_buffers(2 * len(whole), pa.py_buffer(cuts), data)


class WordIds:
    """Token ids of distinct words, each encoded once and remembered.

    Words are remembered without the marks behind them and with A-Z lower-cased: this tokenizer lower-cases
    all text, and always splits it between a letter or digit and a mark.
    """

    def __init__(self, definition: str, remembered: int):
        self.tokenizer, self.remembered = load_tokenizer(definition), remembered
        self.normalizer = self.tokenizer.normalizer
        self.places: dict[str, int] = {}
        self.starts, self.flat, self.again = np.zeros(1, np.int64), np.empty(0, np.uint32), np.empty(0, bool)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for x, i in vocabulary.items() if x.endswith("</w>")]] = True

    def _forget(self) -> None:
        """Keep what was needed more than once."""
        kept = np.flatnonzero(self.again)
        old, size = list(self.places), len(kept)
        self.flat, ends = gather(kept, self.starts, self.flat)
        self.starts = np.append(0, ends)
        self.places = {old[i]: k for k, i in enumerate(kept.tolist())}
        self.again = np.zeros(size, bool)

    def _learn(self, texts: list[str]) -> None:
        # Runs of letters are one word each, so that many can be encoded as one text and told apart.
        plain, other = [x for x in texts if x.isalpha()], [x for x in texts if not x.isalpha()]
        ids, ends, at = [self.flat], [self.starts], len(self.flat)
        for start in range(0, len(plain), TOGETHER):
            some = plain[start:start + TOGETHER]
            text = " ".join(some)
            # Normalizing takes a third of the time and would change nothing in most texts.
            normal = text == unicodedata.normalize("NFC", text).lower()
            self.tokenizer.normalizer = None if normal else self.normalizer
            [encoded] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            found = np.array(encoded.ids, np.uint32)
            closing = np.flatnonzero(self.ends_word[found]) + 1
            if len(closing) != len(some):
                other += some
                continue
            self.places.update(zip(some, range(len(self.places), len(self.places) + len(some)), strict=True))
            ids.append(found)
            ends.append(closing + at)
            at += len(found)
        self.tokenizer.normalizer = self.normalizer
        for start in range(0, len(other), 10_000):
            some = other[start:start + 10_000]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            self.places.update(zip(some, range(len(self.places), len(self.places) + len(some)), strict=True))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            ends.append(np.cumsum([len(x) for x in found]) + at)
            at += len(ids[-1])
        self.flat, self.starts = np.concatenate(ids), np.concatenate(ends)
        self.again = np.append(self.again, np.zeros(len(texts), bool))

    def _places_of(self, texts: pa.Array) -> np.ndarray:
        coded = texts.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self.places.get, distinct, repeat(-1)), np.int64, len(distinct))
        known = places >= 0
        self.again[places[known]] = True
        new = distinct[~known].tolist()
        self._learn(new)
        places[~known] = [self.places[x] for x in new]
        return places[coded.indices.to_numpy()]

    def encode(self, words: Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows, each row closed by ``end_id``, and the number of ids by row."""
        if len(self.places) > self.remembered:
            self._forget()
        pieces = self._places_of(split_marks(words.vocabulary))
        ids, ends = gather(pieces, self.starts, self.flat)
        # Put the closing id behind each row's words, then lay out all words.
        starts = np.concatenate([[0], ends[1::2], [len(ids) + 1]])
        codes = np.insert(words.codes.astype(np.int64), words.offsets[1:], len(starts) - 2)
        out, ends = gather(codes, starts, np.append(ids, np.uint32(end_id)))
        closing = ends[words.offsets[1:] + np.arange(len(words.offsets) - 1)]
        return out, np.diff(closing, prepend=0)


@lru_cache(maxsize=1)
def word_ids(definition: str, remembered: int) -> WordIds:
    """Tasks that follow each other in one process share what they remember."""
    return WordIds(definition, remembered)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                 key: str = "doc_id", text: str = "text", remembered: int = REMEMBERED) -> None:
    """Encode all texts, close each with ``end_id``, and write them in ascending order of ``key``.

    Null texts count as empty and have the closing id alone. Rows with one key stay together, and
    rows without a key come first. Nothing is written over: ``path`` must be new.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    kind = docs.schema[key].dataType

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, part_id = word_ids(definition, remembered), 0, TaskContext.get().partitionId()
        for part in slices(batches):
            # White space in ASCII never joins the words around it into one token.
            ids, counts = encoder.encode(split_words(part.column("text")), end_id)
            words, blocks, escaped = pack(ids)
            yield pa.RecordBatch.from_arrays([
                pa.array([part_id], pa.int32()), pa.array([first], pa.int64()),
                pa.array([len(ids)], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("key")),
                pa.array([counts], pa.list_(pa.int64())), pa.array([blocks], pa.list_(pa.int32())),
                pa.array([words.astype("<u8").tobytes()], pa.binary()),
                pa.array([escaped.astype("<u8").tobytes()], pa.binary())],
                ["part", "first", "n_ids", "keys", "counts", "blocks", "words", "escaped"])
            first += len(ids)

    docs.select(F.col(key).alias("key"), F.col(text).alias("text")) \
        .repartitionByRange("key").sortWithinPartitions("key") \
        .mapInArrow(encode, _ROW.format(kind.simpleString())) \
        .write.parquet(path)


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per written document: key, start (ids of all documents before it), ids."""
    rows = spark.read.parquet(path)
    kind = rows.schema["keys"].dataType.elementType

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                counts = row["counts"].values.to_numpy()
                ids = unpack(np.frombuffer(row["words"].as_buffer(), "<u8"),
                             row["blocks"].values.to_numpy(),
                             np.frombuffer(row["escaped"].as_buffer(), "<u8"), int(counts.sum()))
                ends = np.cumsum(counts)
                offsets = pa.array(np.append(0, ends).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), row["part"].as_py(), np.int32)),
                     row["keys"].values, pa.array(row["first"].as_py() + ends - counts),
                     pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))],
                    ["part", "key", "start", "ids"])

    # One row per written file part: small enough for a running total.
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = parts.select("part", F.coalesce(F.sum("size").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return rows.mapInArrow(
        decode, f"part int, key {kind.simpleString()}, start long, ids array<int>",
    ).join(F.broadcast(before), "part").select(
        F.col("key").alias(key), (F.col("start") + F.col("before")).alias("start"), "ids")


def token_digests(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """Replace the ids by their number and their CRC-32 as little-endian unsigned 32-bit integers."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            offsets = lists.offsets.to_numpy()
            ids = lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("start"), pa.array(np.diff(offsets).astype(np.int64)),
                 pa.array(sums, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema[key].dataType.simpleString()
    return tokens.withColumnRenamed(key, "key").mapInArrow(
        digest, f"key {kind}, start long, n_tokens long, ids_crc32 long",
    ).withColumnRenamed("key", key)
