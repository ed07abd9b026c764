"""Quality rules: repetition limits, and distance from what texts of the same language look like.

Every text gets two histograms: its characters by class, and the most common words of its language with
one bin for all other words. The words are those that occur in most texts of the language, so a few texts that
repeat a word don't bring it in. The mean histograms of the texts that pass the base rules are the reference. A text
fails if the Jensen-Shannon distance to the reference of its language exceeds a limit. Short texts
have uneven histograms by chance: the limit rises with one over the square root of the number of
words, and each test has a least number of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import (
    covered, hash_words, map_bytes, mix, row_sums, slices, split_words, window_hashes, window_rows,
)
from quarry.session import ensure_checkpoint_dir

SYMBOLS = r"[#*$%&|<>]"

#: Common words that are learned for each language; all others share one bin.
N_COMMON = 20

#: Character classes: lower-case letters, capitals, digits, sentence marks, other ASCII marks, rest.
CLASSES = ("lower", "upper", "digit", "stop", "mark", "other")
_CODES = np.arange(256)
_CLASS = np.select(
    [(_CODES >= 97) & (_CODES <= 122), (_CODES >= 65) & (_CODES <= 90), (_CODES >= 48) & (_CODES <= 57),
     np.isin(_CODES, [ord(c) for c in ".,;:?'\"-()"]), _CODES < 128, _CODES >= 192], range(6), -1)
_FOLD = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)


def _class_counts(vocabulary: pa.Array) -> np.ndarray:
    """Characters of each class in each word; bytes within a character count once."""
    joined = pa.concat_arrays([vocabulary, pa.array([""], pa.string())])
    _, offsets, data = joined.buffers()
    ends = np.frombuffer(offsets, np.int32)[joined.offset:joined.offset + len(vocabulary) + 1]
    classes = _CLASS[np.frombuffer(data, np.uint8)] if data else np.empty(0, int)
    return np.stack([np.diff(np.append(0, np.cumsum(classes == c))[ends])
                     for c in range(len(CLASSES))], axis=1)


def _plain(vocabulary: pa.Array) -> pa.Array:
    """Words without capitals (A-Z) and the marks around them."""
    return pc.utf8_trim(map_bytes(vocabulary, _FOLD), characters=".,;:!?")


def _count_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a language each word occurs, for each slice of the input."""
    for part in slices(batches):
        words, languages = split_words(part.column("text")), part.column("lang").dictionary_encode()
        plain = _plain(words.vocabulary).dictionary_encode()
        size = len(plain.dictionary) + 1
        seen = np.unique(words.rows() * size + plain.indices.to_numpy()[words.codes])
        of_rows = languages.indices.to_numpy().astype(np.int64)
        pairs, n = np.unique(of_rows[seen // size] * size + seen % size, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [languages.dictionary.take(pa.array(pairs // size)), plain.dictionary.take(pa.array(pairs % size)),
             pa.array(n, pa.int64())], ["lang", "word", "n"])


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The words that occur in most texts of each language (``lang``, ``text``); ties go to the first word in order."""
    counts = docs.where("lang <> ''").mapInArrow(_count_texts, "lang string, word string, n long").where(
        "word <> ''").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "word"))
    best = counts.withColumn("rank", rank).where(F.col("rank") <= N_COMMON)
    # A short list for each language.
    return {r.lang: r.words for r in best.groupBy("lang").agg(F.collect_list("word").alias("words")).collect()}


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each row that have a word and equal an earlier line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines, offsets = lists.flatten().dictionary_encode(), lists.offsets.to_numpy()
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)), 0)
    codes = lines.indices.to_numpy()
    keep = filled.to_numpy(zero_copy_only=False)[codes]
    rows, codes = rows[keep], codes[keep].astype(np.int64)
    once = np.unique(rows * (len(lines.dictionary) + 1) + codes) // (len(lines.dictionary) + 1)
    return np.bincount(rows, minlength=len(texts)) - np.bincount(once, minlength=len(texts))


def _repeated_words(words, size: int = 5) -> np.ndarray:
    """Words of each row in windows found twice or more in the row."""
    starts, rows = window_rows(words, size)
    hashes = window_hashes(hash_words(words.vocabulary)[words.codes], size)[starts]
    hashes = hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    twice = np.append(same, False) | np.append(False, same) if len(order) else np.empty(0, bool)
    inside = np.append(0, np.cumsum(covered(len(words.codes), starts[order[twice]], size)))
    return np.diff(inside[words.offsets])


def _measure(lists: dict[str, list[str]]):
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, languages = part.column("text"), part.column("lang").to_pylist()
            words = split_words(texts)
            common = np.zeros((part.num_rows, N_COMMON + 1), np.int64)
            plain = _plain(words.vocabulary)
            for language in set(languages) & set(lists):
                mine = np.array([x == language for x in languages])
                known = pc.fill_null(pc.index_in(plain, value_set=pa.array(lists[language])), N_COMMON)
                codes = known.to_numpy(zero_copy_only=False)[words.codes]
                at = (words.rows() * (N_COMMON + 1) + codes)[np.repeat(mine, words.counts)]
                common += np.bincount(at, minlength=common.size).reshape(common.shape)
            classes = _class_counts(words.vocabulary)
            classes = np.stack([row_sums(words, classes[:, c]) for c in range(len(CLASSES))], axis=1)
            values = {
                "n_words": words.counts,
                "word_chars": row_sums(words, pc.utf8_length(words.vocabulary).to_numpy()),
                "n_symbols": row_sums(
                    words, pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()),
                "n_dup_lines": _repeated_lines(texts),
                "n_repeat_words": _repeated_words(words)}
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("lang"),
                 *(pa.array(x, pa.int64()) for x in values.values()),
                 pa.array(list(classes.astype(float)), pa.list_(pa.float64())),
                 pa.array(list(common.astype(float)), pa.list_(pa.float64()))],
                ["key", "lang", *values, "classes", "common"])
    return measure


def shares(counts: Column) -> Column:
    """Divide by the sum; all zeros stay."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms with shares, from 0 (equal) to 1 (disjoint)."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    parts = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame, class_limit: tuple[float, float] = (0.2, 1.0),
                  common_limit: tuple[float, float] = (0.2, 1.2), least_words: int = 10,
                  least_class_words: int = 10, least_common_words: int = 20,
                  most_repeated: float = 0.2, key: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """One row per document: key, counts, base_failed, kept, class_distance, word_distance.

    Counts are n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words. A text fails the
    base rules with fewer than ``least_words`` words, or a larger share of repeated words than
    ``most_repeated``; null and blank texts do. A limit (a, b) is a + b / sqrt(n_words). Texts without a language are compared among
    themselves, by their characters alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def limit(a: float, b: float) -> Column:
        return a + b / F.sqrt(F.greatest("n_words", F.lit(1)))

    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"))
    measured = docs.mapInArrow(
        _measure(common_words(docs)), f"key {kind}, lang string, {', '.join(c + ' long' for c in counts)}, "
                  "classes array<double>, common array<double>").checkpoint()
    # 100 * repeated > limit * words, in whole percents, keeps the comparison exact.
    failed = (F.col("n_words") < least_words) | (
        F.col("n_repeat_words") * 100 > F.lit(round(most_repeated * 100)) * F.col("n_words"))
    measured = measured.withColumns({"classes": shares(F.col("classes")), "common": shares(F.col("common")),
                                     "base_failed": failed})
    usual = measured.where(~F.col("base_failed") & (F.col("n_words") >= least_common_words)).groupBy("lang").agg(
        F.array(*(F.avg(F.col("classes")[i]) for i in range(len(CLASSES)))).alias("usual_classes"),
        F.array(*(F.avg(F.col("common")[i]) for i in range(N_COMMON + 1))).alias("usual_common"))
    # One small row per language.
    return measured.join(F.broadcast(usual), "lang", "left").select(
        "key", *counts,
        js_distance(F.col("classes"), F.col("usual_classes")).alias("class_distance"),
        js_distance(F.col("common"), F.col("usual_common")).alias("word_distance"), "base_failed",
    ).select("key", *counts, "base_failed", (~F.col("base_failed") & ~F.coalesce(
        ((F.col("n_words") >= least_class_words) & (F.col("class_distance") > limit(*class_limit)))
        | ((F.col("n_words") >= least_common_words) & (F.col("word_distance") > limit(*common_limit))),
        F.lit(False))).alias("kept"), "class_distance", "word_distance").withColumnRenamed("key", key)
