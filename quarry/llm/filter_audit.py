"""What each of several document filters removes, in every order that they could be applied in.

A document fails some filters, and the first of them in an order removes it. Documents that fail the
same filters go at the same step, so they are counted together: at most 2**n kinds of document for n
filters, in each part of the corpus. The step is a min-plus product of two small matrices, one with 0
where a kind fails a filter (and infinity where it passes), one with the place of each filter in each
order. The counts of the kinds are then dealt to the steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Parts whose rows are made at once.
AT_ONCE = 64
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on one text: too short, repetitive, shouting, or with symbols of markup."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 5,
        "D": text.rlike(r"[#$%&*|]"),
    }


def removal_steps(n: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of n filters, and for each kind (as bits) and order the step that removes it.

    Steps count from 0; a kind that fails nothing has step n.
    """
    orders = np.array(list(permutations(range(n))))
    places = np.argsort(orders, axis=1)
    fails = np.where(np.arange(2**n)[:, None] >> np.arange(n) & 1, 0, n)
    return orders, np.minimum((fails[:, None, :] + places).min(axis=2), n)


def judge_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """The filters that each text fails by itself: key, part, fails (bits) and print (a hash of the text)."""
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    filters = text_filters(F.col("text"))
    bits = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    return texts.select("key", "part", bits.alias("fails"), F.unhex(F.md5("text")).alias("print"))


def count_failures(judged: DataFrame, marks: dict[str, Column]) -> DataFrame:
    """Documents by part and by the filters they fail: part, fails (bits), n, and a sum of each mark.

    ``judged`` has the columns of ``judge_texts`` and those that the marks need. The last filter fails
    texts that a row with a smaller key has too, in whatever part. Copies are never gathered: each text's
    first row is found by a minimum, and all others are its copies.
    """
    copy = 1 << len(text_filters(F.lit("")))
    rows = judged.select("key", "part", *(c.cast("long").alias(m) for m, c in marks.items()), "fails", "print")

    first = F.min(F.struct("key", "part", "fails", *marks)).alias("first")
    moved = rows.groupBy("print").agg(first).select("first.*")
    one = [F.lit(1).cast("long").alias("n"), *marks]
    every = rows.select("part", (F.col("fails") + copy).alias("fails"), *one)
    unique = moved.select("part", "fails", *one)
    counted_twice = moved.select("part", (F.col("fails") + copy).alias("fails"),
                                 F.lit(-1).cast("long").alias("n"), *((-F.col(m)).alias(m) for m in marks))
    return every.union(unique).union(counted_twice).groupBy("part", "fails").agg(
        *(F.sum(c).alias(c) for c in ("n", *marks)))


def _deal(names: list[str]):
    """Makes the rows of each part from its kinds of documents."""
    n = len(names)
    orders, steps = removal_steps(n)
    order_names = pa.array(["".join(names[i] for i in order) for order in orders])
    # For each kind, order and step: removed here, and failing this step's filter but removed before.
    here = steps[:, :, None] == np.arange(n)
    failing = (np.arange(2**n)[:, None, None] >> orders & 1).astype(bool)
    before = failing & (steps[:, :, None] < np.arange(n))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(
                (b.slice(i, AT_ONCE) for i in range(0, b.num_rows, AT_ONCE)) for b in batches):
            kinds, m = part.column("kinds").flatten(), part.num_rows
            place = (np.repeat(np.arange(m), part.column("kinds").value_lengths().to_numpy()),
                     kinds.field("fails").to_numpy())
            docs, good, toxic = np.zeros((3, m, 2**n), np.int64)
            for table, name in ((docs, "n"), (good, "good"), (toxic, "toxic")):
                table[place] = kinds.field(name).to_numpy()
            removed = np.tensordot(docs, here, 1)
            over_orders = np.stack([removed[:, orders == i].sum(axis=1) for i in range(n)], axis=1)
            counts = {
                "kept": docs.sum(axis=1)[:, None, None] - np.cumsum(removed, axis=2),
                "removed": removed, "redundant": np.tensordot(docs, before, 1),
                "unique_fails": docs[:, 1 << orders], "good_lost": np.tensordot(good, here, 1),
                "toxic_lost": np.tensordot(toxic, here, 1), "shapley": over_orders[:, orders]}
            yield pa.RecordBatch.from_arrays(
                [part.column("part").take(pa.array(np.repeat(np.arange(m), orders.size))),
                 order_names.take(pa.array(np.tile(np.repeat(np.arange(len(orders)), n), m))),
                 pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), m * len(orders))),
                 *(pa.array(counts[c].ravel()) for c in COUNTS)],
                ["part", "filter_order", "step", *COUNTS])
    return count


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  part: str = "source") -> DataFrame:
    """One row per part of the corpus, order of the filters and step, with the counts of COUNTS.

    ``labels`` has key, quality and toxic; a document without labels is neither good nor toxic, and one
    with several is what any of them says. Null texts count as empty, null parts as ''. Rows with one key
    and text count as copies of each other. An empty table gives no rows.
    """
    marks = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    known = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("marked")).agg(
        *(F.coalesce(F.max(c), F.lit(False)).alias("is_" + m) for m, c in marks.items()))
    # Texts are judged before they meet their labels, so that no text is shuffled.
    marked = judge_texts(docs, key, text, part).join(known, F.col("key") == F.col("marked"), "left")
    counts = count_failures(marked, {m: F.coalesce("is_" + m, F.lit(False)) for m in marks})
    return counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", *marks)).alias("kinds")).mapInArrow(
        _deal([*text_filters(F.lit("")), "E"]),
        "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
