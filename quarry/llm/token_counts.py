"""Tokens per document, without keeping token ids.

A byte-level BPE tokenizer never joins text across the start of a run of white space, so a text's
count is the sum over its pre-tokens (white space and the word behind it). Each task lets the
tokenizer count the pieces of a distinct pre-token once, keeps the answers in a table, and joins
that table to the documents' pre-token frequencies.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.words import slices

#: Unicode white space, as the tokenizer's split pattern has it (Python's \s has four more).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: Distinct pre-tokens that a task remembers before it starts afresh; about 150 bytes each.
REMEMBERED = 300_000


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer that neither cuts nor pads and keeps to the calling task's core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def piece_counter(definition: str) -> tuple[Tokenizer, dict[str, int]]:
    """A tokenizer and the counts it gave; tasks that follow each other in one process share them."""
    return load_tokenizer(definition), {}


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, key: str = "doc_id",
                 text: str = "text", remembered: int = REMEMBERED) -> DataFrame:
    """One row per document: key, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit).

    Null texts count as empty: no bytes and no tokens. Special tokens are not added; their strings
    inside a text count as the tokenizer's default has it. Repeated rows are counted alike.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pieces = piece_counter(definition)
        for part in slices(batches):
            texts = [x or "" for x in part.column("text").to_pylist()]
            frequencies = [Counter(PRE_TOKEN.findall(x)) for x in texts]
            if len(pieces) > remembered:
                pieces.clear()
            new = list(set(chain.from_iterable(frequencies)).difference(pieces))
            for start in range(0, len(new), 10_000):
                some = new[start:start + 10_000]
                encoded = tokenizer.encode_batch_fast(some, add_special_tokens=False)
                pieces.update(zip(some, map(len, encoded), strict=True))
            tokens = np.array([sum(pieces[p] * n for p, n in f.items()) for f in frequencies],
                              np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(tokens), pa.array(tokens > limit)],
                ["key", "n_tokens", "over_limit"]).append_column(
                "n_bytes", pa.array([len(x.encode()) for x in texts], pa.int64()))

    kind = docs.schema[key].dataType.simpleString()
    counted = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        count, f"key {kind}, n_tokens long, over_limit boolean, n_bytes long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", "over_limit")
