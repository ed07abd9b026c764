"""Prepares a training corpus: raw documents in, packed token files out.

Each stage takes the documents that the one before kept, and is written before the next one reads
it, so a lost executor costs part of a stage and a failed run can be picked up after any stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.mixing import mix
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.queries import table, tokenizer_file
from quarry.llm.token_files import read_tokens, token_digests, write_tokens
from quarry.llm.toxicity import drop_toxic
from quarry.session import ensure_checkpoint_dir

#: Words whose token ids a task remembers. Python processes keep them while later stages run, so they are few.
REMEMBERED_WORDS = 100_000


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python a thousand at a time: Spark's usual ten thousand fill an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    bound_batches(spark)
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies stays."""
    bound_batches(spark)
    return drop_near_duplicates(docs)


def reject_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark passages go."""
    bound_batches(spark)
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are taken, some of them twice, so that sources reach their target weights."""
    ensure_checkpoint_dir(spark)
    return mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are written as packed token ids; returns what the files hold."""
    bound_batches(spark)
    path = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, path, tokenizer_file("word_bpe_49k.json"), remembered=REMEMBERED_WORDS)
    return token_digests(read_tokens(spark, path))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", reject_benchmark_passages),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared folder and read again."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
