"""Each operator applied to a folder of tables, with the settings used in production."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_benchmark
from quarry.llm.filter_audit import audit_filters
from quarry.llm.language_model import score_texts
from quarry.llm.mixing import WORD, with_copies
from quarry.llm.near_duplicates import group_near_duplicates
from quarry.llm.passages import remove_repeats
from quarry.llm.personal_data import find_personal_data
from quarry.llm.quality_rules import judge_quality
from quarry.llm.token_counts import count_tokens
from quarry.llm.token_files import read_tokens, token_digests, write_tokens
from quarry.llm.toxicity import score_toxicity
from quarry.llm.url_rules import judge_urls
from quarry.session import ensure_checkpoint_dir

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(table(spark, root, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document is in, and whether it stays for its group."""
    return group_near_duplicates(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document when passages of earlier documents are cut out."""
    return remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each document reads like its language, without much repetition."""
    return judge_quality(table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    return score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    ensure_checkpoint_dir(spark)
    sizes = table(spark, root, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))
    sizes = sizes.checkpoint()
    return with_copies(sizes, F.col("size")).select(
        "doc.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed token ids and report what the files hold."""
    path = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    # Spark's usual ten thousand texts at a time take much of an executor's memory.
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "2000")
    try:
        write_tokens(table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    finally:
        spark.conf.set(setting, usual)
    return token_digests(read_tokens(spark, path))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold benchmark passages."""
    found = find_benchmark(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of each document."""
    return count_tokens(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document has personal data."""
    return find_personal_data(table(spark, root, "documents"))


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes from each source, in every order they could be applied in."""
    return audit_filters(table(spark, root, "documents"), table(spark, root, "labels"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is, by models that learn from nine in ten documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
