"""Fixed schemas for the raw input tables, applied on read (nothing is inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("log_file", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
])

TRACK_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

NUMBER_LISTS_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType(), False),
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("value", T.IntegerType(), True),
])

WORD_LISTS_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType(), False),
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("word", T.StringType(), True),
])

SCHEMAS = {
    "access_log": ACCESS_LOG_SCHEMA,
    "track_lines": TRACK_LINES_SCHEMA,
    "number_lists": NUMBER_LISTS_SCHEMA,
    "word_lists": WORD_LISTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_access_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_log")


def read_track_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_lines")


def read_number_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "number_lists")


def read_word_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "word_lists")
