"""Folders of plain text files, one row per line.

``write_text_files`` exports a table of lines as one text file per file name
(Hive-style folders ``<file_col>=<name>/``, lines in a given order, UTF-8,
newline-terminated). ``read_text_files`` reads such a folder back, recovering
the file name from the folder layout. Lines are split on ``\\n`` only, so other
control characters inside a line survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_files(df: DataFrame, folder: str, file_col: str = "log_file", line_col: str = "line",
                     order_col: str = "line_id", mode: str = "errorifexists") -> None:
    """One text file per distinct ``file_col`` value, lines in ``order_col`` order."""
    (df.repartition(file_col).sortWithinPartitions(file_col, order_col)
     .select(file_col, F.col(line_col).alias("value"))
     .write.mode(mode).option("lineSep", "\n").partitionBy(file_col).text(folder))


def read_text_files(spark: SparkSession, folder: str, file_col: str = "log_file") -> DataFrame:
    """Every line of every file under ``folder``: (file name, line), no header handling."""
    lines = (spark.read.schema(f"value string, {file_col} string").option("lineSep", "\n")
             .text(folder))
    return lines.select(file_col, F.col("value").alias("line"))


def read_ordered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files under ``folder``, with their file and a ``place`` that sorts by file name and line."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    # Within a part of a file, which one task reads from start to end, ids ascend.
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                     F.monotonically_increasing_id().alias("id"))
    return lines.select(F.col("_metadata.file_path").alias("file"), place.alias("place"),
                        F.col("value").alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of any text file or folder, with the full path of the file each came from."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
