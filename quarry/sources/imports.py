"""Imports a folder of text log files into the parsed log table, again and again as files come and grow.

The table remembers for each file what it looked like when it was read (size and time of change). A
later import reads only files that are new or look different, and their lines replace the ones read
before: a file's last line may have been cut when it was first read. Lines are written first and the
record of the files last, so an import that breaks off leaves nothing behind that readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.weblog import PARSED_COLUMNS, parse_log, with_day
from quarry.sources.merge import SEQ, next_sequence

FILES = "log_file string, path string, length bigint, modified timestamp, _seq bigint"
LINES = ("log_file string, host string, time_text string, uri string, status int, bytes bigint, "
         "bad_fields array<string>, day date, _seq bigint")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder``: log_file (its path below the folder), path, length, modified."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = files.makeQualified(path).toString()
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return found.select(F.substring("path", len(root) + 2, 1 << 20).alias("log_file"), "path", "length",
                        F.col("modificationTime").alias("modified"))


def _written(spark: SparkSession, path: str, shape: str) -> DataFrame:
    if next_sequence(spark, path) == 0:
        return spark.createDataFrame([], shape)
    return spark.read.schema(shape).parquet(path)


def read_imported(spark: SparkSession, target: str) -> DataFrame:
    """The parsed log table as of the last finished import."""
    latest = _written(spark, f"{target}/files", FILES).groupBy("log_file").agg(F.max(SEQ).alias(SEQ))
    lines = _written(spark, f"{target}/lines", LINES)
    return lines.join(latest, ["log_file", SEQ]).select("log_file", *PARSED_COLUMNS, "day")


def import_log_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Bring the table at ``target`` up to date with the files under ``folder``; returns the table.

    Repeating an import changes nothing. Files that vanish from the folder keep their lines. Only a newline
    ends a line, and empty lines count. One import at a time may run for a table.
    """
    known = _written(spark, f"{target}/files", FILES).groupBy("log_file").agg(
        F.max_by(F.struct("length", "modified"), SEQ).alias("was"))
    changed = list_files(spark, folder).join(known, "log_file", "left").where(
        ~F.struct("length", "modified").eqNullSafe(F.col("was"))).drop("was").toArrow()
    if not changed.num_rows:
        return read_imported(spark, target)
    seq = max(next_sequence(spark, f"{target}/{part}") for part in ("lines", "files"))
    changed = spark.createDataFrame(changed).withColumn(SEQ, F.lit(seq).cast("bigint"))
    # The reader's name of a file is encoded as a URI, unlike the listing's.
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("lineSep", "\n").text([r.path for r in changed.select("path").collect()]) \
        .select(name.alias("path"), F.col("value").alias("line"))
    read = lines.join(F.broadcast(changed.select("path", "log_file")), "path")
    parsed = with_day(parse_log(read, keep=["log_file"])).withColumn(SEQ, F.lit(seq).cast("bigint"))
    parsed.write.mode("append").partitionBy(SEQ).parquet(f"{target}/lines")
    changed.write.mode("append").partitionBy(SEQ).parquet(f"{target}/files")
    return read_imported(spark, target)
