"""Table writes to a shared folder.

Writes refuse to replace an existing folder unless the caller asks for it with
``mode="overwrite"``: the library never deletes data at a path it was handed.
Jobs write into a fresh folder per run, so a rerun never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
