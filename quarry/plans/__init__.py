"""Whole jobs over a folder of input tables. Each job function takes (spark, root), where
``root`` holds ``access_log.parquet``, ``track_lines.parquet``, ``number_lists.parquet`` and
``word_lists.parquet``, and returns a DataFrame."""
