"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import list_jobs, song_jobs, weblog_jobs
from quarry.streaming import log_streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (weblog_jobs, log_streams, song_jobs, list_jobs)
_PREFIXES = ("log_", "points_", "label_", "random_split", "split_audit", "to_feature_vectors",
             "quad_features", "poly_", "preview_", "baseline_", "linear_predict", "gradient_sum",
             "gd_", "ridge_", "cv_grid_search", "interaction_model", "model_comparison", "song_",
             "row_count", "second_to_last", "dedup_keep_first", "top_kgram", "list_collect_arrays")


def jobs() -> dict[str, Job]:
    """Name -> job function taking (spark, folder of input tables)."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and name.startswith(_PREFIXES) and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return dict(sorted(found.items()))
