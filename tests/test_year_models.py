"""Wide descent, year intervals and the drift check, each against a plain computation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import regression as R
from quarry.operators import wide
from quarry.operators.drift import drift, split_latest_half
from quarry.operators.ranking import nth_smallest
from quarry.plans import song_jobs, song_sql
from quarry.session import last_output
from tests.conftest import data_root
from tests.oracle import assert_same


def dense(features):
    """The wide points of some rows, written out."""
    bins = np.clip(np.floor(np.array(features) * 20), 0, 19).astype(int)
    columns = []
    for i in range(bins.shape[1]):
        for j in range(i + 1, bins.shape[1]):
            columns += [(bins[:, i] == a) & (bins[:, j] == b) for a in range(20) for b in range(20)]
    return np.array(columns, dtype=float).T


def test_wide_descent_equals_descent_on_written_out_points(spark, tmp_dir):
    rng = np.random.default_rng(3)
    rows = [(float(rng.integers(0, 80)), [float(v) for v in rng.uniform(-0.2, 1.2, 4)],
             ("train", "train", "val", "test")[k % 4]) for k in range(400)]
    points = spark.createDataFrame(rows, "label double, features array<double>, split string")
    train, val = ([r for r in rows if r[2] == s] for s in ("train", "val"))
    mean = float(np.mean([r[0] for r in train]))
    weights, trace = wide.wide_descent(wide.with_ranges(points), 4, mean, iterations=5)
    x, y, w = dense([r[1] for r in train]), np.array([r[0] for r in train]) - mean, np.zeros(200 * 4 * 3)
    for i in range(5):
        w -= x.T @ (x @ w - y) / (len(y) * math.sqrt(i + 1))
        errors = [math.sqrt(np.mean((dense([r[1] for r in part]) @ w + mean - [r[0] for r in part]) ** 2))
                  for part in (train, val)]
        assert trace[i] == pytest.approx(errors)
    assert weights == pytest.approx(w)
    path = f"{tmp_dir}/model"
    R.save_linear_model(spark, R.LinearModel("wide", wide.TERMS, weights.tolist(), mean, 1922.0), path)
    scored = wide.predict_wide(R.load_linear_model(spark, path), points).where("split = 'val'")
    assert R.rmse(scored).first()["rmse"] == pytest.approx(trace[-1][1])
    assert scored.where("abs(year_pred - prediction - 1922) > 1e-9").count() == 0


def test_wide_descent_without_validation_rows(spark):
    points = spark.createDataFrame([(3.0, [0.1, 0.2], "train")], "label double, features array<double>, split string")
    _, trace = wide.wide_descent(wide.with_ranges(points), 2, 3.0, iterations=2)
    assert trace == [(0.0, None)] * 2


def test_wide_model_learns_from_the_songs(spark):
    trace = song_jobs.song_wide_descent(spark, data_root("sf0.01"), iterations=4).collect()
    assert [r.iteration for r in trace] == [0, 1, 2, 3]
    assert trace[3].train_rmse < trace[0].train_rmse


def test_intervals_hold_nine_of_ten_years(spark):
    root = data_root("sf0.01")
    rows = song_jobs.song_year_intervals(spark, root).collect()
    points = song_jobs.points_prepare(spark, root)
    assert sorted(r.line_no for r in rows) == sorted(r.line_no for r in points.where("split = 'test'").collect())
    n, m = points.where("split = 'val'").count(), len(rows)
    held = sum(r.low <= r.year <= r.high for r in rows) / m
    assert held >= 0.9 - 4 * math.sqrt(0.09 / m + 0.09 / n) - 1 / m
    # The saved model gives the same errors on the validation rows, and the stated number of them fit.
    saved = last_output(spark, "song_year_intervals", root, "interval").rpartition("/")[0]
    val = song_jobs.score_year_intervals(points.where("split = 'val'"), saved)
    errors = sorted(abs(r.prediction - r.label) for r in val.collect())
    radius = (rows[0].high - rows[0].low) / 2
    assert radius == pytest.approx(errors[math.ceil(0.9 * (n + 1) - 1e-9) - 1])


def test_few_validation_rows_give_no_interval(spark, tmp_dir):
    prep = song_jobs.prepared(spark, data_root("sf0.001"))
    few = prep.points.where(F.col("split") != "val").unionByName(prep.points.where("split = 'val'").limit(3))
    prep.points = few
    song_jobs.fit_year_intervals(prep, f"{tmp_dir}/model")
    scored = song_jobs.score_year_intervals(few, f"{tmp_dir}/model")
    assert scored.where("low IS NOT NULL OR high IS NOT NULL OR year_pred IS NULL").count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_drift_matches_reference_sql(spark, sf):
    root = data_root(sf)
    assert_same(song_jobs.points_drift_check(spark, root), song_sql.POINTS_DRIFT_CHECK, root, digits=8)


def test_drift_of_apart_equal_and_single_points(spark):
    def points(*labels):
        return spark.createDataFrame([(k, v, [1.0]) for k, v in enumerate(labels)],
                                     "line_no bigint, label double, features array<double>")
    apart = {r.term: r for r in drift(split_latest_half(points(1.0, 2.0, 3.0, 8.0, 9.0))).collect()}
    assert (apart["label"].distance, apart["f0"].distance) == (1.0, 0.0)
    assert (apart["label"].n_old, apart["label"].n_new) == (3, 2)
    single = {r.term: r for r in drift(split_latest_half(points(1.0))).collect()}
    assert (single["label"].n_new, single["label"].mean_new, single["label"].distance) == (0, None, None)


def test_nth_smallest_counts_repeats(spark):
    values = spark.createDataFrame([(v,) for v in (3, 1, 1, 2)], "v int")
    assert [nth_smallest(values, "v", n) for n in (1, 2, 3, 4, 5)] == [1, 1, 2, 3, None]
