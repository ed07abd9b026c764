"""Point parsing, label shift, reproducible splits and preparation."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import points as P
from quarry.plans import song_jobs as J
from quarry.plans import song_sql as S
from tests.conftest import data_root
from tests.oracle import assert_same

GOOD = [
    ("2001.0,0.5,0.25", 2001.0, [0.5, 0.25]),
    ("1999, 1e-2 ,-3", 1999.0, [0.01, -3.0]),
    ("2001,1,2,,", 2001.0, [1.0, 2.0]),
    ("2001", 2001.0, []),
    ("+2001,.5,5.,1E+2", 2001.0, [0.5, 5.0, 100.0]),
    ("2001,\t7\t", 2001.0, [7.0]),
]
BAD = ["2001,,2", "year,f1", "", ",,,", "2001,NA", "2001,nan", "2001,inf", "2001,1e400", "2001,1 2", "2001, "]


@pytest.fixture
def lines(spark):
    rows = [(i, text) for i, text in enumerate([g[0] for g in GOOD] + BAD)]
    return spark.createDataFrame(rows, "line_no bigint, line string")


def test_parse_cases(lines):
    got = {r.line_no: r for r in P.parse_points(lines).collect()}
    for i, (_, label, feats) in enumerate(GOOD):
        r = got[i]
        assert r.valid and r.label == label and list(r.features) == feats and r.n_features == len(feats)
    for j in range(len(GOOD), len(GOOD) + len(BAD)):
        assert not got[j].valid and got[j].label is None


def test_raise_mode_fails_on_bad_line(lines):
    with pytest.raises(Exception, match="unparsable point line"):
        P.valid_points(lines, on_error="raise").select("line_no").collect()


def test_shift_and_range(spark):
    df = spark.createDataFrame([(1, 1990.0, [1.0]), (2, 2000.0, [2.0]), (3, 2010.0, [3.0])],
                               "line_no bigint, label double, features array<double>")
    assert sorted(r.label for r in P.shift_labels(df).collect()) == [0.0, 10.0, 20.0]
    r = P.label_range(df).first()
    assert (r.min_label, r.max_label, r.min_shifted, r.max_shifted) == (1990.0, 2010.0, 0.0, 20.0)


def test_split_depends_only_on_key(spark):
    base = spark.range(20000).withColumnRenamed("id", "line_no")
    a = {r.line_no: r.split for r in P.assign_split(base).collect()}
    b = {r.line_no: r.split for r in P.assign_split(base.repartition(7).withColumn("x", F.rand())).collect()}
    assert a == b
    n = len(a)
    for name, w in zip(P.SPLITS, (0.8, 0.1, 0.1)):
        count = sum(1 for s in a.values() if s == name)
        assert abs(count - w * n) <= 4 * (n * w * (1 - w)) ** 0.5 + 1
    folds = [r.fold for r in P.assign_fold(base).collect()]
    assert set(folds) == {0, 1, 2}
    for f in range(3):
        assert abs(folds.count(f) - n / 3) <= 4 * (n * 2 / 9) ** 0.5 + 1


def test_prepare_rejects_wrong_width(spark):
    rows = [(1, "2000,1,2"), (2, "1990,3,4"), (3, "1980,5"), (4, "junk"), (5, "2010,6,7,")]
    prep = P.prepare_points(spark.createDataFrame(rows, "line_no bigint, line string"))
    assert prep.d == 2 and prep.offset == 1990.0
    kept = {r.line_no: r.label for r in prep.points.collect()}
    assert kept == {1: 10.0, 2: 0.0, 5: 20.0}
    assert {r.line_no: r.reason for r in prep.rejected.collect()} == {3: "width", 4: "unparsable"}


def test_feature_stats(spark):
    df = spark.createDataFrame([(1, [1.0, 10.0]), (2, [3.0, 10.0])], "line_no bigint, features array<double>")
    got = {r.idx: r for r in P.feature_stats(df).collect()}
    assert (got[0].n, got[0].mean, got[0].min_value, got[0].max_value) == (2, 2.0, 1.0, 3.0)
    assert abs(got[0].std - 2 ** 0.5) < 1e-12 and got[1].std == 0.0


PAIRS = {"points_parse": S.POINTS_PARSE, "points_inspect_first": S.POINTS_INSPECT_FIRST,
         "label_range": S.LABEL_RANGE, "label_shift": S.LABEL_SHIFT, "random_split": S.RANDOM_SPLIT,
         "split_audit": S.SPLIT_AUDIT, "points_prepare": S.POINTS_PREPARE,
         "points_feature_stats": S.POINTS_FEATURE_STATS, "quad_features": S.QUAD_FEATURES,
         "poly_expand": S.POLY_EXPAND, "preview_test_labels": S.PREVIEW_TEST_LABELS,
         "baseline_mean": S.BASELINE_MEAN, "baseline_rmse": S.BASELINE_RMSE,
         "linear_predict": S.LINEAR_PREDICT_TENS, "gradient_sum": S.GRADIENT_SUM_ONES,
         "points_rejected_summary": S.POINTS_REJECTED_SUMMARY}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name, sf):
    root = data_root(sf)
    assert_same(getattr(J, name)(spark, root), PAIRS[name], root, digits=9)
