"""Model operators on hand-worked cases and against NumPy on the generated tables."""

import math

import numpy as np
import pytest

from quarry.functions.vectors import pairwise_products, poly2
from quarry.operators import regression as R
from quarry.plans import song_jobs as J
from tests.conftest import data_root


def pts(spark, rows):
    return spark.createDataFrame(rows, "line_no bigint, label double, features array<double>, split string")


def test_rmse_small(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 6.0)], "prediction double, label double")
    r = R.rmse(df).first()
    assert r.n == 2 and abs(r.rmse - math.sqrt(5.0)) < 1e-12
    empty = spark.createDataFrame([], "prediction double, label double")
    assert R.rmse(empty).first().rmse is None


def test_predict_and_gradient(spark):
    df = pts(spark, [(1, 2.0, [3.0, 1.0, 4.0], "train")])
    assert R.linear_predict(df, [1.0, 1.0, 1.0], 3).first().prediction == 8.0
    assert [r.g for r in R.gradient_sum(df, [1.0, 1.0, 1.0]).orderBy("idx").collect()] == [18.0, 6.0, 24.0]
    with pytest.raises(ValueError):
        R.linear_predict(df, [1.0], 3)


def test_descent_one_iteration(spark):
    df = pts(spark, [(1, 2.0, [1.0], "train"), (2, 4.0, [2.0], "train")])
    rows = R.gd_fit(df, 1, iterations=1).collect()
    assert abs(rows[0].weights[0] - 0.005) < 1e-15
    assert abs(rows[0].train_rmse - 1.995 * math.sqrt(2.5)) < 1e-12


def test_descent_matches_direct_loop(spark):
    rng = np.random.default_rng(7)
    X = rng.random((200, 3))
    y = X @ np.array([3.0, -1.0, 2.0]) + rng.normal(0, 0.1, 200)
    df = pts(spark, [(i, float(y[i]), X[i].tolist(), "train") for i in range(200)])
    w = np.zeros(3)
    for i in range(50):
        w = w - ((X @ w - y) @ X) * 0.001 / (200 * math.sqrt(i + 1))
    rows = R.gd_fit(df, 3).orderBy("iteration").collect()
    assert np.abs(np.array(rows[-1].weights) - w).max() < 1e-12


def test_step_sweep_flags_divergence(spark):
    df = pts(spark, [(i, float(10 * i), [float(100 * i)], "train") for i in range(1, 6)])
    rows = R.step_size_sweep(df, 1, alphas=(1.0, 1e-9)).collect()
    big = [r for r in rows if r.alpha == 1.0]
    small = [r for r in rows if r.alpha == 1e-9]
    assert any(r.diverged for r in big) and not any(r.diverged for r in small)
    with pytest.raises(ValueError):
        R.descend(R.moments(df, 1), 50, 1.0)


def test_baseline_fails_without_training_rows(spark):
    df = pts(spark, [(1, 2.0, [1.0], "val")])
    with pytest.raises(Exception, match="no training rows"):
        R.fit_baseline(df.where("split = 'train'")).collect()


def test_vector_expansions(spark):
    df = spark.createDataFrame([([2.0, 3.0, 5.0],)], "x array<double>")
    from pyspark.sql import functions as F
    r = df.select(pairwise_products(F.slice("x", 1, 2)).alias("q"), poly2(F.col("x")).alias("p")).first()
    assert list(r.q) == [4.0, 6.0, 6.0, 9.0]
    assert list(r.p) == [2.0, 4.0, 3.0, 6.0, 9.0, 5.0, 10.0, 15.0, 25.0]


def test_poly2_order_equals_spark_ml(spark):
    from pyspark.ml.feature import PolynomialExpansion
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.sql import functions as F
    df = spark.createDataFrame([([0.3, -1.2, 2.5, 0.7],)], "x array<double>")
    ml = PolynomialExpansion(degree=2, inputCol="v", outputCol="p").transform(
        df.withColumn("v", array_to_vector("x")))
    r = ml.select(vector_to_array("p").alias("ml"), poly2(F.col("x")).alias("ours")).first()
    assert np.allclose(r.ml, r.ours, rtol=0, atol=1e-15)


@pytest.fixture(scope="module")
def prepared_frame(spark):
    return J.points_prepare(spark, data_root("sf0.01")).toPandas()


def ridge_formula(X, y, lam):
    C = np.atleast_2d(np.cov(X, rowvar=False, bias=True))
    cxy = ((X - X.mean(0)) * (y - y.mean())[:, None]).mean(0)
    beta = np.linalg.solve(C + (lam / y.std()) * np.diag(np.diag(C)), cxy)
    return beta, y.mean() - X.mean(0) @ beta


def ols_rmse(F_tr, y_tr, F_ev, y_ev):
    coef, *_ = np.linalg.lstsq(np.c_[np.ones(len(F_tr)), F_tr], y_tr, rcond=None)
    return math.sqrt(np.mean((np.c_[np.ones(len(F_ev)), F_ev] @ coef - y_ev) ** 2))


def test_ridge_matches_formula(spark, prepared_frame):
    X = np.array(prepared_frame.features.tolist())
    y = prepared_frame.label.to_numpy()
    tr = (prepared_frame.split == "train").to_numpy()
    beta, b0 = ridge_formula(X[tr], y[tr], 0.1)
    got = {r.term: r.value for r in J.ridge_fit(spark, data_root("sf0.01")).collect()}
    assert abs(got["intercept"] - b0) < 1e-8
    assert max(abs(got[f"f{j}"] - beta[j]) for j in range(len(beta))) < 1e-8


def test_models_close_to_least_squares(spark, prepared_frame):
    X = np.array(prepared_frame.features.tolist())
    y = prepared_frame.label.to_numpy()
    s = prepared_frame.split.to_numpy()
    tr = s == "train"
    d = X.shape[1]
    Q = np.stack([X[:, i] * X[:, j] for i in range(d) for j in range(i, d)], 1)
    P = np.concatenate([np.concatenate([X[:, [j]]] + [X[:, [i]] * X[:, [j]] for i in range(j)]
                                       + [X[:, [j]] ** 2], 1) for j in range(d)], 1)
    root = data_root("sf0.01")
    for name, feats, tol in [("interaction_model", Q, 1e-4), ("poly_elastic_net", P, 1e-3)]:
        res = {r.split: r for r in getattr(J, name)(spark, root).collect()}
        for sp in ("val", "test"):
            expected = ols_rmse(feats[tr], y[tr], feats[s == sp], y[s == sp])
            assert res[sp].n == int((s == sp).sum())
            assert abs(res[sp].rmse - expected) / expected < tol


def test_cv_and_two_stage(spark, prepared_frame):
    root = data_root("sf0.01")
    cv = J.cv_grid_search(spark, root).collect()
    assert sorted(r.reg_param for r in cv) == [1e-10, 1e-5, 1.0]
    best = min(cv, key=lambda r: (r.cv_rmse, r.reg_param))
    assert [r.reg_param for r in cv if r.is_best] == [best.reg_param]
    two = J.poly_two_stage(spark, root).first()
    X = np.array(prepared_frame.features.tolist())
    y = prepared_frame.label.to_numpy()
    s = prepared_frame.split.to_numpy()
    beta, b0 = ridge_formula(X[s == "train"], y[s == "train"], 0.1)
    te = s == "test"
    assert abs(two.test_rmse - math.sqrt(np.mean((X[te] @ beta + b0 - y[te]) ** 2))) < 1e-8


def test_model_comparison_and_scoring(spark):
    root = data_root("sf0.01")
    rows = J.model_comparison(spark, root).collect()
    assert len(rows) == 10
    for split in ("val", "test"):
        ranks = sorted(r.rank for r in rows if r.split == split)
        assert ranks == [1, 2, 3, 4, 5]
    scored = J.points_batch_score(spark, root)
    r = scored.first()
    assert scored.count() == J.points_prepare(spark, root).count()
    assert r.year_pred - r.prediction > 1900


def test_moments_equal_numpy(spark):
    rng = np.random.default_rng(11)
    X = rng.random((300, 40))
    y = rng.random(300)
    df = pts(spark, [(i, float(y[i]), X[i].tolist(), "train") for i in range(300)]).repartition(4)
    blocked = R.moments(df, 40)
    assert np.allclose(blocked.gram, X.T @ X)
    assert np.allclose(blocked.xty, X.T @ y) and blocked.n == 300
    assert abs(blocked.yty - float(y @ y)) < 1e-9


def test_moment_cv_equals_crossvalidator(spark):
    from quarry.operators import points as P
    train = P.assign_fold(J.train_rows(J.prepared(spark, data_root("sf0.01"))))
    train = train.persist()
    ours = R.ridge_cv(train, 12)
    mllib, _ = R.grid_search(train)
    train.unpersist()
    for (reg_a, rmse_a, best_a), (reg_b, rmse_b, best_b) in zip(ours, mllib):
        assert reg_a == reg_b and abs(rmse_a - rmse_b) < 1e-9 * rmse_b
    assert [r[2] for r in ours] == [r[2] for r in mllib]


def test_ridge_from_moments_handles_constant_feature(spark):
    X = np.c_[np.arange(10.0), np.full(10, 3.0)]
    y = 2 * X[:, 0] + 1
    m = R.FoldMoments(10.0, X.sum(0), y.sum(), X.T @ X, X.T @ y, float(y @ y))
    beta, b0 = R.ridge_from_moments(m, 1e-12)
    assert abs(beta[0] - 2) < 1e-6 and beta[1] == 0.0 and abs(b0 - 1) < 1e-5


def test_learning_curve_matches_mllib_on_a_part(spark, prepared_frame):
    root = data_root("sf0.01")
    rows = J.points_learning_curve(spark, root).orderBy("fraction").collect()
    assert [round(r.fraction, 10) for r in rows] == [round(0.1 * k, 10) for k in range(1, 11)]
    assert all(a.n_train <= b.n_train for a, b in zip(rows, rows[1:]))
    assert rows[-1].n_train == int((prepared_frame.split == "train").sum())
    X = np.array(prepared_frame.features.tolist())
    y = prepared_frame.label.to_numpy()
    s = prepared_frame.split.to_numpy()
    beta, b0 = ridge_formula(X[s == "train"], y[s == "train"], 0.1)
    va = s == "val"
    full = math.sqrt(np.mean((X[va] @ beta + b0 - y[va]) ** 2))
    assert abs(rows[-1].val_rmse - full) < 1e-8


def test_fold_moments_equal_numpy(spark):
    rng = np.random.default_rng(13)
    X = rng.random((240, 36))
    y = rng.random(240)
    df = spark.createDataFrame([(i % 3, float(y[i]), X[i].tolist()) for i in range(240)],
                               "fold int, label double, features array<double>").repartition(3)
    got = R.fold_moments(df, 36)
    assert sorted(got) == [0, 1, 2]
    for f, m in got.items():
        x, z = X[f::3], y[f::3]
        assert m.n == 80 and np.allclose([m.sy, m.syy], [z.sum(), z @ z])
        assert np.allclose(m.sx, x.sum(0)) and np.allclose(m.sxy, x.T @ z) and np.allclose(m.sxx, x.T @ x)


def test_wide_run_on_embeddings(spark):
    """64 features: blocked moments equal NumPy; the one-pass search equals CrossValidator."""
    from pyspark.sql import functions as F
    from quarry.operators import points as P
    emb = spark.read.parquet(f"{data_root('sf0.01')}/embeddings.parquet")
    points = emb.select(F.col("vec_id").alias("line_no"), F.col("label").cast("double").alias("label"),
                        F.col("embedding").cast("array<double>").alias("features"))
    local = points.toPandas()
    X = np.stack(local.features.to_numpy())
    y = local.label.to_numpy()
    m = R.moments(points, 64)
    assert np.allclose(m.gram, X.T @ X) and np.allclose(m.xty, X.T @ y) and m.n == len(y)
    train = P.assign_fold(points).persist()
    ours = R.ridge_cv(train, 64, regs=(1e-3, 1.0))
    mllib, _ = R.grid_search(train, regs=(1e-3, 1.0))
    train.unpersist()
    for (reg_a, rmse_a, best_a), (reg_b, rmse_b, best_b) in zip(ours, mllib):
        assert reg_a == reg_b and abs(rmse_a - rmse_b) < 1e-6 * rmse_b and best_a == best_b


def test_model_queries_return_what_numpy_computes(spark, prepared_frame):
    root = data_root("sf0.01")
    f = prepared_frame.sort_values("line_no")
    X, y, split = np.array(f.features.tolist()), f.label.to_numpy(), f.split.to_numpy()
    tr, va = split == "train", split == "val"

    def error(prediction, at):
        return math.sqrt(np.mean((prediction - y[at]) ** 2))

    w = np.zeros(X.shape[1])
    for i in range(50):
        w -= 0.001 / (tr.sum() * math.sqrt(i + 1)) * (X[tr].T @ (X[tr] @ w - y[tr]))
    last = max(J.gd_fit(spark, root).collect(), key=lambda r: r.iteration)
    assert np.allclose(last.weights, w) and abs(last.train_rmse - error(X[tr] @ w, tr)) < 1e-9
    assert abs(J.gd_validate(spark, root).first().val_rmse - error(X[va] @ w, va)) < 1e-9

    beta, b0 = ridge_formula(X[tr], y[tr], 0.1)
    ridge = error(X[va] @ beta + b0, va)
    assert abs(J.ridge_validate(spark, root).first().val_rmse - ridge) < 1e-8
    shown = J.ridge_predict(spark, root).orderBy("rank").collect()
    assert [r.line_no for r in shown] == f.line_no[va].head(10).tolist()
    assert np.allclose([r.prediction for r in shown], (X[va] @ beta + b0)[:10])

    vectors = J.to_feature_vectors(spark, root).orderBy("line_no").toPandas()
    vectors = vectors[vectors.line_no.isin(f.line_no)]  # those of the usual width
    assert np.allclose(np.array([v.toArray() for v in vectors.features]), X) and (vectors.label == y).all()

    pairs = np.einsum("ni,nj->nij", X, X).reshape(len(X), -1)
    squares = np.c_[X, pairs]
    want = {"baseline": error(y[tr].mean(), va), "gd": error(X[va] @ w, va), "ridge": ridge}
    for name, features in (("interaction", pairs), ("poly_elastic_net", squares)):
        full = np.c_[features, np.ones(len(X))]
        want[name] = error(full[va] @ np.linalg.lstsq(full[tr], y[tr], rcond=None)[0], va)
    got = {r.model: r.rmse for r in J.model_comparison(spark, root).where("split = 'val'").collect()}
    assert sorted(got) == sorted(want)
    for name in want:
        assert abs(got[name] - want[name]) < 2e-3 * want[name], name


def test_feature_elimination_equals_refits_of_every_model(spark, prepared_frame):
    X, y = np.array(prepared_frame.features.tolist()), prepared_frame.label.to_numpy()
    tr, va = (prepared_frame.split.to_numpy() == s for s in ("train", "val"))

    def error(kept):
        if not kept:
            return math.sqrt(np.mean((y[tr].mean() - y[va]) ** 2))
        beta, b0 = ridge_formula(X[tr][:, kept], y[tr], 0.1)
        return math.sqrt(np.mean((X[va][:, kept] @ beta + b0 - y[va]) ** 2))

    rows = J.song_feature_elimination(spark, data_root("sf0.01")).orderBy("step").collect()
    kept = list(range(X.shape[1]))
    assert (rows[0].removed, rows[0].n_left) == (None, len(kept))
    assert rows[0].val_rmse == pytest.approx(error(kept), abs=1e-8)
    for step, row in enumerate(rows[1:], 1):
        errors = {j: error([k for k in kept if k != j]) for j in kept}
        assert row.removed == min(errors, key=errors.get)
        kept.remove(row.removed)
        assert (row.step, row.n_left) == (step, len(kept))
        assert row.val_rmse == pytest.approx(errors[row.removed], abs=1e-8)
    assert not kept


def test_feature_elimination_of_equal_features_and_without_validation_rows(spark):
    shape = "label double, features array<double>, split string"
    rows = [(float(i), [float(i), 3.0, 3.0], ("train", "val")[i % 2]) for i in range(20)]
    got = R.feature_elimination(spark.createDataFrame(rows, shape), 3)
    assert [r[1] for r in got] == [None, 2, 1, 0]
    train = spark.createDataFrame([r for r in rows if r[2] == "train"], shape)
    assert [r[1::2] for r in R.feature_elimination(train, 3)] == [(None, None), (2, None), (1, None), (0, None)]
    with pytest.raises(ValueError, match="no training rows"):
        R.feature_elimination(train.where("false"), 3)
