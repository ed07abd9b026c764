"""Regression on prepared points (line_no, label, features array<double>, split).

Training statistics are distributed aggregations; only model-sized values
(a d x d moment matrix, coefficients, error traces) reach the driver.

Gradient descent for least squares needs only the moments G = X'X, b = X'y and
y'y: the gradient is G w - b and the squared error is w'Gw - 2 w'b + y'y. One
pass over the data therefore yields every iterate of the full-batch descent,
where the direct method would run two Spark jobs per iteration.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import dot, element, pairwise_products, poly2

# Ship the per-partition Gram code with each task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_vectors(points: DataFrame, features: str = "features", out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) an array<double> column by a dense ML vector."""
    return points.withColumn(out or features, array_to_vector(F.col(features)))


# ---------------------------------------------------------------- scoring and error

def rmse(scored: DataFrame, prediction: str = "prediction", label: str = "label",
         by: tuple[str, ...] = ()) -> DataFrame:
    """Rows and root mean squared error (NULL on empty input), optionally per group."""
    err = F.pow(F.col(prediction) - F.col(label), 2)
    aggs = [F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err)).alias("rmse")]
    return scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)


def linear_predict(points: DataFrame, weights: list[float], d: int | None = None) -> DataFrame:
    """Adds ``prediction = w . x`` (no intercept). The weight count must equal the width d."""
    if d is not None and len(weights) != d:
        raise ValueError(f"{len(weights)} weights for {d} features")
    return points.withColumn("prediction", dot(F.col("features"), weights))


def gradient_sum(points: DataFrame, weights: list[float]) -> DataFrame:
    """Least-squares gradient sum_rows (w.x - y) x, one row per feature index."""
    residual = dot(F.col("features"), weights) - F.col("label")
    staged = points.select(residual.alias("_r"), "features")
    sums = staged.agg(F.array(*[F.sum(F.col("_r") * element(F.col("features"), j))
                                for j in range(len(weights))]).alias("g"))
    return sums.select(F.posexplode("g").alias("idx", "g"))


@dataclass
class LinearModel:
    """Weights for terms made from a point's features, an intercept, and the offset of the labels.

    ``terms`` is 'none', 'plain', 'products' (all ordered pairs) or 'degree_two'.
    """
    name: str
    terms: str
    weights: list[float]
    intercept: float
    offset: float

    def predict(self, points: DataFrame) -> DataFrame:
        """Adds ``prediction`` (of the shifted label) and ``year_pred``."""
        x = F.col("features")
        terms = {"none": F.array(F.lit(0.0)), "plain": x, "products": pairwise_products(x),
                 "degree_two": poly2(x)}[self.terms]
        weighted = F.zip_with(terms, F.array(*map(F.lit, self.weights or [0.0])), lambda a, w: a * w)
        prediction = F.aggregate(weighted, F.lit(0.0), lambda s, v: s + v) + F.lit(self.intercept)
        return points.withColumn("prediction", prediction).withColumn(
            "year_pred", F.col("prediction") + F.lit(self.offset))


def save_linear_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Write the model as a table of one row; ``path`` must be new."""
    spark.createDataFrame(
        [tuple(vars(model).values())],
        "name string, terms string, weights array<double>, intercept double, offset double").write.parquet(path)


def load_linear_model(spark: SparkSession, path: str) -> LinearModel:
    """A model as ``save_linear_model`` wrote it."""
    return LinearModel(**spark.read.parquet(path).first().asDict())


# ---------------------------------------------------------------- baseline

def fit_baseline(train: DataFrame) -> DataFrame:
    """One row: n_train and mean_label. The job fails when there is no training row."""
    stats = train.agg(F.count(F.lit(1)).alias("n_train"), F.avg("label").alias("mean_label"))
    guard = F.when(F.col("n_train") == 0, F.raise_error(F.lit("no training rows")))
    return stats.where(guard.otherwise(F.lit(True)))


def baseline_rmse(points: DataFrame, baseline: DataFrame, splits=("train", "val", "test")) -> DataFrame:
    """RMSE of the constant ``mean_label`` on each split (NULL for an empty split)."""
    # ``baseline`` is one row.
    scored = points.crossJoin(F.broadcast(baseline.select(F.col("mean_label").alias("prediction"))))
    per = rmse(scored, by=("split",))
    names = points.sparkSession.createDataFrame([(s,) for s in splits], "split string")
    return names.join(per, "split", "left").select(
        "split", F.coalesce("n", F.lit(0)).alias("n"), "rmse")


# ---------------------------------------------------------------- gradient descent from moments

@dataclass
class Moments:
    gram: np.ndarray   # X'X
    xty: np.ndarray    # X'y
    yty: float
    n: int


def _gram_blocks(d: int):
    def run(batches):
        import pandas as pd
        gram, xty = np.zeros((d, d)), np.zeros(d)
        yty, n = 0.0, 0
        for batch in batches:
            if len(batch) == 0:
                continue
            x = np.stack(batch["features"].to_numpy()).astype(float)
            y = batch["label"].to_numpy(dtype=float)
            gram += x.T @ x
            xty += x.T @ y
            yty += float(y @ y)
            n += len(y)
        cells = np.concatenate([gram.ravel(), xty, [yty, float(n)]])
        yield pd.DataFrame({"cell": np.arange(len(cells), dtype="int32"), "value": cells})
    return run


def moments(points: DataFrame, d: int) -> Moments:
    """X'X, X'y, y'y and n in one pass: NumPy sums each partition's block, Spark adds the blocks."""
    partial = points.select("features", "label").mapInPandas(_gram_blocks(d), "cell int, value double")
    # d*d + d + 2 cells: model-sized.
    cells = {r["cell"]: r["value"] for r in partial.groupBy("cell").agg(F.sum("value").alias("value")).collect()}
    n = int(cells[d * d + d + 1])
    if n == 0:
        raise ValueError("no training rows")
    gram = np.array([cells[k] for k in range(d * d)]).reshape(d, d)
    xty = np.array([cells[d * d + k] for k in range(d)])
    return Moments(gram, xty, float(cells[d * d + d]), n)


def descend(m: Moments, iterations: int = 50, alpha: float = 0.001,
            fail_on_nonfinite: bool = True) -> tuple[list[np.ndarray], list[float]]:
    """Full-batch descent from zero: w -= alpha * (G w - b) / (n sqrt(i + 1)).

    Returns the weights after each update and the training RMSE of each. With
    ``fail_on_nonfinite`` a non-finite weight or error raises ``ValueError``;
    otherwise the error is reported as NaN from then on.
    """
    w = np.zeros(len(m.xty))
    history, trace = [], []
    with np.errstate(all="ignore"):
        for i in range(iterations):
            w = w - (m.gram @ w - m.xty) * (alpha / (m.n * math.sqrt(i + 1)))
            sq = (w @ m.gram @ w - 2.0 * (w @ m.xty) + m.yty) / m.n
            finite = bool(np.all(np.isfinite(w)) and np.isfinite(sq))
            if fail_on_nonfinite and not finite:
                raise ValueError(f"gradient descent diverged at iteration {i}")
            history.append(w)
            trace.append(math.sqrt(max(sq, 0.0)) if finite else float("nan"))
    return history, trace


def gd_fit(train: DataFrame, d: int, iterations: int = 50, alpha: float = 0.001) -> DataFrame:
    """One row per iteration: training RMSE and the weights after that update."""
    history, trace = descend(moments(train, d), iterations, alpha)
    rows = [(i, float(e), [float(v) for v in w]) for i, (e, w) in enumerate(zip(trace, history))]
    return train.sparkSession.createDataFrame(rows, "iteration int, train_rmse double, weights array<double>")


def step_size_sweep(train: DataFrame, d: int, alphas=(0.01, 0.001, 0.0001),
                    iterations: int = 50) -> DataFrame:
    """Training RMSE traces for several step sizes; non-finite errors are NULL and flagged."""
    m = moments(train, d)
    rows = []
    for alpha in alphas:
        _, trace = descend(m, iterations, alpha, fail_on_nonfinite=False)
        first = trace[0] if trace else float("nan")
        for i, e in enumerate(trace):
            finite = math.isfinite(e)
            diverged = (not finite) or (math.isfinite(first) and e > first) or not math.isfinite(first)
            rows.append((float(alpha), i, e if finite else None, bool(diverged)))
    return train.sparkSession.createDataFrame(
        rows, "alpha double, iteration int, train_rmse double, diverged boolean")


# ---------------------------------------------------------------- MLlib linear models

def ridge(reg: float = 0.1, max_iter: int = 50, elastic_net: float = 0.0, features: str = "features",
          standardize: bool = True) -> LinearRegression:
    """Linear regression with intercept; L2 (and optional L1 share) penalty on standardised features."""
    return LinearRegression(featuresCol=features, labelCol="label", predictionCol="prediction",
                            maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net,
                            standardization=standardize, fitIntercept=True)


def fit_ridge(train: DataFrame, reg: float = 0.1, max_iter: int = 50) -> LinearRegressionModel:
    return ridge(reg, max_iter).fit(to_vectors(train))


def coefficients_frame(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    rows = [("intercept", float(model.intercept))]
    rows += [(f"f{j}", float(v)) for j, v in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, value double")


def score(model, points: DataFrame, features: str = "features") -> DataFrame:
    """Model predictions for array-feature points (the features become a vector column)."""
    return model.transform(to_vectors(points, features))


def grid_search(train: DataFrame, regs=(1e-10, 1e-5, 1.0), folds: int = 3, max_iter: int = 50,
                fold_col: str = "fold", parallelism: int = 3):
    """K-fold search over the ridge penalty using a recorded fold column.

    Returns (rows of (reg_param, cv_rmse, is_best), refitted best model). The best
    setting has the smallest mean RMSE (unrounded; ties to the smaller penalty)
    and is refitted on all training rows.
    """
    lr = ridge(max_iter=max_iter)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(regs)).build()
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="label", predictionCol="prediction")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
                        foldCol=fold_col, parallelism=parallelism)
    model = cv.fit(to_vectors(train))
    results = [(float(pm[lr.regParam]), float(metric)) for pm, metric in zip(grid, model.avgMetrics)]
    best = min(results, key=lambda r: (r[1], r[0]))
    rows = [(reg, metric, (reg, metric) == best) for reg, metric in results]
    return rows, model.bestModel


@dataclass
class FoldMoments:
    """Raw sums of one fold: n, sum x, sum y, sum xx', sum xy, sum y^2."""
    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float

    def __sub__(self, other: "FoldMoments") -> "FoldMoments":
        return FoldMoments(self.n - other.n, self.sx - other.sx, self.sy - other.sy,
                           self.sxx - other.sxx, self.sxy - other.sxy, self.syy - other.syy)


def _fold_blocks(d: int):
    def run(batches):
        import pandas as pd
        acc: dict[int, np.ndarray] = {}
        for batch in batches:
            for fold, part in batch.groupby("fold"):
                x = np.stack(part["features"].to_numpy()).astype(float)
                y = part["label"].to_numpy(dtype=float)
                cells = np.concatenate([[len(y), y.sum(), y @ y], x.sum(0), x.T @ y, (x.T @ x).ravel()])
                acc[int(fold)] = acc.get(int(fold), 0) + cells
        for fold, cells in acc.items():
            yield pd.DataFrame({"fold": np.full(len(cells), fold, dtype="int32"),
                                "cell": np.arange(len(cells), dtype="int32"), "value": cells})
    return run


def fold_moments(points: DataFrame, d: int, fold_col: str = "fold") -> dict[int, FoldMoments]:
    """Per-fold raw sums in one pass: NumPy sums each partition's blocks, Spark adds them."""
    staged = points.select(F.col(fold_col).cast("int").alias("fold"), "features", "label")
    partial = staged.mapInPandas(_fold_blocks(d), "fold int, cell int, value double")
    # (folds x (d*d + 2d + 3)) cells: model-sized.
    sums = partial.groupBy("fold", "cell").agg(F.sum("value").alias("value")).collect()
    cells: dict[int, np.ndarray] = {}
    for r in sums:
        cells.setdefault(r["fold"], np.zeros(d * d + 2 * d + 3))[r["cell"]] = r["value"]
    out = {}
    for fold, c in cells.items():
        out[fold] = FoldMoments(c[0], c[3:3 + d], c[1], c[3 + 2 * d:].reshape(d, d), c[3 + d:3 + 2 * d], c[2])
    return out


def ridge_from_moments(m: FoldMoments, reg: float) -> tuple[np.ndarray, float]:
    """Ridge with intercept on standardised features and label, from raw sums.

    With population moments, C = cov(X) and sigma_y the label's standard
    deviation, the coefficients solve (C + (reg / sigma_y) diag(C)) b = cov(X, y)
    and the intercept is mean(y) - mean(X) b. Constant features get 0.
    """
    mx, my = m.sx / m.n, m.sy / m.n
    cov = m.sxx / m.n - np.outer(mx, mx)
    cxy = m.sxy / m.n - mx * my
    sigma_y = math.sqrt(max(m.syy / m.n - my * my, 0.0))
    beta = np.zeros(len(mx))
    live = np.diag(cov) > 0
    if sigma_y > 0 and live.any():
        c = cov[np.ix_(live, live)]
        beta[live] = np.linalg.solve(c + (reg / sigma_y) * np.diag(np.diag(c)), cxy[live])
    return beta, my - mx @ beta


def rmse_from_moments(m: FoldMoments, beta: np.ndarray, intercept: float) -> float:
    """RMSE of intercept + x.beta on the rows summarised by ``m``."""
    sse = (m.n * intercept ** 2 + beta @ m.sxx @ beta + m.syy + 2 * intercept * (beta @ m.sx)
           - 2 * intercept * m.sy - 2 * (beta @ m.sxy))
    return math.sqrt(max(sse, 0.0) / m.n)


def ridge_cv(train: DataFrame, d: int, regs=(1e-10, 1e-5, 1.0), fold_col: str = "fold") -> list[tuple]:
    """K-fold search over the ridge penalty from one pass over the training rows.

    Each fold's training moments are the total minus the fold's own, so every
    (penalty, fold) model and its held-out error come from the per-fold sums.
    Returns rows of (reg_param, cv_rmse, is_best); the best has the smallest mean
    RMSE, ties to the smaller penalty.
    """
    folds = fold_moments(train, d, fold_col)
    if not folds:
        raise ValueError("no training rows")
    total = None
    for m in folds.values():
        total = m if total is None else FoldMoments(total.n + m.n, total.sx + m.sx, total.sy + m.sy,
                                                   total.sxx + m.sxx, total.sxy + m.sxy, total.syy + m.syy)
    results = []
    for reg in regs:
        errors = []
        for m in folds.values():
            beta, b0 = ridge_from_moments(total - m, float(reg))
            errors.append(rmse_from_moments(m, beta, b0))
        results.append((float(reg), float(np.mean(errors))))
    best = min(results, key=lambda r: (r[1], r[0]))
    return [(reg, metric, (reg, metric) == best) for reg, metric in results]


def _only(m: FoldMoments, kept: list[int]) -> FoldMoments:
    """The sums of the features ``kept``."""
    return FoldMoments(m.n, m.sx[kept], m.sy, m.sxx[np.ix_(kept, kept)], m.sxy[kept], m.syy)


def feature_elimination(points: DataFrame, d: int, reg: float = 0.1) -> list[tuple]:
    """What the ridge model loses when features go one by one, the most dispensable first.

    Sums of the training and validation rows, from one pass, give every model and its error. Each
    step removes the feature whose absence leaves the smallest validation RMSE; of features equal
    within a billionth the last one goes. Returns rows of (step, removed, n_left, val_rmse), from
    all features to the intercept alone. Without validation rows errors are None and the last
    feature goes first.
    """
    fold = F.when(F.col("split") == "train", 0).otherwise(1)
    sums = fold_moments(points.where(F.col("split").isin("train", "val")).withColumn("fold", fold), d)
    if 0 not in sums:
        raise ValueError("no training rows")

    def error(kept: list[int]) -> float | None:
        if 1 not in sums:
            return None
        return rmse_from_moments(_only(sums[1], kept), *ridge_from_moments(_only(sums[0], kept), reg))

    kept = list(range(d))
    rows = [(0, None, d, error(kept))]
    while kept:
        errors = {j: error([k for k in kept if k != j]) for j in kept}
        least = min((e for e in errors.values() if e is not None), default=None)
        gone = max(j for j, e in errors.items() if e is None or e <= least * (1 + 1e-9))
        kept.remove(gone)
        rows.append((len(rows), gone, len(kept), errors[gone]))
    return rows


def learning_curve(points: DataFrame, d: int, reg: float = 0.1, steps: int = 10,
                   seed: str = "curve") -> list[tuple[float, int, int, float | None]]:
    """Validation RMSE of the ridge model trained on growing, nested parts of the training rows.

    Training rows are hashed into ``steps`` buckets by line number; the part for
    fraction k/steps is buckets 0..k-1, so each part contains the previous one.
    One aggregation of per-bucket sums (plus the validation rows' sums) gives
    every part's model and its validation error. Returns rows of
    (fraction, n_train, n_val, val_rmse).
    """
    from quarry.operators.points import unit_hash
    bucket = F.when(F.col("split") == "train",
                    F.floor(unit_hash(F.col("line_no"), seed) * steps).cast("int")).otherwise(F.lit(-1))
    used = points.where(F.col("split").isin("train", "val")).withColumn("_bucket", bucket)
    sums = fold_moments(used, d, "_bucket")
    val = sums.get(-1)
    rows, acc = [], None
    for k in range(steps):
        part = sums.get(k)
        if part is not None:
            acc = part if acc is None else FoldMoments(acc.n + part.n, acc.sx + part.sx, acc.sy + part.sy,
                                                       acc.sxx + part.sxx, acc.sxy + part.sxy, acc.syy + part.syy)
        fraction = (k + 1) / steps
        if acc is None or val is None or val.n == 0:
            rows.append((fraction, int(acc.n) if acc else 0, int(val.n) if val else 0, None))
            continue
        beta, b0 = ridge_from_moments(acc, reg)
        rows.append((fraction, int(acc.n), int(val.n), rmse_from_moments(val, beta, b0)))
    return rows


def interaction_features(points: DataFrame) -> DataFrame:
    """Replace features by all d*d ordered pairwise products."""
    return points.withColumn("features", pairwise_products(F.col("features")))


def poly_features(points: DataFrame, out: str = "poly_features") -> DataFrame:
    """Adds the degree-2 expansion (linear terms, no constant)."""
    return points.withColumn(out, poly2(F.col("features")))


def split_rmse(model, points: DataFrame, splits=("val", "test"), features: str = "features") -> DataFrame:
    """(split, n, rmse) of a fitted model on each named split."""
    rows = points.where(F.col("split").isin(*splits))
    scored = model.transform(to_vectors(rows, features))
    per = rmse(scored, by=("split",))
    names = points.sparkSession.createDataFrame([(s,) for s in splits], "split string")
    return names.join(per, "split", "left").select("split", F.coalesce("n", F.lit(0)).alias("n"), "rmse")


def fit_interactions(points: DataFrame, reg: float = 1e-10, max_iter: int = 500):
    quad = interaction_features(points)
    train = to_vectors(quad.where(F.col("split") == "train"))
    return ridge(reg, max_iter).fit(train), quad


def fit_poly_elastic_net(points: DataFrame, reg: float = 1e-10, mix: float = 0.2,
                         max_iter: int = 500):
    expanded = poly_features(points)
    train = to_vectors(expanded.where(F.col("split") == "train"), "poly_features")
    return ridge(reg, max_iter, mix, features="poly_features").fit(train), expanded


def two_stage_pipeline(reg: float = 0.1, max_iter: int = 50) -> Pipeline:
    """Expansion then regression, wired so the regression reads the original features.

    The expansion output (``polyFeatures``) does not reach the model; the fitted
    pipeline therefore predicts like the plain ridge model.
    """
    expand = PolynomialExpansion(degree=2, inputCol="features", outputCol="polyFeatures")
    return Pipeline(stages=[expand, ridge(reg, max_iter)])


def fit_two_stage(train: DataFrame, reg: float = 0.1, max_iter: int = 50) -> PipelineModel:
    return two_stage_pipeline(reg, max_iter).fit(to_vectors(train))
