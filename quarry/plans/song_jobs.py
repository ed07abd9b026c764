"""Song-year regression jobs over ``track_lines``: preparation, baselines, descent, ridge,
tuning, interaction and polynomial models, and the whole run.

Most model jobs start from ``prepared``: parsed, width-checked, label-shifted
points with a split column. Jobs that pass over the points several times (MLlib
fits) first write them to the shared folder with ``stored`` and read them back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import points as P
from quarry.operators import regression as R
from quarry.operators import wide
from quarry.operators.drift import drift, split_latest_half
from quarry.operators.ranking import nth_smallest, top_k
from quarry.session import last_output, new_run
from quarry.sources.tables import read_track_lines
from quarry.sources.text import read_ordered_lines
from quarry.sources.writes import write_table

POINT_COLUMNS = ("line_no", "label", "features", "split")


def prepared(spark: SparkSession, root: str) -> P.PreparedPoints:
    return P.prepare_points(read_track_lines(spark, root))


def stored(spark: SparkSession, root: str, job: str) -> P.PreparedPoints:
    """Prepared points written once to the shared folder and read back.

    Model fits pass over their input several times; reading the written points
    avoids re-parsing the text on every pass, and unlike a cache the written
    table survives the loss of an executor.
    """
    prep = prepared(spark, root)
    path = f"{new_run(spark, job, root)}/points"
    write_table(prep.points, path)
    return P.PreparedPoints(spark.read.parquet(path), prep.rejected, prep.d, prep.offset)


def train_rows(prep: P.PreparedPoints) -> DataFrame:
    return prep.points.where(F.col("split") == "train")


# ---------------------------------------------------------------- parsing and preparation

def parse_points_quarantine(lines: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Valid points and quarantined lines, written in one pass as two partitions of one table."""
    parsed = P.parse_points(lines)
    table = parsed.select("line_no", "label", "features", "n_features",
                          F.when(~F.col("valid"), F.col("line")).alias("line"),
                          F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantined")).alias("outcome"))
    write_table(table, out_path, partition_by=["outcome"])
    written = lines.sparkSession.read.schema(table.schema).parquet(out_path)
    good = written.where(F.col("outcome") == "valid").select("line_no", "label", "features", "n_features")
    bad = written.where(F.col("outcome") == "quarantined").select("line_no", "line")
    return good, bad


def points_parse(spark: SparkSession, root: str) -> DataFrame:
    """Valid song points; bad lines written to a quarantine."""
    good, _ = parse_points_quarantine(read_track_lines(spark, root),
                                      f"{new_run(spark, 'points_parse', root)}/points")
    return good


def valid(spark: SparkSession, root: str) -> DataFrame:
    """Valid points; header, empty and bad lines are left out."""
    return P.valid_points(read_track_lines(spark, root), on_error="drop")


def points_inspect_first(spark: SparkSession, root: str) -> DataFrame:
    """The valid point with the smallest line number."""
    first = top_k(valid(spark, root), [F.col("line_no").asc()], 1)
    return first.select("line_no", "label", "features", "n_features")


def label_shift(spark: SparkSession, root: str) -> DataFrame:
    """Valid points with labels shifted by the smallest label (the offset is kept)."""
    return P.shift_labels(valid(spark, root)).select("line_no", "label", "features", "offset")


def label_range(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest label before and after the shift."""
    return P.label_range(valid(spark, root))


def split_points(spark: SparkSession, root: str) -> DataFrame:
    return P.assign_split(label_shift(spark, root)).select(*POINT_COLUMNS)


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Shifted points with their split, written for reuse by later steps and read back."""
    path = f"{new_run(spark, 'random_split', root)}/split"
    write_table(split_points(spark, root), path)
    return spark.read.parquet(path)


def split_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split, their sum and whether it equals the number of points."""
    points = valid(spark, root)
    # Split membership depends only on the line number and the shift keeps every
    # row, so both counts come from the valid points without computing the offset.
    return P.split_audit(P.assign_split(points), points)


def to_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Split points with their features as ML vectors."""
    return R.to_vectors(split_points(spark, root)).select(*POINT_COLUMNS)


def write_prepared(prep: P.PreparedPoints, out_dir: str) -> DataFrame:
    """Write the prepared points and the rejected lines in one pass, plus the label offset.

    Kept points and rejected lines are the two partitions (``outcome=kept`` /
    ``outcome=rejected``) of ``<out_dir>/lines``; the offset and width go to
    ``<out_dir>/offset``. Returns the kept points as read back.
    """
    spark = prep.points.sparkSession
    table = prep.lines.select(
        "line_no", "label", "features", "split", "line", "reason",
        F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected")).alias("outcome"))
    write_table(table, f"{out_dir}/lines", partition_by=["outcome"])
    write_table(spark.createDataFrame([(prep.offset, prep.d)], "offset double, d int"), f"{out_dir}/offset")
    written = spark.read.schema(table.schema).parquet(f"{out_dir}/lines")
    return written.where(F.col("outcome") == "kept").select(*POINT_COLUMNS)


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines that ``write_prepared`` put aside, with the reason of each."""
    written = spark.read.schema("line_no bigint, line string, reason string, outcome string").parquet(
        f"{out_dir}/lines")
    return written.where(F.col("outcome") == "rejected").select("line_no", "line", "reason")


def points_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Width-checked, shifted, split points written with the rejected lines."""
    return write_prepared(prepared(spark, root), new_run(spark, "points_prepare", root))


def prepare_text_songs(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Training data from a folder of plain text song files: label, features, split.

    Copies of a song, however its numbers are written, are all in one split. ``<out_dir>/lines`` gets the
    kept points (``outcome=kept``) and the rejected lines with their file and reason
    (``outcome=rejected``); ``<out_dir>/offset`` gets the label offset and the width.
    """
    every, d, offset = P.prepare_text_points(read_ordered_lines(spark, folder))
    write_table(every.withColumn("outcome", F.when(F.col("reason").isNull(), "kept").otherwise("rejected")),
                f"{out_dir}/lines", partition_by=["outcome"])
    write_table(spark.createDataFrame([(offset, d)], "offset double, d int"), f"{out_dir}/offset")
    written = spark.read.schema("label double, features array<double>, split string, outcome string").parquet(
        f"{out_dir}/lines")
    return written.where(F.col("outcome") == "kept").select("label", "features", "split")


def points_rejected_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected song lines per reason ('unparsable' or 'width'), with the first line number."""
    rejected = prepared(spark, root).rejected
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no"))


def points_feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: count, mean, spread and range."""
    return P.feature_stats(prepared(spark, root).points)


def quad_features(spark: SparkSession, root: str) -> DataFrame:
    """Points with their features replaced by all ordered pairwise products."""
    prep = prepared(spark, root)
    return R.interaction_features(prep.points).select(*POINT_COLUMNS)


def poly_expand(spark: SparkSession, root: str) -> DataFrame:
    """Points with the degree-2 expansion of their features."""
    prep = prepared(spark, root)
    return R.poly_features(prep.points).select("line_no", "label", "poly_features", "split")


def preview_test_labels(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The first shifted labels of the test split."""
    test = prepared(spark, root).points.where(F.col("split") == "test")
    return top_k(test, [F.col("line_no").asc()], n).select("rank", "line_no", "label")


# ---------------------------------------------------------------- baseline, scoring, descent

def baseline_mean(spark: SparkSession, root: str) -> DataFrame:
    """The constant model: mean shifted label of the training rows."""
    return R.fit_baseline(train_rows(prepared(spark, root)))


def baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the constant model on each split."""
    prep = prepared(spark, root)
    return R.baseline_rmse(prep.points, R.fit_baseline(train_rows(prep)))


def linear_predict(spark: SparkSession, root: str, weights: list[float] | None = None,
                   fill: float = 10.0) -> DataFrame:
    """Scores every kept point with ``weights`` (default: ``fill`` for every feature)."""
    prep = prepared(spark, root)
    w = weights if weights is not None else [fill] * prep.d
    return R.linear_predict(prep.points, w, prep.d).select("line_no", "prediction", "label")


def gradient_sum(spark: SparkSession, root: str, weights: list[float] | None = None,
                 fill: float = 1.0) -> DataFrame:
    """Gradient over all kept points at ``weights`` (default: ``fill`` for every feature)."""
    prep = prepared(spark, root)
    w = weights if weights is not None else [fill] * prep.d
    if len(w) != prep.d:
        raise ValueError(f"{len(w)} weights for {prep.d} features")
    return R.gradient_sum(prep.points, w)


def gd_fit(spark: SparkSession, root: str, iterations: int = 50, alpha: float = 0.001) -> DataFrame:
    """Gradient descent trace: training RMSE and weights per iteration."""
    prep = prepared(spark, root)
    return R.gd_fit(train_rows(prep), prep.d, iterations, alpha)


def descent_weights(prep: P.PreparedPoints, iterations: int = 50, alpha: float = 0.001) -> list[float]:
    history, _ = R.descend(R.moments(train_rows(prep), prep.d), iterations, alpha)
    return [float(v) for v in history[-1]]


def gd_validate(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSE of the final gradient-descent weights."""
    prep = prepared(spark, root)
    val = R.linear_predict(prep.points.where(F.col("split") == "val"), descent_weights(prep))
    return R.rmse(val).select(F.col("n").alias("n_val"), F.col("rmse").alias("val_rmse"))


def gd_step_size_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-descent training traces for several step sizes, flagging divergence."""
    prep = prepared(spark, root)
    return R.step_size_sweep(train_rows(prep), prep.d)


# ---------------------------------------------------------------- ridge and friends

def ridge_fit(spark: SparkSession, root: str) -> DataFrame:
    """Ridge coefficients and intercept (the model is saved)."""
    model = R.fit_ridge(train_rows(stored(spark, root, "ridge_fit")))
    model.save(f"{new_run(spark, 'ridge_fit', root)}/model")
    return R.coefficients_frame(spark, model)


def ridge_validate(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSE of the ridge model."""
    prep = stored(spark, root, "ridge_validate")
    model = R.fit_ridge(train_rows(prep))
    val = R.score(model, prep.points.where(F.col("split") == "val"))
    return R.rmse(val).select(F.col("n").alias("n_val"), F.col("rmse").alias("val_rmse"))


def ridge_predict(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ridge predictions on the validation rows."""
    prep = stored(spark, root, "ridge_predict")
    model = R.fit_ridge(train_rows(prep))
    val = R.score(model, prep.points.where(F.col("split") == "val"))
    return top_k(val, [F.col("line_no").asc()], n).select("rank", "line_no", "prediction", "label")


def cv_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Three-fold search over the ridge penalty; the best penalty is refitted and saved.

    Folds come from the line number and are recorded with the training rows. All
    nine (penalty, fold) models come from one pass of per-fold moments; only the
    refit of the best penalty runs MLlib.
    """
    out = new_run(spark, "cv_grid_search", root)
    prep = prepared(spark, root)
    train = P.assign_fold(train_rows(prep))
    write_table(train, f"{out}/train_folds")
    train = spark.read.parquet(f"{out}/train_folds")
    rows = R.ridge_cv(train, prep.d)
    best = next(reg for reg, _, is_best in rows if is_best)
    R.fit_ridge(train, reg=best).save(f"{out}/best_model")
    return spark.createDataFrame(rows, "reg_param double, cv_rmse double, is_best boolean")


def points_learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSE of ridge (penalty 0.1) trained on 10%, 20%, ... 100% of the training rows."""
    prep = prepared(spark, root)
    rows = R.learning_curve(prep.points, prep.d)
    return spark.createDataFrame(rows, "fraction double, n_train bigint, n_val bigint, val_rmse double")


def song_feature_elimination(spark: SparkSession, root: str) -> DataFrame:
    """Which features the ridge model can do without, and its validation RMSE as each one goes."""
    prep = prepared(spark, root)
    rows = R.feature_elimination(prep.points, prep.d)
    return spark.createDataFrame(rows, "step int, removed int, n_left int, val_rmse double")


def interaction_model(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test RMSE of the pairwise-product model."""
    prep = stored(spark, root, "interaction_model")
    model, quad = R.fit_interactions(prep.points)
    return R.split_rmse(model, quad)


def poly_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test RMSE of the elastic net on the degree-2 expansion."""
    prep = stored(spark, root, "poly_elastic_net")
    model, expanded = R.fit_poly_elastic_net(prep.points)
    return R.split_rmse(model, expanded, features="poly_features")


def poly_two_stage(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of the expansion + regression pipeline as wired (the pipeline is saved)."""
    prep = stored(spark, root, "poly_two_stage")
    pipeline = R.fit_two_stage(train_rows(prep))
    pipeline.save(f"{new_run(spark, 'poly_two_stage', root)}/pipeline")
    test = R.score(pipeline, prep.points.where(F.col("split") == "test"))
    return R.rmse(test).select(F.col("n").alias("n_test"), F.col("rmse").alias("test_rmse"))


def points_batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Score every kept point with the model that ``ridge_fit`` saved last, and write the scores.

    If none was saved for this input, ``ridge_fit`` runs first.
    """
    out = new_run(spark, "points_batch_score", root)
    prep = prepared(spark, root)
    saved = last_output(spark, "ridge_fit", root, "model")
    if saved is None:
        ridge_fit(spark, root)
        saved = last_output(spark, "ridge_fit", root, "model")
    model = LinearRegressionModel.load(saved)
    scored = R.score(model, prep.points).select(
        "line_no", "split", "label", "prediction",
        (F.col("prediction") + F.lit(prep.offset)).alias("year_pred"))
    write_table(scored, f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


MODELS = ("baseline", "gd", "ridge", "interaction", "poly_elastic_net")


def predictions(prep: P.PreparedPoints, splits: tuple[str, ...] = ("val", "test"),
                parallelism: int = 3) -> dict[str, DataFrame]:
    """The rows of some splits with every model's prediction, by model; each is fitted on 'train'.

    The fits are independent, so they run as concurrent Spark jobs from a few
    driver threads (as MLlib's tuning does with ``parallelism``).
    """
    wanted = F.col("split").isin(*splits)
    eval_rows = prep.points.where(wanted)
    train = train_rows(prep)

    def baseline():
        mean = R.fit_baseline(train).first()["mean_label"]
        return eval_rows.withColumn("prediction", F.lit(float(mean)))

    def descent():
        return R.linear_predict(eval_rows, descent_weights(prep))

    def ridge():
        return R.score(R.fit_ridge(train), eval_rows)

    def interaction():
        model, quad = R.fit_interactions(prep.points)
        return model.transform(R.to_vectors(quad.where(wanted)))

    def poly():
        model, expanded = R.fit_poly_elastic_net(prep.points)
        return model.transform(R.to_vectors(expanded.where(wanted), "poly_features"))

    fits = {"baseline": baseline, "gd": descent, "ridge": ridge, "interaction": interaction,
            "poly_elastic_net": poly}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(fit) for name, fit in fits.items()}
        return {name: future.result() for name, future in futures.items()}


def compare_models(prep: P.PreparedPoints, parallelism: int = 3) -> DataFrame:
    """(model, split, rmse, rank) for every model on the validation and test rows."""
    spark = prep.points.sparkSession
    result = None
    for name, scored in predictions(prep, parallelism=parallelism).items():
        part = R.rmse(scored, by=("split",)).select(F.lit(name).alias("model"), "split", "rmse")
        result = part if result is None else result.unionByName(part)
    # At most (models x splits) rows.
    rows = result.collect()
    table = spark.createDataFrame(rows, "model string, split string, rmse double")
    by_split = Window.partitionBy("split").orderBy(F.col("rmse").asc_nulls_last(), F.col("model"))
    return table.withColumn("rank", F.row_number().over(by_split))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test RMSE of every model, ranked per split."""
    return compare_models(stored(spark, root, "model_comparison"))


def release_model(prep: P.PreparedPoints, path: str) -> DataFrame:
    """Choose, refit, test and save a year model; one row: model, val_rmse, n_fit, test_rmse.

    The model with the smallest validation error is fitted anew on the training and validation rows, and
    tested once. It is saved at ``path`` with the label offset, for ``R.load_linear_model``.
    """
    spark = prep.points.sparkSession
    errors = {name: R.rmse(scored).first()["rmse"] for name, scored in predictions(prep, ("val",)).items()}
    usable = {name: error for name, error in errors.items() if error is not None}
    if not usable:
        raise ValueError("no validation rows to choose a model by")
    chosen = min(usable, key=usable.get)
    fit_rows = prep.points.withColumn("split", F.when(F.col("split") == "test", "test").otherwise("train"))
    refit = P.PreparedPoints(fit_rows, prep.rejected, prep.d, prep.offset)
    R.save_linear_model(spark, fit_linear_model(chosen, refit), path)
    tested = R.load_linear_model(spark, path).predict(fit_rows.where(F.col("split") == "test"))
    return spark.createDataFrame(
        [(chosen, usable[chosen], train_rows(refit).count(), R.rmse(tested).first()["rmse"])],
        "model string, val_rmse double, n_fit bigint, test_rmse double")


def fit_linear_model(name: str, prep: P.PreparedPoints) -> R.LinearModel:
    """One of MODELS, fitted on the 'train' rows, as weights that can be saved."""
    train, offset = train_rows(prep), float(prep.offset or 0.0)
    if name == "baseline":
        return R.LinearModel(name, "none", [], float(R.fit_baseline(train).first()["mean_label"]), offset)
    if name == "gd":
        return R.LinearModel(name, "plain", descent_weights(prep), 0.0, offset)
    fitted, terms = {
        "ridge": lambda: (R.fit_ridge(train), "plain"),
        "interaction": lambda: (R.fit_interactions(prep.points)[0], "products"),
        "poly_elastic_net": lambda: (R.fit_poly_elastic_net(prep.points)[0], "degree_two"),
    }[name]()
    return R.LinearModel(name, terms, fitted.coefficients.toArray().tolist(), float(fitted.intercept), offset)


def song_model_release(spark: SparkSession, root: str) -> DataFrame:
    """The best year model by validation error, refitted on all but the test rows, tested and saved."""
    prep = stored(spark, root, "song_model_release")
    return release_model(prep, f"{new_run(spark, 'song_model_release', root)}/model")


def song_error_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Each model's test error and mean prediction per release decade, to see where it fails."""
    prep = stored(spark, root, "song_error_by_decade")
    year = F.col("label") + F.lit(float(prep.offset or 0.0))
    result = None
    for name, scored in predictions(prep, ("test",)).items():
        part = scored.groupBy((F.floor(year / 10) * 10).cast("bigint").alias("decade")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean_label"),
            F.avg("prediction").alias("mean_prediction"),
            F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
        ).select(F.lit(name).alias("model"), "decade", "n", "mean_label", "mean_prediction", "rmse")
        result = part if result is None else result.unionByName(part)
    return result


def points_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the newer half of the songs still looks like the older half, feature by feature."""
    return drift(split_latest_half(stored(spark, root, "points_drift_check").points))


def fit_year_intervals(prep: P.PreparedPoints, path: str, percent: int = 90) -> None:
    """Fit the ridge model and save it at ``path`` with the width of intervals that hold ``percent`` of all years.

    The width comes from the errors on the validation rows, which the fit hasn't seen, so it needs no assumption
    about how errors are distributed. ``score_year_intervals`` applies both.
    """
    spark = prep.points.sparkSession
    model = R.fit_ridge(train_rows(prep))
    model.save(f"{path}/model")
    errors = R.score(model, prep.points.where(F.col("split") == "val")).select(
        F.abs(F.col("prediction") - F.col("label")).alias("error"))
    n = errors.count()
    # One more than the rows, since the song to be scored is as likely as each of them to have the largest error.
    radius = nth_smallest(errors, "error", -(-percent * (n + 1) // 100))
    write_table(spark.createDataFrame([(radius, percent, n, float(prep.offset or 0.0))],
                                      "radius double, percent int, n_val bigint, offset double"), f"{path}/interval")


def score_year_intervals(points: DataFrame, path: str) -> DataFrame:
    """Adds year_pred, low and high by a saved model; low and high are NULL if it had too few validation rows."""
    saved = points.sparkSession.read.parquet(f"{path}/interval").first()
    scored = R.score(LinearRegressionModel.load(f"{path}/model"), points)
    radius = F.lit(saved.radius).cast("double")
    return scored.withColumn("year_pred", F.col("prediction") + F.lit(saved.offset)).withColumn(
        "low", F.col("year_pred") - radius).withColumn("high", F.col("year_pred") + radius)


def song_year_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The predicted year of every test song, with an interval that holds the true year nine times out of ten."""
    prep = stored(spark, root, "song_year_intervals")
    path = new_run(spark, "song_year_intervals", root)
    fit_year_intervals(prep, path)
    scored = score_year_intervals(prep.points.where(F.col("split") == "test"), path)
    return scored.select("line_no", (F.col("label") + F.lit(float(prep.offset or 0.0))).alias("year"),
                         "year_pred", "low", "high")


def song_wide_descent(spark: SparkSession, root: str, iterations: int = 50) -> DataFrame:
    """Errors of a year model on pairs of feature ranges, step by step; the final model is saved."""
    prep, out = prepared(spark, root), new_run(spark, "song_wide_descent", root)
    write_table(wide.with_ranges(prep.points).select("label", "ranges", "split"), f"{out}/ranges")
    points = spark.read.parquet(f"{out}/ranges")
    mean = float(R.fit_baseline(points.where(F.col("split") == "train")).first()["mean_label"])
    weights, trace = wide.wide_descent(points, prep.d, mean, iterations)
    R.save_linear_model(spark, R.LinearModel("wide_descent", wide.TERMS, weights.tolist(), mean,
                                             float(prep.offset or 0.0)), f"{out}/model")
    return spark.createDataFrame([(i, *errors) for i, errors in enumerate(trace)],
                                 "iteration int, train_rmse double, val_rmse double")


def song_year_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole run: prepare (written once, then read by every step), audit, baseline,
    descent, ridge, tuning and the interaction and polynomial models. One report row
    per (section, metric, item)."""
    out = new_run(spark, "song_year_job", root)
    prep = P.prepare_points(read_track_lines(spark, root))
    prep.points = write_prepared(prep, f"{out}/prepared")
    points = prep.points
    rows: list[tuple[str, str, str | None, float | None]] = []
    for r in points.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect():
        rows.append(("split", "rows", r["split"], float(r["n"])))
    rows.append(("prepare", "width", None, float(prep.d)))
    rows.append(("prepare", "label_offset", None, prep.offset))
    train = train_rows(prep)
    for r in R.baseline_rmse(points, R.fit_baseline(train)).collect():
        rows.append(("baseline", "rmse", r["split"], r["rmse"]))
    _, trace = R.descend(R.moments(train, prep.d))
    rows.append(("gd", "final_train_rmse", None, trace[-1]))
    model = R.fit_ridge(train)
    model.save(f"{out}/ridge_model")
    terms = [("intercept", float(model.intercept))]
    terms += [(f"f{j}", float(c)) for j, c in enumerate(model.coefficients.toArray())]
    rows += [("ridge", "coefficient", t, v) for t, v in terms]
    cv_rows = R.ridge_cv(P.assign_fold(train), prep.d)
    rows += [("cv", "cv_rmse", repr(reg), metric) for reg, metric, _ in cv_rows]
    for r in compare_models(prep).collect():
        rows.append(("compare", "rmse", f"{r['model']}/{r['split']}", r["rmse"]))
    return spark.createDataFrame(rows, "section string, metric string, item string, value double")
