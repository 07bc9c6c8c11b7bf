"""Modelling jobs: feature tables, preprocessing statistics, split and folds, the grid search,
the tuned model and the scoring of in-service cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclelife.operators import cycles as cyc
from cyclelife.operators import evaluate as ev
from cyclelife.operators import model as mdl
from cyclelife.operators import prepare as prep
from cyclelife.operators import tuning as tun
from cyclelife.operators.split import split_and_fold
from cyclelife.operators.trees import fit_trees
from cyclelife.session import materialize, new_work_dir
from cyclelife.sources.stage import write_stage
from cyclelife.sources.tables import field_readings, lab_readings, load_table
from cyclelife.spec import (
    BATTERY,
    BEST_K,
    BEST_METRIC,
    BEST_WEIGHTS,
    DEFAULT_EOL_RATIO,
    N_FOLDS,
    RUL,
    SEED,
    TEST_SHARE,
)

FEATURES = BATTERY.feature_columns()
KEYS = [BATTERY.unit, BATTERY.cycle]
# Accuracy of approximate medians: rank error at most 1/1000 of the count.
APPROX_ACCURACY = 1000
# The setting used when no candidate can be scored.
UNSCORED = {"metric": BEST_METRIC, "n_neighbors": 1, "weights": BEST_WEIGHTS, "CV_RMSE": None}


def lab_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscaled modelling table of the lab cycles at the default ratio, checkpointed."""
    labelled = cyc.labelled_cycles(lab_readings(spark, tables_dir), DEFAULT_EOL_RATIO)
    return materialize(prep.feature_table(labelled))


def field_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelling table of in-service cells, built exactly like the lab one."""
    labelled = cyc.labelled_cycles(field_readings(spark, tables_dir), DEFAULT_EOL_RATIO)
    return materialize(prep.feature_table(labelled))


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(split_and_fold(lab_table(spark, tables_dir), KEYS, SEED, TEST_SHARE, N_FOLDS))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 features and the RUL label per lab cycle."""
    return lab_table(spark, tables_dir)


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and missing counts of each modelling column."""
    return prep.feature_profile(lab_table(spark, tables_dir))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and fill count of each feature over all lab cycles."""
    return prep.fit_medians(lab_table(spark, tables_dir), FEATURES).select("Feature", "Median", "Filled")


def approx_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and exact fill count of each feature."""
    med = prep.fit_medians(lab_table(spark, tables_dir), FEATURES, approx_accuracy=APPROX_ACCURACY)
    return med.select("Feature", F.col("Median").alias("Median_Approx"), "Filled")


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and scale of each median-filled feature over all lab cycles."""
    return prep.fit_preprocessing(lab_table(spark, tables_dir), FEATURES).select("Feature", "Mean", "Scale")


def scaled_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-filled, z-scored modelling table fitted on all lab cycles."""
    table = lab_table(spark, tables_dir)
    stats = materialize(prep.fit_preprocessing(table, FEATURES))
    return prep.scaled_table(table, stats, FEATURES)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 row split of the lab cycles with an exact test size."""
    return _split(spark, tables_dir).select(*KEYS, "Is_Test")


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five cross-validation folds over the training rows."""
    return _split(spark, tables_dir).where(~F.col("Is_Test")).select(*KEYS, "Fold")


def _train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(spark, tables_dir).where(~F.col("Is_Test"))


def fold_preprocessing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, mean and scale per fold and feature, fitted outside the fold."""
    return tun.fold_preprocessing_stats(_train_rows(spark, tables_dir), FEATURES)


def _fold_scores(spark: SparkSession, tables_dir: str, train: DataFrame | None = None) -> DataFrame:
    grid = load_table(spark, tables_dir, "search_grid")
    train = train if train is not None else _train_rows(spark, tables_dir)
    metrics = sorted(r["metric"] for r in grid.select("metric").distinct().collect())
    max_k = grid.agg(F.max("n_neighbors")).first()[0]
    nb = tun.cv_neighbours(train, FEATURES, int(max_k), metrics)
    return tun.score_candidates(nb, grid)


def cv_fold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of every grid candidate on every fold."""
    return _fold_scores(spark, tables_dir)


def resume_grid_search(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grid search that saves finished scores in ``out_dir``; a run after a stop, or with a longer
    grid, computes only the missing ones."""
    out_dir = out_dir or new_work_dir(spark, "grid-search")
    train = _train_rows(spark, tables_dir)
    grid = load_table(spark, tables_dir, "search_grid")
    return tun.resumable_fold_scores(train, FEATURES, grid, out_dir)


def cv_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve best grid candidates by mean CV score."""
    return tun.leaderboard(tun.cv_results(materialize(_fold_scores(spark, tables_dir))))


def best_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning candidate and its CV RMSE."""
    return tun.best_candidate(tun.cv_results(materialize(_fold_scores(spark, tables_dir))))


def _tuned(spark: SparkSession, tables_dir: str):
    """Split, search, and refit the winner on all training rows.

    With too few rows to score any candidate, the nearest training row alone predicts.
    Returns (split table, per-candidate results, fold scores, winner, fitted model).
    """
    split = _split(spark, tables_dir)
    train = split.where(~F.col("Is_Test"))
    scores = materialize(_fold_scores(spark, tables_dir, train))
    results = materialize(tun.cv_results(scores))
    best = tun.best_candidate(results).first() or UNSCORED
    model = mdl.fit(
        train.select(BATTERY.unit, *FEATURES, RUL), FEATURES, best["metric"], int(best["n_neighbors"]), best["weights"]
    )
    return split, results, scores, best, model


def tuned_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the winner on all training rows and predict every test row."""
    split, _, _, _, model = _tuned(spark, tables_dir)
    test = split.where(F.col("Is_Test"))
    pred = mdl.transform(model, test)
    return test.select(*KEYS, F.col(RUL).alias("Actual_RUL")).join(pred, KEYS).select(
        *KEYS, "Actual_RUL", "Predicted_RUL"
    )


def train_rul_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage four: split, grid search, refit; saves the model, the test set and fold scores.

    Returns one row per candidate with its CV RMSE and rank.
    """
    out_dir = out_dir or new_work_dir(spark, "training")
    split, results, scores, _, model = _tuned(spark, tables_dir)
    mdl.save(model, f"{out_dir}/model")
    test = split.where(F.col("Is_Test")).select(BATTERY.unit, *FEATURES, RUL)
    write_stage(test, f"{out_dir}/test_rows")
    write_stage(scores, f"{out_dir}/fold_scores")
    write_stage(results, f"{out_dir}/cv_results")
    return spark.read.parquet(f"{out_dir}/cv_results").select(
        "grid_index", "metric", "n_neighbors", "weights", "CV_RMSE", "Rank"
    )


def evaluate_saved_model(spark: SparkSession, model_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stage five on a saved training run: predictions with residuals and one metrics row,
    both written under ``out_dir``."""
    model = mdl.load(spark, f"{model_dir}/model")
    test = spark.read.parquet(f"{model_dir}/test_rows")
    pred = mdl.transform(model, test)
    res = ev.residuals(test, pred, KEYS, RUL)
    write_stage(res, f"{out_dir}/predictions")
    res = spark.read.parquet(f"{out_dir}/predictions")
    results = spark.read.parquet(f"{model_dir}/cv_results")
    best = tun.best_candidate(results).select("Best_Params")
    metrics = ev.regression_metrics(res).select("MAE", "RMSE", "R2")
    row = metrics.first()
    winner = best.first()
    bp = winner["Best_Params"] if winner else None
    metrics_row = spark.createDataFrame(
        [(row["MAE"], row["RMSE"], row["R2"], bp)], "MAE double, RMSE double, R2 double, Best_Params string"
    )
    write_stage(metrics_row, f"{out_dir}/metrics")
    return res, spark.read.parquet(f"{out_dir}/metrics")


def evaluate_rul_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Stage five: score the saved test rows with the saved model (training first when no
    saved run is given) and return actual, predicted and residual per test row."""
    if model_dir is None:
        model_dir = new_work_dir(spark, "training")
        train_rul_model(spark, tables_dir, model_dir)
    res, _ = evaluate_saved_model(spark, model_dir, new_work_dir(spark, "evaluation"))
    return res


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: data sizes, winning parameters, CV RMSE and hold-out metrics."""
    readings = lab_readings(spark, tables_dir)
    n_readings = readings.count()
    split, _, _, best, model = _tuned(spark, tables_dir)
    test = split.where(F.col("Is_Test"))
    pred = mdl.transform(model, test)
    res = ev.residuals(test, pred, KEYS, RUL)
    m = ev.regression_metrics(res).first()
    sizes = split.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Is_Test")).alias("t")
    ).first()
    schema = (
        "Readings bigint, Cycle_Rows bigint, Train_Size bigint, Test_Size bigint, "
        "Best_Metric string, Best_K bigint, Best_Weights string, CV_RMSE double, "
        "MAE double, RMSE double, R2 double"
    )
    row = (
        n_readings, sizes["n"], sizes["n"] - sizes["t"], sizes["t"],
        best["metric"], int(best["n_neighbors"]), best["weights"], best["CV_RMSE"],
        m["MAE"], m["RMSE"], m["R2"],
    )
    return spark.createDataFrame([row], schema)


def compare_regressors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tuned kNN model beside a random forest and boosted trees, on the same training and test rows.

    Every model's test predictions and the best model are written under ``out_dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "comparison")
    split, _, _, _, knn = _tuned(spark, tables_dir)
    train, test = split.where(~F.col("Is_Test")), split.where(F.col("Is_Test"))
    trees = fit_trees(train, FEATURES, RUL)
    guesses = {"knn": mdl.transform(knn, test)} | {
        name: fitted.transform(test).select(*KEYS, "Predicted_RUL") for name, fitted in trees.items()
    }
    for name, guess in guesses.items():
        write_stage(ev.residuals(test, guess, KEYS, RUL), f"{out_dir}/predictions/Model={name}")
    found = ev.grouped_metrics(spark.read.parquet(f"{out_dir}/predictions"), ["Model"])
    # One row for each model.
    results = materialize(found.withColumn("Rank", F.rank().over(Window.orderBy("RMSE")).cast("bigint")))
    best = results.orderBy("Rank", "Model").first()
    if best is not None:
        if best["Model"] == "knn":
            mdl.save(knn, f"{out_dir}/model/knn")
        else:
            trees[best["Model"]].save(f"{out_dir}/model/{best['Model']}")
    return results.select(
        "Model", F.lit(train.count()).cast("bigint").alias("Train_Size"), F.col("Rows").alias("Test_Size"), "MAE", "RMSE", "R2", "Rank"
    )


def score_field_readings(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score in-service cells with the saved tuned model (training first when none is given)."""
    if model_dir is None:
        model_dir = new_work_dir(spark, "training")
        train_rul_model(spark, tables_dir, model_dir)
    model = mdl.load(spark, f"{model_dir}/model")
    pred = mdl.transform(model, field_table(spark, tables_dir))
    out = new_work_dir(spark, "field-scores")
    write_stage(pred, out)
    return spark.read.parquet(out)


def _lab_model(spark: SparkSession, tables_dir: str) -> mdl.KnnModel:
    """The fixed-setting model (manhattan, k = 3, distance weights) fitted on all lab cycles."""
    return mdl.fit(lab_table(spark, tables_dir), FEATURES, BEST_METRIC, BEST_K, BEST_WEIGHTS)


def _field_neighbours(spark: SparkSession, tables_dir: str, metric: str, k: int = 5) -> DataFrame:
    model = _lab_model(spark, tables_dir)
    nb = mdl.neighbours(model, field_table(spark, tables_dir), k=k, metric=metric)
    return nb


def _neighbour_report(nb: DataFrame) -> DataFrame:
    return nb.select(
        BATTERY.unit,
        F.col(mdl.RAW_CYCLE).alias(BATTERY.cycle),
        "Neighbour_Rank",
        F.col(f"Neighbour_{BATTERY.unit}").alias("Neighbour_Battery_ID"),
        F.col(f"Neighbour_{mdl.RAW_CYCLE}").alias("Neighbour_Cycle_Number"),
        "Distance",
    )


def knn_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact five nearest lab cycles by Euclidean distance for every field cycle."""
    return _neighbour_report(_field_neighbours(spark, tables_dir, "euclidean"))


def knn_manhattan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact five nearest lab cycles by Manhattan distance for every field cycle."""
    return _neighbour_report(_field_neighbours(spark, tables_dir, "manhattan"))


def _field_predictions(spark: SparkSession, tables_dir: str, weights: str) -> DataFrame:
    from cyclelife.operators.knn import predict_from_neighbours

    nb = _field_neighbours(spark, tables_dir, "manhattan")
    pred = predict_from_neighbours(nb, [BATTERY.unit, mdl.RAW_CYCLE], weights)
    return pred.select(BATTERY.unit, F.col(mdl.RAW_CYCLE).alias(BATTERY.cycle), "Predicted_RUL")


def predict_uniform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean label of the five nearest lab cycles per field cycle."""
    return _field_predictions(spark, tables_dir, "uniform")


def predict_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse-distance weighted label of the five nearest lab cycles per field cycle."""
    return _field_predictions(spark, tables_dir, "distance")


def fit_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the fixed-setting model on all lab cycles and predict every field cycle."""
    return mdl.transform(_lab_model(spark, tables_dir), field_table(spark, tables_dir))


def _field_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    field = field_table(spark, tables_dir)
    pred = mdl.transform(_lab_model(spark, tables_dir), field)
    return ev.residuals(field, pred, KEYS, RUL)


def residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual, predicted and residual RUL per field cycle."""
    return _field_residuals(spark, tables_dir)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and R2 of the fixed-setting model on field cycles."""
    return ev.regression_metrics(_field_residuals(spark, tables_dir))


def parity_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ends of the y = x line of the parity chart."""
    return ev.parity_bounds(_field_residuals(spark, tables_dir))


def latest_field_rul(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted RUL of every field cell at its latest observed cycle."""
    pred = fit_predict(spark, tables_dir)
    return pred.groupBy(BATTERY.unit).agg(
        F.max(BATTERY.cycle).alias("Last_Cycle"),
        F.max_by("Predicted_RUL", BATTERY.cycle).alias("Predicted_RUL"),
    )


def save_load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fixed-setting model, load it in a separate read, and score field cycles."""
    path = new_work_dir(spark, "model")
    mdl.save(_lab_model(spark, tables_dir), path)
    loaded = mdl.load(spark, path)
    return mdl.transform(loaded, field_table(spark, tables_dir))


def preprocess_cycles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage three: writes the labelled cycle table, the unscaled and scaled modelling tables
    and the missing counts per modelling column; returns the labelled cycle table."""
    out_dir = out_dir or new_work_dir(spark, "preprocessing")
    labelled = materialize(cyc.labelled_cycles(lab_readings(spark, tables_dir), DEFAULT_EOL_RATIO))
    table = prep.feature_table(labelled)
    stats = materialize(prep.fit_preprocessing(table, FEATURES))
    write_stage(labelled, f"{out_dir}/labelled_cycles")
    write_stage(table, f"{out_dir}/features_unscaled")
    write_stage(prep.scaled_table(table, stats, FEATURES), f"{out_dir}/features_scaled")
    write_stage(prep.feature_profile(table), f"{out_dir}/feature_profile")
    return spark.read.parquet(f"{out_dir}/labelled_cycles")


def approx_knn_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field predictions of the fixed-setting model from an inverted-file approximate search
    (k-means clusters of the scaled lab cycles, two probed clusters per query)."""
    from cyclelife.operators.approx_knn import approx_predict

    model = _lab_model(spark, tables_dir)
    q = mdl.scale_queries(model, field_table(spark, tables_dir))
    key = [BATTERY.unit, mdl.RAW_CYCLE]
    pred = approx_predict(q, model.train, FEATURES, BEST_K, BEST_WEIGHTS, key, key, RUL, BEST_METRIC)
    return pred.select(BATTERY.unit, F.col(mdl.RAW_CYCLE).alias(BATTERY.cycle), "Predicted_RUL")


def approx_knn_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the approximate search finds the exact neighbours: per field cycle, the share
    of its exact k nearest lab cycles (manhattan, k = 3) that the inverted-file search returns,
    and whether both searches give the same prediction. One row per field cycle."""
    from cyclelife.operators.approx_knn import approx_neighbours
    from cyclelife.operators.knn import nearest_neighbours, predict_from_neighbours

    model = _lab_model(spark, tables_dir)
    q = materialize(mdl.scale_queries(model, field_table(spark, tables_dir)))
    key = [BATTERY.unit, mdl.RAW_CYCLE]
    nkey = [f"Neighbour_{c}" for c in key]
    exact = nearest_neighbours(q, model.train, FEATURES, BEST_K, key, key, RUL, [BEST_METRIC])
    approx = approx_neighbours(q, model.train, FEATURES, BEST_K, key, key, RUL, BEST_METRIC)
    found = exact.select(*key, *nkey).join(approx.select(*key, *nkey), [*key, *nkey], "left_semi")
    recall = found.groupBy(*key).agg((F.count(F.lit(1)) / F.lit(float(BEST_K))).alias("Recall"))
    pe = predict_from_neighbours(exact, key, BEST_WEIGHTS).withColumnRenamed("Predicted_RUL", "Exact_RUL")
    pa = predict_from_neighbours(approx, key, BEST_WEIGHTS).withColumnRenamed("Predicted_RUL", "Approx_RUL")
    return (
        pe.join(pa, key)
        .join(recall, key, "left")
        .select(
            BATTERY.unit,
            F.col(mdl.RAW_CYCLE).alias(BATTERY.cycle),
            F.coalesce(F.col("Recall"), F.lit(0.0)).alias("Recall"),
            "Exact_RUL",
            "Approx_RUL",
        )
    )
