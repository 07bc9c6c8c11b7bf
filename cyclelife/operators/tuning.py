"""Grid search of the kNN regressor as one Spark plan.

Instead of fitting every candidate on every fold (160 fits), the training rows are exploded
over the folds they fit, preprocessing is fitted per fold, and one exact neighbour ranking of
depth max(k) is computed per fold and metric. Running sums over the neighbour rank then hold,
at rank k, everything both weightings need, so every (metric, k, weights) candidate is scored
from the same ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelife.operators.knn import nearest_neighbours
from cyclelife.operators.prepare import apply_preprocessing, fit_preprocessing
from cyclelife.session import materialize
from cyclelife.sources import snapshots as snap
from cyclelife.spec import BATTERY, LEADERBOARD_ROWS, N_FOLDS, RUL, ReadingSpec

CV_FOLD = "Fold"
RAW_CYCLE = "Raw_Cycle_Number"


def fold_rows(train: DataFrame, folds: int | Column = N_FOLDS) -> tuple[DataFrame, DataFrame]:
    """(fitting rows, validation rows), both tagged with the fold ``_cv`` they serve.

    A training row fits every fold but its own and validates its own fold. The number of folds may be a
    column of ``train``.
    """
    fit_rows = train.withColumn(
        "_cv",
        F.explode(F.filter(F.sequence(F.lit(1), F.lit(folds)).cast("array<bigint>"), lambda f: f != F.col(CV_FOLD))),
    )
    val_rows = train.withColumn("_cv", F.col(CV_FOLD))
    return fit_rows, val_rows


def fold_preprocessing_stats(
    train: DataFrame, features: Sequence[str], folds: int | Column = N_FOLDS, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Median, Mean and Scale per (group, Fold, Feature), each fitted on the group's rows outside that fold."""
    fit_rows, _ = fold_rows(train, folds)
    stats = fit_preprocessing(fit_rows, features, [*group_cols, "_cv"])
    return materialize(stats).select(*group_cols, F.col("_cv").alias(CV_FOLD), "Feature", "Median", "Mean", "Scale")


def cv_neighbours(
    train: DataFrame,
    features: Sequence[str],
    max_k: int,
    metrics: Sequence[str],
    stats: DataFrame | None = None,
    spec: ReadingSpec = BATTERY,
    label: str = RUL,
    folds: int | Column = N_FOLDS,
    only_folds: Sequence[int] | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """For every validation row of every fold (or of ``only_folds``): its ``max_k`` nearest
    fitting rows per metric, after that fold's own median fill and scaling. With ``group_cols``, rows
    meet only within their group; ``folds`` may then be an expression over these columns."""
    feats, groups = list(features), list(group_cols)
    keyed = train.select(*groups, spec.unit, F.col(spec.cycle).alias(RAW_CYCLE), *feats, label, CV_FOLD)
    fit_rows, val_rows = fold_rows(keyed, folds)
    if only_folds is not None:
        wanted = F.col("_cv").isin(*[int(f) for f in only_folds])
        fit_rows, val_rows = fit_rows.where(wanted), val_rows.where(wanted)
    if stats is None:
        stats = fold_preprocessing_stats(keyed, feats, folds, groups)
    st = stats.withColumnRenamed(CV_FOLD, "_cv")
    fit_scaled = apply_preprocessing(fit_rows, st, feats, [*groups, "_cv"])
    val_scaled = apply_preprocessing(val_rows, st, feats, [*groups, "_cv"]).withColumnRenamed(label, "_actual")
    return nearest_neighbours(
        val_scaled,
        fit_scaled,
        feats,
        max_k,
        query_key=[spec.unit, RAW_CYCLE, "_actual"],
        train_key=[spec.unit, RAW_CYCLE],
        label=label,
        metrics=metrics,
        part_cols=[*groups, "_cv"],
    )


def score_candidates(
    nb: DataFrame,
    grid: DataFrame,
    folds: int | Column = N_FOLDS,
    extra_keys: Sequence[str] = (),
    spec: ReadingSpec = BATTERY,
) -> DataFrame:
    """RMSE per (grid_index, Fold) from the fold neighbour rankings.

    A candidate whose k exceeds the fold's fitting rows has no rank-k row and scores NULL.
    ``extra_keys`` (such as an EOL ratio that changes the labels) score several label sets
    from the same ranking; they must then be columns of ``grid`` as well.
    """
    ek = list(extra_keys)
    # The same keys as the neighbour ranking's window, so its partitioning is reused.
    key = [*ek, "_cv", spec.unit, RAW_CYCLE, "_actual", "metric"]
    upto = Window.partitionBy(*key).orderBy("Neighbour_Rank").rowsBetween(Window.unboundedPreceding, 0)
    y = F.col("Neighbour_Label").cast("double")
    d = F.col("Distance")
    sums = nb.select(
        *key, "Neighbour_Rank",
        F.sum(y).over(upto).alias("_sy"),
        F.sum(F.when(d == 0, 1).otherwise(0)).over(upto).alias("_nz"),
        F.sum(F.when(d == 0, y).otherwise(0.0)).over(upto).alias("_szy"),
        F.sum(F.when(d > 0, y / d).otherwise(0.0)).over(upto).alias("_swy"),
        F.sum(F.when(d > 0, 1.0 / d).otherwise(0.0)).over(upto).alias("_sw"),
    )
    # The search grid is a small fixed table of candidates, unless every group has its own.
    cand = (F.broadcast if isinstance(folds, int) else lambda own: own)(
        grid.select(*[F.col(k).alias(f"_g{k}") for k in ek], "grid_index", F.col("metric").alias("_gm"), "n_neighbors", "weights")
    )
    cond = (F.col("metric") == F.col("_gm")) & (F.col("Neighbour_Rank") == F.col("n_neighbors"))
    for k in ek:
        cond = cond & (F.col(k) == F.col(f"_g{k}"))
    at_k = sums.join(cand, cond)
    pred = F.when(
        F.col("weights") == "uniform", F.col("_sy") / F.col("Neighbour_Rank")
    ).otherwise(
        F.when(F.col("_nz") > 0, F.col("_szy") / F.col("_nz")).otherwise(F.col("_swy") / F.col("_sw"))
    )
    err = F.col("_actual").cast("double") - pred
    scores = at_k.groupBy(*ek, "grid_index", F.col("_cv").alias(CV_FOLD)).agg(F.sqrt(F.avg(err * err)).alias("RMSE"))
    every = grid.select(
        *ek, "grid_index", "metric", "n_neighbors", "weights",
        F.explode(F.sequence(F.lit(1), F.lit(folds)).cast("array<bigint>")).alias(CV_FOLD),
    )
    return every.join(scores, [*ek, "grid_index", CV_FOLD], "left").select(
        *ek, "grid_index", CV_FOLD, "metric", "n_neighbors", "weights", "RMSE"
    )


def cv_results(fold_scores: DataFrame, folds: int = N_FOLDS) -> DataFrame:
    """Per candidate: CV_RMSE (mean of its fold RMSEs, NULL if any is NULL), the sklearn-style
    mean_test_score = -CV_RMSE, and Rank = 1 + candidates with a strictly smaller CV_RMSE."""
    per = fold_scores.groupBy("grid_index", "metric", "n_neighbors", "weights").agg(
        F.when(F.count("RMSE") == folds, F.avg("RMSE")).alias("CV_RMSE")
    )
    # One row per grid candidate: this ranking window is bounded by the grid size.
    w = Window.orderBy(F.col("CV_RMSE").asc_nulls_last())
    return per.select(
        "grid_index", "metric", "n_neighbors", "weights",
        (-F.col("CV_RMSE")).alias("mean_test_score"),
        "CV_RMSE",
        F.rank().over(w).cast("bigint").alias("Rank"),
    )


def leaderboard(results: DataFrame, rows: int = LEADERBOARD_ROWS) -> DataFrame:
    """The ``rows`` best candidates by Rank, then grid order."""
    return results.orderBy("Rank", "grid_index").limit(rows)


def best_candidate(results: DataFrame) -> DataFrame:
    """The candidate with the smallest non-NULL CV_RMSE, ties to the smallest grid_index,
    with ``Best_Params`` rendering it in the model's parameter notation."""
    best = results.where(F.col("CV_RMSE").isNotNull()).orderBy("CV_RMSE", "grid_index").limit(1)
    rendered = F.format_string(
        "{'knn__metric': '%s', 'knn__n_neighbors': %d, 'knn__weights': '%s'}",
        F.col("metric"), F.col("n_neighbors"), F.col("weights"),
    )
    return best.select("grid_index", "metric", "n_neighbors", "weights", "CV_RMSE", rendered.alias("Best_Params"))


def resumable_fold_scores(
    train: DataFrame,
    features: Sequence[str],
    grid: DataFrame,
    out_dir: str,
    spec: ReadingSpec = BATTERY,
    label: str = RUL,
    folds: int = N_FOLDS,
) -> DataFrame:
    """Grid search that survives a stop: fold by fold, the scores of all candidates are written
    under ``out_dir`` before the next fold starts.

    A rerun with the same ``train`` and ``out_dir`` reuses the saved fold statistics and computes
    only the (candidate, fold) pairs without a saved score. A candidate is known by its setting, so
    the grid may grow or be renumbered between runs. Returns the full (grid_index, Fold) table.
    """
    spark = train.sparkSession
    feats = list(features)
    stats_root, scores_root = f"{out_dir}/fold_stats", f"{out_dir}/scores"
    stats = snap.read_latest(spark, stats_root)
    if stats is None:
        keyed = train.select(spec.unit, F.col(spec.cycle).alias(RAW_CYCLE), *feats, label, CV_FOLD)
        snap.write_version(fold_preprocessing_stats(keyed, feats, folds), stats_root, 0)
        stats = snap.read_latest(spark, stats_root)
    setting = ["metric", "n_neighbors", "weights", CV_FOLD]
    every = grid.select(
        "grid_index", "metric", "n_neighbors", "weights",
        F.explode(F.sequence(F.lit(1), F.lit(folds)).cast("array<bigint>")).alias(CV_FOLD),
    )

    def saved() -> DataFrame | None:
        done = [snap.version_path(scores_root, v) for v in snap.versions(spark, scores_root)]
        return spark.read.parquet(*done).select(*setting, "RMSE").dropDuplicates(setting) if done else None

    before = saved()
    missing = materialize(every if before is None else every.join(before, setting, "left_anti"))
    # One row per fold, whatever the size of the grid.
    todo = missing.groupBy(CV_FOLD).agg(F.max("n_neighbors").alias("k"), F.collect_set("metric").alias("metrics"))
    for fold, max_k, metrics in sorted(tuple(r) for r in todo.collect()):
        candidates = missing.where(F.col(CV_FOLD) == fold).drop(CV_FOLD)
        nb = materialize(cv_neighbours(train, feats, max_k, sorted(metrics), stats, spec, label, folds, [fold]))
        scores = score_candidates(nb, candidates, folds).where(F.col(CV_FOLD) == fold)
        snap.write_version(scores, scores_root, snap.next_version(spark, scores_root))
    scores = saved()
    if scores is None:
        return every.withColumn("RMSE", F.lit(None).cast("double"))
    return every.join(scores, setting, "left").select(
        "grid_index", CV_FOLD, "metric", "n_neighbors", "weights", "RMSE"
    )
