"""Whole modelling sessions for many small tables at once.

Each group (such as one uploaded file) is split, searched, refitted and tested on its own rows only,
but all groups share one plan: rows carry their group, statistics are fitted for each group and fold, and
neighbours are looked up within them. So thousands of small files cost a few jobs, not thousands, and one
that is too small to model only gets an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cyclelife.operators import evaluate as ev
from cyclelife.operators import tuning as tun
from cyclelife.operators.knn import nearest_neighbours, predict_from_neighbours
from cyclelife.operators.model import RAW_CYCLE, KnnModel
from cyclelife.operators.prepare import apply_preprocessing, fit_preprocessing
from cyclelife.operators.split import split_and_fold
from cyclelife.session import materialize
from cyclelife.spec import BATTERY, N_FOLDS, RUL, SEED, TEST_SHARE, ReadingSpec

_M = "_m"
SETTING = ["grid_index", "metric", "n_neighbors", "weights"]


@dataclass
class ModelRuns:
    """What the sessions leave behind, each table keyed by group.

    ``summary`` has one row for each group, ``predictions`` one for each test row. ``stats``, ``train`` and
    ``params`` hold the refitted models.
    """

    summary: DataFrame
    predictions: DataFrame
    stats: DataFrame
    train: DataFrame
    params: DataFrame


def candidates(sizes: DataFrame, settings: Sequence[Row], group: str) -> DataFrame:
    """The settings that each group can try: those with fewer neighbours than it has training rows.

    If there are none, a single neighbour is tried with each metric and weighting of the grid. ``sizes`` has
    the number of training rows as ``_m``; groups with fewer than two get no candidate.
    """
    first = {(r["metric"], r["weights"]): r["grid_index"] for r in sorted(settings, key=lambda r: -r["grid_index"])}

    def options(rows: list[tuple]) -> Column:
        return F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(SETTING, row, strict=True)]) for row in rows])

    allowed = F.filter(options([tuple(r[c] for c in SETTING) for r in settings]), lambda c: c["n_neighbors"] < F.col(_M))
    single = options([(i, metric, 1, weights) for (metric, weights), i in first.items()])
    chosen = F.explode(F.when(F.size(allowed) > 0, allowed).otherwise(single)).alias("_c")
    return sizes.where(F.col(_M) > 1).select(group, _M, chosen).select(
        group, _M, *[F.col(f"_c.{c}").cast("string" if c in ("metric", "weights") else "bigint").alias(c) for c in SETTING]
    )


def run_models(
    table: DataFrame,
    grid: DataFrame,
    group: str,
    features: Sequence[str],
    spec: ReadingSpec = BATTERY,
    label: str = RUL,
) -> ModelRuns:
    """Split, search, refit and test each group of ``table`` (group, unit, features and label).

    The split, folds, scores and winner follow the same rules as for a single table; a group with fewer
    than five training rows has as many folds as rows. Groups with fewer than two are only counted.
    """
    feats, keys = list(features), [spec.unit, spec.cycle]
    raw = [spec.unit, RAW_CYCLE]
    split = materialize(split_and_fold(table, keys, SEED, TEST_SHARE, N_FOLDS, [group]))
    sizes = materialize(split.groupBy(group).agg(
        F.count(F.lit(1)).alias("Cycle_Rows"), F.count_if(~F.col("Is_Test")).alias(_M), F.count_if("Is_Test").alias("Test_Size")
    ))
    # The search grid is a small table of settings.
    settings = grid.select(*SETTING).collect()
    metrics, deepest = sorted({r["metric"] for r in settings}), max(r["n_neighbors"] for r in settings)
    trained = sizes.where(F.col(_M) > 1).select(group, _M)
    train = split.where(~F.col("Is_Test")).join(trained, group)

    folds = F.least(F.col(_M), F.lit(N_FOLDS))
    near = tun.cv_neighbours(train, feats, deepest, metrics, None, spec, label, folds, None, [group, _M])
    scores = tun.score_candidates(materialize(near), materialize(candidates(sizes, settings, group)), folds, [group, _M], spec)
    tried = scores.groupBy(group, _M, *SETTING).agg(F.when(F.count("RMSE") == folds, F.avg("RMSE")).alias("CV_RMSE"))
    order = F.when(F.col("CV_RMSE").isNotNull(), F.struct("CV_RMSE", "grid_index"))
    best = materialize(tried.groupBy(group).agg(
        F.count(F.lit(1)).alias("Candidates"), F.min_by(F.struct(*SETTING, "CV_RMSE"), order).alias("_best")
    ).select(group, "Candidates", "_best.*"))

    fitted = train.withColumn(RAW_CYCLE, F.col(spec.cycle)).select(group, _M, *raw, *feats, label)
    stats = materialize(fit_preprocessing(fitted, feats, [group, _M]))
    scaled = materialize(apply_preprocessing(fitted, stats, feats, [group, _M]))
    test = split.where("Is_Test").join(trained, group).withColumn(RAW_CYCLE, F.col(spec.cycle))
    queries = apply_preprocessing(test.select(group, _M, *raw, *feats), stats, feats, [group, _M])
    near = nearest_neighbours(queries, scaled, feats, deepest, raw, raw, label, metrics, [group, _M])
    chosen = materialize(near.join(best.select(group, "metric", "n_neighbors", "weights"), [group, "metric"]).where(
        F.col("Neighbour_Rank") <= F.col("n_neighbors")
    ))
    guesses = [
        predict_from_neighbours(chosen.where(F.col("weights") == weights), [group, *raw], weights) for weights in ("uniform", "distance")
    ]
    predicted = guesses[0].unionByName(guesses[1]).withColumnRenamed(RAW_CYCLE, spec.cycle)
    residuals = materialize(ev.residuals(split.where("Is_Test"), predicted, [group, *keys], label))
    summary = sizes.join(best, group, "left").join(ev.grouped_metrics(residuals, [group]).drop("Rows"), group, "left").select(
        group, "Cycle_Rows", F.col(_M).alias("Train_Size"), "Test_Size", F.coalesce("Candidates", F.lit(0)).cast("bigint").alias("Candidates"),
        F.col("metric").alias("Best_Metric"), F.col("n_neighbors").alias("Best_K"), F.col("weights").alias("Best_Weights"),
        "CV_RMSE", "MAE", "RMSE", "R2",
    )
    params = best.select(group, "metric", "n_neighbors", "weights")
    return ModelRuns(summary, residuals, stats.drop(_M), scaled.drop(_M), params)


def save_runs(runs: ModelRuns, path: str, group: str) -> None:
    """Write the models and test predictions under ``path``, sorted by group so that one group's are found fast."""
    for name in ("stats", "train", "params", "predictions"):
        getattr(runs, name).sort(group).write.mode("overwrite").parquet(f"{path}/{name}")


def load_run(spark: SparkSession, path: str, group: str, value, features: Sequence[str], spec: ReadingSpec = BATTERY, label: str = RUL) -> KnnModel:
    """The refitted model of one group, ready to score other rows."""

    def own(name: str) -> DataFrame:
        return spark.read.parquet(f"{path}/{name}").where(F.col(group) == value).drop(group)

    params = own("params").first()
    if params is None:
        raise ValueError(f"no model was fitted for {group} {value}")
    return KnnModel(
        own("stats"), own("train"), list(features), params["metric"], int(params["n_neighbors"]), params["weights"], spec.unit, label
    )
