"""The RUL regressor: median fill, z-scores and exact kNN, fitted on training rows only.

A fitted model is three tables (statistics, scaled training rows, parameters), so it can be
written as Parquet and loaded by a later job without refitting.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelife.operators.knn import nearest_neighbours, predict_from_neighbours
from cyclelife.operators.prepare import apply_preprocessing, fit_preprocessing
from cyclelife.session import materialize
from cyclelife.spec import BATTERY, RUL, ReadingSpec

RAW_CYCLE = "Raw_Cycle_Number"


@dataclass
class KnnModel:
    """A fitted model: per-feature statistics, scaled training rows and kNN settings."""

    stats: DataFrame
    train: DataFrame
    features: list[str]
    metric: str
    k: int
    weights: str
    unit: str = BATTERY.unit
    label: str = RUL

    @property
    def params(self) -> dict:
        return {
            "metric": self.metric,
            "n_neighbors": self.k,
            "weights": self.weights,
            "features": self.features,
            "unit": self.unit,
            "label": self.label,
        }


def _keyed(table: DataFrame, spec: ReadingSpec) -> DataFrame:
    return table.withColumn(RAW_CYCLE, F.col(spec.cycle))


def fit(
    table: DataFrame,
    features: list[str],
    metric: str,
    k: int,
    weights: str,
    spec: ReadingSpec = BATTERY,
    label: str = RUL,
) -> KnnModel:
    """Learn medians, means and scales on ``table`` and keep its scaled rows as neighbours."""
    stats = materialize(fit_preprocessing(table, features))
    keyed = _keyed(table, spec).select(spec.unit, RAW_CYCLE, *features, label)
    train = materialize(apply_preprocessing(keyed, stats, features))
    return KnnModel(stats, train, list(features), metric, k, weights, spec.unit, label)


def scale_queries(model: KnnModel, table: DataFrame, cycle: str = BATTERY.cycle) -> DataFrame:
    """Query rows keyed by unit and raw cycle, features filled and scaled with the model's
    statistics (never refitted on the queries)."""
    keyed = table.withColumn(RAW_CYCLE, F.col(cycle)).select(model.unit, RAW_CYCLE, *model.features)
    return apply_preprocessing(keyed, model.stats, model.features)


def neighbours(model: KnnModel, table: DataFrame, k: int | None = None, metric: str | None = None) -> DataFrame:
    """Ranked neighbours of every query row of ``table`` in the model's training rows."""
    q = scale_queries(model, table)
    return nearest_neighbours(
        q,
        model.train,
        model.features,
        k or model.k,
        query_key=[model.unit, RAW_CYCLE],
        train_key=[model.unit, RAW_CYCLE],
        label=model.label,
        metrics=[metric or model.metric],
    )


def transform(model: KnnModel, table: DataFrame, cycle: str = BATTERY.cycle) -> DataFrame:
    """Predicted RUL per (unit, cycle) of ``table``."""
    nb = neighbours(model, table)
    pred = predict_from_neighbours(nb, [model.unit, RAW_CYCLE], model.weights)
    return pred.select(model.unit, F.col(RAW_CYCLE).alias(cycle), "Predicted_RUL")


def save(model: KnnModel, path: str) -> None:
    """Write statistics, scaled training rows and parameters under ``path`` (replacing)."""
    model.stats.write.mode("overwrite").parquet(f"{path}/stats")
    model.train.write.mode("overwrite").parquet(f"{path}/train")
    spark = model.stats.sparkSession
    spark.createDataFrame([(json.dumps(model.params),)], "params string").write.mode(
        "overwrite"
    ).json(f"{path}/params")


def load(spark: SparkSession, path: str) -> KnnModel:
    """Read a model written by ``save``; nothing is refitted."""
    params = json.loads(spark.read.json(f"{path}/params").first()["params"])
    return KnnModel(
        spark.read.parquet(f"{path}/stats"),
        spark.read.parquet(f"{path}/train"),
        params["features"],
        params["metric"],
        int(params["n_neighbors"]),
        params["weights"],
        params["unit"],
        params["label"],
    )
