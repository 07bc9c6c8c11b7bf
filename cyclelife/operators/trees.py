"""Tree ensembles as regressors, trained by Spark's own machine learning library."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from cyclelife.operators.prepare import collect_stats, fit_preprocessing
from cyclelife.spec import SEED

FOREST = {"numTrees": 60, "maxDepth": 12, "maxBins": 64, "minInstancesPerNode": 2}
BOOSTED = {"maxIter": 40, "maxDepth": 6, "stepSize": 0.2, "maxBins": 64, "minInstancesPerNode": 2}


def fit_trees(train: DataFrame, features: Sequence[str], label: str, seed: int = SEED) -> dict[str, PipelineModel]:
    """A random forest and gradient-boosted trees, which add ``Predicted_RUL`` to any table with the features.

    Missing values are filled with the medians of ``train``, or 0 for a feature without values; the fill is part
    of the model. Settings are fixed, so no row outside ``train`` has a say in them.
    """
    medians = {f: median or 0.0 for f, (median, _, _) in collect_stats(fit_preprocessing(train, features)).items()}
    filled = ", ".join(f"coalesce(cast(`{f}` as double), {medians[f]!r}D) as `_filled_{f}`" for f in features)
    steps = [
        SQLTransformer(statement=f"select *, {filled} from __THIS__"),
        VectorAssembler(inputCols=[f"_filled_{f}" for f in features], outputCol="_features"),
    ]
    columns = {"featuresCol": "_features", "labelCol": label, "predictionCol": "Predicted_RUL", "seed": seed}
    models = {"random_forest": RandomForestRegressor(**columns, **FOREST), "gradient_boosting": GBTRegressor(**columns, **BOOSTED)}
    return {name: Pipeline(stages=[*steps, model]).fit(train) for name, model in models.items()}
