"""Hold-out evaluation: residuals, error metrics and the parity-chart bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def residuals(actual: DataFrame, predicted: DataFrame, keys: list[str], label: str) -> DataFrame:
    """keys, Actual_RUL, Predicted_RUL and Residual = actual - predicted."""
    a = actual.select(*keys, F.col(label).alias("Actual_RUL"))
    return a.join(predicted, keys).select(
        *keys,
        "Actual_RUL",
        "Predicted_RUL",
        (F.col("Actual_RUL") - F.col("Predicted_RUL")).alias("Residual"),
    )


def r2_expr(sse, sst, n):
    """R^2 = 1 - SSE/SST; with SST 0 it is 1 for a perfect fit and 0 otherwise; NULL below 2 rows."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def grouped_metrics(res: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows, MAE, RMSE and R2 over each group of a residuals table."""
    e = F.col("Residual")
    y = F.col("Actual_RUL").cast("double")
    agg = res.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.avg(F.abs(e)).alias("MAE"),
        F.sqrt(F.avg(e * e)).alias("RMSE"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
    )
    return agg.select(
        *group_cols, F.col("Rows").cast("bigint"), "MAE", "RMSE",
        r2_expr(F.col("_sse"), F.col("_sst"), F.col("Rows")).alias("R2"),
    )


def regression_metrics(res: DataFrame) -> DataFrame:
    """One row: Rows, MAE, RMSE and R2 over a residuals table."""
    return grouped_metrics(res)


def parity_bounds(res: DataFrame) -> DataFrame:
    """One row: the smallest and largest of all actual and predicted values."""
    a = F.col("Actual_RUL").cast("double")
    p = F.col("Predicted_RUL")
    return res.agg(
        F.least(F.min(a), F.min(p)).alias("Low"), F.greatest(F.max(a), F.max(p)).alias("High")
    )
