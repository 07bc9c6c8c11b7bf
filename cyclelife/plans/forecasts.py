"""How far forecasts can be trusted: for batteries that the model has never seen, and replayed over the past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelife.operators import cycles as cyc
from cyclelife.operators import prepare as prep
from cyclelife.operators import tuning as tun
from cyclelife.operators.cycle_states import cycle_states, features_from_states
from cyclelife.operators.knn import nearest_neighbours, predict_from_neighbours
from cyclelife.operators.knn_blocks import without
from cyclelife.operators.split import numbered
from cyclelife.session import materialize, new_work_dir
from cyclelife.sources.readings import conform_readings
from cyclelife.sources.stage import write_stage
from cyclelife.sources.tables import load_table
from cyclelife.plans.model import FEATURES, KEYS, lab_table
from cyclelife.spec import BATTERY, BEST_K, BEST_METRIC, BEST_WEIGHTS, DEFAULT_EOL_RATIO, N_FOLDS, NORMALIZED_CYCLE, RUL

RECEIVED = "Received_At"
RAW = tun.RAW_CYCLE
#: What is known of a cell in service: the last cycle of its life is not, nor a position relative to it.
FORECAST_FEATURES = [f for f in FEATURES if f != NORMALIZED_CYCLE]


def battery_folds(table: DataFrame) -> DataFrame:
    """Each battery's fold: batteries are dealt to the folds in the order of their keys."""
    return materialize(numbered(table, BATTERY.unit).select(BATTERY.unit, (F.col("_number") % N_FOLDS + 1).alias(tun.CV_FOLD)))


def unseen_battery_errors(
    table: DataFrame, folds: DataFrame, metrics: list[str], features: list[str] = FEATURES
) -> DataFrame:
    """metric, unit, cycle, actual, prediction and residual of every cycle, each predicted from the
    batteries of the other folds. Without other batteries there are no rows."""
    dealt = cyc.join_units(table, folds)
    near = tun.cv_neighbours(dealt, features, BEST_K, metrics)
    predicted = predict_from_neighbours(near, ["metric", BATTERY.unit, RAW, "_actual"], BEST_WEIGHTS)
    return predicted.select(
        "metric", BATTERY.unit, F.col(RAW).alias(BATTERY.cycle), F.col("_actual").alias("Actual_RUL"), "Predicted_RUL",
        (F.col("_actual") - F.col("Predicted_RUL")).alias("Residual"),
    )


def unseen_battery_accuracy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Errors per battery when all its cycles are kept out of the training rows.

    The prediction of every battery cycle is written under ``out_dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "unseen-batteries")
    table = lab_table(spark, tables_dir)
    folds = battery_folds(table)
    write_stage(unseen_battery_errors(table, folds, [BEST_METRIC]).drop("metric"), f"{out_dir}/predictions")
    error = F.col("Residual")
    errors = spark.read.parquet(f"{out_dir}/predictions").groupBy(BATTERY.unit).agg(
        F.avg(F.abs(error)).alias("MAE"), F.sqrt(F.avg(error * error)).alias("RMSE"), F.avg(error).alias("Mean_Residual")
    )
    cycles = table.groupBy(BATTERY.unit).agg(F.count(F.lit(1)).alias("Cycles"))
    return folds.join(cycles, BATTERY.unit).join(errors, BATTERY.unit, "left").select(
        BATTERY.unit, tun.CV_FOLD, "Cycles", "MAE", "RMSE", "Mean_Residual"
    )


def feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error on unseen batteries without each feature, largest first; features above ``none`` help.

    All distances come from one pass over the pairs of rows.
    """
    table = lab_table(spark, tables_dir)
    names = {BEST_METRIC: "none"} | {without(BEST_METRIC, f): f for f in FEATURES}
    error = F.col("Residual")
    errors = unseen_battery_errors(table, battery_folds(table), list(names)).groupBy("metric").agg(
        F.avg(F.abs(error)).alias("MAE"), F.sqrt(F.avg(error * error)).alias("RMSE")
    )
    every = spark.createDataFrame(list(names.items()), "metric string, Left_Out string")
    return every.join(errors, "metric", "left").select("Left_Out", "MAE", "RMSE").orderBy(F.desc("RMSE"), "Left_Out")


def month_starts(first: int, last: int) -> list[int]:
    """The first of every month, 00:00 UTC, after ``first`` and not after ``last``, all in microseconds."""
    start = dt.datetime.fromtimestamp(first // 1_000_000, dt.UTC)
    found, year, month = [], start.year, start.month
    while True:
        year, month = (year, month + 1) if month < 12 else (year + 1, 1)
        at = int(dt.datetime(year, month, 1, tzinfo=dt.UTC).timestamp()) * 1_000_000
        if at > last:
            return found
        found.append(at)


def backtest(readings: DataFrame, out_dir: str) -> DataFrame:
    """For every month start: the remaining life of each working battery, forecast from what was known then.

    Readings are scanned once, into states of the cycles that became known in the same month. The table as
    known at a date adds up the states until then. One more, of everything, tells what happened. The mean
    absolute error of each date is written under ``out_dir``.
    """
    spark = readings.sparkSession
    at = F.unix_micros(RECEIVED)
    first, last = readings.agg(F.min(at), F.max(at)).first()
    # One entry for each month of the history.
    dates = month_starts(first, last) if first is not None else []
    whole = len(dates)
    known = F.coalesce(F.size(F.filter(F.array(*[F.lit(d) for d in dates]).cast("array<bigint>"), lambda d: d <= at)), F.lit(whole))
    known = F.when(F.col(RECEIVED).isNull(), whole).otherwise(known)
    states = materialize(cycle_states(readings.withColumn("_known", known), ["_known"]))
    seen = states.withColumn("_view", F.explode(F.sequence(F.col("_known"), F.lit(whole))))
    # Batteries as known at different dates are labelled apart.
    features = features_from_states(seen, ["_view"])
    features = materialize(features.withColumn(BATTERY.unit, F.concat(F.col("_view").cast("string"), F.lit("|"), F.col(BATTERY.unit))))
    ends = materialize(cyc.unit_end_of_life(features))
    reached = ends.where("Reached").select(BATTERY.unit)
    labelled = materialize(cyc.label_cycles(features, DEFAULT_EOL_RATIO).where(F.col("_view") < whole))
    raw = labelled.withColumn(RAW, F.col(BATTERY.cycle)).select("_view", BATTERY.unit, RAW, *FORECAST_FEATURES, RUL)

    train = materialize(raw.join(reached, BATTERY.unit, "left_semi"))
    working = raw.join(reached, BATTERY.unit, "left_anti")
    latest = materialize(working.groupBy("_view", BATTERY.unit).agg(F.max_by(F.struct(RAW, *FORECAST_FEATURES), RAW).alias("_last")).select(
        "_view", BATTERY.unit, "_last.*"
    ))
    stats = materialize(prep.fit_preprocessing(train, FORECAST_FEATURES, ["_view"]))
    near = nearest_neighbours(
        prep.apply_preprocessing(latest, stats, FORECAST_FEATURES, ["_view"]),
        prep.apply_preprocessing(train, stats, FORECAST_FEATURES, ["_view"]),
        FORECAST_FEATURES, BEST_K, [BATTERY.unit], [BATTERY.unit, RAW], RUL, [BEST_METRIC], ["_view"],
    )
    predicted = predict_from_neighbours(near, [BATTERY.unit], BEST_WEIGHTS)
    # One row for each date.
    trained = train.groupBy("_view").agg(F.count_distinct(BATTERY.unit).alias("Training_Batteries"))

    def battery(column: str = BATTERY.unit):
        return F.col(column).substr(F.locate("|", F.col(column)) + 1, F.length(column))

    happened = ends.where(F.col(BATTERY.unit).startswith(f"{whole}|") & F.col("Reached")).select(
        battery().alias("_battery"), F.col("EOL_Cycle").alias("_end")
    )
    date = F.element_at(F.array(*[F.lit(d) for d in dates]).cast("array<bigint>"), F.col("_view") + 1)
    result = (
        latest.join(predicted, BATTERY.unit, "left").join(F.broadcast(trained), "_view", "left")
        .withColumn("_battery", battery()).join(happened, "_battery", "left")
        .select(
            F.timestamp_micros(date).alias("As_Of"), F.col("_battery").alias(BATTERY.unit), F.col(RAW).alias("Last_Cycle"),
            F.coalesce("Training_Batteries", F.lit(0)).cast("bigint").alias("Training_Batteries"), "Predicted_RUL",
            F.when(F.col("_end").isNotNull(), F.greatest(F.col("_end") - F.col(RAW), F.lit(0))).cast("bigint").alias("Actual_RUL"),
        )
    )
    write_stage(result, f"{out_dir}/forecasts")
    result = spark.read.parquet(f"{out_dir}/forecasts")
    error = F.abs(F.col("Actual_RUL") - F.col("Predicted_RUL"))
    write_stage(result.groupBy("As_Of").agg(F.avg(error).alias("MAE"), F.count(error).alias("Compared")), f"{out_dir}/errors")
    return result


def rul_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lab's past month by month: forecasts of working batteries beside what happened to them."""
    table = load_table(spark, tables_dir, "readings")
    return backtest(conform_readings(table), out_dir or new_work_dir(spark, "backtest"))
