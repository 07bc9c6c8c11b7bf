"""Forecast quality: unseen batteries, left-out features and the replay of the past.

The readings are made up for the tests.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cyclelife.operators import cycles as cyc
from cyclelife.operators import model as mdl
from cyclelife.operators.cycle_states import cycle_states, features_from_states
from cyclelife.operators.knn_blocks import without
from cyclelife.plans import forecasts
from cyclelife.plans.model import FEATURES, KEYS, lab_table
from tests.helpers import assert_same

SCHEMA = ("Battery_ID string, Cycle_Number long, Time_Seconds double, Voltage_V double, Current_A double, "
          "Temperature_C double, Capacity_Ah double, Received_At timestamp")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw = random.Random(8)
    start = dt.datetime(2026, 1, 10, tzinfo=dt.UTC)
    rows = []
    for b in range(7):
        fade = 0.01 + 0.004 * b
        for cycle in range(1, 31 + b):
            capacity = None if draw.random() < 0.05 else 2.0 - fade * cycle + draw.gauss(0, 0.002)
            for second in range(draw.choice([1, 3, 4])):
                late = dt.timedelta(days=draw.choice([0] * 9 + [40]))
                received = None if draw.random() < 0.02 else start + dt.timedelta(days=4 * cycle + b) + late
                rows.append((f"B{b}", cycle, 60.0 * second, draw.gauss(3.7, 0.1), None if draw.random() < 0.1 else -2.0,
                             draw.gauss(24, 2), capacity, received))
    rows.append((None, 1, 0.0, 1.0, 1.0, 1.0, 1.0, start))
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/readings.parquet")
    return folder


def test_unseen_batteries_are_predicted_from_others_only(spark, tables, scratch_dir):
    found = {r["Battery_ID"]: r for r in forecasts.unseen_battery_accuracy(spark, tables, f"{scratch_dir}/out").collect()}
    assert {b: r["Fold"] for b, r in found.items()} == {f"B{i}": i % 5 + 1 for i in range(7)}
    table = lab_table(spark, tables)
    written = spark.read.parquet(f"{scratch_dir}/out/predictions")
    assert written.count() == table.count() == sum(r["Cycles"] for r in found.values())
    for fold in (1, 4):
        own = [b for b, r in found.items() if r["Fold"] == fold]
        model = mdl.fit(table.where(~F.col("Battery_ID").isin(own)), FEATURES, "manhattan", 3, "distance")
        held = table.where(F.col("Battery_ID").isin(own))
        want = mdl.transform(model, held)
        assert_same(written.where(F.col("Battery_ID").isin(own)).select(want.columns).toPandas(), want.toPandas())
        errors = held.select(*KEYS, "RUL_Cycles").join(want, KEYS).selectExpr("Battery_ID", "RUL_Cycles - Predicted_RUL as e").toPandas()
        for b in own:
            e = errors[errors["Battery_ID"] == b]["e"]
            assert math.isclose(found[b]["MAE"], e.abs().mean()) and math.isclose(found[b]["Mean_Residual"], e.mean(), abs_tol=1e-9)
            assert math.isclose(found[b]["RMSE"], math.sqrt((e**2).mean()))


def test_a_single_battery_has_no_errors(spark, tables, scratch_dir):
    one = spark.read.parquet(f"{tables}/readings.parquet").where("Battery_ID = 'B3'")
    one.write.parquet(f"{scratch_dir}/readings.parquet")
    (row,) = forecasts.unseen_battery_accuracy(spark, scratch_dir).collect()
    assert row["Cycles"] == 33 and row["MAE"] is row["RMSE"] is row["Mean_Residual"] is None


def test_leaving_a_feature_out_equals_a_run_without_it(spark, tables):
    found = {r["Left_Out"]: (r["MAE"], r["RMSE"]) for r in forecasts.feature_ablation(spark, tables).collect()}
    assert set(found) == {"none", *FEATURES}
    table = lab_table(spark, tables)
    folds = forecasts.battery_folds(table)
    for feature in ("Cycle_Number", "SOH_Percent", None):
        # A feature without values adds nothing to any distance. The cycle stays as a key.
        metric = without("manhattan", feature) if feature == "Cycle_Number" else "manhattan"
        less = table if feature in (None, "Cycle_Number") else table.withColumn(feature, F.lit(None).cast("double"))
        e = forecasts.unseen_battery_errors(less, folds, [metric]).select("Residual").toPandas()["Residual"]
        mae, rmse = found[feature or "none"]
        assert math.isclose(mae, e.abs().mean(), rel_tol=1e-9) and math.isclose(rmse, math.sqrt((e**2).mean()), rel_tol=1e-9)


def test_states_add_up_to_the_features_of_all_readings(spark, tables):
    readings = spark.read.parquet(f"{tables}/readings.parquet")
    states = cycle_states(readings.withColumn("part", F.month("Received_At")), ["part"])
    want = cyc.cycle_features(readings)
    assert_same(features_from_states(states).select(want.columns).toPandas(), want.toPandas())


def test_backtest_knows_only_what_had_been_received(spark, tables, scratch_dir):
    readings = spark.read.parquet(f"{tables}/readings.parquet")
    found = forecasts.backtest(readings, f"{scratch_dir}/all").toPandas()
    dates = sorted(found["As_Of"].unique())
    ends = {r["Battery_ID"]: r["EOL_Cycle"] for r in cyc.end_of_life(readings).where("Reached").collect()}
    assert len(dates) >= 4 and found["Predicted_RUL"].notna().any() and found["Predicted_RUL"].isna().any()
    for date in dates[::2]:
        known = readings.where(F.unix_micros("Received_At") < int(date.timestamp() * 1e6) if date.tzinfo else F.col("Received_At") < F.lit(date))
        reached = {r["Battery_ID"] for r in cyc.end_of_life(known).where("Reached").collect()}
        labelled = cyc.labelled_cycles(known)
        done = F.col("Battery_ID").isin(*reached) if reached else F.lit(False)
        last = {r["Battery_ID"]: r["last"] for r in labelled.where(~done).groupBy("Battery_ID").agg(F.max("Cycle_Number").alias("last")).collect()}
        rows = {r["Battery_ID"]: r for r in found[found["As_Of"] == date].to_dict("records")}
        assert {b: r["Last_Cycle"] for b, r in rows.items()} == last
        guesses = {}
        if reached:
            model = mdl.fit(labelled.where(done), forecasts.FORECAST_FEATURES, "manhattan", 3, "distance")
            guesses = {(r["Battery_ID"], r["Cycle_Number"]): r["Predicted_RUL"] for r in mdl.transform(model, labelled.where(~done)).collect()}
        for b, row in rows.items():
            assert row["Training_Batteries"] == len(reached)
            want = guesses.get((b, last[b]))
            assert math.isclose(row["Predicted_RUL"], want, rel_tol=1e-9, abs_tol=1e-9) if want is not None else math.isnan(row["Predicted_RUL"])
            assert row["Actual_RUL"] == max(ends[b] - last[b], 0) if b in ends else math.isnan(row["Actual_RUL"])
    assert spark.read.parquet(f"{scratch_dir}/all/errors").count() == len(dates)
    # Without a month start between the first and last reading there is nothing to replay.
    assert forecasts.backtest(readings.where("Received_At < '2026-01-25'"), f"{scratch_dir}/short").count() == 0
