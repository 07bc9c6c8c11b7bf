"""Fleet jobs against SQL and hand-made values. All rows built here are made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclelife.operators import fleet
from cyclelife.operators import model as mdl
from cyclelife.plans import fleet as jobs
from cyclelife.plans.forecasts import FORECAST_FEATURES
from cyclelife.plans.model import field_table, lab_table
from cyclelife.operators import cycles as cyc
from cyclelife.sources.tables import lab_readings
from tests.helpers import assert_same, duck_rows

READINGS = "Battery_ID string, Cycle_Number long, Time_Seconds double, Current_A double, Capacity_Ah double"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["life_by_temperature", "recount_capacity", "field_drift"])
def test_jobs_equal_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    want = duck_rows(getattr(jobs, f"{name.upper()}_SQL"), tables)
    assert_same(getattr(jobs, name)(spark, tables).toPandas(), want)


def test_charge_ignores_repeats_and_averages_currents(spark):
    rows = [("A", 1, 3600.0, -2.0, 1.5), ("A", 1, 0.0, 0.0, 1.5), ("A", 1, 1800.0, -3.0, 1.5), ("A", 1, 1800.0, -1.0, 1.5),
            ("A", 1, 1800.0, -1.0, 1.5), ("A", 1, None, -9.0, 1.5), ("A", 1, 900.0, None, 1.5),
            ("A", 2, 5.0, -1.0, None), (None, 1, 1.0, 1.0, 1.0)]
    found = {r["Cycle_Number"]: r for r in fleet.recounted_capacity(spark.createDataFrame(rows, READINGS)).collect()}
    assert (found[1]["Samples"], found[1]["Recounted_Ah"], found[1]["Deviation_Percent"]) == (3, 1.5, 0.0)
    assert (found[2]["Samples"], found[2]["Recounted_Ah"], found[2]["Capacity_Ah"]) == (1, None, None)


def test_median_between_two_steps(spark):
    values = {"a": [19.0, 24.0], "b": [5.0, 38.0], "c": [-1.0], "d": [21.0, 22.0, 47.0], "e": [None], "f": [8.0, 9.0, 10.0, 11.0]}
    rows = [(u, v) for u, vs in values.items() for v in vs]
    found = dict(map(tuple, fleet.median_bands(spark.createDataFrame(rows, "u string, t double"), "u", "t").collect()))
    assert found == {"a": 20, "b": 20, "c": -10, "d": 20, "f": 0}


def test_survival_counts_working_batteries(spark):
    ends = [("a", 2.0, 10, True), ("b", 2.0, 10, False), ("c", 2.0, 20, True), ("d", 2.0, 30, False), ("e", 0.0, 5, True), ("f", None, 5, False)]
    table = spark.createDataFrame(ends, "Battery_ID string, Initial_Capacity_Ah double, EOL_Cycle long, Reached boolean")
    bands = spark.createDataFrame([(u, 20) for u in "abcdef"], "Battery_ID string, Temperature_Band long")
    survival = fleet.survival_by_band(table, bands)
    assert sorted(map(tuple, survival.collect())) == [(20, 10, 4, 1, 0.75), (20, 20, 2, 1, 0.375), (20, 30, 1, 0, 0.375)]
    assert [tuple(r) for r in fleet.median_lives(survival).collect()] == [(20, 20)]


def test_drift_of_equal_and_of_separate_tables(spark):
    frame = lambda xs: spark.createDataFrame([(x, None) for x in xs], "x double, y double")
    def drift(a, b):
        return {r["Feature"]: tuple(r)[1:] for r in fleet.distribution_drift(frame(a), frame(b), ["x", "y"]).collect()}
    assert drift([1.0, 2.0, None, 4.0], [4.0, 1.0, 2.0, None])["x"] == (25.0, 25.0, 0.0, 0.0)
    assert drift([1.0, 2.0], [3.0, 4.0]) == {"x": (0.0, 0.0, 1.0, 100.0), "y": (100.0, 100.0, None, None)}
    assert drift([], [3.0])["x"] == (None, 0.0, None, None)


def test_pace_of_cells(spark):
    day = lambda n: None if n is None else dt.datetime(2026, 3, 1) + dt.timedelta(days=n)
    rows = [("a", 1, day(0)), ("a", 1, day(9)), ("a", 5, day(2)), ("a", 9, None), ("b", 1, day(3)), ("c", 1, day(3)), ("c", 2, day(1))]
    table = spark.createDataFrame(rows, "Battery_ID string, Cycle_Number long, Received_At timestamp")
    found = {r[0]: tuple(r)[1:] for r in fleet.cycling_pace(table).collect()}
    assert found == {"a": (9, day(9), 0.5), "b": (1, day(3), None), "c": (2, day(3), None)}


def test_replacement_plan_predicts_from_ended_batteries(spark, small_tables, scratch_dir):
    plan = {r["Battery_ID"]: r for r in jobs.replacement_plan(spark, small_tables).collect()}
    reached = cyc.end_of_life(lab_readings(spark, small_tables)).where("Reached").select("Battery_ID")
    train = lab_table(spark, small_tables).join(reached, "Battery_ID", "left_semi")
    cells = field_table(spark, small_tables)
    want = mdl.transform(mdl.fit(train, FORECAST_FEATURES, "manhattan", 3, "distance"), cells)
    last = want.groupBy("Battery_ID").agg(F.max_by("Predicted_RUL", "Cycle_Number")).collect()
    assert len(last) == len(plan) > 0
    for battery, predicted in last:
        row = plan[battery]
        assert row["Predicted_RUL"] == 0 or abs(row["Predicted_RUL"] - predicted) < 1e-9
        if row["Days_Left"] is not None:
            assert row["Days_Left"] == row["Predicted_RUL"] * row["Days_Per_Cycle"]
    for table in ("readings", "field_readings"):
        rows = spark.read.parquet(f"{small_tables}/{table}.parquet")
        (rows.limit(0) if table == "readings" else rows).write.parquet(f"{scratch_dir}/{table}.parquet")
    alone = jobs.replacement_plan(spark, scratch_dir).collect()
    assert {r["Predicted_RUL"] for r in alone} <= {None, 0.0} and len(alone) == len(plan)
    assert {(r["Lower_RUL"], r["Upper_RUL"]) for r in jobs.rul_ranges(spark, scratch_dir).collect()} <= {(None, None), (0.0, 0.0)}


def test_ranges_equal_percentiles_of_similar_errors(spark, data_root, scratch_dir):
    # The smallest tables have a single battery that reached its end, so nothing to learn errors from.
    found = jobs.rul_ranges(spark, os.path.join(data_root, "sf0.01"), scratch_dir).collect()
    errors = spark.read.parquet(f"{scratch_dir}/predictions").toPandas()
    errors = errors[errors["Actual_RUL"] > 0]
    assert len(found) > 0 and len(errors) > 0 and np.allclose(errors["Actual_RUL"] - errors["Predicted_RUL"], errors["Residual"])
    for row in found:
        p = row["Predicted_RUL"]
        if row["Similar_Rows"] is None:
            assert (p, row["Lower_RUL"], row["Upper_RUL"]) == (0, 0, 0)
            continue
        near = errors[(errors["Predicted_RUL"].round(6) - round(p, 6)).abs() <= 20 + 1e-9]
        assert row["Similar_Rows"] == len(near)
        want = np.maximum(0, p + np.percentile((near if len(near) >= 20 else errors)["Residual"], [5, 95]))
        assert np.allclose([row["Lower_RUL"], row["Upper_RUL"]], want)


def test_range_of_few_similar_errors_comes_from_all(spark):
    errors = spark.createDataFrame([(float(q), float(q % 7)) for q in range(100)], "Predicted_RUL double, Residual double")
    asked = spark.createDataFrame([(1, 50.0), (2, 500.0), (3, None)], "cell long, Predicted_RUL double")
    found = {r["cell"]: tuple(r)[2:] for r in fleet.error_ranges(asked, errors).collect()}
    every = np.percentile([q % 7 for q in range(100)], [5, 95])
    near = np.percentile([q % 7 for q in range(30, 71)], [5, 95])
    assert found == {1: (41, *(50 + near)), 2: (0, *(500 + every)), 3: (None, None, None)}
    assert {tuple(r)[2:] for r in fleet.error_ranges(asked, errors.where("false")).collect()} == {(None, None, None)}
