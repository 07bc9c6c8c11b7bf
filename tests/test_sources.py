"""Readers bind by name; stage tables and saved models round-trip exactly."""

import os

import pytest

from cyclelife.operators import cycles as cyc
from cyclelife.operators import model as mdl
from cyclelife.plans import model as jobs
from cyclelife.sources.readings import MissingColumnsError, read_readings
from cyclelife.sources.stage import read_stage, write_and_reload, write_stage
from cyclelife.sources.tables import lab_readings
from cyclelife.spec import BATTERY


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_binds_by_name_and_reads_missing_tokens(spark, scratch_dir):
    path = f"{scratch_dir}/in/readings.csv"
    _write(
        path,
        "Capacity_Ah,Note,Battery_ID,Temperature_C,Cycle_Number,Time_Seconds,Voltage_V,Current_A\n"
        "1.5,first,A,25,1,0,4.1,-2\n"
        "NA,second,A,NaN,1,10,N/A,-2\n",
    )
    rows = read_readings(spark, path, fmt="csv").orderBy("Time_Seconds").collect()
    assert rows[0]["Capacity_Ah"] == 1.5 and rows[0]["Voltage_V"] == 4.1 and rows[0]["Note"] == "first"
    assert rows[1]["Capacity_Ah"] is None and rows[1]["Temperature_C"] is None and rows[1]["Voltage_V"] is None
    assert read_readings(spark, path, fmt="csv").columns[:7] == list(BATTERY.required)


def test_csv_missing_columns_are_listed_sorted(spark, scratch_dir):
    path = f"{scratch_dir}/bad/readings.csv"
    _write(path, "Battery_ID,Cycle_Number,Time_Seconds,Current_A,Temperature_C\nA,1,0,-2,25\n")
    with pytest.raises(MissingColumnsError) as err:
        read_readings(spark, path, fmt="csv")
    assert err.value.missing == ["Capacity_Ah", "Voltage_V"]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_stage_round_trip_keeps_rows_types_and_nulls(spark, small_tables, scratch_dir, fmt):
    table = cyc.labelled_cycles(lab_readings(spark, small_tables))
    path = f"{scratch_dir}/stage-{fmt}"
    write_stage(table, path, fmt)
    back = write_and_reload(table, path, fmt)  # a second write replaces the first
    assert back.schema == table.schema or [f.dataType for f in back.schema] == [f.dataType for f in table.schema]
    assert back.columns == table.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)
    again = read_stage(spark, path, table.schema if fmt == "csv" else None, fmt)
    assert again.count() == table.count()


def test_saved_model_scores_like_the_fitted_one(spark, small_tables, scratch_dir):
    fitted = jobs._lab_model(spark, small_tables)
    field = jobs.field_table(spark, small_tables)
    before = {(r[0], r[1]): r[2] for r in mdl.transform(fitted, field).collect()}
    mdl.save(fitted, f"{scratch_dir}/model")
    loaded = mdl.load(spark, f"{scratch_dir}/model")
    after = {(r[0], r[1]): r[2] for r in mdl.transform(loaded, field).collect()}
    assert before == after and (loaded.metric, loaded.k, loaded.weights) == ("manhattan", 3, "distance")
