"""Per-cycle aggregation and labelling on hand-built edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from cyclelife.operators import cycles as ops
from cyclelife.sources.readings import MissingColumnsError, conform_readings
from cyclelife.spec import BATTERY

SCHEMA = (
    "Battery_ID string, Cycle_Number bigint, Time_Seconds double, Voltage_V double, "
    "Current_A double, Temperature_C double, Capacity_Ah double"
)

# (battery, cycle, time, voltage, capacity); current -2 and temperature 25 on every row.
EDGE_ROWS = [
    ("A", 2, 0.0, 4.0, 2.0), ("A", 2, 10.0, 3.0, 2.0), ("A", 4, 0.0, 4.0, 1.8),
    ("A", 6, 0.0, 4.0, 1.6), ("A", 8, 0.0, 4.0, 1.7),
    ("B", 1, 0.0, 4.0, 2.0), ("B", 2, 0.0, 4.0, 1.9), ("B", 3, 0.0, 4.0, 1.8),
    ("C", 5, 0.0, None, 1.5),
    ("D", 1, 0.0, 4.0, None), ("D", 2, 0.0, 4.0, 2.0), ("D", 3, 0.0, 4.0, 1.0),
    ("E", 1, 0.0, 4.0, 0.0), ("E", 2, 0.0, 4.0, 1.0),
    (None, 1, 0.0, 4.0, 2.0),
]

EXPECTED = {
    # battery: (initial, [SOH], EOL, [RUL], [normalized])
    "A": (2.0, [100, 90, 80, 85], 6, [4, 2, 0, 0], [0, 1 / 3, 2 / 3, 1]),
    "B": (2.0, [100, 95, 90], 3, [2, 1, 0], [0, 0.5, 1]),
    "C": (1.5, [100], 5, [0], [0]),
    "D": (2.0, [None, 100, 50], 3, [2, 1, 0], [0, 0.5, 1]),
    "E": (0.0, [None, None], 1, [0, 0], [0, 1]),
}


@pytest.fixture(scope="module")
def edge_readings(spark):
    rows = [(b, c, t, v, -2.0, 25.0, cap) for b, c, t, v, cap in EDGE_ROWS]
    return spark.createDataFrame(rows, SCHEMA)


def _approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_labelled_edge_cases(edge_readings):
    out = ops.labelled_cycles(edge_readings, 0.80)
    assert out.columns == BATTERY.labelled_columns()
    rows = out.orderBy("Battery_ID", "Cycle_Number").collect()
    assert len(rows) == 13
    for unit, (initial, soh, eol, rul, norm) in EXPECTED.items():
        got = [r for r in rows if r["Battery_ID"] == unit]
        assert all(_approx(r["Initial_Capacity_Ah"], initial) for r in got)
        assert all(_approx(r["SOH_Percent"], s) for r, s in zip(got, soh))
        assert all(r["EOL_Cycle"] == eol for r in got)
        assert [r["RUL_Cycles"] for r in got] == rul
        assert all(_approx(r["Normalized_Cycle"], n) for r, n in zip(got, norm))
    a2 = rows[0]
    assert _approx(a2["Voltage_V_mean"], 3.5) and _approx(a2["Voltage_V_std"], 0.7071067811865476)
    assert all(r["Voltage_V_std"] == 0 for r in rows[1:])
    c5 = [r for r in rows if r["Battery_ID"] == "C"][0]
    assert c5["Voltage_V_mean"] is None and c5["Voltage_V_std"] == 0


def test_end_of_life_reached_flags(edge_readings):
    eol = {r["Battery_ID"]: (r["EOL_Cycle"], r["Reached"]) for r in ops.end_of_life(edge_readings).collect()}
    assert eol == {"A": (6, True), "B": (3, False), "C": (5, False), "D": (3, True), "E": (1, True)}


def test_eol_sensitivity_is_monotone(edge_readings):
    rows = ops.eol_ratio_sensitivity(edge_readings).collect()
    assert len(rows) == 5 * 21
    by_unit = {}
    for r in rows:
        by_unit.setdefault(r["Battery_ID"], []).append((r["EOL_Ratio"], r["EOL_Cycle"], r["Reached"]))
    for seq in by_unit.values():
        seq.sort()
        cycles = [c for _, c, _ in seq]
        reached = [x for _, _, x in seq]
        assert cycles == sorted(cycles, reverse=True)
        assert reached == sorted(reached)


def test_nan_becomes_missing(spark):
    df = spark.createDataFrame(
        [("X", 1, 0.0, float("nan"), -1.0, 20.0, 1.0), ("X", 1, 1.0, 3.0, -1.0, 20.0, float("nan"))], SCHEMA
    )
    row = ops.cycle_features(conform_readings(df)).first()
    assert row["Voltage_V_mean"] == 3.0 and row["Capacity_Ah"] == 1.0 and row["Voltage_V_std"] == 0.0


def test_columns_bind_by_name_and_missing_are_listed(spark):
    df = spark.createDataFrame([(1.0, "X", 1)], "Capacity_Ah double, Battery_ID string, Cycle_Number long")
    with pytest.raises(MissingColumnsError) as err:
        conform_readings(df)
    assert err.value.missing == ["Current_A", "Temperature_C", "Time_Seconds", "Voltage_V"]
    full = spark.createDataFrame(
        [(2.0, "X", 1, 0.0, 3.0, -1.0, 20.0, "note")],
        "Capacity_Ah double, Battery_ID string, Cycle_Number long, Time_Seconds double, "
        "Voltage_V double, Current_A double, Temperature_C double, Note string",
    )
    out = conform_readings(full)
    assert out.columns[:7] == list(BATTERY.required) and out.columns[7] == "Note"
    assert out.first()["Capacity_Ah"] == 2.0


def test_labels_ignore_row_order_and_partitioning(edge_readings):
    a = ops.labelled_cycles(edge_readings).orderBy("Battery_ID", "Cycle_Number").collect()
    shuffled = edge_readings.orderBy(F.rand(7)).repartition(5)
    b = ops.labelled_cycles(shuffled).orderBy("Battery_ID", "Cycle_Number").collect()
    assert a == b


def test_rul_never_negative_and_never_rises(spark, small_tables):
    from cyclelife.sources.tables import lab_readings

    rows = ops.labelled_cycles(lab_readings(spark, small_tables)).select(
        "Battery_ID", "Cycle_Number", "RUL_Cycles"
    ).orderBy("Battery_ID", "Cycle_Number").collect()
    last = {}
    for r in rows:
        assert r["RUL_Cycles"] >= 0
        prev = last.get(r["Battery_ID"])
        assert prev is None or r["RUL_Cycles"] <= prev
        last[r["Battery_ID"]] = r["RUL_Cycles"]


def test_join_deals_a_large_unit_over_tasks(spark):
    # Otherwise Spark merges such small partitions into one.
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    cycles = spark.range(4000).selectExpr("IF(id % 2 = 0, 'hot', 'u' || id) AS Battery_ID", "id AS Cycle_Number")
    units = cycles.groupBy("Battery_ID").count()
    joined = ops.join_units(cycles.hint("merge"), units)
    parts = joined.where("Battery_ID = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert joined.count() == 4000
    assert sum(r["count"] for r in parts) == 2000 and max(r["count"] for r in parts) < 1000
