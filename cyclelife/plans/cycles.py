"""Cycle-table jobs: per-cycle features, health labels and end-of-life reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclelife.operators import cycles as ops
from cyclelife.session import materialize
from cyclelife.plans.sql_common import with_cycles, with_labelled
from cyclelife.sources.tables import lab_readings
from cyclelife.spec import BATTERY, DEFAULT_EOL_RATIO, INITIAL_CAPACITY, SOH


def cycle_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature row per battery cycle of the lab readings."""
    return ops.cycle_features(lab_readings(spark, tables_dir))


def cycle_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Light per-cycle table used for exploration."""
    return ops.cycle_means(lab_readings(spark, tables_dir))


def state_of_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial capacity and SOH in percent per battery cycle."""
    s = BATTERY
    cycles = ops.cycle_features(lab_readings(spark, tables_dir))
    return ops.state_of_health(materialize(cycles.select(s.unit, s.cycle, s.capacity)))


def end_of_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EOL cycle of every battery at the default ratio."""
    return ops.end_of_life(lab_readings(spark, tables_dir), DEFAULT_EOL_RATIO)


def remaining_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RUL label per battery cycle at the default ratio."""
    return ops.remaining_life(lab_readings(spark, tables_dir), DEFAULT_EOL_RATIO)


def normalized_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each cycle within its battery's cycle range."""
    return ops.normalized_cycle(lab_readings(spark, tables_dir))


def labelled_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 21-column labelled cycle table at the default ratio."""
    return ops.labelled_cycles(lab_readings(spark, tables_dir), DEFAULT_EOL_RATIO)


def eol_ratio_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EOL cycle of every battery under each ratio 0.70 to 0.90."""
    return ops.eol_ratio_sensitivity(lab_readings(spark, tables_dir))


CYCLE_FEATURES_SQL = with_cycles() + "\nSELECT * FROM cycles"

CYCLE_MEANS_SQL = (
    with_labelled()
    + """
SELECT Battery_ID, Cycle_Number, Time_Seconds_max, Voltage_V_mean, Current_A_mean,
       Temperature_C_mean, Capacity_Ah, Initial_Capacity_Ah, SOH_Percent
FROM labelled"""
)

STATE_OF_HEALTH_SQL = (
    with_labelled()
    + f"\nSELECT Battery_ID, Cycle_Number, Capacity_Ah, {INITIAL_CAPACITY}, {SOH} FROM labelled"
)

END_OF_LIFE_SQL = (
    with_labelled()
    + """
SELECT r.Battery_ID, r.Initial_Capacity_Ah, coalesce(h.hit, r.last_cycle) AS EOL_Cycle,
       h.hit IS NOT NULL AS Reached
FROM ranges r JOIN hits h ON r.Battery_ID = h.Battery_ID"""
)

REMAINING_LIFE_SQL = (
    with_labelled() + "\nSELECT Battery_ID, Cycle_Number, EOL_Cycle, RUL_Cycles FROM labelled"
)

NORMALIZED_CYCLE_SQL = (
    with_labelled() + "\nSELECT Battery_ID, Cycle_Number, Normalized_Cycle FROM labelled"
)

LABELLED_CYCLES_SQL = with_labelled() + "\nSELECT * FROM labelled"

EOL_RATIO_SENSITIVITY_SQL = (
    with_cycles()
    + """,
ratios AS (SELECT k / 100.0 AS EOL_Ratio FROM range(70, 91) t(k)),
hits AS (
  SELECT c.Battery_ID, q.EOL_Ratio,
         min(CASE WHEN c.Capacity_Ah <= q.EOL_Ratio * r.Initial_Capacity_Ah
                  THEN c.Cycle_Number END) AS hit
  FROM cycles c JOIN ranges r ON c.Battery_ID = r.Battery_ID CROSS JOIN ratios q
  GROUP BY c.Battery_ID, q.EOL_Ratio
)
SELECT h.Battery_ID, h.EOL_Ratio, coalesce(h.hit, r.last_cycle) AS EOL_Cycle,
       h.hit IS NOT NULL AS Reached
FROM hits h JOIN ranges r ON h.Battery_ID = r.Battery_ID"""
)
