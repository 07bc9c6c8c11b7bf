"""Exploration jobs: degradation summary, fleet KPIs, correlations, selections and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclelife.operators import cycles as cyc
from cyclelife.operators import explore as ops
from cyclelife.plans.sql_common import with_labelled
from cyclelife.session import materialize, new_work_dir
from cyclelife.sources.stage import write_stage
from cyclelife.sources.tables import lab_readings, load_table
from cyclelife.spec import BATTERY, DEFAULT_EOL_RATIO, EOL_CYCLE, RUL, SOH

# The eight cycle columns of the dashboard's correlation heatmap.
KEY_CYCLE_COLUMNS = (
    "Cycle_Number", "Time_Seconds_max", "Voltage_V_mean", "Current_A_mean",
    "Temperature_C_mean", "Capacity_Ah", "SOH_Percent", "RUL_Cycles",
)
# Numeric columns of the light cycle table.
LIGHT_COLUMNS = (
    "Cycle_Number", "Time_Seconds_max", "Voltage_V_mean", "Current_A_mean",
    "Temperature_C_mean", "Capacity_Ah", "Initial_Capacity_Ah", "SOH_Percent",
)
# Columns ranked against the label: the 18 features and the EOL cycle.
TARGET_CANDIDATES = (*BATTERY.feature_columns(), EOL_CYCLE)


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cyc.labelled_cycles(lab_readings(spark, tables_dir), DEFAULT_EOL_RATIO)


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.degradation_summary(_labelled(spark, tables_dir))


def degradation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per battery degradation, largest capacity drop first."""
    return _summary(spark, tables_dir)


def fleet_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet headline numbers at the default ratio."""
    return ops.fleet_kpis(_summary(spark, tables_dir), DEFAULT_EOL_RATIO)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations between the eight key cycle columns."""
    return ops.correlation_matrix(_labelled(spark, tables_dir), KEY_CYCLE_COLUMNS)


def light_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations between the numeric columns of the light cycle table."""
    return ops.correlation_matrix(cyc.cycle_means(lab_readings(spark, tables_dir)), LIGHT_COLUMNS)


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight columns most correlated with remaining life."""
    return ops.target_correlations(_labelled(spark, tables_dir), TARGET_CANDIDATES, RUL)


def filter_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycles of the batteries picked in each selection."""
    keys = cyc.keyed_readings(lab_readings(spark, tables_dir)).select(
        BATTERY.unit, BATTERY.cycle
    ).distinct()
    return ops.filter_units(keys, load_table(spark, tables_dir, "unit_picks"))


def health_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity and SOH points per selection with its EOL level."""
    return ops.health_curves(
        _labelled(spark, tables_dir),
        load_table(spark, tables_dir, "unit_picks"),
        load_table(spark, tables_dir, "selections"),
    )


def selection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet health of each selection's batteries at the selection's own ratio."""
    return ops.selection_report(
        _summary(spark, tables_dir),
        load_table(spark, tables_dir, "unit_picks"),
        load_table(spark, tables_dir, "selections"),
    )


def explore_degradation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage two: the light cycle table, its correlation matrix and the health-curve points,
    each written as a table for charting. Returns the light cycle table."""
    out_dir = out_dir or new_work_dir(spark, "exploration")
    light = materialize(cyc.cycle_means(lab_readings(spark, tables_dir)))
    write_stage(light, f"{out_dir}/light_cycles")
    write_stage(ops.correlation_matrix(light, LIGHT_COLUMNS), f"{out_dir}/light_correlations")
    write_stage(
        light.select(BATTERY.unit, BATTERY.cycle, BATTERY.capacity, SOH), f"{out_dir}/health_curves"
    )
    return light


def _pairs_sql(source: str, cols: tuple[str, ...]) -> str:
    """One SELECT per ordered pair of ``cols`` giving Pearson's r over complete pairs."""
    parts = []
    for a in cols:
        for b in cols:
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            if a == b:
                r = f"CASE WHEN regr_sxx({x}, {x}) > 0 THEN 1.0 END"
            else:
                r = (
                    f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN "
                    f"greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / "
                    f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END"
                )
            parts.append(
                f"SELECT '{a}' AS Column_A, '{b}' AS Column_B, CAST({r} AS DOUBLE) AS Correlation FROM {source}"
            )
    return "\nUNION ALL ".join(parts)


_SUMMARY_CTE = """,
summary AS (
  SELECT Battery_ID, min(Cycle_Number) AS First_Cycle, max(Cycle_Number) AS Last_Cycle,
         arg_min(Capacity_Ah, Cycle_Number) FILTER (WHERE Capacity_Ah IS NOT NULL) AS First_Capacity_Ah,
         arg_max(Capacity_Ah, Cycle_Number) FILTER (WHERE Capacity_Ah IS NOT NULL) AS Last_Capacity_Ah,
         min(SOH_Percent) AS SOH_Minimum, max(EOL_Cycle) AS EOL_Cycle,
         arg_max(RUL_Cycles, Cycle_Number) AS Last_RUL
  FROM labelled GROUP BY Battery_ID
),
summary2 AS (
  SELECT *, First_Capacity_Ah - Last_Capacity_Ah AS Drop_Ah,
         CASE WHEN First_Capacity_Ah = 0 THEN NULL
              ELSE (First_Capacity_Ah - Last_Capacity_Ah) / First_Capacity_Ah * 100 END AS Drop_Percent
  FROM summary
)"""

DEGRADATION_SUMMARY_SQL = (
    with_labelled()
    + _SUMMARY_CTE
    + "\nSELECT * FROM summary2 ORDER BY Drop_Percent DESC NULLS LAST, Battery_ID"
)

FLEET_KPIS_SQL = (
    with_labelled()
    + _SUMMARY_CTE
    + """,
worst AS (
  SELECT * FROM summary2 WHERE Drop_Percent IS NOT NULL
  ORDER BY Drop_Percent DESC, Battery_ID LIMIT 1
)
SELECT (SELECT Battery_ID FROM worst) AS Worst_Battery,
       (SELECT Drop_Percent FROM worst) AS Worst_Drop_Percent,
       (SELECT First_Capacity_Ah FROM worst) AS Worst_First_Capacity_Ah,
       (SELECT Last_Capacity_Ah FROM worst) AS Worst_Last_Capacity_Ah,
       (SELECT min(SOH_Minimum) FROM summary2) AS Fleet_Min_SOH,
       (SELECT count(*) FROM summary2 WHERE SOH_Minimum <= 0.8 * 100) AS Batteries_At_EOL"""
)

CORRELATION_MATRIX_SQL = with_labelled() + "\n" + _pairs_sql("labelled", KEY_CYCLE_COLUMNS)

LIGHT_CORRELATION_MATRIX_SQL = with_labelled() + "\n" + _pairs_sql("labelled", LIGHT_COLUMNS)

TARGET_CORRELATIONS_SQL = (
    with_labelled()
    + """,
r AS (
"""
    + "\nUNION ALL ".join(
        f"SELECT '{f}' AS Feature, CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN "
        f"greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END "
        f"AS Correlation FROM (SELECT CAST({f} AS DOUBLE) AS x, CAST(RUL_Cycles AS DOUBLE) AS y FROM labelled)"
        for f in TARGET_CANDIDATES
    )
    + """
)
SELECT CAST(row_number() OVER (ORDER BY abs(Correlation) DESC, Feature) AS BIGINT) AS Rank,
       Feature, Correlation,
       CASE WHEN Correlation >= 0 THEN 'positive' ELSE 'negative' END AS Direction
FROM r WHERE Correlation IS NOT NULL
ORDER BY Rank LIMIT 8"""
)

FILTER_UNITS_SQL = """
SELECT DISTINCT p.selection_id, c.Battery_ID, c.Cycle_Number
FROM unit_picks p JOIN readings c ON p.Battery_ID = c.Battery_ID
WHERE c.Cycle_Number IS NOT NULL"""

HEALTH_CURVES_SQL = (
    with_labelled()
    + """,
picks AS (SELECT DISTINCT selection_id, Battery_ID FROM unit_picks WHERE Battery_ID IS NOT NULL)
SELECT p.selection_id, l.Battery_ID, l.Cycle_Number, l.Capacity_Ah, l.SOH_Percent,
       s.eol_ratio * 100 AS EOL_Level
FROM picks p JOIN labelled l ON p.Battery_ID = l.Battery_ID
     JOIN selections s ON s.selection_id = p.selection_id"""
)

SELECTION_REPORT_SQL = (
    with_labelled()
    + _SUMMARY_CTE
    + """,
picks AS (SELECT DISTINCT selection_id, Battery_ID FROM unit_picks WHERE Battery_ID IS NOT NULL),
matched AS (
  SELECT p.selection_id, s.eol_ratio, m.*
  FROM picks p JOIN summary2 m ON p.Battery_ID = m.Battery_ID
       JOIN selections s ON s.selection_id = p.selection_id
),
agg AS (
  SELECT selection_id, count(*) AS b, min(SOH_Minimum) AS Min_SOH,
         count(*) FILTER (WHERE SOH_Minimum <= eol_ratio * 100) AS e
  FROM matched GROUP BY selection_id
),
worst AS (
  SELECT selection_id, Battery_ID AS Worst_Battery, Drop_Percent AS Worst_Drop_Percent FROM (
    SELECT selection_id, Battery_ID, Drop_Percent,
           row_number() OVER (PARTITION BY selection_id ORDER BY Drop_Percent DESC, Battery_ID) AS rn
    FROM matched WHERE Drop_Percent IS NOT NULL) WHERE rn = 1
)
SELECT s.selection_id, s.eol_ratio, CAST(coalesce(a.b, 0) AS BIGINT) AS Batteries,
       w.Worst_Battery, w.Worst_Drop_Percent, a.Min_SOH, CAST(coalesce(a.e, 0) AS BIGINT) AS At_EOL
FROM selections s LEFT JOIN agg a ON s.selection_id = a.selection_id
     LEFT JOIN worst w ON s.selection_id = w.selection_id"""
)

EXPLORE_DEGRADATION_SQL = (
    with_labelled()
    + """
SELECT Battery_ID, Cycle_Number, Time_Seconds_max, Voltage_V_mean, Current_A_mean,
       Temperature_C_mean, Capacity_Ah, Initial_Capacity_Ah, SOH_Percent
FROM labelled"""
)
