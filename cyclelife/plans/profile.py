"""Profiling jobs over the raw readings: overview, column profile, statistics, previews and the
stage-one inspection report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclelife.operators import profile as ops
from cyclelife.plans.sql_common import CLEAN_READINGS
from cyclelife.session import new_work_dir
from cyclelife.sources.stage import write_and_reload
from cyclelife.sources.tables import lab_readings

# Accuracy of approximate quartiles and medians: rank error at most 1/1000 of the count.
APPROX_ACCURACY = 1000


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, distinct batteries and missing cells of the raw readings."""
    return ops.table_overview(lab_readings(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and missing counts per column of the raw readings."""
    return ops.column_profile(lab_readings(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max per numeric reading column."""
    return ops.describe_numeric(lab_readings(spark, tables_dir))


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``describe_numeric`` with approximate quartiles, for inputs too large for exact ones."""
    return ops.describe_numeric(lab_readings(spark, tables_dir), approx_accuracy=APPROX_ACCURACY)


def distinct_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted batteries with at least one usable cycle."""
    return ops.distinct_units(lab_readings(spark, tables_dir))


def approx_distinct_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count of distinct batteries."""
    return ops.approx_distinct_units(lab_readings(spark, tables_dir))


def readings_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per battery, what is wrong with its logged readings, to look at before training."""
    return ops.readings_audit(lab_readings(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten raw readings in a total order."""
    return ops.preview_rows(lab_readings(spark, tables_dir), 10)


def inspect_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage one: the inspection report of the raw readings, written as a table and read back."""
    out_dir = out_dir or new_work_dir(spark, "inspection")
    report = ops.inspect(lab_readings(spark, tables_dir))
    return write_and_reload(report, f"{out_dir}/inspection_report").orderBy("Position")


_CLEAN = "WITH " + CLEAN_READINGS.format(source="readings").strip()

TABLE_OVERVIEW_SQL = (
    _CLEAN
    + """
SELECT count(*) AS Rows, CAST(8 AS BIGINT) AS Columns, count(DISTINCT Battery_ID) AS Batteries,
       CAST(count(*) * 8 - count(Battery_ID) - count(Cycle_Number) - count(Time_Seconds)
            - count(Voltage_V) - count(Current_A) - count(Temperature_C) - count(Capacity_Ah)
            - count(Received_At) AS BIGINT) AS Missing_Cells
FROM clean"""
)

# Positions, names and Spark type names of the reading columns.
_READING_COLUMNS = """
cols AS (
  SELECT * FROM (VALUES (1, 'Battery_ID', 'string'), (2, 'Cycle_Number', 'bigint'),
    (3, 'Time_Seconds', 'double'), (4, 'Voltage_V', 'double'), (5, 'Current_A', 'double'),
    (6, 'Temperature_C', 'double'), (7, 'Capacity_Ah', 'double'), (8, 'Received_At', 'timestamp'))
    t(Position, "Column", Type)
),
counts AS (
  SELECT count(*) AS n, count(Battery_ID) AS c1, count(Cycle_Number) AS c2,
         count(Time_Seconds) AS c3, count(Voltage_V) AS c4, count(Current_A) AS c5,
         count(Temperature_C) AS c6, count(Capacity_Ah) AS c7, count(Received_At) AS c8
  FROM clean
),
prof AS (
  SELECT Position, "Column", Type, n,
         CASE Position WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4
              WHEN 5 THEN c5 WHEN 6 THEN c6 WHEN 7 THEN c7 ELSE c8 END AS nn
  FROM cols CROSS JOIN counts
)"""

COLUMN_PROFILE_SQL = (
    _CLEAN
    + ","
    + _READING_COLUMNS
    + """
SELECT CAST(Position AS BIGINT) AS Position, "Column", Type,
       CAST(n - nn AS BIGINT) AS Missing, CAST(nn AS BIGINT) AS Non_Missing
FROM prof"""
)

_LONG_NUMERIC = """,
long AS (
  SELECT 'Cycle_Number' AS "Column", CAST(Cycle_Number AS DOUBLE) AS v FROM clean
  UNION ALL SELECT 'Time_Seconds', Time_Seconds FROM clean
  UNION ALL SELECT 'Voltage_V', Voltage_V FROM clean
  UNION ALL SELECT 'Current_A', Current_A FROM clean
  UNION ALL SELECT 'Temperature_C', Temperature_C FROM clean
  UNION ALL SELECT 'Capacity_Ah', Capacity_Ah FROM clean
),
descr AS (
  SELECT "Column", count(v) AS Count, avg(v) AS Mean, stddev_samp(v) AS Std, min(v) AS Min,
         quantile_cont(v, 0.25) AS P25, quantile_cont(v, 0.5) AS P50,
         quantile_cont(v, 0.75) AS P75, max(v) AS Max
  FROM long GROUP BY "Column"
)"""

DESCRIBE_NUMERIC_SQL = _CLEAN + _LONG_NUMERIC + "\nSELECT * FROM descr"

DISTINCT_UNITS_SQL = """
SELECT DISTINCT Battery_ID FROM readings
WHERE Battery_ID IS NOT NULL AND Cycle_Number IS NOT NULL
ORDER BY Battery_ID"""

PREVIEW_ROWS_SQL = (
    _CLEAN
    + """
SELECT * FROM clean
ORDER BY Battery_ID ASC NULLS FIRST, Cycle_Number ASC NULLS FIRST, Time_Seconds ASC NULLS FIRST,
         Voltage_V ASC NULLS FIRST, Current_A ASC NULLS FIRST, Temperature_C ASC NULLS FIRST,
         Capacity_Ah ASC NULLS FIRST, Received_At ASC NULLS FIRST
LIMIT 10"""
)

INSPECT_READINGS_SQL = (
    _CLEAN
    + _LONG_NUMERIC
    + ","
    + _READING_COLUMNS
    + """
SELECT CAST(p.Position AS BIGINT) AS Position, p."Column", p.Type, p.n AS Rows,
       CAST(p.n - p.nn AS BIGINT) AS Missing, CAST(p.nn AS BIGINT) AS Non_Missing,
       d.Count, d.Mean, d.Std, d.Min, d.P25, d.P50, d.P75, d.Max
FROM prof p LEFT JOIN descr d ON p."Column" = d."Column"
ORDER BY p.Position"""
)

# Counts of faulty readings per battery; readings without a battery form one group.
READINGS_AUDIT_SQL = (
    _CLEAN
    + """,
cycles AS (
  SELECT Battery_ID, Cycle_Number, min(Capacity_Ah) < max(Capacity_Ah) AS conflict, bool_or(Capacity_Ah = 0) AS zero
  FROM clean WHERE Cycle_Number IS NOT NULL GROUP BY ALL),
per_cycle AS (
  SELECT Battery_ID, count(*) AS n, max(Cycle_Number) - min(Cycle_Number) + 1 - count(*) AS skipped,
         count(*) FILTER (conflict) AS conflicts, count(*) FILTER (zero) AS zeros
  FROM cycles GROUP BY Battery_ID),
different AS (SELECT Battery_ID, count(*) AS n FROM (SELECT DISTINCT * FROM clean) GROUP BY Battery_ID),
per_row AS (
  SELECT Battery_ID, count(*) AS n,
         sum((Battery_ID IS NULL)::INT + (Cycle_Number IS NULL)::INT + (Time_Seconds IS NULL)::INT + (Voltage_V IS NULL)::INT
             + (Current_A IS NULL)::INT + (Temperature_C IS NULL)::INT + (Capacity_Ah IS NULL)::INT + (Received_At IS NULL)::INT) AS missing
  FROM clean GROUP BY Battery_ID)
SELECT r.Battery_ID, r.n AS "Rows", r.n - d.n AS Repeated_Rows, r.missing::BIGINT AS Missing_Cells, coalesce(c.n, 0) AS Cycles,
       coalesce(skipped, 0) AS Skipped_Cycles, coalesce(conflicts, 0) AS Conflicting_Cycles, coalesce(zeros, 0) AS Zero_Capacity_Cycles
FROM per_row r JOIN different d ON r.Battery_ID IS NOT DISTINCT FROM d.Battery_ID
LEFT JOIN per_cycle c ON r.Battery_ID IS NOT DISTINCT FROM c.Battery_ID"""
)
