"""DuckDB SQL fragments shared by the cross-check queries.

DuckDB lets NaN poison averages and sorts it above every number, so each cross-check query starts
from readings with NaN turned into NULL, as the Spark jobs load them. NaN is recognised as "not
finite and not infinite": DuckDB can fold ``isnan`` to false from Parquet column statistics that
do not record NaN.
"""

# Raw readings with NaN as NULL, over a view named `readings` (or another source view).
CLEAN_READINGS = """
clean AS (
  SELECT Battery_ID, Cycle_Number,
         CASE WHEN NOT isfinite(Time_Seconds) AND NOT isinf(Time_Seconds) THEN NULL ELSE Time_Seconds END AS Time_Seconds,
         CASE WHEN NOT isfinite(Voltage_V) AND NOT isinf(Voltage_V) THEN NULL ELSE Voltage_V END AS Voltage_V,
         CASE WHEN NOT isfinite(Current_A) AND NOT isinf(Current_A) THEN NULL ELSE Current_A END AS Current_A,
         CASE WHEN NOT isfinite(Temperature_C) AND NOT isinf(Temperature_C) THEN NULL ELSE Temperature_C END AS Temperature_C,
         CASE WHEN NOT isfinite(Capacity_Ah) AND NOT isinf(Capacity_Ah) THEN NULL ELSE Capacity_Ah END AS Capacity_Ah,
         Received_At
  FROM {source}
)"""

# Per-cycle features of the clean readings.
CYCLE_FEATURES = """
cycles AS (
  SELECT Battery_ID, Cycle_Number,
         max(Time_Seconds) AS Time_Seconds_max,
         avg(Voltage_V) AS Voltage_V_mean, coalesce(stddev_samp(Voltage_V), 0.0) AS Voltage_V_std,
         min(Voltage_V) AS Voltage_V_min, max(Voltage_V) AS Voltage_V_max,
         avg(Current_A) AS Current_A_mean, coalesce(stddev_samp(Current_A), 0.0) AS Current_A_std,
         min(Current_A) AS Current_A_min, max(Current_A) AS Current_A_max,
         avg(Temperature_C) AS Temperature_C_mean,
         coalesce(stddev_samp(Temperature_C), 0.0) AS Temperature_C_std,
         min(Temperature_C) AS Temperature_C_min, max(Temperature_C) AS Temperature_C_max,
         avg(Capacity_Ah) AS Capacity_Ah
  FROM clean
  WHERE Battery_ID IS NOT NULL AND Cycle_Number IS NOT NULL
  GROUP BY Battery_ID, Cycle_Number
)"""

# Per battery: first and last cycle and the capacity of the lowest cycle that has one.
UNIT_RANGES = """
first_cap AS (
  SELECT Battery_ID, min(Cycle_Number) AS cap_cycle
  FROM cycles WHERE Capacity_Ah IS NOT NULL GROUP BY Battery_ID
),
ranges AS (
  SELECT c.Battery_ID, min(c.Cycle_Number) AS first_cycle, max(c.Cycle_Number) AS last_cycle,
         max(CASE WHEN c.Cycle_Number = f.cap_cycle THEN c.Capacity_Ah END) AS Initial_Capacity_Ah
  FROM cycles c LEFT JOIN first_cap f ON c.Battery_ID = f.Battery_ID
  GROUP BY c.Battery_ID
)"""

# The labelled cycle table at ratio {ratio}.
LABELLED = """
hits AS (
  SELECT c.Battery_ID,
         min(CASE WHEN c.Capacity_Ah <= {ratio} * r.Initial_Capacity_Ah THEN c.Cycle_Number END) AS hit
  FROM cycles c JOIN ranges r ON c.Battery_ID = r.Battery_ID
  GROUP BY c.Battery_ID
),
labelled AS (
  SELECT c.*, r.Initial_Capacity_Ah,
         CASE WHEN r.Initial_Capacity_Ah = 0 THEN NULL
              ELSE c.Capacity_Ah / r.Initial_Capacity_Ah * 100 END AS SOH_Percent,
         coalesce(h.hit, r.last_cycle) AS EOL_Cycle,
         CAST(greatest(coalesce(h.hit, r.last_cycle) - c.Cycle_Number, 0) AS BIGINT) AS RUL_Cycles,
         CAST(c.Cycle_Number - r.first_cycle AS DOUBLE)
           / greatest(r.last_cycle - r.first_cycle, 1) AS Normalized_Cycle
  FROM cycles c JOIN ranges r ON c.Battery_ID = r.Battery_ID
       JOIN hits h ON c.Battery_ID = h.Battery_ID
)"""


def with_labelled(source: str = "readings", ratio: float = 0.8) -> str:
    """WITH clause defining clean, cycles, ranges and labelled over ``source``."""
    return (
        "WITH "
        + CLEAN_READINGS.format(source=source).strip()
        + ","
        + CYCLE_FEATURES
        + ","
        + UNIT_RANGES
        + ","
        + LABELLED.format(ratio=ratio)
    )


def with_cycles(source: str = "readings") -> str:
    """WITH clause defining clean, cycles and ranges over ``source``."""
    return (
        "WITH "
        + CLEAN_READINGS.format(source=source).strip()
        + ","
        + CYCLE_FEATURES
        + ","
        + UNIT_RANGES
    )


_CTE_NAMES = ("clean", "cycles", "first_cap", "ranges", "hits", "labelled")


def prefixed(sql: str, prefix: str) -> str:
    """Rename the shared CTEs (clean, cycles, ...) with ``prefix`` so that two chains, such as
    lab and field readings, can live in one query."""
    import re

    for name in _CTE_NAMES:
        sql = re.sub(rf"\b{name}\b", f"{prefix}{name}", sql)
    return sql


def labelled_ctes(source: str, prefix: str, ratio: float = 0.8) -> str:
    """The CTE list (without WITH) of the labelled cycle table over ``source``, prefixed."""
    body = (
        CLEAN_READINGS.format(source="__SOURCE__").strip()
        + ","
        + CYCLE_FEATURES
        + ","
        + UNIT_RANGES
        + ","
        + LABELLED.format(ratio=ratio)
    )
    return prefixed(body, prefix).replace("__SOURCE__", source)
