"""Fleet jobs: replacement plan, battery lives by temperature, drift of field data and recounted capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelife.operators import cycles as cyc
from cyclelife.operators import fleet
from cyclelife.operators import model as mdl
from cyclelife.plans.forecasts import FORECAST_FEATURES, battery_folds, unseen_battery_errors
from cyclelife.plans.model import FEATURES, field_table, lab_table
from cyclelife.plans.sql_common import labelled_ctes, with_cycles, with_labelled
from cyclelife.session import materialize, new_work_dir
from cyclelife.sources.readings import conform_readings
from cyclelife.sources.stage import write_stage
from cyclelife.sources.tables import lab_readings, load_table
from cyclelife.spec import BATTERY, BEST_K, BEST_METRIC, BEST_WEIGHTS, RUL


def _forecasts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The cycles of lab batteries that reached their end of life, and the forecast of every cell in service
    from them: its last cycle, whether it has Reached its end itself, remaining cycles and pace."""
    unit, cycle = BATTERY.unit, BATTERY.cycle
    lab = cyc.cycle_table(lab_readings(spark, tables_dir))
    reached = cyc.unit_end_of_life(lab).where("Reached").select(unit)
    train = materialize(cyc.label_cycles(lab).join(reached, unit, "left_semi").select(unit, *FORECAST_FEATURES, RUL))

    readings = conform_readings(load_table(spark, tables_dir, "field_readings"))
    cells = cyc.cycle_table(readings)
    ended = materialize(cyc.unit_end_of_life(cells).select(unit, "Reached"))
    pace = materialize(fleet.cycling_pace(readings))
    last = pace.select(unit, F.col("Last_Cycle").alias(cycle))
    latest = materialize(cyc.label_cycles(cells).join(last, [unit, cycle], "left_semi").select(unit, *FORECAST_FEATURES))
    if train.isEmpty():
        predicted = latest.select(unit, F.lit(None).cast("double").alias("Predicted_RUL"))
    else:
        model = mdl.fit(train, FORECAST_FEATURES, BEST_METRIC, BEST_K, BEST_WEIGHTS)
        predicted = mdl.transform(model, latest).select(unit, "Predicted_RUL")
    left = F.when(F.col("Reached"), F.lit(0.0)).otherwise(F.col("Predicted_RUL"))
    return train, pace.join(ended, unit).join(predicted, unit, "left").withColumn("Predicted_RUL", left)


def replacement_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days left for every cell in service, most urgent first.

    Remaining cycles are predicted from the lab batteries that reached their end of life, and turned into
    days by the cell's own pace. A cell that reached its end has 0 left. Without such lab batteries, or
    without a pace, the days are unknown.
    """
    _, cells = _forecasts(spark, tables_dir)
    return (
        cells.select(BATTERY.unit, "Last_Cycle", "Last_Seen", "Predicted_RUL", "Days_Per_Cycle")
        .withColumn("Days_Left", F.col("Predicted_RUL") * F.col("Days_Per_Cycle"))
        .orderBy(F.asc_nulls_last("Days_Left"), BATTERY.unit)
    )


def rul_ranges(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The forecast of every cell in service with the range that errors on unseen batteries suggest.

    Those errors come from the lab batteries that reached their end of life, each predicted from the others;
    they are written under ``out_dir``. A cell that reached its own end has a range of 0.
    """
    out_dir = out_dir or new_work_dir(spark, "ranges")
    train, cells = _forecasts(spark, tables_dir)
    write_stage(
        unseen_battery_errors(train, battery_folds(train), [BEST_METRIC], FORECAST_FEATURES).drop("metric"), f"{out_dir}/predictions"
    )
    errors = spark.read.parquet(f"{out_dir}/predictions").where(F.col("Actual_RUL") > 0)
    cells = materialize(cells.select(BATTERY.unit, "Last_Cycle", "Predicted_RUL", "Reached"))
    ended = cells.where("Reached").select(
        BATTERY.unit, "Last_Cycle", "Predicted_RUL", F.lit(None).cast("bigint").alias("Similar_Rows"),
        F.lit(0.0).alias("Lower_RUL"), F.lit(0.0).alias("Upper_RUL"),
    )
    return fleet.error_ranges(cells.where(~F.col("Reached")).drop("Reached"), errors).unionByName(ended)


def life_by_temperature(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How long lab batteries last at each temperature; the median life of each band is written under ``out_dir``."""
    out_dir = out_dir or new_work_dir(spark, "lives")
    coldest = "Temperature_C_min"
    cycles = materialize(
        cyc.cycle_features(lab_readings(spark, tables_dir)).select(BATTERY.unit, BATTERY.cycle, BATTERY.capacity, coldest)
    )
    bands = fleet.median_bands(cycles, BATTERY.unit, coldest)
    write_stage(fleet.survival_by_band(cyc.unit_end_of_life(cycles), bands), f"{out_dir}/survival")
    survival = spark.read.parquet(f"{out_dir}/survival")
    write_stage(fleet.median_lives(survival), f"{out_dir}/median_lives")
    return survival


def field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the features of cells in service are from those of the lab, farthest first."""
    drift = fleet.distribution_drift(lab_table(spark, tables_dir), field_table(spark, tables_dir), FEATURES)
    return drift.orderBy(F.desc_nulls_last("Drift"), "Feature")


def recount_capacity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logged and recounted capacity of every lab cycle; cycles without a usable logged one are written under ``out_dir``."""
    out_dir = out_dir or new_work_dir(spark, "recount")
    write_stage(fleet.recounted_capacity(lab_readings(spark, tables_dir)), f"{out_dir}/capacities")
    capacities = spark.read.parquet(f"{out_dir}/capacities")
    logged = F.col(BATTERY.capacity)
    write_stage(capacities.where(logged.isNull() | (logged == 0)), f"{out_dir}/repair")
    return capacities


LIFE_BY_TEMPERATURE_SQL = (
    with_labelled()
    + """,
temps AS (SELECT Battery_ID, median(Temperature_C_min) AS t FROM cycles GROUP BY Battery_ID),
lives AS (
  SELECT CAST(floor(t.t / 10) * 10 AS BIGINT) AS Temperature_Band, coalesce(h.hit, r.last_cycle) AS EOL_Cycle,
         h.hit IS NOT NULL AS Reached
  FROM ranges r JOIN hits h ON r.Battery_ID = h.Battery_ID JOIN temps t ON r.Battery_ID = t.Battery_ID
  WHERE r.Initial_Capacity_Ah <> 0
),
steps AS (
  SELECT a.Temperature_Band, a.EOL_Cycle,
         (SELECT count(*) FROM lives b WHERE b.Temperature_Band IS NOT DISTINCT FROM a.Temperature_Band
            AND b.EOL_Cycle >= a.EOL_Cycle) AS At_Risk,
         count(*) FILTER (WHERE a.Reached) AS Ended
  FROM lives a GROUP BY a.Temperature_Band, a.EOL_Cycle
)
SELECT Temperature_Band, EOL_Cycle, At_Risk, Ended,
       product(1 - Ended / At_Risk) OVER (PARTITION BY Temperature_Band ORDER BY EOL_Cycle) AS Survival
FROM steps"""
)

RECOUNT_CAPACITY_SQL = (
    with_cycles()
    + """,
samples AS (
  SELECT Battery_ID, Cycle_Number, Time_Seconds AS t, avg(DISTINCT Current_A) AS a
  FROM clean WHERE Time_Seconds IS NOT NULL AND Current_A IS NOT NULL GROUP BY ALL
),
steps AS (
  SELECT *, (t - lag(t) OVER w) * (a + lag(a) OVER w) / 2 AS charge
  FROM samples WINDOW w AS (PARTITION BY Battery_ID, Cycle_Number ORDER BY t)
),
counted AS (
  SELECT Battery_ID, Cycle_Number, count(*) AS Samples, -sum(charge) / 3600 AS Recounted_Ah FROM steps GROUP BY ALL
)
SELECT c.Battery_ID, c.Cycle_Number, coalesce(s.Samples, 0) AS Samples, c.Capacity_Ah, s.Recounted_Ah,
       (s.Recounted_Ah - c.Capacity_Ah) / nullif(c.Capacity_Ah, 0) * 100 AS Deviation_Percent
FROM cycles c LEFT JOIN counted s ON c.Battery_ID = s.Battery_ID AND c.Cycle_Number = s.Cycle_Number"""
)

def _long(side: str) -> str:
    names, values = ", ".join(f"'{f}'" for f in FEATURES), ", ".join(f"CAST({f} AS DOUBLE)" for f in FEATURES)
    return f"{side}_values AS (SELECT unnest([{names}]) AS Feature, unnest([{values}]) AS v FROM {side}_labelled)"


FIELD_DRIFT_SQL = f"""WITH {labelled_ctes("readings", "lab_")},
{labelled_ctes("field_readings", "field_")},
{_long("lab")},
{_long("field")},
points AS (
  SELECT Feature, v, 1 AS l, 0 AS f FROM lab_values UNION ALL SELECT Feature, v, 0, 1 FROM field_values
),
sums AS (
  SELECT Feature, sum(l) FILTER (WHERE v IS NOT NULL) AS ln, sum(f) FILTER (WHERE v IS NOT NULL) AS fn, sum(l) AS lr, sum(f) AS fr,
         min(v) FILTER (WHERE l = 1) AS low, max(v) FILTER (WHERE l = 1) AS high
  FROM points GROUP BY Feature
),
shares AS (
  SELECT Feature, v, f, sum(l) OVER w AS lc, sum(f) OVER w AS fc
  FROM points WHERE v IS NOT NULL WINDOW w AS (PARTITION BY Feature ORDER BY v RANGE UNBOUNDED PRECEDING)
)
SELECT s.Feature, (lr - ln) / nullif(lr, 0) * 100 AS Lab_Missing_Percent, (fr - fn) / nullif(fr, 0) * 100 AS Field_Missing_Percent,
       max(abs(lc / nullif(ln, 0) - fc / nullif(fn, 0))) AS Drift,
       CASE WHEN ln > 0 THEN coalesce(sum(f) FILTER (WHERE v < low OR v > high), 0) / nullif(fn, 0) * 100 END AS Outside_Percent
FROM sums s JOIN shares p ON s.Feature = p.Feature
GROUP BY s.Feature, lr, ln, fr, fn ORDER BY Drift DESC NULLS LAST, s.Feature"""
