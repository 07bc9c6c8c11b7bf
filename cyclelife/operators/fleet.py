"""Fleet questions around the forecasts: how long batteries last, how fast cells cycle, whether field data
resemble the lab's, and whether logged capacities agree with the current that was drawn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelife.functions.quantiles import column_quantiles
from cyclelife.operators.cycles import keyed_readings
from cyclelife.session import materialize
from cyclelife.spec import BATTERY, EOL_CYCLE, INITIAL_CAPACITY, ReadingSpec

BAND = "Temperature_Band"
BAND_DEGREES = 10
DAY = 86_400_000_000  # microseconds


def median_bands(values: DataFrame, unit: str, column: str, width: int = BAND_DEGREES) -> DataFrame:
    """Per unit: the lower end of the step of ``width`` that holds the median of ``column``.

    Each unit is summed up by step first: the two middle values are either in one step, or they are the
    largest of one step and the smallest of the next. So no task sees all values of a unit. Units without
    a value have no row.
    """
    step = F.floor(F.col(column) / width)
    steps = values.where(F.col(column).isNotNull()).groupBy(unit, step.alias("_step")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(column).alias("_min"), F.max(column).alias("_max")
    )
    upto = Window.partitionBy(unit).orderBy("_step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = steps.withColumn("_upto", F.sum("_n").over(upto)).withColumn("_all", F.sum("_n").over(Window.partitionBy(unit)))

    def holds(place):
        return (F.col("_upto") - F.col("_n") <= place) & (place < F.col("_upto"))

    lower, upper = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    middle = placed.groupBy(unit).agg(
        F.max(F.when(holds(lower), F.struct("_step", F.col("_max").alias("value")))).alias("_low"),
        F.max(F.when(holds(upper), F.struct("_step", F.col("_min").alias("value")))).alias("_high"),
    )
    between = F.floor((F.col("_low.value") + F.col("_high.value")) / 2 / width)
    found = F.when(F.col("_low._step") == F.col("_high._step"), F.col("_low._step")).otherwise(between)
    return middle.select(unit, F.try_multiply(found, F.lit(width)).cast("bigint").alias(BAND))


def survival_by_band(ends: DataFrame, bands: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Kaplan-Meier estimate of the share of batteries still working after each end-of-life cycle, by band.

    ``ends`` is the end-of-life table. A battery that has not reached its end counts as working until its
    last cycle. Batteries without an initial capacity, or with one of 0, have no end and are left out;
    those without a band form one of their own, NULL.
    """
    lives = ends.where(F.col(INITIAL_CAPACITY) != 0).join(bands, spec.unit, "left")
    # One row for each band and cycle number, however many batteries there are.
    steps = lives.groupBy(BAND, EOL_CYCLE).agg(F.count(F.lit(1)).alias("_n"), F.count_if("Reached").alias("Ended"))
    band = Window.partitionBy(BAND)
    later = band.orderBy(F.desc(EOL_CYCLE)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = band.orderBy(EOL_CYCLE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.withColumn("At_Risk", F.sum("_n").over(later)).select(
        BAND, EOL_CYCLE, "At_Risk", "Ended",
        F.product(F.lit(1.0) - F.col("Ended") / F.col("At_Risk")).over(until).alias("Survival"),
    )


def median_lives(survival: DataFrame) -> DataFrame:
    """Per band: the first end-of-life cycle that at most half of the batteries outlast, NULL if more do."""
    return survival.groupBy(BAND).agg(F.min(F.when(F.col("Survival") <= 0.5, F.col(EOL_CYCLE))).alias("Median_Life"))


def recounted_capacity(readings: DataFrame, current: str = "Current_A", spec: ReadingSpec = BATTERY) -> DataFrame:
    """Per cycle: the logged capacity beside the charge drawn, by the trapezoid rule over the current.

    Different currents at one time are averaged, and repeated readings count once. Rows are dealt by cycle
    once; all later steps keep to that.
    """
    cycle = [spec.unit, spec.cycle]
    rows = keyed_readings(readings, spec).select(*cycle, spec.time, current, spec.capacity).repartition(*cycle)
    values = rows.groupBy(*cycle, spec.time, current).agg(F.sum(spec.capacity).alias("_sum"), F.count(spec.capacity).alias("_n"))
    times = values.groupBy(*cycle, spec.time).agg(F.avg(current).alias("_current"), F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    sample = F.col(spec.time).isNotNull() & F.col("_current").isNotNull()
    before = Window.partitionBy(*cycle, "_sample").orderBy(spec.time)
    seconds = F.col(spec.time) - F.lag(spec.time).over(before)
    charge = seconds * (F.col("_current") + F.lag("_current").over(before)) / 2
    counted = times.withColumn("_sample", sample).withColumn("_charge", F.when(F.col("_sample"), charge)).groupBy(*cycle).agg(
        F.count_if("_sample").alias("Samples"),
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias(spec.capacity),
        (-F.sum("_charge") / 3600).alias("Recounted_Ah"),
    )
    apart = F.try_divide(F.col("Recounted_Ah") - F.col(spec.capacity), F.col(spec.capacity)) * 100
    return counted.withColumn("Deviation_Percent", apart)


def distribution_drift(lab: DataFrame, field: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: missing shares, the two-sample Kolmogorov-Smirnov statistic and the share of field
    values outside the lab's range.

    Equal values are counted first. The counts are sorted over all tasks by range, so that each task adds
    up its own range, with the totals of the ranges before it.
    """
    def long(table: DataFrame, is_lab: bool) -> DataFrame:
        values = table.select(*[F.col(f).cast("double").alias(f) for f in features])
        return values.unpivot([], list(features), "Feature", "_value").withColumn("_lab", F.lit(is_lab))

    counts = long(lab, True).unionByName(long(field, False)).groupBy("Feature", "_value").agg(
        F.count_if("_lab").alias("_lab"), F.count_if(~F.col("_lab")).alias("_field")
    )
    counts = materialize(counts.repartitionByRange("Feature", "_value").withColumn("_range", F.spark_partition_id()))
    there = F.col("_value").isNotNull()
    totals = counts.groupBy("Feature").agg(
        *[F.sum(c).alias(f"{c}_rows") for c in ("_lab", "_field")],
        *[F.coalesce(F.sum(F.when(there, F.col(c))), F.lit(0)).alias(f"{c}_values") for c in ("_lab", "_field")],
        F.min(F.when(F.col("_lab") > 0, F.col("_value"))).alias("_min"),
        F.max(F.when(F.col("_lab") > 0, F.col("_value"))).alias("_max"),
    )
    # At most one row for each range and feature.
    earlier = Window.partitionBy("Feature").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.where(there).groupBy("Feature", "_range").agg(F.sum("_lab").alias("_l"), F.sum("_field").alias("_f"))
    offsets = sizes.select(
        "Feature", "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_l", "_f")]
    )
    upto = Window.partitionBy("Feature", "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lab_share = F.try_divide(F.col("_l_before") + F.sum("_lab").over(upto), F.col("_lab_values"))
    field_share = F.try_divide(F.col("_f_before") + F.sum("_field").over(upto), F.col("_field_values"))
    outside = (F.col("_value") < F.col("_min")) | (F.col("_value") > F.col("_max"))
    compared = (
        counts.where(there).join(offsets, ["Feature", "_range"]).join(F.broadcast(totals), "Feature")
        .select("Feature", F.abs(lab_share - field_share).alias("_apart"), F.when(outside, F.col("_field")).otherwise(0).alias("_out"))
        .groupBy("Feature").agg(F.max("_apart").alias("Drift"), F.sum("_out").alias("_out"))
    )

    def missing(side: str):
        return F.try_divide(F.col(f"{side}_rows") - F.col(f"{side}_values"), F.col(f"{side}_rows")) * 100

    both = (F.col("_lab_values") > 0) & (F.col("_field_values") > 0)
    every = lab.sparkSession.createDataFrame([(f,) for f in features], "Feature string")
    return every.join(totals, "Feature", "left").join(compared, "Feature", "left").select(
        "Feature", missing("_lab").alias("Lab_Missing_Percent"), missing("_field").alias("Field_Missing_Percent"), "Drift",
        F.when(both, F.col("_out") / F.col("_field_values") * 100).alias("Outside_Percent"),
    )


def cycling_pace(readings: DataFrame, received: str = "Received_At", spec: ReadingSpec = BATTERY) -> DataFrame:
    """Per unit: its last cycle, when it was last heard of, and its days per cycle.

    A cycle's time is that of its first reading. The pace is NULL with fewer than two cycles that have a
    time, or if the later cycle is not the later one in time.
    """
    cycles = keyed_readings(readings, spec).groupBy(spec.unit, spec.cycle).agg(
        F.unix_micros(F.min(received)).alias("_at"), F.max(received).alias("_seen")
    )
    timed = F.when(F.col("_at").isNotNull(), F.struct(spec.cycle, "_at"))
    units = cycles.groupBy(spec.unit).agg(
        F.max(spec.cycle).alias("Last_Cycle"), F.max("_seen").alias("Last_Seen"), F.min(timed).alias("_a"), F.max(timed).alias("_b")
    )
    pace = F.try_divide((F.col("_b._at") - F.col("_a._at")) / DAY, F.col(f"_b.{spec.cycle}") - F.col(f"_a.{spec.cycle}"))
    return units.select(spec.unit, "Last_Cycle", "Last_Seen", F.when(pace > 0, pace).alias("Days_Per_Cycle"))


def error_ranges(forecasts: DataFrame, errors: DataFrame, reach: int = 20, least: int = 20) -> DataFrame:
    """Add Similar_Rows, Lower_RUL and Upper_RUL to ``forecasts`` (Predicted_RUL): the forecast plus the 5th
    and the 95th percentile of the known errors (Residual) of forecasts within ``reach`` cycles of it.

    Fewer than ``least`` such errors are too few, and all errors count. Without a forecast or any error the
    range is NULL. Forecasts meet errors by steps of ``reach`` cycles, and equal forecasts only once.
    """
    micro = F.round(F.round("Predicted_RUL", 6) * 1_000_000).cast("bigint")
    width = reach * 1_000_000
    known = materialize(errors.select(micro.alias("_q"), "Residual").withColumn("_step", F.floor(F.col("_q") / width)))
    (every,) = column_quantiles(known, ["Residual"], [0.05, 0.95]).collect()
    asked = forecasts.withColumn("_p", micro)
    points = asked.where(F.col("_p").isNotNull()).select("_p", F.floor(F.col("_p") / width).alias("_home")).distinct()
    near = points.withColumn("_step", F.explode(F.sequence(F.col("_home") - 1, F.col("_home") + 1))).join(known, "_step").where(
        F.abs(F.col("_q") - F.col("_p")) <= width
    )
    similar = column_quantiles(near, ["Residual"], [0.05, 0.95], ["_p", "_home"]).drop("_home")
    enough = F.coalesce("_n0", F.lit(0)) >= least

    def end(place: int):
        error = F.when(enough, F.col(f"_q0_{place}")).otherwise(F.lit(every[f"_q0_{place}"]).cast("double"))
        # An unknown sum stays unknown, which ``greatest`` alone would turn into 0.
        value = F.col("Predicted_RUL") + error
        return F.when(value.isNotNull(), F.greatest(value, F.lit(0.0)))

    there = F.col("_p").isNotNull() & F.lit(every["_n0"] > 0)
    return asked.join(similar, "_p", "left").select(
        *forecasts.columns, F.when(there, F.coalesce("_n0", F.lit(0))).cast("bigint").alias("Similar_Rows"),
        end(0).alias("Lower_RUL"), end(1).alias("Upper_RUL"),
    )
