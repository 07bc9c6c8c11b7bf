"""Per-cycle features that can be put together from parts.

A state sums up some readings of one cycle: counts, means, deviations and extremes. States of the same
cycle add up to the state of all their readings (Chan, Golub and LeVeque, 1979), so readings are scanned
once, however many tables are built from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelife.operators.cycles import keyed_readings
from cyclelife.spec import BATTERY, ReadingSpec


def cycle_states(readings: DataFrame, keys: Sequence[str] = (), spec: ReadingSpec = BATTERY) -> DataFrame:
    """One state for each unit, cycle and value of ``keys``."""
    aggs = [F.max(spec.time).alias(spec.time_max)]
    for c in (*spec.channels, spec.capacity):
        deviation = F.coalesce(F.stddev_samp(c), F.lit(0.0))
        moments = F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"), deviation.alias("std"))
        aggs += [moments.alias(f"_{c}"), F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return keyed_readings(readings, spec).groupBy(*keys, spec.unit, spec.cycle).agg(*aggs)


def features_from_states(states: DataFrame, keys: Sequence[str] = (), spec: ReadingSpec = BATTERY) -> DataFrame:
    """The per-cycle feature table of all readings that the states of a cycle stand for."""
    merged = [F.max(spec.time_max).alias(spec.time_max)]
    for c in (*spec.channels, spec.capacity):
        # A cycle has one state for each value of the keys that it was split by.
        merged += [F.collect_list(F.when(F.col(f"_{c}.n") > 0, F.col(f"_{c}"))).alias(f"_{c}")]
        merged += [F.min(f"{c}_min").alias(f"{c}_min"), F.max(f"{c}_max").alias(f"{c}_max")]
    table = states.groupBy(*keys, spec.unit, spec.cycle).agg(*merged)

    def total(parts: Column, value) -> Column:
        return F.aggregate(parts, F.lit(0.0), lambda acc, s: acc + value(s))

    columns = [F.col(spec.time_max)]
    for c in (*spec.channels, spec.capacity):
        parts = F.col(f"_{c}")
        # A single state is taken as it is, without rounding.
        alone = F.size(parts) == 1
        n = total(parts, lambda s: s["n"])
        mean = F.when(alone, parts[0]["mean"]).when(F.size(parts) > 1, total(parts, lambda s: s["n"] * s["mean"]) / n)
        if c == spec.capacity:
            columns.append(mean.alias(c))
            continue
        apart = total(parts, lambda s, mean=mean: (s["n"] - 1) * s["std"] * s["std"] + s["n"] * (s["mean"] - mean) * (s["mean"] - mean))
        std = F.when(alone, parts[0]["std"]).when(F.size(parts) > 1, F.sqrt(apart / (n - 1))).otherwise(F.lit(0.0))
        columns += [mean.alias(f"{c}_mean"), std.alias(f"{c}_std"), F.col(f"{c}_min"), F.col(f"{c}_max")]
    return table.select(*keys, spec.unit, spec.cycle, *columns)
