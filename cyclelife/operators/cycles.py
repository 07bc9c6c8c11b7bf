"""Per-cycle features and health labels.

Raw samples are aggregated once per (unit, cycle). Every per-unit quantity (first and last cycle,
initial capacity, end of life) is a grouped aggregate joined back on the unit key rather than a
window over the unit. Aggregates combine map-side, and the joins back deal each unit's cycles over
``UNIT_PARTS`` keys, so a unit holding a large share of all cycles never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelife.session import materialize
from cyclelife.spec import (
    BATTERY,
    DEFAULT_EOL_RATIO,
    EOL_CYCLE,
    EOL_RATIO_PERCENTS,
    INITIAL_CAPACITY,
    NORMALIZED_CYCLE,
    RUL,
    SOH,
    ReadingSpec,
)

_FIRST = "_first_cycle"
_LAST = "_last_cycle"
_HIT = "_eol_hit"
_PART = "_unit_part"
# Keys that the cycles of one unit are dealt over in joins with per-unit tables.
UNIT_PARTS = 32


def keyed_readings(readings: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Readings that can be placed in a cycle: unit and cycle both present."""
    return readings.where(F.col(spec.unit).isNotNull() & F.col(spec.cycle).isNotNull())


def join_units(cycles: DataFrame, per_unit: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Join per-cycle rows with a table of one or a few rows per unit.

    The rows of ``per_unit`` are repeated for every part, which is cheap beside a unit's cycles.
    """
    part = F.pmod(F.xxhash64(spec.cycle), F.lit(UNIT_PARTS)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(UNIT_PARTS - 1)))
    return (
        cycles.withColumn(_PART, part)
        .join(per_unit.withColumn(_PART, parts), [spec.unit, _PART])
        .drop(_PART)
    )


def cycle_features(readings: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """One row per (unit, cycle): duration and per-channel mean, sample std, min and max.

    Missing values are skipped (NaN must already be NULL, as ``conform_readings`` leaves it).
    A std that is undefined (fewer than two values) is 0. Capacity is the cycle's mean capacity.
    """
    aggs = [F.max(spec.time).alias(spec.time_max)]
    for ch in spec.channels:
        aggs += [
            F.avg(ch).alias(f"{ch}_mean"),
            F.coalesce(F.stddev_samp(ch), F.lit(0.0)).alias(f"{ch}_std"),
            F.min(ch).alias(f"{ch}_min"),
            F.max(ch).alias(f"{ch}_max"),
        ]
    aggs.append(F.avg(spec.capacity).alias(spec.capacity))
    return keyed_readings(readings, spec).groupBy(spec.unit, spec.cycle).agg(*aggs)


def cycle_table(readings: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """``cycle_features`` computed once and checkpointed.

    Labelling reads the per-cycle table several times (per-unit aggregates and the joins back);
    checkpointing it keeps the raw samples to a single scan and cuts the lineage there.
    """
    return materialize(cycle_features(readings, spec))


def cycle_means(readings: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Light per-cycle table: duration, channel means, capacity, initial capacity and SOH."""
    aggs = [F.max(spec.time).alias(spec.time_max)]
    aggs += [F.avg(ch).alias(f"{ch}_mean") for ch in spec.channels]
    aggs.append(F.avg(spec.capacity).alias(spec.capacity))
    light = keyed_readings(readings, spec).groupBy(spec.unit, spec.cycle).agg(*aggs)
    return state_of_health(materialize(light), spec)


def unit_ranges(cycles: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Per unit: first and last cycle and initial capacity.

    The initial capacity is the capacity of the lowest cycle whose capacity is present; nulling
    the ordering key of cycles without capacity makes ``min_by`` skip them.
    """
    cap = F.col(spec.capacity)
    return cycles.groupBy(spec.unit).agg(
        F.min(spec.cycle).alias(_FIRST),
        F.max(spec.cycle).alias(_LAST),
        F.min_by(cap, F.when(cap.isNotNull(), F.col(spec.cycle))).alias(INITIAL_CAPACITY),
    )


def soh_percent(spec: ReadingSpec = BATTERY):
    """capacity / initial * 100, NULL when either is NULL or the initial is 0."""
    return F.try_divide(F.col(spec.capacity), F.col(INITIAL_CAPACITY)) * F.lit(100.0)


def state_of_health(cycles: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Add ``Initial_Capacity_Ah`` and ``SOH_Percent`` to a per-cycle table."""
    ranges = unit_ranges(cycles, spec).select(spec.unit, INITIAL_CAPACITY)
    return join_units(cycles, ranges, spec).withColumn(SOH, soh_percent(spec))


def _eol_hits(with_initial: DataFrame, eol_ratio: float, spec: ReadingSpec) -> DataFrame:
    """Per unit: the lowest cycle whose capacity is at or below ratio x initial, if any."""
    threshold = F.lit(float(eol_ratio)) * F.col(INITIAL_CAPACITY)
    hit = F.when(F.col(spec.capacity) <= threshold, F.col(spec.cycle))
    return with_initial.groupBy(spec.unit).agg(F.min(hit).alias(_HIT))


def end_of_life(
    readings: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO, spec: ReadingSpec = BATTERY
) -> DataFrame:
    """One row per unit: initial capacity, EOL cycle and whether the EOL level was reached.

    EOL is the first cycle whose capacity falls to ``eol_ratio`` times the initial capacity
    (inclusive; later recovery is ignored), else the unit's last cycle.
    """
    cycles = cycle_features(readings, spec).select(spec.unit, spec.cycle, spec.capacity)
    return unit_end_of_life(materialize(cycles), eol_ratio, spec)


def unit_end_of_life(
    cycles: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO, spec: ReadingSpec = BATTERY
) -> DataFrame:
    """``end_of_life`` over an already aggregated per-cycle table."""
    ranges = unit_ranges(cycles, spec)
    hits = _eol_hits(
        join_units(
            cycles.select(spec.unit, spec.cycle, spec.capacity), ranges.select(spec.unit, INITIAL_CAPACITY), spec
        ),
        eol_ratio,
        spec,
    )
    return ranges.join(hits, spec.unit).select(
        spec.unit,
        INITIAL_CAPACITY,
        F.coalesce(F.col(_HIT), F.col(_LAST)).alias(EOL_CYCLE),
        F.col(_HIT).isNotNull().alias("Reached"),
    )


def label_cycles(
    cycles: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO, spec: ReadingSpec = BATTERY
) -> DataFrame:
    """Attach initial capacity, SOH, EOL cycle, RUL and normalized cycle to per-cycle rows.

    Works on any per-cycle table that has the unit, cycle and capacity columns; its other
    columns are kept in place. The table is read three times, so pass a materialized one
    (``cycle_table``) rather than a plan over raw readings.
    """
    ranges = unit_ranges(cycles, spec)
    capacities = cycles.select(spec.unit, spec.cycle, spec.capacity)
    hits = _eol_hits(join_units(capacities, ranges, spec), eol_ratio, spec)
    cycle = F.col(spec.cycle)
    eol = F.coalesce(F.col(_HIT), F.col(_LAST))
    span = F.greatest(F.col(_LAST) - F.col(_FIRST), F.lit(1))
    out = (
        join_units(cycles, ranges.join(hits, spec.unit), spec)
        .withColumn(SOH, soh_percent(spec))
        .withColumn(EOL_CYCLE, eol)
        .withColumn(RUL, F.greatest(eol - cycle, F.lit(0)).cast("bigint"))
        .withColumn(NORMALIZED_CYCLE, ((cycle - F.col(_FIRST)) / span).cast("double"))
    )
    keep = [c for c in cycles.columns] + [INITIAL_CAPACITY, SOH, EOL_CYCLE, RUL, NORMALIZED_CYCLE]
    return out.select(*keep)


def labelled_cycles(
    readings: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO, spec: ReadingSpec = BATTERY
) -> DataFrame:
    """The 21-column labelled cycle table: features, SOH, EOL, RUL and normalized cycle.

    One aggregate over the raw samples, then per-unit aggregates joined back on the unit key.
    Rows with a missing unit or cycle never enter; nothing else is dropped.
    """
    return label_cycles(cycle_table(readings, spec), eol_ratio, spec).select(
        *spec.labelled_columns()
    )


def remaining_life(
    readings: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO, spec: ReadingSpec = BATTERY
) -> DataFrame:
    """Per cycle: EOL cycle and RUL = max(EOL - cycle, 0), the label the model learns."""
    return labelled_cycles(readings, eol_ratio, spec).select(spec.unit, spec.cycle, EOL_CYCLE, RUL)


def normalized_cycle(readings: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Per cycle: (cycle - first) / max(last - first, 1) within its unit."""
    cycles = materialize(keyed_readings(readings, spec).select(spec.unit, spec.cycle).distinct())
    ranges = cycles.groupBy(spec.unit).agg(
        F.min(spec.cycle).alias(_FIRST), F.max(spec.cycle).alias(_LAST)
    )
    span = F.greatest(F.col(_LAST) - F.col(_FIRST), F.lit(1))
    return join_units(cycles, ranges, spec).select(
        spec.unit,
        spec.cycle,
        ((F.col(spec.cycle) - F.col(_FIRST)) / span).cast("double").alias(NORMALIZED_CYCLE),
    )


def eol_ratio_sensitivity(
    readings: DataFrame,
    ratio_percents: tuple[int, ...] = EOL_RATIO_PERCENTS,
    spec: ReadingSpec = BATTERY,
) -> DataFrame:
    """EOL cycle and whether it was reached for every unit under every ratio k/100.

    Each cycle is tested against each ratio with the same product-first formula as
    ``end_of_life``; only qualifying (cycle, ratio) pairs are kept before the per-unit minimum,
    so the work is one pass over the cycle table with a fixed fan-out of ``len(ratio_percents)``.
    """
    cycles = cycle_features(readings, spec).select(spec.unit, spec.cycle, spec.capacity)
    cycles = materialize(cycles)
    ranges = unit_ranges(cycles, spec)
    ratios = F.array(*[F.lit(k / 100.0) for k in ratio_percents])
    with_initial = join_units(cycles, ranges.select(spec.unit, INITIAL_CAPACITY), spec)
    hits = (
        with_initial.select(
            spec.unit,
            spec.cycle,
            F.explode(
                F.filter(ratios, lambda r: F.col(spec.capacity) <= r * F.col(INITIAL_CAPACITY))
            ).alias("EOL_Ratio"),
        )
        .groupBy(spec.unit, "EOL_Ratio")
        .agg(F.min(spec.cycle).alias(_HIT))
    )
    grid = ranges.select(spec.unit, _LAST, F.explode(ratios).alias("EOL_Ratio"))
    return grid.join(hits, [spec.unit, "EOL_Ratio"], "left").select(
        spec.unit,
        "EOL_Ratio",
        F.coalesce(F.col(_HIT), F.col(_LAST)).alias(EOL_CYCLE),
        F.col(_HIT).isNotNull().alias("Reached"),
    )


def upsert_cycles(
    labelled: DataFrame | None,
    updated: DataFrame,
    eol_ratio: float = DEFAULT_EOL_RATIO,
    spec: ReadingSpec = BATTERY,
) -> DataFrame:
    """Merge recomputed per-cycle feature rows into a labelled cycle table.

    ``updated`` holds complete feature rows for every cycle that changed (gained samples or is
    new). Those cycles replace their old rows; every unit with a changed cycle is relabelled on
    all its rows, since its initial capacity, EOL and cycle range may move; other units keep
    their rows untouched. The result equals labelling all cycles from scratch.
    """
    value_cols = [spec.unit, spec.cycle, *spec.cycle_value_columns()]
    updated = materialize(updated.select(*value_cols))
    if labelled is None:
        return label_cycles(updated, eol_ratio, spec).select(*spec.labelled_columns())
    affected = updated.select(spec.unit).distinct()
    kept_features = labelled.select(*value_cols).join(
        updated.select(spec.unit, spec.cycle), [spec.unit, spec.cycle], "left_anti"
    )
    merged = kept_features.unionByName(updated)
    to_relabel = materialize(merged.join(affected, spec.unit, "left_semi"))
    relabelled = label_cycles(to_relabel, eol_ratio, spec).select(*spec.labelled_columns())
    untouched = labelled.join(affected, spec.unit, "left_anti").select(*spec.labelled_columns())
    return untouched.unionByName(relabelled)


def remaining_life_by_ratio(
    cycles: DataFrame, ratios: list[float], spec: ReadingSpec = BATTERY
) -> DataFrame:
    """RUL of every cycle under each EOL ratio: (unit, cycle, EOL_Ratio, RUL_Cycles).

    ``cycles`` is a per-cycle table with the capacity column (checkpointed, it is read three
    times). Each cycle is tested against every ratio with the product-first formula of
    ``end_of_life``; the fan-out is the fixed number of ratios.
    """
    arr = F.array(*[F.lit(float(r)) for r in ratios])
    ranges = unit_ranges(cycles, spec)
    capacities = cycles.select(spec.unit, spec.cycle, spec.capacity)
    with_initial = join_units(capacities, ranges.select(spec.unit, INITIAL_CAPACITY), spec)
    hits = (
        with_initial.select(
            spec.unit,
            spec.cycle,
            F.explode(F.filter(arr, lambda r: F.col(spec.capacity) <= r * F.col(INITIAL_CAPACITY))).alias("EOL_Ratio"),
        )
        .groupBy(spec.unit, "EOL_Ratio")
        .agg(F.min(spec.cycle).alias(_HIT))
    )
    eol = (
        ranges.select(spec.unit, _LAST, F.explode(arr).alias("EOL_Ratio"))
        .join(hits, [spec.unit, "EOL_Ratio"], "left")
        .select(spec.unit, "EOL_Ratio", F.coalesce(F.col(_HIT), F.col(_LAST)).alias(EOL_CYCLE))
    )
    return (
        join_units(cycles.select(spec.unit, spec.cycle), eol, spec)
        .select(
            spec.unit,
            spec.cycle,
            "EOL_Ratio",
            F.greatest(F.col(EOL_CYCLE) - F.col(spec.cycle), F.lit(0)).cast("bigint").alias(RUL),
        )
    )
