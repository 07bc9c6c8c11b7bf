"""Fleet exploration over the labelled cycle table: degradation summary, fleet KPIs,
correlations, battery selections and the points behind the health charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelife.functions.columns import pearson
from cyclelife.spec import (
    BATTERY,
    DEFAULT_EOL_RATIO,
    EOL_CYCLE,
    RUL,
    SOH,
    TOP_CORRELATIONS,
    ReadingSpec,
)

SUMMARY_COLUMNS = (
    "Battery_ID", "First_Cycle", "Last_Cycle", "First_Capacity_Ah", "Last_Capacity_Ah",
    "SOH_Minimum", "EOL_Cycle", "Last_RUL", "Drop_Ah", "Drop_Percent",
)


def degradation_summary(labelled: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Per unit: first/last cycle and capacity, minimum SOH, EOL, last RUL and capacity drop.

    First and last capacity skip cycles without capacity. Drop_Percent is NULL when the first
    capacity is 0 or missing. Ordered by Drop_Percent descending (NULLs last), then unit.
    """
    cap = F.col(spec.capacity)
    cap_cycle = F.when(cap.isNotNull(), F.col(spec.cycle))
    summary = labelled.groupBy(spec.unit).agg(
        F.min(spec.cycle).alias("First_Cycle"),
        F.max(spec.cycle).alias("Last_Cycle"),
        F.min_by(cap, cap_cycle).alias("First_Capacity_Ah"),
        F.max_by(cap, cap_cycle).alias("Last_Capacity_Ah"),
        F.min(SOH).alias("SOH_Minimum"),
        F.max(EOL_CYCLE).alias("EOL_Cycle"),
        F.max_by(RUL, spec.cycle).alias("Last_RUL"),
    )
    drop = F.col("First_Capacity_Ah") - F.col("Last_Capacity_Ah")
    return (
        summary.withColumn("Drop_Ah", drop)
        .withColumn("Drop_Percent", F.try_divide(drop, F.col("First_Capacity_Ah")) * F.lit(100.0))
        .select(spec.unit, *SUMMARY_COLUMNS[1:])
        .orderBy(F.col("Drop_Percent").desc_nulls_last(), F.col(spec.unit).asc())
    )


def _worst(unit: str, fields: Sequence[str]) -> Column:
    """The unit with the largest non-null Drop_Percent, ties to the smallest unit, as a struct."""
    drop = F.col("Drop_Percent")
    order = F.when(drop.isNotNull(), F.struct((-drop).alias("d"), F.col(unit).alias("u")))
    return F.min_by(F.struct(*[F.col(f) for f in fields]), order)


def fleet_kpis(summary: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO, unit: str = BATTERY.unit) -> DataFrame:
    """One row: worst-degraded unit with its drop and capacities, the lowest SOH, and how many
    units have a minimum SOH at or below ``eol_ratio * 100`` (product computed first)."""
    level = F.lit(float(eol_ratio)) * F.lit(100.0)
    w = _worst(unit, [unit, "Drop_Percent", "First_Capacity_Ah", "Last_Capacity_Ah"])
    return summary.agg(
        w.alias("_w"),
        F.min("SOH_Minimum").alias("Fleet_Min_SOH"),
        F.count_if(F.col("SOH_Minimum") <= level).alias("Batteries_At_EOL"),
    ).select(
        F.col(f"_w.{unit}").alias("Worst_Battery"),
        F.col("_w.Drop_Percent").alias("Worst_Drop_Percent"),
        F.col("_w.First_Capacity_Ah").alias("Worst_First_Capacity_Ah"),
        F.col("_w.Last_Capacity_Ah").alias("Worst_Last_Capacity_Ah"),
        "Fleet_Min_SOH",
        F.col("Batteries_At_EOL").cast("bigint"),
    )


def pairwise_pearson(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson's r for each (x, y) column pair as (_pair, Correlation), _pair indexing ``pairs``.

    Each row is unfolded into one (pair, x, y) row per pair and grouped by pair, so a handful of
    small aggregates per group run with map-side combining instead of one very wide aggregate.
    r uses the rows where both values are present; it is NULL with fewer than two complete pairs
    or a constant side. A pair of a column with itself gives 1 whenever r is defined.
    """
    unfolded = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("_pair"), F.col(a).cast("double").alias("_x"), F.col(b).cast("double").alias("_y"))
                for i, (a, b) in enumerate(pairs)
            ]
        )
    )
    long = df.select(unfolded.alias("_s")).select("_s.*")
    x, y = F.col("_x"), F.col("_y")
    same = F.array(*[F.lit(a == b) for a, b in pairs])
    grouped = long.groupBy("_pair").agg(pearson(x, y).alias("_r"), F.regr_sxx(x, x).alias("_sxx"))
    return grouped.select(
        "_pair",
        F.when(same[F.col("_pair")], F.when(F.col("_sxx") > 0, F.lit(1.0))).otherwise(F.col("_r")).alias("Correlation"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson's r of every ordered pair of ``cols`` as (Column_A, Column_B, Correlation).

    Each unordered pair (and each diagonal entry) is computed once and then written in both
    orders; r is clipped to [-1, 1].
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    r = pairwise_pearson(df, pairs)
    names = F.array(
        *[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs]
    )
    one_way = r.select(names[F.col("_pair")].alias("_n"), "Correlation")
    both = one_way.select(
        F.explode(
            F.array_distinct(
                F.array(
                    F.struct(F.col("_n.a").alias("Column_A"), F.col("_n.b").alias("Column_B")),
                    F.struct(F.col("_n.b").alias("Column_A"), F.col("_n.a").alias("Column_B")),
                )
            )
        ).alias("_k"),
        "Correlation",
    )
    return both.select("_k.Column_A", "_k.Column_B", "Correlation")


def target_correlations(
    labelled: DataFrame, features: Sequence[str], target: str = RUL, top: int = TOP_CORRELATIONS
) -> DataFrame:
    """The ``top`` features most correlated with ``target`` (by |r|, ties by name) with the
    sign of each relation; undefined correlations are dropped."""
    features = list(features)
    r = pairwise_pearson(labelled, [(f, target) for f in features])
    names = F.array(*[F.lit(f) for f in features])
    ranked = r.where(F.col("Correlation").isNotNull()).select(
        names[F.col("_pair")].alias("Feature"), "Correlation"
    )
    # The ranked table has one row per feature column, so its sort is bounded by the schema.
    top_rows = ranked.orderBy(F.abs("Correlation").desc(), F.col("Feature").asc()).limit(top)
    packed = top_rows.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    (-F.abs("Correlation")).alias("k"), F.col("Feature"), F.col("Correlation")
                )
            )
        ).alias("_t")
    )
    return packed.select(F.posexplode("_t").alias("_p", "_e")).select(
        (F.col("_p") + 1).cast("bigint").alias("Rank"),
        F.col("_e.Feature").alias("Feature"),
        F.col("_e.Correlation").alias("Correlation"),
        F.when(F.col("_e.Correlation") >= 0, F.lit("positive")).otherwise(F.lit("negative")).alias("Direction"),
    )


def picked_units(picks: DataFrame, unit: str = BATTERY.unit) -> DataFrame:
    """Distinct (selection_id, unit) picks with a unit ID present."""
    return picks.where(F.col(unit).isNotNull()).select("selection_id", unit).distinct()


def filter_units(cycles: DataFrame, picks: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Cycles of the units picked in each selection; IDs match exactly (case and spaces count).

    Unknown IDs match nothing and a unit picked twice appears once per cycle.
    """
    joined = picked_units(picks, spec.unit).join(cycles, spec.unit)
    rest = [c for c in cycles.columns if c != spec.unit]
    return joined.select("selection_id", spec.unit, *rest)


def health_curves(
    labelled: DataFrame, picks: DataFrame, selections: DataFrame, spec: ReadingSpec = BATTERY
) -> DataFrame:
    """Capacity and SOH per picked cycle with the selection's EOL level (ratio x 100)."""
    points = filter_units(labelled.select(spec.unit, spec.cycle, spec.capacity, SOH), picks, spec)
    levels = selections.select(
        "selection_id", (F.col("eol_ratio") * F.lit(100.0)).alias("EOL_Level")
    )
    return points.join(levels, "selection_id").select(
        "selection_id", spec.unit, spec.cycle, spec.capacity, SOH, "EOL_Level"
    )


def selection_report(
    summary: DataFrame, picks: DataFrame, selections: DataFrame, unit: str = BATTERY.unit
) -> DataFrame:
    """Per selection: matched units, the worst by drop, their lowest SOH and how many reached
    the selection's own EOL level. Selections without a match get 0 counts and NULLs."""
    matched = picked_units(picks, unit).join(summary, unit)
    with_ratio = matched.join(selections.select("selection_id", "eol_ratio"), "selection_id")
    level = F.col("eol_ratio") * F.lit(100.0)
    w = _worst(unit, [unit, "Drop_Percent"])
    per_sel = with_ratio.groupBy("selection_id").agg(
        F.count(F.lit(1)).alias("_b"),
        w.alias("_w"),
        F.min("SOH_Minimum").alias("Min_SOH"),
        F.count_if(F.col("SOH_Minimum") <= level).alias("_e"),
    )
    return selections.select("selection_id", "eol_ratio").join(per_sel, "selection_id", "left").select(
        "selection_id",
        "eol_ratio",
        F.coalesce(F.col("_b"), F.lit(0)).cast("bigint").alias("Batteries"),
        F.col(f"_w.{unit}").alias("Worst_Battery"),
        F.col("_w.Drop_Percent").alias("Worst_Drop_Percent"),
        "Min_SOH",
        F.coalesce(F.col("_e"), F.lit(0)).cast("bigint").alias("At_EOL"),
    )
