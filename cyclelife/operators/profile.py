"""Profiles of a raw table: size, per-column types and gaps, descriptive statistics, previews.

Every profile is a single aggregate over the table (partial aggregation, no shuffle of rows)
whose one-row result is turned into long form with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelife.functions.columns import is_missing
from cyclelife.functions.quantiles import column_quantiles
from cyclelife.spec import BATTERY, ReadingSpec

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t in NUMERIC_TYPES or t.startswith("decimal")]


def table_overview(df: DataFrame, unit: str = BATTERY.unit) -> DataFrame:
    """One row: row count, column count, distinct non-null units and missing (NULL/NaN) cells."""
    missing = [F.count_if(is_missing(c, t)) for c, t in df.dtypes]
    total = missing[0]
    for m in missing[1:]:
        total = total + m
    return df.agg(
        F.count(F.lit(1)).alias("Rows"),
        F.lit(len(df.columns)).cast("bigint").alias("Columns"),
        F.count_distinct(F.col(unit)).alias("Batteries"),
        total.cast("bigint").alias("Missing_Cells"),
    )


def column_profile(df: DataFrame, with_rows: bool = False) -> DataFrame:
    """Per column: 1-based position, Spark type name, missing and non-missing counts.

    With ``with_rows`` each row also carries the table's row count as ``Rows``.
    """
    dtypes = df.dtypes
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(c, t)).alias(f"_m{i}") for i, (c, t) in enumerate(dtypes)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).cast("bigint").alias("Position"),
            F.lit(c).alias("Column"),
            F.lit(t).alias("Type"),
            *([F.col("_rows").cast("bigint").alias("Rows")] if with_rows else []),
            F.col(f"_m{i}").cast("bigint").alias("Missing"),
            (F.col("_rows") - F.col(f"_m{i}")).cast("bigint").alias("Non_Missing"),
        )
        for i, (c, t) in enumerate(dtypes)
    ]
    return counts.select(F.inline(F.array(*entries)))


def describe_numeric(
    df: DataFrame, cols: Sequence[str] | None = None, approx_accuracy: int | None = None
) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per numeric column (NULLs skipped).

    Quartiles are exact and interpolated at position p * (n - 1) unless ``approx_accuracy`` is
    given, in which case they come from ``percentile_approx`` at that accuracy: each is a value
    of the column whose rank is within ``n / approx_accuracy`` of the exact one. Both forms read
    the table column-wise in one aggregate per pass; the exact form takes two passes.
    """
    cols = list(cols or numeric_columns(df))
    moments = []
    for j, c in enumerate(cols):
        x = F.col(c).cast("double")
        moments += [
            F.avg(x).alias(f"_mean{j}"),
            F.stddev_samp(x).alias(f"_std{j}"),
            F.min(x).alias(f"_min{j}"),
            F.max(x).alias(f"_max{j}"),
        ]
    if approx_accuracy:
        wide = df.agg(
            *[F.count(c).alias(f"_n{j}") for j, c in enumerate(cols)],
            *moments,
            *[
                F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), approx_accuracy).alias(f"_a{j}")
                for j, c in enumerate(cols)
            ],
        ).select(
            "*",
            *[F.col(f"_a{j}")[i].alias(f"_q{j}_{i}") for j in range(len(cols)) for i in range(3)],
        )
    else:
        wide = column_quantiles(df, cols, QUARTILES, extra_aggs=moments)
    entries = [
        F.struct(
            F.lit(c).alias("Column"),
            F.col(f"_n{j}").cast("bigint").alias("Count"),
            F.col(f"_mean{j}").alias("Mean"),
            F.col(f"_std{j}").alias("Std"),
            F.col(f"_min{j}").alias("Min"),
            F.col(f"_q{j}_0").alias("P25"),
            F.col(f"_q{j}_1").alias("P50"),
            F.col(f"_q{j}_2").alias("P75"),
            F.col(f"_max{j}").alias("Max"),
        )
        for j, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*entries)))


def distinct_units(readings: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Sorted distinct units that have at least one row with both unit and cycle present."""
    return (
        readings.where(F.col(spec.unit).isNotNull() & F.col(spec.cycle).isNotNull())
        .select(spec.unit)
        .distinct()
        .orderBy(spec.unit)
    )


def approx_distinct_units(readings: DataFrame, spec: ReadingSpec = BATTERY, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null units, one small buffer per task."""
    return readings.agg(F.approx_count_distinct(spec.unit, rsd).cast("bigint").alias("Batteries_Approx"))


def readings_audit(readings: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Per unit: rows, repeated rows, missing cells, and cycles that are skipped, conflicting or at zero capacity.

    Equal rows are counted first and cycles next, so a unit with a large share of all rows is spread over
    many tasks. Rows without a unit form one row of their own.
    """
    rows = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_n"))
    missing = sum((F.col(c).isNull().cast("bigint") for c in readings.columns), F.lit(0).cast("bigint"))
    capacity = F.col(spec.capacity)
    cycles = rows.groupBy(spec.unit, spec.cycle).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_different"), F.sum(missing * F.col("_n")).alias("_missing"),
        F.coalesce(F.min(capacity) < F.max(capacity), F.lit(False)).alias("_conflict"), (F.count_if(capacity == 0) > 0).alias("_zero"),
    )
    known = F.col(spec.cycle).isNotNull()
    found = F.count(spec.cycle)
    return cycles.groupBy(spec.unit).agg(
        F.sum("_rows").alias("Rows"),
        (F.sum("_rows") - F.sum("_different")).alias("Repeated_Rows"),
        F.sum("_missing").alias("Missing_Cells"),
        found.alias("Cycles"),
        F.coalesce(F.max(spec.cycle) - F.min(spec.cycle) + 1 - found, F.lit(0)).alias("Skipped_Cycles"),
        F.count_if(known & F.col("_conflict")).alias("Conflicting_Cycles"),
        F.count_if(known & F.col("_zero")).alias("Zero_Capacity_Cycles"),
    )


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, NULLs first (a total order).

    Planned as a per-partition top-n followed by a merge of the small candidate lists.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def inspect(df: DataFrame) -> DataFrame:
    """Per column: position, type, table rows, missing counts and, for numeric columns,
    count, mean, sample std, min, quartiles and max."""
    prof = column_profile(df, with_rows=True)
    desc = describe_numeric(df)
    return (
        prof.join(desc, "Column", "left")
        .select(
            "Position", "Column", "Type", "Rows", "Missing", "Non_Missing",
            "Count", "Mean", "Std", "Min", "P25", "P50", "P75", "Max",
        )
        .orderBy("Position")
    )
