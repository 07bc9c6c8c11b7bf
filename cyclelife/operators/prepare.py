"""Feature preparation: the modelling table, median fill and z-scores.

Statistics are learned as a long table with one row per (group, feature), where the optional
groups are, for example, cross-validation folds. Applying them joins that small table back on
the group key (or, for one group, inlines the fitted numbers as literals), so rows are never
shuffled to be scaled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelife.functions.quantiles import column_quantiles
from cyclelife.spec import BATTERY, RUL, ReadingSpec


def feature_table(labelled: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Unit key, the 18 numeric features in modelling order and the RUL label."""
    return labelled.select(spec.unit, *spec.feature_columns(), RUL)


def feature_profile(table: DataFrame, skip: Sequence[str] = (BATTERY.unit,)) -> DataFrame:
    """Per modelling column: Spark type name, NULL count and non-NULL count."""
    cols = [(c, t) for c, t in table.dtypes if c not in set(skip)]
    counts = table.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, (c, _) in enumerate(cols)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("Column"),
            F.lit(t).alias("Type"),
            F.col(f"_m{i}").cast("bigint").alias("Missing"),
            (F.col("_rows") - F.col(f"_m{i}")).cast("bigint").alias("Non_Missing"),
        )
        for i, (c, t) in enumerate(cols)
    ]
    return counts.select(F.inline(F.array(*entries)))


def fit_preprocessing(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Per (group, feature): Median and Filled (NULL count), then Mean and Scale of the
    median-filled values, all fitted only on the rows of ``df``.

    The median is exact (mean of the two middle values for an even count) unless
    ``approx_accuracy`` is given, and NULL for a feature without any value. Mean and population
    std of the filled values follow from the non-NULL count, mean and sum of squared deviations
    plus ``Filled`` copies of the median (Chan's parallel-variance update), so filling needs no
    extra pass. A std of 0 becomes a scale of 1; a feature without any value gets mean 0 and
    scale 1. The features are aggregated column-wise, without unpivoting the rows.
    """
    g = list(group_cols)
    feats = list(features)
    extra = [F.count(F.lit(1)).alias("_rows")]
    for j, f in enumerate(feats):
        x = F.col(f).cast("double")
        extra += [F.avg(x).alias(f"_mean{j}"), (F.var_pop(x) * F.count(x)).alias(f"_m2{j}")]
    if approx_accuracy:
        wide = df.groupBy(*g).agg(
            *[F.count(f).alias(f"_n{j}") for j, f in enumerate(feats)],
            *extra,
            *[F.percentile_approx(F.col(f).cast("double"), 0.5, approx_accuracy).alias(f"_q{j}_0") for j, f in enumerate(feats)],
        )
    else:
        wide = column_quantiles(df, feats, [0.5], g, extra_aggs=extra)
    total = F.col("_rows").cast("double")
    entries = []
    for j, f in enumerate(feats):
        n = F.col(f"_n{j}").cast("double")
        k = total - n
        m = F.col(f"_q{j}_0")
        mean_nn = F.col(f"_mean{j}")
        mean = (n * mean_nn + k * m) / total
        m2 = F.col(f"_m2{j}") + (mean_nn - m) * (mean_nn - m) * n * k / total
        std = F.sqrt(F.greatest(m2 / total, F.lit(0.0)))
        has = F.col(f"_n{j}") > 0
        entries.append(
            F.struct(
                F.lit(f).alias("Feature"),
                m.alias("Median"),
                (F.col("_rows") - F.col(f"_n{j}")).cast("bigint").alias("Filled"),
                F.when(has, mean).otherwise(F.lit(0.0)).alias("Mean"),
                F.when(has & (std > 0), std).otherwise(F.lit(1.0)).alias("Scale"),
            )
        )
    return wide.select(*g, F.inline(F.array(*entries)))


def fit_medians(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = (), approx_accuracy: int | None = None
) -> DataFrame:
    """Per (group, feature): the median of the non-NULL values and the number of NULL cells."""
    stats = fit_preprocessing(df, features, group_cols, approx_accuracy)
    return stats.select(*group_cols, "Feature", "Median", "Filled")


def scale_columns(features: Sequence[str], stats_by_feature: dict[str, tuple]) -> list:
    """Column expressions z-scoring each feature with fitted (median, mean, scale) literals."""
    out = []
    for f in features:
        med, mean, scale = stats_by_feature[f]
        x = F.col(f).cast("double")
        filled = F.coalesce(x, F.lit(med).cast("double")) if med is not None else x
        z = (filled - F.lit(float(mean))) / F.lit(float(scale))
        out.append(F.coalesce(z, F.lit(0.0)).alias(f))
    return out


def collect_stats(stats: DataFrame) -> dict[str, tuple]:
    """Fitted statistics of one group as {feature: (median, mean, scale)}.

    The table has one row per feature, so this brings a fixed, schema-sized handful of numbers
    to the driver.
    """
    return {r["Feature"]: (r["Median"], r["Mean"], r["Scale"]) for r in stats.collect()}


def apply_preprocessing(
    df: DataFrame, stats: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Fill each feature with its group's median and z-score it; other columns pass through.

    With groups, the wide per-group statistics (one row per group) are joined on the group key. A
    single group column is a fold, so its table is broadcast; there may be many groups of several
    columns, and Spark decides by their size. A feature without any fitted value becomes 0.
    """
    g = list(group_cols)
    if not g:
        exprs = scale_columns(features, collect_stats(stats))
        feat = set(features)
        return df.select(*[e for e in exprs], *[c for c in df.columns if c not in feat]).select(
            *df.columns
        )
    wide = stats.groupBy(*g).agg(
        *[
            F.first(F.when(F.col("Feature") == f, F.struct("Median", "Mean", "Scale")), ignorenulls=True).alias(f"_st_{i}")
            for i, f in enumerate(features)
        ]
    )
    joined = df.join(F.broadcast(wide) if len(g) == 1 else wide, g)
    feat_index = {f: i for i, f in enumerate(features)}
    cols = []
    for c in df.columns:
        if c in feat_index:
            s = f"_st_{feat_index[c]}"
            filled = F.coalesce(F.col(c).cast("double"), F.col(f"{s}.Median"))
            z = (filled - F.col(f"{s}.Mean")) / F.col(f"{s}.Scale")
            cols.append(F.coalesce(z, F.lit(0.0)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def scaled_table(
    table: DataFrame, stats: DataFrame, features: Sequence[str], spec: ReadingSpec = BATTERY
) -> DataFrame:
    """Modelling table with every feature filled and z-scored; keys are the unit and the raw
    (unscaled) cycle number, the label is unchanged."""
    keyed = table.withColumn("Raw_Cycle_Number", F.col(spec.cycle))
    scaled = apply_preprocessing(keyed, stats, features)
    return scaled.select(spec.unit, "Raw_Cycle_Number", *features, RUL)
