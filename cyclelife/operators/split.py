"""Seeded, exact-size hold-out split and cross-validation folds.

Rows are ordered by a seeded MD5 hash of their key, which no partitioning or input order can
change. The global rank in that order is computed without a single-partition window: rows are
bucketed by the first four hex digits of the hash (65536 buckets, a fixed bound), each bucket's
count and running offset come from a table of at most 65536 rows that is broadcast, and the rank
inside a bucket is a ``row_number`` over that bucket only (about n / 65536 rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelife.session import materialize
from cyclelife.spec import N_FOLDS, SEED, TEST_SHARE

_HASH = "_h"
_BUCKET = "_bucket"
BUCKET_HEX_DIGITS = 4


def seeded_rank(df: DataFrame, keys: Sequence[str], seed: int = SEED, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``_rank`` (0-based position in the seeded hash order) and ``_n`` (row count), both within
    the row's group if ``group_cols`` are given."""
    groups = list(group_cols)
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))
    hashed = df.withColumn(_HASH, h).withColumn(
        _BUCKET, F.conv(F.substring(_HASH, 1, BUCKET_HEX_DIGITS), 16, 10).cast("int")
    )
    counts = hashed.groupBy(*groups, _BUCKET).agg(F.count(F.lit(1)).alias("_c"))
    # At most 16^4 rows for each group, whatever the input size.
    ordered = Window.partitionBy(*groups).orderBy(_BUCKET)
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *groups,
        _BUCKET,
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        F.sum("_c").over(everything).alias("_n"),
    )
    in_bucket = Window.partitionBy(*groups, _BUCKET).orderBy(_HASH, *keys)
    return (
        hashed.join(offsets if groups else F.broadcast(offsets), [*groups, _BUCKET])
        .withColumn("_rank", F.col("_off") + F.row_number().over(in_bucket) - 1)
        .drop(_HASH, _BUCKET, "_off")
    )


def numbered(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-NULL values of ``column`` with their 0-based ``_number`` in ascending order.

    Each task numbers one range of values, so none sees all of them.
    """
    values = df.where(F.col(column).isNotNull()).select(column).distinct().repartitionByRange(column)
    dealt = materialize(values.withColumn("_range", F.spark_partition_id()))
    # One row for each range.
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(column))
    return dealt.join(F.broadcast(sizes.select("_range", before.alias("_before"))), "_range").select(
        column, (F.col("_before") + place - 1).alias("_number")
    )


def test_size(n, share: float = TEST_SHARE):
    """ceil(share * n) as a column expression."""
    return F.ceil(F.lit(float(share)) * n).cast("bigint")


def split_and_fold(
    df: DataFrame,
    keys: Sequence[str],
    seed: int = SEED,
    share: float = TEST_SHARE,
    folds: int = N_FOLDS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``Is_Test`` (exactly ceil(share * n) rows) and ``Fold`` (1..folds on training rows,
    NULL on test rows).

    Folds are consecutive blocks of the shuffled training order; the first (m mod folds)
    folds hold one extra row. With ``group_cols``, each group is split on its own, and fewer than
    ``folds`` training rows get a fold each.
    """
    ranked = seeded_rank(df, keys, seed, group_cols)
    t = test_size(F.col("_n"), share)
    m = F.col("_n") - t
    if group_cols:
        folds = F.greatest(F.least(m, F.lit(folds)), F.lit(1))
    r = F.col("_rank") - t
    q = F.floor(m / folds).cast("bigint")
    rem = m - q * folds
    big = rem * (q + 1)
    fold = F.when(
        r < big, F.floor(r / (q + 1)) + 1
    ).otherwise(rem + F.floor((r - big) / F.when(q > 0, q).otherwise(F.lit(1))) + 1)
    return ranked.select(
        *df.columns,
        (F.col("_rank") < t).alias("Is_Test"),
        F.when(F.col("_rank") >= t, fold.cast("bigint")).alias("Fold"),
    )
