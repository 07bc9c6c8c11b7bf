"""Exact k-nearest-neighbour search and regression on Spark.

Query and training rows meet in cells of bounded size, and every cell runs one Arrow-batched NumPy
kernel that returns only its local top-k per query, skipping training rows too far away (``knn_tiles``). Training rows that fit in one cell are sent to every
block of queries, and the kernel's local ranks are the global ones. More of them are gathered in blocks
of near rows, and queries visit only the blocks that can hold a neighbour (``knn_blocks``); a per-query
window over the local winners then keeps the global top-k. No side is broadcast or collected. Optional
partition columns (such as a cross-validation fold) restrict pairs to rows of the same partition.

Distances are summed feature by feature in a fixed order, never expanded into dot products,
so exact duplicates are at distance exactly 0 and ties are stable. Ties in distance go to the
smaller training key.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclelife.operators.knn_blocks import base, search_in_balls, without
from cyclelife.operators.knn_tiles import METRICS, Found, all_distances, nearest_pairs

# The cell kernel and its helpers travel with the task, so Python workers need not be able to
# import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target cell shape: queries and neighbours found per block of queries, and training rows per block. Large blocks meet
# few others, so few rows are sent more than once; 2^19 training rows of 18 features take 75 MB.
QUERY_BLOCK_ROWS = 1 << 17
FOUND_ROWS = 1 << 20
TRAIN_BLOCK_ROWS = 1 << 19
# Training rows of a cell from which on its kernel skips the distant ones instead of measuring all pairs.
SKIPPING_ROWS = 1024
# Distance matrix elements computed at once if it measures all.
CHUNK_ELEMENTS = 4_000_000


def top_k_indices(d: np.ndarray, k: int) -> np.ndarray:
    """Per row, the column indices of the k smallest values, ordered by (value, column).

    Columns must already be in training-key order, so ties go to the smaller key.
    """
    n = d.shape[1]
    if n <= k:
        order = np.argsort(d, axis=1, kind="stable")
        return order
    part = np.partition(d, k - 1, axis=1)
    kth = part[:, k - 1 : k]
    less = d < kth
    need = k - less.sum(axis=1, keepdims=True)
    eq = d == kth
    chosen = less | (eq & (np.cumsum(eq, axis=1) <= need))
    cols = np.nonzero(chosen)[1].reshape(d.shape[0], k)
    vals = np.take_along_axis(d, cols, axis=1)
    order = np.lexsort((cols, vals), axis=1)
    return np.take_along_axis(cols, order, axis=1)


def _nearest(
    q: np.ndarray, t: np.ndarray, k: int, metrics: Sequence[str], features: Sequence[str], limits: pd.Series | None
) -> Iterator[Found]:
    """(metric, rows of ``q``, rows of ``t``, distances, ranks from 1) of the k nearest rows, found the cheaper way."""
    if len(t) >= SKIPPING_ROWS and np.isfinite(q).all() and np.isfinite(t).all():
        if limits is not None:
            limits = np.array([[np.inf if v is None or v != v else v for v in row] for row in limits], dtype=float)
        yield from nearest_pairs(q, t, k, metrics, features, limits)
        return
    step = max(1, CHUNK_ELEMENTS // max(1, len(t) * (len(features) if len(metrics) > len(METRICS) else 1)))
    for s in range(0, len(q), step):
        for metric, d in all_distances(q[s : s + step], t, metrics, features):
            idx = top_k_indices(d, k)
            rows = np.repeat(np.arange(s, s + len(d)), idx.shape[1])
            rank = np.tile(np.arange(1, idx.shape[1] + 1, dtype=np.int64), len(d))
            yield metric, rows, idx.reshape(-1), np.take_along_axis(d, idx, axis=1).reshape(-1), rank


def _kernel_factory(
    part_cols: list[str],
    query_key: list[str],
    train_key: list[str],
    features: list[str],
    label: str,
    k: int,
    metrics: tuple[str, ...],
    out_cols: list[str],
):
    def nothing(lq: pd.DataFrame, lt: pd.DataFrame) -> pd.DataFrame:
        empty = {c: lq[c].to_numpy()[:0] for c in part_cols + query_key}
        empty["metric"] = np.array([], dtype=object)
        for c in train_key:
            empty[f"_t_{c}"] = lt[c].to_numpy()[:0]
        empty["Distance"] = np.array([], dtype=np.float64)
        empty["_label"] = lt[label].to_numpy()[:0]
        empty["_local_rank"] = np.array([], dtype=np.int64)
        return pd.DataFrame(empty)[out_cols]

    def kernel(lq: pd.DataFrame, lt: pd.DataFrame) -> pd.DataFrame:
        if lq.empty or lt.empty:
            return nothing(lq, lt)
        lt = lt.sort_values(train_key, kind="stable").reset_index(drop=True)
        tx = lt[features].to_numpy(dtype=np.float64)
        ty = lt[label].to_numpy()
        qx = lq[features].to_numpy(dtype=np.float64)
        frames = []
        for metric, rows, flat, away, rank in _nearest(qx, tx, k, metrics, features, lq.get("_limit")):
            out = {c: lq[c].to_numpy()[rows] for c in part_cols + query_key}
            out["metric"] = metric
            for c in train_key:
                out[f"_t_{c}"] = lt[c].to_numpy()[flat]
            out["Distance"] = away
            out["_label"] = ty[flat]
            out["_local_rank"] = rank
            frames.append(pd.DataFrame(out))
        # All rows of a cell may lie beyond the limits of its queries.
        return pd.concat(frames, ignore_index=True)[out_cols] if frames else nothing(lq, lt)

    return kernel


def _blocks(n: int, target: int) -> int:
    return max(1, math.ceil(n / target))


def _largest_partition(rows: DataFrame, part_cols: list[str]) -> tuple[int, int]:
    """(rows of the largest partition, number of partitions)."""
    sizes = rows.groupBy(*part_cols).agg(F.count(F.lit(1)).alias("_n"))
    largest, parts = sizes.agg(F.max("_n"), F.count("_n")).first()
    return largest or 0, parts


def nearest_neighbours(
    queries: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    k: int,
    query_key: Sequence[str],
    train_key: Sequence[str],
    label: str,
    metrics: Sequence[str] = ("manhattan",),
    part_cols: Sequence[str] = (),
    blocks: tuple[int, int] | None = None,
) -> DataFrame:
    """Exact k nearest training rows of every query row.

    Returns ``part_cols``, ``query_key``, ``metric``, ``Neighbour_Rank`` (1..k), the training
    key as ``Neighbour_<col>``, ``Distance`` and the neighbour's ``label`` as ``Neighbour_Label``.
    A query with fewer than k training rows in its partition gets as many as there are.
    Besides ``METRICS``, ``metrics`` may name distances with one feature left out (``knn_blocks.without``).
    ``blocks`` fixes the number of blocks of queries and of training rows; by default they follow the row
    counts so a cell holds at most about 2^17 queries, 2^20 found neighbours and 2^19 training rows, and there are
    enough cells to keep every core busy.
    """
    part_cols, query_key, train_key = list(part_cols), list(query_key), list(train_key)
    features = list(features)
    metrics = tuple(metrics)
    for m in metrics:
        if base(m) not in METRICS or m not in METRICS and m not in {without(base(m), f) for f in features}:
            raise ValueError(f"unknown metric {m!r}; use one of {METRICS}")
    asked_rows = max(1, min(QUERY_BLOCK_ROWS, FOUND_ROWS // (k * len(metrics))))
    # Twice as many cells as cores, as some take longer.
    cells_wanted = 2 * queries.sparkSession.sparkContext.defaultParallelism
    if blocks is None:
        # Rows only meet inside their partition, so the largest one sets the block counts.
        (nq, parts), (nt, _) = _largest_partition(queries, part_cols), _largest_partition(train, part_cols)
        b = _blocks(nt, TRAIN_BLOCK_ROWS)
        a = max(_blocks(nq, asked_rows), _blocks(cells_wanted, b * max(1, parts)))
        a = min(a, max(1, nq))
    else:
        a, b = blocks
    # Fresh aliases keep the two sides distinct when both derive from one table.
    queries = queries.select(*[F.col(c).alias(c) for c in part_cols + query_key], *[F.col(f).cast("double").alias(f) for f in features])
    train = train.select(
        *[F.col(c).alias(c) for c in part_cols + train_key], F.col(label).alias("_label"),
        *[F.col(f).cast("double").alias(f) for f in features],
    )
    q_types = dict(queries.select(*part_cols, *query_key).dtypes)
    t_types = dict(train.dtypes)
    fields = [T.StructField(c, _spark_type(q_types[c])) for c in part_cols + query_key]
    fields.append(T.StructField("metric", T.StringType()))
    fields += [T.StructField(f"_t_{c}", _spark_type(t_types[c])) for c in train_key]
    fields.append(T.StructField("Distance", T.DoubleType()))
    fields.append(T.StructField("_label", _spark_type(t_types["_label"])))
    fields.append(T.StructField("_local_rank", T.LongType()))
    schema = T.StructType(fields)
    kernel = _kernel_factory(
        part_cols, query_key, train_key, features, "_label", k, metrics, schema.fieldNames()
    )

    def compare(asked: DataFrame, rows: DataFrame, cell: list[str]) -> DataFrame:
        return asked.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInPandas(kernel, schema)

    if b == 1:
        qb = F.pmod(F.xxhash64(*query_key), F.lit(a)).cast("int")
        candidates = compare(
            queries.withColumn("_qb", qb),
            train.withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(a - 1)))),
            [*part_cols, "_qb"],
        )
    else:
        # About 2 b blocks share the cells.
        least_groups = 1 if blocks else _blocks(cells_wanted, 2 * b * max(1, parts))
        candidates = search_in_balls(
            queries, train, features, k, query_key, train_key, metrics, part_cols, b, (asked_rows, TRAIN_BLOCK_ROWS), least_groups, compare
        )
    if b == 1:
        # One training block: every query meets all its training rows in a single cell, whose
        # local ranks are already the global ones, so no merge shuffle is needed.
        ranked = candidates.withColumnRenamed("_local_rank", "Neighbour_Rank")
    else:
        w = Window.partitionBy(*part_cols, *query_key, "metric").orderBy(
            "Distance", *[f"_t_{c}" for c in train_key]
        )
        ranked = candidates.withColumn("Neighbour_Rank", F.row_number().over(w)).where(
            F.col("Neighbour_Rank") <= k
        )
    return ranked.select(
        *part_cols, *query_key, "metric",
        F.col("Neighbour_Rank").cast("bigint").alias("Neighbour_Rank"),
        *[F.col(f"_t_{c}").alias(f"Neighbour_{c}") for c in train_key],
        "Distance",
        F.col("_label").alias("Neighbour_Label"),
    )


def _spark_type(name: str) -> T.DataType:
    return {
        "string": T.StringType(),
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "double": T.DoubleType(),
        "float": T.FloatType(),
        "boolean": T.BooleanType(),
    }[name]


def predict_from_neighbours(
    neighbours: DataFrame, keys: Sequence[str], weights: str, k: int | None = None
) -> DataFrame:
    """kNN regression from ranked neighbours: one ``Predicted_RUL`` per (keys).

    ``uniform`` is the mean neighbour label. ``distance`` is sum(y/d) / sum(1/d), except that
    when any neighbour is at distance 0, the mean label of those at distance 0 only.
    """
    nb = neighbours if k is None else neighbours.where(F.col("Neighbour_Rank") <= k)
    y = F.col("Neighbour_Label").cast("double")
    d = F.col("Distance")
    if weights == "uniform":
        pred = F.avg(y)
        return nb.groupBy(*keys).agg(pred.alias("Predicted_RUL"))
    if weights != "distance":
        raise ValueError(f"unknown weights {weights!r}")
    agg = nb.groupBy(*keys).agg(
        F.avg(F.when(d == 0, y)).alias("_zero_mean"),
        F.sum(F.when(d > 0, y / d)).alias("_wy"),
        F.sum(F.when(d > 0, 1.0 / d)).alias("_w"),
    )
    return agg.select(
        *keys,
        F.coalesce(F.col("_zero_mean"), F.col("_wy") / F.col("_w")).alias("Predicted_RUL"),
    )
