"""Neighbour search that skips training rows too far away to matter.

Training rows are gathered around centres, and each such ball knows the smallest and largest value of every
feature. Neighbouring balls form a block. A query first searches the block of its nearest centre. The k-th distance
found there is the farthest that a neighbour can be, so of the other blocks only those with a ball that comes that
close are searched (see Lu et al., "Efficient processing of k nearest neighbor joins", VLDB 2012). Each block
meets many queries at once, so few training rows are sent more than once.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelife.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Most centres, which bounds what the driver and every task hold. Blocks of larger balls are cut into slices.
MOST_CENTRES = 1024
#: Centres for each block's worth of training rows: small balls are ruled out more often.
CENTRES_PER_BLOCK = 64
#: Rows compared with all centres or balls at once.
PLACED_ROWS = 256


def without(metric: str, feature: str) -> str:
    """The name of ``metric`` with one feature left out of the distance."""
    return f"{metric}/{feature}"


def base(metric: str) -> str:
    return metric.partition("/")[0]


def _parts(q: np.ndarray, t: np.ndarray, metric: str, order: Sequence[int]) -> Iterator[np.ndarray]:
    """What each feature in ``order`` adds to all distances. The array is reused, as new ones cost more than the sums."""
    columns, part = np.ascontiguousarray(t.T), np.empty((len(q), len(t)))
    for j in order:
        np.subtract(q[:, j, None], columns[j], out=part)
        yield np.abs(part, out=part) if base(metric) == "manhattan" else np.multiply(part, part, out=part)


def distances(q: np.ndarray, t: np.ndarray, metric: str, features: Sequence[str]) -> np.ndarray:
    """All distances between rows of ``q`` and ``t``, summed feature by feature."""
    d = np.zeros((len(q), len(t)))
    for part in _parts(q, t, metric, [j for j, f in enumerate(features) if metric != without(base(metric), f)]):
        d += part
    return np.sqrt(d, out=d) if base(metric) == "euclidean" else d


def distances_without_each(q: np.ndarray, t: np.ndarray, metric: str, features: Sequence[str]) -> Iterator[tuple[str, np.ndarray]]:
    """The distances without each feature in turn, from sums over the features before and after it."""
    after = [np.zeros((len(q), len(t)))]
    for part in _parts(q, t, metric, range(len(features) - 1, 0, -1)):
        after.append(after[-1] + part)
    before = np.zeros((len(q), len(t)))
    for feature, part in zip(features, _parts(q, t, metric, range(len(features))), strict=True):
        d = np.add(before, after[-1], out=after.pop())
        yield without(metric, feature), np.sqrt(d, out=d) if metric == "euclidean" else d
        before += part


def leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """The row numbers of ``points`` in compact groups of at most ``size``."""
    found, uncut = [], [np.arange(len(points))]
    while uncut:
        rows = uncut.pop()
        if len(rows) <= size:
            found.append(rows)
            continue
        inside = points[rows]
        half = len(rows) // 2
        order = np.argpartition(inside[:, inside.std(axis=0).argmax()], half)
        uncut += [rows[order[half:]], rows[order[:half]]]
    return found


def least_distances(
    q: np.ndarray, low: np.ndarray, high: np.ndarray, metrics: Sequence[str], features: Sequence[str]
) -> dict[str, np.ndarray]:
    """For each metric, the least distance from every query to any point of every box."""
    found = {}
    for kind in {base(m) for m in metrics}:
        left_out = {f: without(kind, f) for f in features if without(kind, f) in metrics}
        total, parts = np.zeros((len(q), len(low))), {}
        for j, feature in enumerate(features):
            x = q[:, j, None]
            gap = np.maximum(np.maximum(low[None, :, j] - x, x - high[None, :, j]), 0)
            gap = gap * gap if kind == "euclidean" else gap
            total += gap
            if feature in left_out:
                parts[left_out[feature]] = gap
        # Rounding must not hide a row that lies exactly at the limit.
        slack = 1e-9 * (1 + total)
        for metric in [m for m in metrics if base(m) == kind]:
            least = np.maximum(total - parts.get(metric, 0) - slack, 0)
            found[metric] = np.sqrt(least) if kind == "euclidean" else least
    return found


def pick_centres(train: DataFrame, features: Sequence[str], key: Sequence[str], count: int) -> np.ndarray:
    """Up to ``count`` training rows as centres, drawn by a hash of their key."""
    drawn = train.orderBy(F.xxhash64(*key), *key).limit(min(count, MOST_CENTRES)).select(*features).collect()
    return np.unique(np.array([tuple(r) for r in drawn], dtype=float).reshape(-1, len(features)), axis=0)


def nearest_centre(features: Sequence[str], centres: np.ndarray, metric: str) -> Column:
    """The number of a row's nearest centre."""

    @F.pandas_udf("int")
    def place(x: pd.Series) -> pd.Series:
        points = np.stack(x.to_numpy())
        cuts = range(0, len(points), PLACED_ROWS)
        return pd.Series(np.concatenate([distances(points[i : i + PLACED_ROWS], centres, metric, features).argmin(axis=1) for i in cuts]))

    return place(F.array(*features))


def blocks_in_reach(
    features: Sequence[str], low: np.ndarray, high: np.ndarray, block: np.ndarray, metrics: Sequence[str]
) -> Column:
    """The blocks that may hold a row at most ``_limit`` away in some metric, but for the row's own ``_home``.

    ``low`` and ``high`` are the corners of the balls' boxes, ordered by their ``block``. A NULL limit means that
    not enough neighbours are known, so every block counts.
    """
    names, starts = np.unique(block, return_index=True)

    @F.pandas_udf("array<int>")
    def reach(x: pd.Series, home: pd.Series, limit: pd.Series) -> pd.Series:
        points = np.stack(x.to_numpy())
        limits = np.array([[np.inf if v is None or v != v else v for v in row] for row in limit], dtype=float)
        found = []
        for s in range(0, len(points), PLACED_ROWS):
            rows = slice(s, s + PLACED_ROWS)
            least = least_distances(points[rows], low, high, metrics, features)
            # An undefined distance rules nothing out.
            near = np.logical_or.reduce([~(least[m] > limits[rows, i, None]) for i, m in enumerate(metrics)])
            near = np.logical_or.reduceat(near, starts, axis=1) & (names != home.to_numpy()[rows, None])
            found += [names[row].tolist() for row in near]
        return pd.Series(found)

    return reach(F.array(*features), F.col("_home"), F.col("_limit"))


def search_in_balls(
    queries: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    k: int,
    query_key: Sequence[str],
    train_key: Sequence[str],
    metrics: Sequence[str],
    part_cols: Sequence[str],
    blocks: int,
    rows_per_cell: tuple[int, int],
    least_groups: int,
    compare,
) -> DataFrame:
    """Candidates that hold every query's k nearest training rows, from ``compare`` on pairs of cells.

    ``compare(queries, train, cell)`` returns the k nearest rows within each cell, and may leave out those beyond a
    query's ``_limit``; ``rows_per_cell`` are the most queries and training rows of one. The queries of a block
    are dealt over ``least_groups`` cells or more.
    """
    parts, feats, metrics = list(part_cols), list(features), list(metrics)
    centres = pick_centres(train, feats, train_key, blocks * CENTRES_PER_BLOCK)
    if not len(centres):
        return compare(queries.withColumn("_cell", F.lit(0)), train.withColumn("_cell", F.lit(0)), [*parts, "_cell"])
    # More blocks than needed, as balls differ in size.
    block_of = np.zeros(len(centres), dtype=int)
    for block, members in enumerate(leaves(centres, math.ceil(len(centres) / (blocks + 1)))):
        block_of[members] = block
    block = F.array(*[F.lit(int(b)) for b in block_of])
    placed = nearest_centre(feats, centres, base(metrics[0]))
    train = materialize(train.withColumn("_ball", placed).withColumn("_block", block[F.col("_ball")]))
    queries = materialize(queries.withColumn("_ball", placed).withColumn("_home", block[F.col("_ball")]).drop("_ball"))

    # One row for each centre. Rows only meet inside their partition, so the largest one counts.
    corners = [*[F.min(f).alias(f"_low_{i}") for i, f in enumerate(feats)], *[F.max(f).alias(f"_high_{i}") for i, f in enumerate(feats)]]
    inside = train.groupBy(*parts, "_block", "_ball").agg(F.count(F.lit(1)).alias("_n"), *corners)
    balls = inside.groupBy("_block", "_ball").agg(
        F.max("_n"),
        *[F.min(f"_low_{i}") for i in range(len(feats))],
        *[F.max(f"_high_{i}") for i in range(len(feats))],
    ).orderBy("_block", "_ball").collect()
    sizes = Counter()
    for row in balls:
        sizes[row[0]] += row[2]
    low, high = np.split(np.array([row[3:] for row in balls], dtype=float), 2, axis=1)
    slices = F.broadcast(queries.sparkSession.createDataFrame(
        [(b, math.ceil(n / rows_per_cell[1])) for b, n in sizes.items()], "_block int, _slices int"
    ))
    train = train.join(slices, "_block").withColumn("_slice", F.pmod(F.xxhash64(*train_key), "_slices").cast("int")).drop("_slices")
    cell = [*parts, "_block", "_slice", "_group"]

    def searched(asked: DataFrame) -> DataFrame:
        """``asked`` queries against the rows of their ``_block``."""
        # One row for each block.
        groups = F.broadcast(asked.groupBy(*parts, "_block").agg(F.count(F.lit(1)).alias("_n")).groupBy("_block").agg(
            F.greatest(F.ceil(F.max("_n") / rows_per_cell[0]), F.lit(least_groups)).cast("int").alias("_groups")
        ))
        asked = asked.join(groups, "_block").withColumn("_group", F.pmod(F.xxhash64(*query_key), "_groups").cast("int")).drop("_groups")
        asked = asked.join(slices, "_block").withColumn("_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))).drop("_slices")
        met = train.join(groups, "_block").withColumn("_group", F.explode(F.sequence(F.lit(0), F.col("_groups") - 1))).drop("_groups")
        # Fresh aliases tell the cells of both sides apart.
        return compare(asked, met.select(*[F.col(c).alias(c) for c in met.columns]), cell)

    first = materialize(searched(queries.withColumn("_block", F.col("_home"))))
    # The k-th distance in each metric, if a slice has k rows.
    limits = first.where(F.col("_local_rank") == k).groupBy(*parts, *query_key).agg(
        F.array(*[F.min(F.when(F.col("metric") == m, F.col("Distance"))) for m in metrics]).alias("_limit")
    )
    unknown = F.array(*[F.lit(None).cast("double") for _ in metrics])
    known = queries.join(limits, [*parts, *query_key], "left").withColumn("_limit", F.coalesce("_limit", unknown))
    others = known.withColumn("_block", F.explode(blocks_in_reach(feats, low, high, np.array([row[0] for row in balls]), metrics)))
    return first.unionByName(searched(materialize(others)))
