"""The k nearest training rows of many queries in memory, without measuring every pair.

Training rows are cut at medians into small leaves, each with the smallest and largest value of every
feature. The leaves nearest to a query give a distance within which its k neighbours must lie, and only
leaves whose box comes that close are measured (see Friedman et al., "An algorithm for finding best matches
in logarithmic expected time", 1977). Each leaf meets all queries that need it at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

from cyclelife.operators.knn_blocks import distances, distances_without_each, least_distances, leaves, without

cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRICS = ("euclidean", "manhattan")
#: Most training rows of a leaf.
LEAF_ROWS = 128
#: Leaves that give a query its first limit.
NEAR_LEAVES = 12
#: Queries searched together, compared with all leaves at once and measured against one leaf at once: the last
#: two keep the numbers in a core's cache.
QUERY_ROWS = 2048
TILE_ROWS = 64
ASKED_ROWS = 256

Found = tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def all_distances(q: np.ndarray, t: np.ndarray, metrics: Sequence[str], features: Sequence[str]) -> Iterator[tuple[str, np.ndarray]]:
    """Each metric's distances; those without one feature share their sums if all are wanted."""
    for metric in METRICS:
        every = {without(metric, f) for f in features}
        if every <= set(metrics):
            yield from distances_without_each(q, t, metric, features)
            metrics = [m for m in metrics if m not in every]
    for metric in metrics:
        yield metric, distances(q, t, metric, features)


def _cut(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[s : s + ASKED_ROWS] for s in range(0, len(rows), ASKED_ROWS)]


def nearest_pairs(
    q: np.ndarray, t: np.ndarray, k: int, metrics: Sequence[str], features: Sequence[str], limits: np.ndarray | None = None
) -> Iterator[Found]:
    """(metric, rows of ``q``, rows of ``t``, distances, ranks from 1) of each query's k nearest rows.

    Equal distances rank by the row of ``t``. With ``limits``, one for each query and metric, rows farther
    away are left out. All values must be finite.
    """
    groups = leaves(t, LEAF_ROWS)
    low = np.array([t[g].min(axis=0) for g in groups])
    high = np.array([t[g].max(axis=0) for g in groups])
    inside = [t[g] for g in groups]
    for s in range(0, len(q), QUERY_ROWS):
        x = q[s : s + QUERY_ROWS]
        cuts = range(0, len(x), TILE_ROWS)
        limit = np.full((len(x), len(metrics)), np.inf) if limits is None else limits[s : s + QUERY_ROWS]
        if np.isinf(limit).any():
            order = np.concatenate([least_distances(x[i : i + TILE_ROWS], low, high, metrics[:1], features)[metrics[0]] for i in cuts])
            limit = np.minimum(limit, _first_limits(order, x, inside, k, metrics, features))
        reached = np.concatenate([_within(x[i : i + TILE_ROWS], limit[i : i + TILE_ROWS], low, high, metrics, features) for i in cuts])
        far = dict(zip(metrics, limit.T, strict=True))
        found = {m: [] for m in metrics}
        for leaf, rows in enumerate(groups):
            every = np.nonzero(reached[:, leaf])[0]
            for asked in _cut(every):
                for metric, d in all_distances(x[asked], inside[leaf], metrics, features):
                    i, j = np.nonzero(d <= far[metric][asked, None])
                    found[metric].append((asked[i], rows[j], d[i, j]))
        for metric, parts in found.items():
            if parts:
                asked, near, away = (np.concatenate(p) for p in zip(*parts, strict=True))
                order = np.lexsort((near, away, asked))
                asked, near, away = asked[order], near[order], away[order]
                rank = np.arange(len(asked)) - np.searchsorted(asked, asked) + 1
                kept = rank <= k
                yield metric, s + asked[kept], near[kept], away[kept], rank[kept]


def _within(
    x: np.ndarray, limit: np.ndarray, low: np.ndarray, high: np.ndarray, metrics: Sequence[str], features: Sequence[str]
) -> np.ndarray:
    """Whether each box comes within a query's limit in any metric."""
    least = least_distances(x, low, high, metrics, features)
    return np.logical_or.reduce([least[m] <= limit[:, i, None] for i, m in enumerate(metrics)])


def _first_limits(
    order: np.ndarray, x: np.ndarray, inside: list[np.ndarray], k: int, metrics: Sequence[str], features: Sequence[str]
) -> np.ndarray:
    """The k-th distance of each query and metric in the leaves that come first in ``order``."""
    count = min(len(inside), NEAR_LEAVES + 4 * k // LEAF_ROWS)
    nearest = np.argpartition(order, count - 1, axis=1)[:, :count]
    best = {m: np.full((len(x), k), np.inf) for m in metrics}
    asked_by = np.argsort(nearest, axis=None, kind="stable")
    ends = np.searchsorted(nearest.ravel()[asked_by], np.arange(len(inside) + 1))
    for leaf, points in enumerate(inside):
        for asked in _cut(asked_by[ends[leaf] : ends[leaf + 1]] // count):
            for metric, d in all_distances(x[asked], points, metrics, features):
                best[metric][asked] = np.partition(np.concatenate([best[metric][asked], d], axis=1), k - 1, axis=1)[:, :k]
    return np.stack([best[m].max(axis=1) for m in metrics], axis=1)
