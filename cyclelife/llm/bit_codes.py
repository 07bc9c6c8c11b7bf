"""Approximate nearest neighbours by cosine, from randomly rotated one-bit codes.

Every vector is scaled to length 1, turned by one random rotation and kept as the signs of its
coordinates, packed into 64-bit words. With one correction factor for each vector, a few bit counts
estimate its cosine with a query, and the estimate's error has a known spread (Gao and Long, SIGMOD
2024). A vector is multiplied out only if its estimate, give or take ``SPREADS`` spreads, can still reach
the k-th best cosine found so far.

All vectors meet all queries, block by block: nothing is assumed about clusters, and where there are
none, skipping them would lose neighbours.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelife.llm.tables import tidy, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Queries and coordinates of vectors in one task.
QUERY_BLOCK, BLOCK_VALUES = 8192, 1 << 19
#: Spreads of the error that an estimate may be too low by. A neighbour is missed about once in 160 times.
SPREADS = 2.5
#: Bits of a query's coordinate when it is compared with codes.
QUERY_BITS = 4
SEED = 7
CODED = "vec_id long, v binary, dims int, norm double, code binary, fit double"


@lru_cache(maxsize=4)
def rotation(dims: int) -> np.ndarray:
    """The first ``dims`` rows of a random rotation of the next multiple of 64 dimensions."""
    size = -(-dims // 64) * 64
    q, r = np.linalg.qr(np.random.default_rng([SEED, size]).normal(size=(size, size)))
    return (q * np.sign(np.diag(r)))[:dims]


def coded(vectors: DataFrame) -> DataFrame:
    """vec_id, v (doubles as bytes), dims, norm, code and fit of all complete vectors but zero ones.

    ``fit`` is the cosine of the rotated vector and its signs.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, part in batch.groupby(batch["x"].map(len)):
                v = np.array(part["x"].tolist(), dtype=np.float64)
                norm = np.sqrt((v * v).sum(axis=1))
                whole = (norm > 0) & np.isfinite(norm)
                ids, v, norm = part["vec_id"].to_numpy()[whole], v[whole], norm[whole]
                turned = (v / norm[:, None]) @ rotation(dims) if dims else v
                yield pd.DataFrame({
                    "vec_id": ids, "v": [row.tobytes() for row in v], "dims": dims, "norm": norm,
                    "code": [row.tobytes() for row in np.packbits(turned > 0, axis=1)],
                    "fit": np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]),
                })

    x = F.col("embedding").cast("array<double>")
    whole = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    given = vectors.where("vec_id is not null and embedding is not null").where(whole)
    return given.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")).where("size(x) > 0").mapInPandas(encode, CODED)


def _stacked(values: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def _bit_planes(turned: np.ndarray) -> tuple[np.ndarray, float, float]:
    """A query's coordinates in steps of equal size, as one packed word row for each bit, with the
    smallest coordinate and the step."""
    low = float(turned.min())
    step = max(float(turned.max()) - low, 1e-12) / (2**QUERY_BITS - 1)
    steps = np.rint((turned - low) / step).astype(np.uint8)
    bits = (steps[None, :] >> np.arange(QUERY_BITS, dtype=np.uint8)[:, None]) & 1
    return np.packbits(bits, axis=1).view(np.uint64), low, step


def nearest(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """query_id, vec_id and score of the k vectors nearest to each query."""
    ids, norms, fit = vectors["vec_id"].to_numpy(), vectors["norm"].to_numpy(), vectors["fit"].to_numpy()
    points, codes = _stacked(vectors["v"], np.float64), _stacked(vectors["code"], np.uint64)
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    root = np.sqrt(codes.shape[1] * 64)
    # How far the part of a query that is at right angles to a vector can shift its estimate.
    spread = SPREADS * np.sqrt(np.maximum(0.0, 1 - fit * fit)) / fit / np.sqrt(codes.shape[1] * 64 - 1)
    turned = (_stacked(queries["v"], np.float64) / queries["norm"].to_numpy()[:, None]) @ rotation(points.shape[1])

    def cosines(at: np.ndarray, query: np.ndarray, norm: float) -> np.ndarray:
        # Summed row by row, so equal vectors get equal cosines wherever they stand.
        return (points[at] * query).sum(axis=1) / (norms[at] * norm)

    found = []
    for own, query, norm, q in zip(queries["query_id"], _stacked(queries["v"], np.float64), queries["norm"], turned, strict=True):
        planes, low, step = _bit_planes(q)
        sums = sum(np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << bit for bit, plane in enumerate(planes))
        estimate = (2 * (low * ones + step * sums) - q.sum()) / root / fit
        estimate[ids == own] = -np.inf
        chosen = np.flatnonzero(estimate > -np.inf)
        if len(chosen) > 4 * k:
            first = np.argpartition(-estimate, 4 * k)[: 4 * k]
            least = np.sort(cosines(first[estimate[first] > -np.inf], query, norm))[-k]
            away = np.sqrt(max(0.0, 1 - least * least)) if least > 0 else 1.0
            # The vectors of the first look stay, so that k are found even if their estimates were far too high.
            chosen = np.union1d(first, np.flatnonzero(estimate >= least - spread * away - step))
            chosen = chosen[estimate[chosen] > -np.inf]
        scores = cosines(chosen, query, norm)
        best = np.lexsort((ids[chosen], -scores))[:k]
        found.append((np.full(len(best), own), ids[chosen[best]], scores[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)), strict=True)))


@tidy
def neighbours(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score: for each query the k other vectors with the largest cosine.

    ``is_query`` is a condition on vec_id. The cosine is computed from the vectors as given; only the
    choice of vectors rests on codes. Ties go to the smaller vec_id. Vectors that are NULL, empty or zero or
    hold a NULL or non-finite component take no part; vectors of different dimensions don't meet. Fewer than
    k others give fewer rows, an empty table none. Rows that repeat an id are all searched; the first of
    them in the order of their bytes asks. Other columns are ignored.
    """
    table = written(coded(vectors), "coded-vectors")
    asking = table.where(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("v", "dims", "norm")).alias("q"))
    asking = written(asking.select("query_id", "q.*"), "queries")
    # One row for each number of dimensions.
    sizes = table.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) * F.col("dims") / BLOCK_VALUES).cast("int").alias("blocks"))
    parts = asking.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).cast("int").alias("parts"))
    shape = written(sizes.join(parts, "dims"), "search-blocks")
    keys = ["dims", "block", "part"]

    def dealt(rows: DataFrame, id_column: str, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        """Rows in their own block, repeated for every block of the other side."""
        return rows.join(F.broadcast(shape), "dims").withColumn(own, F.pmod(F.xxhash64(id_column), n_own).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(n_other) - 1))
        ).drop("blocks", "parts")

    searched = dealt(table, "vec_id", "block", "blocks", "part", "parts")
    asked = dealt(asking, "query_id", "part", "parts", "block", "blocks")

    def cell(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or points.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(queries, points, k)

    found = asked.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInPandas(cell, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
