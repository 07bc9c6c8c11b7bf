"""Exact top-k search by inner product over vectors grouped by length.

No vector can score above the product of both lengths. A first look at a bounded set of long vectors
gives each query a score that its results must reach. With it, whole groups of short vectors drop out.
In a group that stays, the needed cosine decides how to search: if it is high, a range on the query's
largest coordinate rules out most vectors, else their length does. The rest are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelife.llm.tables import tidy, written

#: Vectors in the first look, queries and candidates that one task compares at a time.
PROBES, QUERY_BLOCK, BLOCK = 2048, 1024, 8192
#: Lengths within one group differ by less than this factor.
RATIO = 1.05
#: From this cosine on, the range on one coordinate is worth its check.
NARROW = 0.8
SCHEMA = "query_id long, vec_id long, score long"


def integers(vectors: DataFrame, factor: float = 256.0) -> DataFrame:
    """vec_id, v (32- or 64-bit integers as bytes), dims and norm of all vectors that are complete."""

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, x in zip(batch["vec_id"], batch["x"], strict=True):
                v = np.floor(np.asarray(x, float) * factor)
                rows.append((i, v.astype(np.int64).tobytes(), len(v), float(np.sqrt((v * v).sum()))))
            yield pd.DataFrame(rows, columns=["vec_id", "v", "dims", "norm"])

    x = F.col("embedding").cast("array<double>")
    whole = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where("vec_id is not null and embedding is not null").where(whole).select(
        F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")
    ).mapInPandas(convert, "vec_id long, v binary, dims int, norm double")


def matrix(v: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(v), np.int64).reshape(len(v), -1)


def best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of ``vectors`` for each query that reach its ``least`` score."""
    vectors = vectors.sort_values(["norm", "vec_id"], ascending=[False, True], ignore_index=True)
    whole, norms, ids = matrix(vectors["v"]), vectors["norm"].to_numpy(), vectors["vec_id"].to_numpy()
    # Products below 2^53 are exact as doubles, which multiply faster.
    exact = len(norms) and norms[0] * queries["norm"].max() < 2.0**52
    points = whole.astype(float) if exact else whole
    columns = np.ascontiguousarray(points.T)
    out = []
    for query, q, length, least in zip(queries["query_id"], matrix(queries["v"]), queries["norm"], queries["least"], strict=True):
        slack = 1e-9 * (1 + abs(least))
        rows = slice(0, len(norms))
        if least > 0:
            if length == 0:
                continue
            rows = slice(0, int(np.searchsorted(-norms, -(least - slack) / length, "right")))
            if rows.stop == 0:
                continue
            cosine = (least - slack) / (length * norms[0])
            if NARROW <= cosine <= 1:
                at = int(np.argmax(np.abs(q)))
                axis = q[at] / length
                spread = np.sqrt(max(0.0, (1 - axis * axis) * (1 - cosine * cosine))) + 1e-9
                part = columns[at][rows] / norms[rows]
                low = axis * cosine - spread if axis > 0 else -1.0
                high = axis * cosine + spread if axis < 0 else 1.0
                # The range holds for every cosine from the needed one up to 1.
                rows = np.flatnonzero((part >= low) & (part <= high))
        scores = points[rows] @ (q.astype(float) if exact else q)
        own = ids[rows]
        kept = np.flatnonzero((scores >= least) & (own != query))
        if len(kept) > k:
            cut = np.partition(scores[kept], len(kept) - k)[len(kept) - k]
            kept = kept[scores[kept] >= cut]
            kept = kept[np.lexsort((own[kept], -scores[kept]))[:k]]
        out.append(pd.DataFrame({"query_id": query, "vec_id": own[kept], "score": scores[kept].astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


@tidy
def top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score: for each query the k best other vectors.

    ``is_query`` is a condition on vec_id. Ties go to the smaller vec_id. Vectors that are NULL or hold
    a NULL or non-finite component take no part; vectors of different dimensions don't meet. Fewer than
    k others give fewer rows, an empty table none. Rows that share the query's id are its own.
    """
    spark = vectors.sparkSession
    table = written(integers(vectors), "integer-vectors")
    probes = {
        r["dims"]: r["p"] for r in table.orderBy(F.desc("norm"), "vec_id").limit(PROBES)
        .groupBy("dims").agg(F.collect_list(F.struct("vec_id", "v", "norm")).alias("p")).collect()
    }
    first = spark.sparkContext.broadcast({d: pd.DataFrame([r.asDict() for r in p]) for d, p in probes.items()})

    def first_look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["least"] = -np.inf
            for dims, part in batch.groupby("dims"):
                if dims in first.value:
                    found = best(part, first.value[dims], k)
                    reached = found.groupby("query_id")["score"].agg(["size", "min"])
                    reached = reached[reached["size"] >= k]["min"].astype(float)
                    batch.loc[part.index, "least"] = part["query_id"].map(reached).fillna(-np.inf)
            yield batch

    queries = table.where(is_query).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id")
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    queries = written(
        queries.mapInPandas(first_look, "query_id long, v binary, dims int, norm double, least double")
        .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).cast("int")), "queries",
    )
    # The shortest vector that can still matter to each block of queries.
    needed = F.when((F.col("least") > 0) & (F.col("norm") > 0), F.col("least") / F.col("norm") * (1 - 1e-9)).otherwise(0.0)
    reach = queries.groupBy("dims", "part").agg(F.min(needed).alias("reach"))
    group = F.floor(F.log(F.greatest("norm", F.lit(1.0))) / float(np.log(RATIO))).cast("int")
    grouped = table.withColumn("length_group", group)
    sizes = grouped.groupBy("dims", "length_group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    parts = reach.groupBy("dims").agg(F.collect_list(F.struct("part", "reach")).alias("parts"))
    cells = (
        grouped.join(written(sizes, "length-groups"), ["dims", "length_group"]).join(written(parts, "query-blocks"), "dims")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        .withColumn("part", F.explode(F.filter("parts", lambda p: p["reach"] <= F.col("norm"))["part"]))
        .select("dims", "length_group", "block", "part", "vec_id", "v", "norm")
    )
    places = written(cells.select("dims", "length_group", "block", "part").distinct(), "search-cells")
    keys = ["dims", "length_group", "block", "part"]
    asked = queries.join(places, ["dims", "part"])
    found = asked.groupBy(*keys).cogroup(cells.groupBy(*keys)).applyInPandas(lambda q, c: best(q, c, k), SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
