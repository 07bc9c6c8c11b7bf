"""Find documents whose sets of word shingles are similar, and group them.

Two documents link when the shared shingles are at least a given percentage of all their shingles.
Linked documents must share one of their rarest shingles, so these bring candidates together. Each
document is also a point: the counts of its shingles in hash groups. The sum of coordinate minima
bounds the overlap of two documents and rules out most candidates; the rest are compared exactly.

Copies with equal sets stand behind one representative. In a large group of candidates all members
first meet a few random ones. Only members that are then still in different components meet each
other, so a family of thousands of near copies costs a few comparisons for each member.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelife.llm.components import components
from cyclelife.llm.hashing import run_hashes, word_hashes
from cyclelife.llm.tables import text_or_empty, tidy, without, written

#: Shingle frequencies are kept for this many hash buckets, whatever the size of the corpus.
BUCKET_BITS = 20
#: All members of a candidate group up to this size are compared with each other at once.
SMALL_GROUP = 32


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one shingle."""
    words = word_hashes(text.lower())
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def count_vector(found: np.ndarray) -> np.ndarray:
    """Counts of a document's shingles in hash groups, at most four to a group on average.

    The number of groups is a power of two, so a longer vector can be folded to a shorter one's groups.
    """
    groups = 1 << max(4, (len(found) // 4).bit_length())
    return np.bincount((found & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.uint8)


def most_shared(x: np.ndarray, y: np.ndarray) -> int:
    """The sum of coordinate minima of two count vectors: no two such documents share more."""
    x, y = x.astype(np.int64), y.astype(np.int64)
    groups = min(len(x), len(y))
    return int(np.minimum(x.reshape(-1, groups).sum(axis=0), y.reshape(-1, groups).sum(axis=0)).sum())


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_or_empty().cast("binary").alias("text"))


def frequency_classes(docs: DataFrame, size: int) -> np.ndarray:
    """For each hash bucket, how much fuller than the median it is, as a power of two.

    Each task counts all its shingles in one array; the arrays are added up on the executors.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = word_hashes(text.lower())
                found = run_hashes(words, min(size, len(words))) if len(words) else words
                np.add.at(total, (found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), 1)
        yield pd.DataFrame({"counts": [zlib.compress(total.tobytes(), 1)]})

    def add(total: bytes | None, more: bytes | None) -> bytes | None:
        if total is None or more is None:
            return total or more
        return zlib.compress(sum(np.frombuffer(zlib.decompress(x), np.int64) for x in (total, more)).tobytes(), 1)

    counts = _texts(docs).select("text").mapInPandas(count, "counts binary").rdd.map(lambda row: bytes(row[0]))
    found = counts.treeAggregate(None, add, add)
    loads = np.frombuffer(zlib.decompress(found), np.int64) if found else np.zeros(1 << BUCKET_BITS)
    return np.log2(np.maximum(loads / max(1.0, float(np.median(loads))), 1)).astype(np.uint8)


def scanned(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row for each document: n_shingles, set (a digest), counts, and its rarest shingles."""
    classes = docs.sparkSession.sparkContext.broadcast(frequency_classes(docs, size))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rare = classes.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingles(text, size)
                place = rare[(found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)].astype(np.uint64)
                keys = np.sort((place << np.uint64(58)) | (found >> np.uint64(6)))
                # A linked document has at least this many of the shingles, so it has one of the rest.
                needed = -(-percent * len(found) // 100)
                rows.append((
                    doc, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                    count_vector(found).tobytes(), keys[: len(found) - needed + 1].view(np.int64),
                ))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set", "counts", "rarest"])

    schema = f"doc_id {kind}, n_shingles long, set binary, counts binary, rarest array<long>"
    return written(_texts(docs).mapInPandas(scan, schema), "shingle-scan")


def _similar_sizes(percent: int) -> Column:
    x, y = "x.n_shingles", "y.n_shingles"
    return F.least(x, y) * 100 >= F.greatest(x, y) * percent


def _enough_left(percent: int) -> Column:
    """Whether x and y can link if the key is the first in order that they share.

    All other shared shingles then come after it, in both. Linked documents pass at their first shared
    key, so a pair that fails at one key is found at another or doesn't link.
    """
    x, y = F.col("x.n_shingles"), F.col("y.n_shingles")
    left = F.least(x - F.col("x.place"), y - F.col("y.place"))
    return left * (100 + percent) >= (x + y) * percent


def linked(pairs: DataFrame, points: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` that link: first by their count vectors, then by their shingles."""

    @F.pandas_udf("boolean")
    def may_link(x: pd.Series, y: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(x, y, strict=True):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            shared = most_shared(a, b)
            found.append(shared * 100 >= percent * (int(a.sum(dtype=np.int64)) + int(b.sum(dtype=np.int64)) - shared))
        return pd.Series(found, dtype=bool)

    @F.pandas_udf("boolean")
    def link(x: pd.Series, y: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(x, y, strict=True):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(shared * 100 >= percent * (len(a) + len(b) - shared))
        return pd.Series(found, dtype=bool)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "set": [shingles(t, size).tobytes() for t in batch["text"]]})

    def joined(pairs: DataFrame, values: DataFrame, value: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(values.select(F.col("id").alias(side), F.col(value).alias(f"{side}_{value}")), side)
        return pairs

    vectors = points.select(F.col("doc_id").alias("id"), "counts")
    near = written(
        joined(pairs, vectors, "counts").where(may_link("a_counts", "b_counts")).select("a", "b"), "near-points"
    )
    wanted = written(near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct(), "near-documents")
    kind = docs.schema["doc_id"].dataType.simpleString()
    own = written(_texts(docs).join(wanted, "doc_id").mapInPandas(sets, f"id {kind}, set binary"), "shingle-sets")
    return written(joined(near, own, "set").where(link("a_set", "b_set")).select("a", "b"), "similar-pairs")


@tidy
def similar_groups(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id reachable by links, for each row.

    Words are compared with A-Z in lower case. A NULL or empty text has no shingles and links with
    nothing. Rows that share an id share one component. An empty table gives an empty result, and
    columns beyond doc_id and text are ignored.
    """
    scan = scanned(docs, size, percent)
    filled = scan.where("n_shingles > 0")
    firsts = filled.groupBy("set").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = written(
        filled.select("doc_id", "set").join(firsts, "set").where("doc_id > first_id").select("doc_id", "first_id"),
        "equal-sets",
    )
    points = without(filled, copies)
    rare = points.select(F.posexplode("rarest").alias("place", "key"), "doc_id", "n_shingles")
    groups = written(rare.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "shared-shingles")
    member = F.struct("doc_id", "n_shingles", "place")
    members = written(rare.join(groups, "key").select("key", "members", member.alias("y")), "candidates")

    small = members.where(F.col("members") <= SMALL_GROUP).groupBy("key").agg(
        F.array_sort(F.collect_list("y")).alias("m")
    )
    small = small.select("m", F.posexplode("m").alias("i", "x")).select(
        "x", F.explode(F.expr("slice(m, i + 2, size(m))")).alias("y")
    ).where(_enough_left(percent))
    large = members.where(F.col("members") > SMALL_GROUP)
    # A group's leaders are its first member, often the original of all others, and the first in a random
    # order. The order is the same for all groups, so that a family in many of them meets few leaders.
    leaders = large.groupBy("key").agg(
        F.array(F.min("y"), F.min_by("y", F.xxhash64("y.doc_id"))).alias("leaders")
    )
    met = large.join(leaders, "key").select(F.explode("leaders").alias("x"), "y")
    pairs = _pairs(small.unionByName(met), percent)
    links = linked(pairs, points, docs, size, percent)

    if not large.isEmpty():
        label = components(links)
        labelled = written(
            large.join(label, F.col("y.doc_id") == F.col("node"), "left").select(
                "key", "y", F.coalesce("component", "y.doc_id").alias("component")
            ),
            "large-groups",
        )
        open_groups = labelled.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high")
        ).where("low < high").select("key")
        apart = labelled.join(open_groups, "key")
        x, y = (apart.select("key", F.col("y").alias(s), F.col("component").alias(f"of_{s}")) for s in "xy")
        rest = x.join(y, "key").where((F.col("of_x") < F.col("of_y")) & _enough_left(percent)).select("x", "y")
        links = links.union(linked(_pairs(rest, percent), points, docs, size, percent))

    every = links.union(copies.select("first_id", "doc_id"))
    found = written(components(every), "similar-components")
    return scan.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _pairs(met: DataFrame, percent: int) -> DataFrame:
    """Distinct (a, b), a below b, of the structs x and y whose sizes allow a link."""
    pairs = met.where(_similar_sizes(percent) & (F.col("x.doc_id") != F.col("y.doc_id")))
    return written(
        pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct(),
        "candidate-pairs",
    )
