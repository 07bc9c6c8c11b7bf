"""Mix sources to target weights by repeating and sampling whole documents.

Each source gets a target number of words. A document is emitted floor(rate) times, where the rate
is target over size of its source, plus one more copy with a probability equal to the fraction.
The draw hashes the document's id, so a rerun makes the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelife.llm.tables import WORD, text_or_empty, tidy, written

#: Documents of a source fall into this many hash buckets; a bucket is drawn as a whole.
BUCKETS = 1 << 16
SEED = 17


def n_words(column: str = "text") -> Column:
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def _bucket(id_column: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), F.col(id_column)), F.lit(BUCKETS)).cast("int")


def source_targets(
    sources: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float
) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size), one row for each source.

    Sources take the weights in turn, by code point, NULL last. All targets add up to ``share``
    times all sizes. A target stops at ``most_repeats`` times its source's size, and the other
    sources share the excess by weight. With the sources ordered by cap over weight, the water
    level is the highest level reached when the first j of them are capped, so running sums give
    it without a loop. The windows sort one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*map(F.lit, map(float, weights))),
        (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    cap = F.col("source_size") * F.lit(float(most_repeats))
    everything = Window.partitionBy(F.lit(0))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * share
        - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size",
                F.least("cap", F.greatest(F.col("level"), F.lit(0.0)) * F.col("weight")).alias("target"))
    )


@tidy
def source_rates(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: float = 2.0,
    id_column: str = "doc_id",
) -> DataFrame:
    """One row for each source: source_size, target, whole copies, and the hash cut for one more.

    ``docs`` has the id, ``source`` and ``size``. Of a source's hash buckets, in order, those get
    the extra copy whose middle word lies within the fraction of the source's words. So the words
    taken miss the target by half a bucket at most, and no draw depends on another source.
    """
    buckets = written(
        docs.groupBy("source", _bucket(id_column).alias("bucket")).agg(F.sum("size").alias("words")),
        "source-buckets",
    )
    targets = source_targets(
        buckets.groupBy("source").agg(F.sum("words").alias("source_size")),
        weights, share, most_repeats,
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = written(targets.withColumn("rate", rate), "source-targets")
    running = Window.partitionBy("source").orderBy("bucket")
    middle = F.sum("words").over(running) - F.col("words") / 2
    placed = buckets.select("source", "bucket", middle.alias("middle"))
    t = targets.withColumnRenamed("source", "of")
    extra = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    cuts = (
        placed.join(t, F.col("source").eqNullSafe(F.col("of")))
        .where(F.col("middle") <= extra)
        .groupBy("of").agg(F.max("bucket").alias("cut"))
        .withColumnRenamed("of", "cut_of")
    )
    return written(
        t.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").select(
            "of", "source_size", "target",
            F.floor("rate").cast("int").alias("whole"),
            F.coalesce("cut", F.lit(-1)).alias("cut"),
        ),
        "source-rates",
    )


def with_copies(docs: DataFrame, rates: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add source_size, target and ``copies``, the times the mix takes the row, to ``docs``."""
    copies = F.col("whole") + (_bucket(id_column) <= F.col("cut")).cast("int")
    return docs.join(rates, docs["source"].eqNullSafe(F.col("of"))).select(
        *(docs[c] for c in docs.columns), "source_size", "target", copies.alias("copies")
    )


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document, without its text.

    A NULL text has no words. Rows with the same id are drawn alike; an empty table gives an empty
    result; columns beyond doc_id, text and source are ignored.
    """
    sizes = written(docs.select("doc_id", "source", n_words().alias("size")), "document-sizes")
    return with_copies(sizes, source_rates(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents: the columns of ``docs``, each row as often as the mix takes it."""
    columns = docs.columns
    rates = source_rates(docs.select("doc_id", "source", n_words().alias("size")))
    keyed = docs.select(F.struct(*columns).alias("row"), "doc_id", "source")
    taken = with_copies(keyed, rates).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
