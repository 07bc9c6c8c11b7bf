"""Prepare a corpus for training: filter, deduplicate, mix and pack it, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes every result and reads it
again as the next stage's input. Stages decide on rows, not on ids: rows may repeat an id or have none. NULL
and empty texts count as equal, and an empty table passes through all stages.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelife.llm import exact_dedup, jaccard_join, mixing, packing, toxicity
from cyclelife.llm.tables import load, new_folder, remove, scratch, written

#: A row's own number while a stage decides on it: its id, or from ``NUMBERED`` on if others share the id.
ROW, NUMBERED = "_row_number", 1 << 62


def with_numbers(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, in the order of ids as far as these are present and unique.

    The order counts: the smallest id among near copies is often that of their original.
    """
    number = F.monotonically_increasing_id() + F.lit(NUMBERED)
    if docs.schema["doc_id"].dataType.simpleString() not in ("bigint", "int"):
        return written(docs.withColumn(ROW, number), "numbered-rows")
    shared = written(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1"), "repeated-ids")
    own = F.col("_rows").isNull() & (F.col("doc_id") < NUMBERED)
    numbered = docs.join(shared, "doc_id", "left").withColumn(ROW, F.when(own, F.col("doc_id").cast("long")).otherwise(number))
    return written(numbered.select(*docs.columns, ROW), "numbered-rows")


def one_of_each(spark: SparkSession, docs: DataFrame, grouped) -> DataFrame:
    """Of each group of rows, the one with the smallest id; a row without an id stays only if all lack one.

    ``grouped`` takes rows with a number of their own as doc_id and returns doc_id and ``group``.
    """
    rows = with_numbers(docs)
    found = written(grouped(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "group"), "groups")
    several = found.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group")
    members = written(found.join(several, "group").join(rows.select(ROW, "doc_id"), ROW), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))
    kept = members.groupBy("group").agg(first.alias("first")).select(F.col(f"first.{ROW}").alias(ROW))
    dropped = written(members.select(ROW).join(kept, ROW, "left_anti"), "dropped-rows")
    return rows.join(dropped, ROW, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon, learned from the labelled ones, doesn't reject."""
    return toxicity.without_toxic(docs, load(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the one with the smallest id."""
    return one_of_each(spark, docs, lambda rows: exact_dedup.copies(rows).withColumnRenamed("keep_id", "group"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, the one with the smallest id."""
    return one_of_each(spark, docs, lambda rows: jaccard_join.similar_groups(rows).withColumnRenamed("component_id", "group"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated and sampled so that sources meet their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def finished(spark: SparkSession, folder: str) -> str | None:
    """The complete table among those that runs have begun under ``folder``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """All stages over the documents table of ``sf_dir``.

    With a ``work_dir`` on shared storage, the stages' tables stay there, and a run after a stop goes on from
    the last finished one. Without it, only the last stage's table is kept.
    """
    docs, root, before = load(spark, sf_dir, "documents"), work_dir or new_folder(spark, "pipeline"), None
    for number, (name, stage) in enumerate(STAGES, 1):
        folder = f"{root}/{number}-{name.replace(' ', '-')}"
        path = finished(spark, folder) if work_dir else None
        if path is None:
            path = f"{folder}/{uuid.uuid4().hex[:12]}"
            with scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
            if before and not work_dir:
                remove(spark, before)
        before, docs = path, spark.read.parquet(path)
    return docs
