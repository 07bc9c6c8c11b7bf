"""Exact deduplication with a stream that remembers every digest.

The stream's state has one entry for each digest and never expires: the smallest document id seen,
which is also where to find the content, and the number of rows. It lives in RocksDB on the
executors' disks, with its checkpoint in the shared folder. Digests that occur more than once are
then checked on the full bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelife.llm.tables import SPACE_RUN, maybe_among, new_folder, text_or_empty, tidy, written

#: State on disk, with a bound on the memory that all state partitions of an executor share.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "4",
    # Else each state partition reserves 4 MB of disk for its log, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(column: str = "text") -> Column:
    """The text with each run of white space as one space; NULL counts as empty."""
    return F.regexp_replace(text_or_empty(column), SPACE_RUN, " ")


def digests(docs: DataFrame) -> DataFrame:
    """doc_id and SHA-256 of the normalised text, for a batch or a streaming table."""
    return docs.select("doc_id", F.unhex(F.sha2(normalised(), 256)).alias("digest"))


def remember_digests(arriving: DataFrame, out: str, checkpoint: str) -> None:
    """Run the stream ``arriving`` (doc_id, digest) until its source is used up.

    Each micro-batch writes the entries that it changed to its own folder of ``out``, so that a
    batch run again after a stop replaces its own output only.
    """
    entries = arriving.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (
        entries.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(save)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def digest_groups(spark: SparkSession, keys: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the Parquet folder ``keys`` (doc_id, digest); one row for each digest.

    ``keep_id`` only falls and ``group_size`` only grows while the stream runs, so the last state of
    a digest is the minimum and the maximum over the written entries.
    """
    session = spark.newSession()
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    # A stream keeps the number of state partitions it starts with, so they are set on purpose.
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    schema = spark.read.parquet(keys).schema
    arriving = session.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(keys)
    out = new_folder(spark, "digest-state")
    remember_digests(arriving, f"{out}/entries", f"{out}/checkpoint")
    kind = schema["doc_id"].dataType.simpleString()
    entries = spark.read.schema(f"digest binary, keep_id {kind}, group_size long").parquet(f"{out}/entries/batch=*")
    return entries.groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
    )


@tidy
def copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: the id that stays, the group's size and the text's digest.

    Texts are equal when their normalised forms are; a NULL text equals an empty one. Of equal texts
    the smallest id stays. Rows repeated with the same id count separately and share one decision. A
    row without an id stays only if its whole group has none. An empty table gives an empty result.
    Should two different texts ever share a digest, the job stops with an error instead of dropping
    one of them.
    """
    spark = docs.sparkSession
    path = new_folder(spark, "digests")
    digests(docs).write.parquet(path)
    keys = spark.read.schema(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest binary").parquet(path)
    if keys.isEmpty():
        groups = keys.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    else:
        groups = written(digest_groups(spark, path), "digest-groups")
    hits = written(keys.join(groups.where("group_size > 1").select("digest"), "digest"), "digest-hits")
    # One text is equal to all others of its group if it is the smallest and the largest.
    same = (
        maybe_among(docs.select("doc_id", "text"), hits)
        .select("doc_id", normalised().alias("content")).withColumn("digest", F.unhex(F.sha2("content", 256)))
        .join(hits.distinct(), ["doc_id", "digest"])
        .groupBy("digest").agg((F.min("content") == F.max("content")).alias("same"))
    )
    checked = groups.join(written(same, "digest-checks"), "digest", "left").select(
        "digest", "group_size",
        F.when(F.coalesce("same", F.lit(True)), F.col("keep_id"))
        .otherwise(F.raise_error(F.lit("two texts share a SHA-256 digest"))).alias("keep_id"),
    )
    return keys.join(checked, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
