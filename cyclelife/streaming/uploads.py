"""Streaming ingestion of CSV uploads whose rows and lines land as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclelife.session import materialize
from cyclelife.sources import bucketed as bk
from cyclelife.sources import uploads as up
from cyclelife.streaming.readings import run_until_caught_up, stream_session

UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
#: Result tables: loaded rows and what was refused.
RESULTS = ("readings", "quarantine")
_EVENT_COLUMNS = ["kind", "upload_id", "file_name", "uploaded_at", "line_no", "line"]


def upload_events(
    spark: SparkSession,
    uploads_path: str,
    lines_path: str,
    max_files_per_trigger: int = 2,
    state_partitions: int | None = None,
) -> DataFrame:
    """One stream of upload rows and line rows (``kind`` tells them apart)."""
    spark = stream_session(spark, state_partitions)
    ups = spark.readStream.schema(UPLOADS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(uploads_path)
    lines = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(lines_path)
    a = ups.select(
        F.lit("upload").alias("kind"), "upload_id", "file_name", "uploaded_at",
        F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("line"),
    )
    b = lines.select(
        F.lit("line").alias("kind"), "upload_id", F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("timestamp").alias("uploaded_at"), "line_no", "line",
    )
    return a.unionByName(b)


def stream_ingest_uploads(events: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Ingest uploads as they arrive; the final tables equal a batch load of everything.

    Lines are stored by upload, and uploads, loaded rows and refusals by file name. A micro-batch adds its
    lines, then parses the latest upload of each file name that it touches anew and replaces the results of
    those names, so a later upload withdraws the rows of the one it supersedes. It reads and writes only
    the buckets of its own files; only the list of uploads, one short row each, is read whole, as lines do
    not name their file. Lines may come before their upload. ``read_results`` reads the results.
    """
    uploads_root, lines_root = f"{out_dir}/uploads", f"{out_dir}/lines"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = materialize(batch.select(*_EVENT_COLUMNS))
        lines = new.where(F.col("kind") == "line").select("upload_id", "line_no", "line", F.lit(batch_id).alias("_batch"))
        # A batch that is run again after a stop replaces its own lines.
        bk.replace_groups(spark, lines_root, lines, ["upload_id", "_batch"], ["upload_id"])
        uploads = new.where(F.col("kind") == "upload").select("upload_id", "file_name", "uploaded_at")
        bk.replace_groups(spark, uploads_root, uploads, ["file_name", "upload_id"], ["file_name"])

        known = bk.read_table(spark, uploads_root)
        if known is None:
            return
        names = materialize(known.join(new.select("upload_id").distinct(), "upload_id", "left_semi").select("file_name").distinct())
        touched = bk.read_groups(spark, uploads_root, names, ["file_name"])
        if touched is None:
            return
        current = materialize(touched.join(up.latest_uploads(touched), "upload_id", "left_semi"))
        stored = bk.read_groups(spark, lines_root, current, ["upload_id"])
        stored = lines.where("false") if stored is None else stored
        for name, fresh in zip(RESULTS, up.ingest_with_rejects(current, stored.drop("_batch")), strict=True):
            # One row without an upload stands for each file, so that a file without results replaces its old ones.
            rows = fresh.join(current.select("upload_id", "file_name"), "upload_id").unionByName(names, allowMissingColumns=True)
            bk.replace_groups(spark, f"{out_dir}/{name}", materialize(rows), ["file_name"], ["file_name"])

    run_until_caught_up(events, handle, checkpoint_dir, output_mode="append")


def read_results(spark: SparkSession, out_dir: str, name: str = "readings") -> DataFrame | None:
    """The loaded ``readings`` or the ``quarantine`` of a stream as they are now; None before the first upload."""
    table = bk.read_table(spark, f"{out_dir}/{name}")
    return None if table is None else table.where(F.col("upload_id").isNotNull()).drop("file_name")
