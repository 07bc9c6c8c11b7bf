"""Streaming jobs over readings files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclelife.functions.columns import is_missing
from cyclelife.operators import cycles as cyc
from cyclelife.operators import model as mdl
from cyclelife.operators import prepare as prep
from cyclelife.session import materialize
from cyclelife.sources import bucketed as bk
from cyclelife.sources import snapshots as snap
from cyclelife.sources.readings import conform_readings
from cyclelife.spec import BATTERY, DEFAULT_EOL_RATIO, ReadingSpec

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("Battery_ID", T.StringType()),
        T.StructField("Cycle_Number", T.LongType()),
        T.StructField("Time_Seconds", T.DoubleType()),
        T.StructField("Voltage_V", T.DoubleType()),
        T.StructField("Current_A", T.DoubleType()),
        T.StructField("Temperature_C", T.DoubleType()),
        T.StructField("Capacity_Ah", T.DoubleType()),
        T.StructField("Received_At", T.TimestampType()),
    ]
)


def stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session to build a stream on. Streaming state is split into
    ``spark.sql.shuffle.partitions`` parts, fixed when a stream first starts; a child session
    pins that number for the stream without changing the caller's session."""
    if state_partitions is None:
        return spark
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    return child


def readings_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int = 4,
    schema: T.StructType = READINGS_SCHEMA,
    spec: ReadingSpec = BATTERY,
    state_partitions: int | None = None,
) -> DataFrame:
    """Readings Parquet files landing in ``landing_dir``, oldest first, bound by name, NaN as NULL."""
    spark = stream_session(spark, state_partitions)
    raw = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    return conform_readings(raw, spec)


def run_until_caught_up(stream: DataFrame, handler, checkpoint_dir: str, output_mode: str = "update") -> None:
    """Process everything that has landed, one micro-batch at a time, then stop.

    The checkpoint records progress: a restart resumes after the last committed batch.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _previous(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    v = snap.latest_before(spark, root, batch_id)
    return None if v is None else snap.read_version(spark, root, v)


def stream_cycle_features(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, spec: ReadingSpec = BATTERY
) -> None:
    """Maintain per-cycle features in ``table_dir`` as readings arrive, late samples included.

    Spark's state store keeps each cycle's aggregate buffers (counts, means, second moments,
    minima and maxima), so a late sample updates its own cycle exactly; every changed cycle row
    replaces its previous version in the bucketed table, rewriting only the buckets of the
    batteries concerned. No watermark is set because no row may be dropped for being late.
    """
    features = cyc.cycle_features(stream, spec)
    keys = [spec.unit, spec.cycle]

    def handle(batch: DataFrame, batch_id: int) -> None:
        updated = materialize(batch)
        bk.replace_groups(batch.sparkSession, table_dir, updated, keys, [spec.unit])

    run_until_caught_up(features, handle, checkpoint_dir)


def relabel_touched(
    spark: SparkSession, table_dir: str, updated: DataFrame, eol_ratio: float, spec: ReadingSpec
) -> DataFrame:
    """Merge changed cycle rows into a bucketed labelled table, relabelling every battery with a
    changed cycle on all its rows; returns those batteries' new rows."""
    updated = materialize(updated)
    affected = updated.select(spec.unit).distinct()
    old = bk.read_groups(spark, table_dir, affected, [spec.unit])
    fresh = materialize(cyc.upsert_cycles(old, updated, eol_ratio, spec))
    bk.replace_groups(spark, table_dir, fresh, [spec.unit], [spec.unit])
    return fresh


def stream_labelled_cycles(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    eol_ratio: float = DEFAULT_EOL_RATIO,
    spec: ReadingSpec = BATTERY,
) -> None:
    """Keep the labelled cycle table current: after each micro-batch, changed cycles are
    replaced and every battery with a changed cycle is relabelled on all its rows. Only the
    buckets of those batteries are read and rewritten."""
    features = cyc.cycle_features(stream, spec)

    def handle(batch: DataFrame, batch_id: int) -> None:
        relabel_touched(batch.sparkSession, table_dir, batch, eol_ratio, spec)

    run_until_caught_up(features, handle, checkpoint_dir)


def stream_field_scoring(
    stream: DataFrame,
    model: mdl.KnnModel,
    table_dir: str,
    checkpoint_dir: str,
    eol_ratio: float = DEFAULT_EOL_RATIO,
    spec: ReadingSpec = BATTERY,
) -> None:
    """Score in-service cells continuously with a model fitted once.

    ``table_dir`` gets two bucketed tables: ``cycles`` (the field cells' labelled cycles) and
    ``predictions``. A battery whose cycles change has its features and predictions revised on
    all its rows, since initial capacity and normalized cycle depend on its whole history.
    """
    features = cyc.cycle_features(stream, spec)
    cycles_root, preds_root = f"{table_dir}/cycles", f"{table_dir}/predictions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = relabel_touched(spark, cycles_root, batch, eol_ratio, spec)
        fresh = mdl.transform(model, prep.feature_table(rows, spec), spec.cycle)
        bk.replace_groups(spark, preds_root, materialize(fresh), [spec.unit], [spec.unit])

    run_until_caught_up(features, handle, checkpoint_dir)


def stream_table_overview(
    stream: DataFrame, state_dir: str, checkpoint_dir: str, unit: str = BATTERY.unit
) -> None:
    """Running rows, columns, distinct units and missing cells of a readings feed.

    Per micro-batch, counts are added to a one-row totals table and new unit IDs to a units
    table (a unit seen again is not counted again), both versioned by batch.
    """
    dtypes = stream.dtypes
    n_cols = len(dtypes)
    missing = sum((F.when(is_missing(c, t), 1).otherwise(0) for c, t in dtypes), F.lit(0))
    tagged = stream.select(F.col(unit).alias("_unit"), missing.alias("_missing"))
    totals_root, units_root = f"{state_dir}/totals", f"{state_dir}/units"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = batch.agg(
            F.count(F.lit(1)).alias("Rows"), F.coalesce(F.sum("_missing"), F.lit(0)).alias("Missing_Cells")
        )
        seen = batch.where(F.col("_unit").isNotNull()).select("_unit").distinct()
        prev_units = _previous(spark, units_root, batch_id)
        units = seen if prev_units is None else prev_units.unionByName(seen).distinct()
        snap.write_version(units, units_root, batch_id)
        prev_tot = _previous(spark, totals_root, batch_id)
        if prev_tot is not None:
            part = part.unionByName(prev_tot.select("Rows", "Missing_Cells")).agg(
                F.sum("Rows").alias("Rows"), F.sum("Missing_Cells").alias("Missing_Cells")
            )
        n_units = snap.read_version(spark, units_root, batch_id).count()
        out = part.select(
            F.col("Rows").cast("bigint"),
            F.lit(n_cols).cast("bigint").alias("Columns"),
            F.lit(n_units).cast("bigint").alias("Batteries"),
            F.col("Missing_Cells").cast("bigint"),
        )
        snap.write_version(out, totals_root, batch_id)

    run_until_caught_up(tagged, handle, checkpoint_dir, output_mode="append")
