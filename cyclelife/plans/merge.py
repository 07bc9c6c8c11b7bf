"""Keep a stored labelled cycle table current when readings arrive after it was built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelife.operators import cycles as cyc
from cyclelife.operators.cycle_states import cycle_states, features_from_states
from cyclelife.session import materialize, new_work_dir
from cyclelife.sources import bucketed as bk
from cyclelife.sources.tables import lab_readings
from cyclelife.spec import BATTERY, DEFAULT_EOL_RATIO, ReadingSpec
from cyclelife.streaming.readings import relabel_touched

#: Column of the store that names the batch a state was made from.
BATCH = "_batch"


def merge_new_readings(
    spark: SparkSession,
    store_root: str,
    new_readings: DataFrame,
    batch: str,
    eol_ratio: float = DEFAULT_EOL_RATIO,
    spec: ReadingSpec = BATTERY,
) -> DataFrame:
    """Merge a batch of newly arrived readings into the store, a new one included, and return its table.

    The store keeps counts, means, deviations and extremes of every cycle by batch. A merge scans the new
    readings alone, adds their sums to those of the same cycles, and relabels every battery with a touched
    cycle; only the buckets of those batteries are read and written. ``batch`` names the readings: merging
    them again under the same name leaves the same table. The returned DataFrame reads the store as it is
    now. A store without any readings gives an empty table.
    """
    keys = [spec.unit, spec.cycle]
    fresh = materialize(cycle_states(new_readings, spec=spec).withColumn(BATCH, F.lit(batch)))
    bk.replace_groups(spark, f"{store_root}/states", fresh, [*keys, BATCH], [spec.unit])
    states = bk.read_groups(spark, f"{store_root}/states", fresh.select(spec.unit).distinct(), [spec.unit])
    if states is not None:
        touched = states.join(fresh.select(*keys), keys, "left_semi")
        relabel_touched(spark, f"{store_root}/cycles", features_from_states(touched, spec=spec), eol_ratio, spec)
    table = bk.read_table(spark, f"{store_root}/cycles")
    return cyc.labelled_cycles(new_readings, eol_ratio, spec) if table is None else table


def split_by_arrival(readings: DataFrame, cutoff: str, column: str = "Received_At") -> tuple[DataFrame, DataFrame]:
    """(rows received before ``cutoff``, all other rows including those without a time).

    ``cutoff`` is an ISO-8601 instant with its zone, such as ``2026-07-01T00:00:00Z``.
    """
    before = F.col(column) < F.lit(cutoff).cast("timestamp")
    return readings.where(before), readings.where(~F.coalesce(before, F.lit(False)))


# Instant at which the stored table of the late-readings job is first built.
STORE_CUTOFF = "2026-07-01T00:00:00Z"


def merge_late_readings(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Build a stored labelled cycle table from the readings received before the cutoff, then
    merge every later (or undated) reading into it as one batch; returns the merged table."""
    store_root = store_root or new_work_dir(spark, "cycle-store")
    readings = lab_readings(spark, tables_dir)
    first, late = split_by_arrival(readings, STORE_CUTOFF)
    merge_new_readings(spark, store_root, first, "first")
    return merge_new_readings(spark, store_root, late, "late")
