"""Upload jobs: header checks, ingestion of CSV uploads and the quarantine report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclelife.plans.sql_common import CLEAN_READINGS
from cyclelife.session import new_work_dir
from cyclelife.sources import uploads as up
from cyclelife.sources.stage import write_stage
from cyclelife.sources.tables import load_table, table_path
from cyclelife.sources.readings import read_readings as read_conformed


def _inputs(spark: SparkSession, tables_dir: str):
    return load_table(spark, tables_dir, "uploads"), load_table(spark, tables_dir, "upload_lines")


def conform_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: whether its header has the seven reading columns, and which are missing."""
    return up.conform_uploads(*_inputs(spark, tables_dir))


def upload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused uploads and quarantined lines of the current uploads."""
    return up.rejects(*_inputs(spark, tables_dir))


def ingest_uploads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the current upload of every file into a readings table, writing quarantined lines
    beside it. Rerunning replaces both tables, so every line is loaded once."""
    out_dir = out_dir or new_work_dir(spark, "ingest")
    loaded, refused = up.ingest_with_rejects(*_inputs(spark, tables_dir))
    write_stage(refused, f"{out_dir}/quarantine")
    write_stage(loaded, f"{out_dir}/readings")
    return spark.read.parquet(f"{out_dir}/readings")


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw readings bound by column name, NaN as NULL, nothing dropped. A table lacking
    required columns raises an error naming them, sorted."""
    return read_conformed(spark, table_path(tables_dir, "readings"))


def stage_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled cycle table to a stage folder twice (the second write replaces the
    first) and return a separate read of it."""
    from cyclelife.plans.cycles import labelled_cycles

    path = new_work_dir(spark, "stage") + "/labelled_cycles"
    table = labelled_cycles(spark, tables_dir)
    write_stage(table, path)
    write_stage(table, path)
    return spark.read.parquet(path)


# The readings with NaN turned into NULL, every row kept.
READ_READINGS_SQL = (
    "WITH "
    + CLEAN_READINGS.format(source="readings").strip()
    + "\nSELECT * FROM clean"
)
