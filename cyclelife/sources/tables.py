"""Load the input tables of a table folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclelife.sources.readings import read_readings
from cyclelife.spec import BATTERY, ReadingSpec


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def lab_readings(spark: SparkSession, tables_dir: str, spec: ReadingSpec = BATTERY) -> DataFrame:
    """The lab readings table, conformed by name with NaN as NULL."""
    return read_readings(spark, table_path(tables_dir, "readings"), spec)


def field_readings(spark: SparkSession, tables_dir: str, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Readings of in-service cells to be scored, conformed like the lab readings."""
    return read_readings(spark, table_path(tables_dir, "field_readings"), spec)
