"""Read and conform raw reading tables.

Columns always bind by name, never by position, so reordered inputs cannot silently swap
channels. NaN is turned into NULL on load because aggregates must skip missing samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelife.functions.columns import nan_to_null
from cyclelife.spec import BATTERY, ReadingSpec


class MissingColumnsError(ValueError):
    """An input lacks required reading columns; ``missing`` lists them sorted."""

    def __init__(self, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def missing_columns(columns: list[str], spec: ReadingSpec = BATTERY) -> list[str]:
    """Required reading columns absent from ``columns``, in ascending code-point order."""
    present = set(columns)
    return sorted(c for c in spec.required if c not in present)


def conform_readings(df: DataFrame, spec: ReadingSpec = BATTERY) -> DataFrame:
    """Cast the reading columns by name and turn NaN into NULL.

    The unit key becomes a string, the cycle a bigint and the other five reading columns doubles.
    Extra columns pass unchanged after the required ones. Raises ``MissingColumnsError`` naming
    every absent required column.
    """
    missing = missing_columns(df.columns, spec)
    if missing:
        raise MissingColumnsError(missing)
    cols = [
        F.col(spec.unit).cast("string").alias(spec.unit),
        F.col(spec.cycle).cast("bigint").alias(spec.cycle),
    ]
    cols += [nan_to_null(F.col(c).cast("double")).alias(c) for c in spec.double_columns]
    required = set(spec.required)
    cols += [F.col(c) for c in df.columns if c not in required]
    return df.select(*cols)


def read_readings(
    spark: SparkSession, path: str, spec: ReadingSpec = BATTERY, fmt: str = "parquet"
) -> DataFrame:
    """Read a readings table (Parquet by default, or headed CSV) and conform it by name.

    A missing path is an error from the reader. CSV is read with every column as a string and then
    cast by name, with the usual missing-value tokens read as NULL.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        raw = raw.select(
            *[
                F.when(F.trim(F.col(c)).isin(*MISSING_TOKENS), None).otherwise(F.col(c)).alias(c)
                for c in raw.columns
            ]
        )
        missing = missing_columns(raw.columns, spec)
        if missing:
            raise MissingColumnsError(missing)
        raw = raw.select(
            *[
                (F.col(c) if c == spec.unit else F.col(c).cast("double" if c != spec.cycle else "bigint")).alias(c)
                if c in spec.required
                else F.col(c)
                for c in raw.columns
            ]
        )
    else:
        raw = spark.read.format(fmt).load(path)
    return conform_readings(raw, spec)


# Cell texts read as a missing value, as spreadsheet and pandas exports write them.
MISSING_TOKENS = ("", "NA", "NaN", "nan", "N/A", "NULL", "null")
