"""Stage tables: results written between jobs and read back in a separate read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing what an earlier run wrote there.

    Parquet keeps names, order, types and NULLs exactly; CSV is written with a header and read
    back with the same schema, NULL as an empty field.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("nullValue", "").csv(path)
    else:
        writer.format(fmt).save(path)


def read_stage(spark, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read a stage table written by ``write_stage``."""
    if fmt == "csv":
        reader = spark.read.option("header", True).option("nullValue", "")
        return reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    return spark.read.format(fmt).load(path)


def write_and_reload(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a stage table and return a fresh read of it."""
    write_stage(df, path, fmt)
    return read_stage(df.sparkSession, path, df.schema if fmt == "csv" else None, fmt)
