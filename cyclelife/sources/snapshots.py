"""Versioned snapshot tables for incremental jobs.

A table lives under ``root`` as folders ``v=<version>``; a version counts once Spark's commit
marker (``_SUCCESS``) is in it. A job that derives version n from the newest version below n
can be replayed after a failure and rewrites the same version n, so reruns neither lose nor
repeat input. Listing uses the Hadoop file system of the path, so it works on shared stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions under ``root``, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:012d}"


def next_version(spark: SparkSession, root: str) -> int:
    """A number above every version under ``root``, those that a stop left unfinished included."""
    fs, p, _ = _fs(spark, root)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return 1 + max((int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX)), default=-1)


def latest_before(spark: SparkSession, root: str, version: int) -> int | None:
    """The newest committed version strictly below ``version``."""
    older = [v for v in versions(spark, root) if v < version]
    return older[-1] if older else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    vs = versions(spark, root)
    return read_version(spark, root, vs[-1]) if vs else None


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as ``version``, replacing a partial or earlier write of the same version."""
    df.write.mode("overwrite").parquet(version_path(root, version))
