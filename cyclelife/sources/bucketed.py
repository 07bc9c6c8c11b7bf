"""Tables split into hash buckets of a key and updated bucket by bucket.

An update replaces every row of the given groups (for example all cycles of the batteries a
micro-batch touched) by fresh rows. Only the buckets holding those groups are read and written
anew, so the cost follows the change, not the table.

Each update is a folder ``v=<version>/buckets=<count>/_bucket=<number>`` of its own and counts once
Spark's commit marker is in it; a bucket's newest counted folder holds its rows. A stop at any point
thus leaves the table as it was, and the same update run again gives the same table. When buckets
outgrow ``BUCKET_BYTES``, one update writes the whole table into more of them. Superseded folders
stay until the table's owner removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelife.sources.snapshots import _fs, next_version, version_path, versions

BUCKET = "_bucket"
FIRST_BUCKETS = 64
BUCKET_BYTES = 32 << 20
#: Most new rows of a bucket that one task writes.
TASK_ROWS = 1 << 20


def bucket_of(cols: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def _layout(spark: SparkSession, root: str) -> tuple[int, dict[int, str]]:
    """The bucket count and each bucket's current folder."""
    count, current = 0, {}
    for version in reversed(versions(spark, root)):
        fs, path, jvm = _fs(spark, version_path(root, version))
        for part in fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, f"buckets=*/{BUCKET}=*")):
            folder = part.getPath()
            buckets = int(folder.getParent().getName().split("=")[1])
            count = count or buckets
            # Folders with another count are older than the last write of the whole table.
            if buckets == count:
                current.setdefault(int(folder.getName().split("=")[1]), folder.toString())
    return count, current


def _read(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*folders)


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The whole table as it is now, or None before the first write."""
    _, current = _layout(spark, root)
    return _read(spark, list(current.values())) if current else None


def _touched(keys: DataFrame, bucket_cols: Sequence[str], buckets: int) -> list[int]:
    # At most ``buckets`` small integers reach the driver.
    return sorted(r[0] for r in keys.select(bucket_of(bucket_cols, buckets)).distinct().collect())


def read_groups(spark: SparkSession, root: str, keys: DataFrame, bucket_cols: Sequence[str]) -> DataFrame | None:
    """Rows of the groups in ``keys`` (columns ``bucket_cols``), reading only their buckets.

    None if the table has no such bucket yet.
    """
    count, current = _layout(spark, root)
    folders = [current[b] for b in _touched(keys, bucket_cols, count) if b in current] if current else []
    if not folders:
        return None
    return _read(spark, folders).join(keys.select(*bucket_cols).distinct(), list(bucket_cols), "left_semi")


def _stored_bytes(spark: SparkSession, current: dict[int, str]) -> dict[int, int]:
    sizes = {}
    for bucket, folder in current.items():
        fs, path, _ = _fs(spark, folder)
        sizes[bucket] = fs.getContentSummary(path).getLength()
    return sizes


def _fitting_count(count: int, size: int) -> int:
    """``count``, doubled until ``size`` bytes fit buckets of ``BUCKET_BYTES``."""
    while size > count * BUCKET_BYTES:
        count *= 2
    return count


def _dealt(rows: DataFrame, largest_new: int, largest_stored: int) -> DataFrame:
    """``rows`` dealt over tasks so that each bucket gets few files.

    Adaptive execution splits large buckets, but gives the many buckets of a small table to one task, which
    writes their files one after another. So small buckets are spread over all cores.
    """
    if largest_new > TASK_ROWS or largest_stored > 2 * BUCKET_BYTES:
        return rows.hint("rebalance", F.col(BUCKET))
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, BUCKET)


def replace_groups(
    spark: SparkSession, root: str, fresh: DataFrame, group_cols: Sequence[str], bucket_cols: Sequence[str]
) -> None:
    """Replace every row whose ``group_cols`` appear in ``fresh`` by the rows of ``fresh``.

    ``bucket_cols`` is a subset of ``group_cols`` that places a whole group in one bucket (for
    example the unit). ``fresh`` is read up to three times, so pass a materialized table.
    """
    count, current = _layout(spark, root)
    stored = _stored_bytes(spark, current)
    buckets = _fitting_count(count or FIRST_BUCKETS, sum(stored.values()))
    # At most ``buckets`` small rows reach the driver.
    new = dict(fresh.groupBy(bucket_of(bucket_cols, buckets)).count().collect())
    old = [b for b in current if buckets != count or b in new]
    rows = fresh
    if old:
        kept = _read(spark, [current[b] for b in old]).join(fresh.select(*group_cols).distinct(), list(group_cols), "left_anti")
        rows = kept.unionByName(fresh)
    rows = rows.withColumn("buckets", F.lit(buckets)).withColumn(BUCKET, bucket_of(bucket_cols, buckets))
    dealt = _dealt(rows, max(new.values(), default=0), max((stored[b] for b in old), default=0))
    dealt.write.partitionBy("buckets", BUCKET).parquet(version_path(root, next_version(spark, root)))
