"""Tables that a job writes once and reads again, and the words of a text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelife.session import new_work_dir

#: What separates words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


#: Folders that the running ``tidy`` functions have made so far, innermost last.
_made: list[list[str]] = []


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are written inside, and only these, once all is done."""
    _made.append([])
    try:
        yield
    finally:
        made = _made.pop()
    for path in made:
        remove(spark, path)


def tidy(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Write what ``build`` returns, then remove the tables that it wrote on the way.

    Only folders made in this very call are removed. So a chain of jobs keeps one small table of each
    instead of all steps.
    """

    @wraps(build)
    def run(*args, **kwargs) -> DataFrame:
        _made.append([])
        made = _made[-1]
        try:
            result = build(*args, **kwargs)
            _made.pop()
            result = written(result, build.__name__)
        finally:
            if _made and _made[-1] is made:
                _made.pop()
        for path in made:
            remove(result.sparkSession, path)
        return result

    return run


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared work folder; the running ``tidy`` function removes it."""
    path = new_work_dir(spark, name)
    if _made:
        _made[-1].append(path)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return a fresh read of it.

    This cuts the lineage in storage that outlives executors. Spark also learns the real size
    of the table, so that it broadcasts it in later joins only below the session's limit.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession) -> None:
    """Hand Python workers a few megabytes of texts at a time, unless the session has its own limits."""
    for key, default, limit in (
        ("spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"),
        ("spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "4194304b"),
    ):
        if spark.conf.get(key) == default:
            spark.conf.set(key, limit)


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A table of the folder ``sf_dir``, to be read in batches of limited size."""
    limit_batches(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


#: How many slots ids are hashed to, which bounds the table of taken slots to a few megabytes.
ID_SLOTS = 1 << 20


def maybe_among(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id may be in ``ids``: all that are, and few others.

    A table of hash slots is broadcast, so most texts that a join on the id would only discard are
    neither normalised nor shuffled. With many more ids than slots it rules out fewer rows.
    """
    slot = F.pmod(F.xxhash64(id_column), F.lit(ID_SLOTS)).cast("int")
    taken = ids.select(slot.alias("_slot")).distinct()
    return docs.withColumn("_slot", slot).join(F.broadcast(taken), "_slot", "left_semi").drop("_slot")


def without(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in ``dropped``; rows without an id stay."""
    return docs.join(written(dropped.select(id_column), "dropped"), id_column, "left_anti")
