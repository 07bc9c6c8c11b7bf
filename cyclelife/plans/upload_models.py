"""The whole modelling session on each uploaded file alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelife.operators import cycles as cyc
from cyclelife.operators import prepare as prep
from cyclelife.operators.model_runs import run_models, save_runs
from cyclelife.session import materialize, new_work_dir
from cyclelife.sources import uploads as up
from cyclelife.sources.stage import write_stage
from cyclelife.sources.tables import load_table
from cyclelife.spec import BATTERY, DEFAULT_EOL_RATIO

UPLOAD = "upload_id"


def labelled_uploads(loaded: DataFrame, eol_ratio: float = DEFAULT_EOL_RATIO) -> DataFrame:
    """The labelled cycle table of each upload, from its own rows only.

    Batteries of different uploads are kept apart by giving them the upload as part of their key.
    """
    unit = F.concat(F.col(UPLOAD).cast("string"), F.lit("|"), F.col(BATTERY.unit))
    labelled = cyc.labelled_cycles(loaded.withColumn(BATTERY.unit, unit), eol_ratio)
    cut = F.locate("|", F.col(BATTERY.unit))
    return labelled.select(
        F.substring_index(BATTERY.unit, "|", 1).cast("bigint").alias(UPLOAD),
        F.col(BATTERY.unit).substr(cut + 1, F.length(BATTERY.unit)).alias(BATTERY.unit),
        *[c for c in labelled.columns if c != BATTERY.unit],
    )


def upload_model_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per usable upload: sizes, winning setting and hold-out errors of a model fitted on it alone.

    Each upload's refitted model and its test predictions are written under ``out_dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "upload-models")
    loaded = up.ingest(load_table(spark, tables_dir, "uploads"), load_table(spark, tables_dir, "upload_lines"))
    labelled = labelled_uploads(loaded)
    table = materialize(labelled.select(UPLOAD, *prep.feature_table(labelled).columns))
    runs = run_models(table, load_table(spark, tables_dir, "search_grid"), UPLOAD, BATTERY.feature_columns())
    save_runs(runs, out_dir, UPLOAD)
    write_stage(runs.summary, f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")
