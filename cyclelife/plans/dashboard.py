"""The dashboard session as one batch job: for every saved selection, the numbers its pages
show, at the selection's own end-of-life ratio.

Pages: overview (readings, batteries, cycles, missing cells), exploration of the picked
batteries (worst drop, lowest SOH, how many reached EOL), preprocessing (cells median filling
repairs) and modelling/evaluation (the tuned kNN model's CV RMSE and hold-out metrics).

Only the label depends on the EOL ratio: features, split, folds, fitted statistics and therefore
every neighbour ranking are the same for all ratios. The search and the hold-out predictions
rank neighbours once and join the per-ratio labels afterwards, so sessions at many ratios cost
one neighbour search, not one per ratio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelife.operators import cycles as cyc
from cyclelife.operators import evaluate as ev
from cyclelife.operators import explore as ex
from cyclelife.operators import prepare as prep
from cyclelife.operators import profile as prof
from cyclelife.operators import tuning as tun
from cyclelife.operators.knn import nearest_neighbours
from cyclelife.operators.split import split_and_fold
from cyclelife.session import materialize
from cyclelife.sources.tables import lab_readings, load_table
from cyclelife.spec import BATTERY, DEFAULT_EOL_RATIO, N_FOLDS, RUL, SEED, TEST_SHARE

FEATURES = BATTERY.feature_columns()
KEYS = [BATTERY.unit, BATTERY.cycle]
RAW = tun.RAW_CYCLE


def _relabel(nb: DataFrame, labels: DataFrame, query_key: list[str]) -> DataFrame:
    """Neighbour rows with the neighbour label and the query's actual label of each ratio."""
    lab_n = labels.select(
        F.col(BATTERY.unit).alias(f"Neighbour_{BATTERY.unit}"),
        F.col(BATTERY.cycle).alias(f"Neighbour_{RAW}"),
        F.col("EOL_Ratio").alias("_ratio"),
        F.col(RUL).alias("_y"),
    )
    lab_q = labels.select(
        F.col(BATTERY.unit).alias(query_key[0]),
        F.col(BATTERY.cycle).alias(query_key[1]),
        F.col("EOL_Ratio").alias("_ratio"),
        F.col(RUL).alias("_actual_r"),
    )
    out = nb.join(lab_n, [f"Neighbour_{BATTERY.unit}", f"Neighbour_{RAW}"]).join(lab_q, [*query_key, "_ratio"])
    out = out.drop("Neighbour_Label").withColumnRenamed("_y", "Neighbour_Label")
    if "_actual" in out.columns:
        out = out.drop("_actual")
    return out.withColumnRenamed("_actual_r", "_actual")


def session_models(
    table: DataFrame, cycles: DataFrame, grid: DataFrame, ratios: list[float]
) -> DataFrame:
    """Per EOL ratio: the winning candidate, its CV RMSE and the hold-out metrics."""
    labels = materialize(cyc.remaining_life_by_ratio(cycles, ratios))
    split = materialize(split_and_fold(table, KEYS, SEED, TEST_SHARE, N_FOLDS))
    train = split.where(~F.col("Is_Test"))
    metrics = sorted(r["metric"] for r in grid.select("metric").distinct().collect())
    max_k = int(grid.agg(F.max("n_neighbors")).first()[0])
    arr = F.array(*[F.lit(float(r)) for r in ratios])
    grid_r = grid.withColumn("_ratio", F.explode(arr))
    nb = materialize(tun.cv_neighbours(train, FEATURES, max_k, metrics))
    scores = tun.score_candidates(_relabel(nb, labels, [BATTERY.unit, RAW]), grid_r, extra_keys=["_ratio"])
    cv = scores.groupBy("_ratio", "grid_index", "metric", "n_neighbors", "weights").agg(
        F.when(F.count("RMSE") == N_FOLDS, F.avg("RMSE")).alias("CV_RMSE")
    )
    order = F.when(F.col("CV_RMSE").isNotNull(), F.struct("CV_RMSE", "grid_index"))
    best = materialize(
        cv.groupBy("_ratio").agg(
            F.min_by(F.struct("grid_index", "metric", "n_neighbors", "weights", "CV_RMSE"), order).alias("_b")
        ).select("_ratio", "_b.*")
    )
    # Hold-out: refit statistics on all training rows, rank neighbours of the test rows once.
    stats = materialize(prep.fit_preprocessing(train, FEATURES))
    keyed = split.withColumn(RAW, F.col(BATTERY.cycle))
    scaled = materialize(prep.apply_preprocessing(keyed.select(BATTERY.unit, RAW, *FEATURES, RUL, "Is_Test"), stats, FEATURES))
    test_nb = nearest_neighbours(
        scaled.where(F.col("Is_Test")), scaled.where(~F.col("Is_Test")), FEATURES, max_k,
        [BATTERY.unit, RAW], [BATTERY.unit, RAW], RUL, metrics,
    )
    relabelled = _relabel(test_nb, labels, [BATTERY.unit, RAW])
    # One winner per ratio: a table bounded by the slider's ratio count.
    chosen = relabelled.join(
        F.broadcast(best.select("_ratio", F.col("metric").alias("_bm"), "n_neighbors", "weights")), "_ratio"
    ).where((F.col("metric") == F.col("_bm")) & (F.col("Neighbour_Rank") <= F.col("n_neighbors")))
    y = F.col("Neighbour_Label").cast("double")
    d = F.col("Distance")
    pred = chosen.groupBy("_ratio", BATTERY.unit, RAW).agg(
        F.first("_actual").alias("Actual_RUL"),
        F.first("weights").alias("_w"),
        F.avg(y).alias("_uniform"),
        F.avg(F.when(d == 0, y)).alias("_zero"),
        F.sum(F.when(d > 0, y / d)).alias("_wy"),
        F.sum(F.when(d > 0, 1.0 / d)).alias("_ws"),
    )
    res = pred.select(
        "_ratio",
        "Actual_RUL",
        (
            F.col("Actual_RUL")
            - F.when(F.col("_w") == "uniform", F.col("_uniform")).otherwise(
                F.coalesce(F.col("_zero"), F.col("_wy") / F.col("_ws"))
            )
        ).alias("Residual"),
    )
    e = F.col("Residual")
    m = res.groupBy("_ratio").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg(F.abs(e)).alias("Test_MAE"),
        F.sqrt(F.avg(e * e)).alias("Test_RMSE"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(F.col("Actual_RUL").cast("double")) * F.count(F.lit(1))).alias("_sst"),
    ).select("_ratio", "Test_MAE", "Test_RMSE", ev.r2_expr(F.col("_sse"), F.col("_sst"), F.col("_rows")).alias("Test_R2"))
    rendered = F.format_string(
        "{'knn__metric': '%s', 'knn__n_neighbors': %d, 'knn__weights': '%s'}",
        F.col("metric"), F.col("n_neighbors"), F.col("weights"),
    )
    return best.select("_ratio", rendered.alias("Best_Params"), "CV_RMSE").join(m, "_ratio", "left")


def dashboard_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per saved selection with the headline numbers of every dashboard page."""
    readings = lab_readings(spark, tables_dir)
    selections = load_table(spark, tables_dir, "selections")
    picks = load_table(spark, tables_dir, "unit_picks")
    grid = load_table(spark, tables_dir, "search_grid")
    # Distinct slider positions of the saved selections: a handful of values in [0.70, 0.90].
    ratios = sorted(r[0] for r in selections.select("eol_ratio").distinct().collect())
    overview = prof.table_overview(readings).first()
    cycles = cyc.cycle_table(readings)
    labelled = materialize(cyc.label_cycles(cycles, DEFAULT_EOL_RATIO).select(*BATTERY.labelled_columns()))
    table = materialize(prep.feature_table(labelled))
    filled = prep.feature_profile(table).agg(F.sum("Missing")).first()[0]
    n_cycles = table.count()
    health = ex.selection_report(ex.degradation_summary(labelled), picks, selections)
    models = session_models(table, cycles, grid, ratios) if ratios else None
    out = health.select(
        "selection_id",
        "eol_ratio",
        F.lit(overview["Rows"]).cast("bigint").alias("Readings"),
        F.lit(overview["Batteries"]).cast("bigint").alias("Batteries"),
        F.lit(n_cycles).cast("bigint").alias("Cycle_Rows"),
        F.lit(overview["Missing_Cells"]).cast("bigint").alias("Missing_Cells"),
        F.col("Batteries").alias("Picked_Batteries"),
        "Worst_Battery",
        "Worst_Drop_Percent",
        "Min_SOH",
        "At_EOL",
        F.lit(filled).cast("bigint").alias("Filled_Feature_Cells"),
    )
    if models is None:
        return out
    return out.join(models, out["eol_ratio"] == models["_ratio"], "left").drop("_ratio")
