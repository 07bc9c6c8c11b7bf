"""Grid search on small built tables: resuming, and data too small to score a candidate."""

import random

from cyclelife.operators import tuning as tun
from cyclelife.plans import model as jobs
from cyclelife.sources import snapshots as snap

GRID = "grid_index long, metric string, n_neighbors long, weights string"


def _train(spark, n=40):
    rnd = random.Random(3)
    rows = [(f"u{i % 4}", i, rnd.random(), rnd.randrange(50), i % 3 + 1) for i in range(n)]
    return spark.createDataFrame(rows, "Battery_ID string, Cycle_Number long, x double, RUL_Cycles long, Fold long")


def _scores(df):
    return {(r["metric"], r["n_neighbors"], r["weights"], r["Fold"]): r["RMSE"] for r in df.collect()}


def test_longer_grid_computes_only_missing_scores(spark, scratch_dir):
    folds = 3
    train = _train(spark)
    short = [(0, "manhattan", 1, "uniform"), (1, "manhattan", 3, "distance")]
    longer = [(0, "euclidean", 2, "uniform")] + [(i + 1, *c[1:]) for i, c in enumerate(short)]
    out = f"{scratch_dir}/search"
    tun.resumable_fold_scores(train, ["x"], spark.createDataFrame(short, GRID), out, folds=folds)
    # A stop after one fold: the other two have no saved scores.
    partial = f"{scratch_dir}/partial"
    snap.write_version(snap.read_latest(spark, f"{out}/fold_stats"), f"{partial}/fold_stats", 0)
    snap.write_version(snap.read_version(spark, f"{out}/scores", 0), f"{partial}/scores", 0)
    grid = spark.createDataFrame(longer, GRID)
    resumed = _scores(tun.resumable_fold_scores(train, ["x"], grid, partial, folds=folds))
    written = [snap.read_version(spark, f"{partial}/scores", v).count() for v in snap.versions(spark, f"{partial}/scores")]
    assert written == [2, 1, 3, 3]
    neighbours = tun.cv_neighbours(train, ["x"], 3, ["euclidean", "manhattan"], folds=folds)
    want = _scores(tun.score_candidates(neighbours, grid, folds))
    assert resumed.keys() == want.keys() and len(want) == 9
    assert all(abs(resumed[k] - want[k]) < 1e-9 for k in want)


def test_search_without_a_scored_candidate_uses_the_nearest_row(spark, monkeypatch):
    columns = ", ".join(f"{c} double" for c in jobs.FEATURES if c != "Cycle_Number")
    rows = [("a", i, *[float(i)] * 17, 10 - i, i == 4, i + 1) for i in range(5)]
    schema = f"Battery_ID string, Cycle_Number long, {columns}, RUL_Cycles long, Is_Test boolean, Fold long"
    split = spark.createDataFrame(rows, schema)
    grid = spark.createDataFrame([(0, "manhattan", 30, "uniform")], GRID)
    monkeypatch.setattr(jobs, "_split", lambda *_: split)
    monkeypatch.setattr(jobs, "load_table", lambda *_: grid)
    predicted = jobs.tuned_predictions(spark, "").collect()
    assert [tuple(r) for r in predicted] == [("a", 4, 6, 7.0)]
