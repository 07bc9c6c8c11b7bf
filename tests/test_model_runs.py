"""Modelling sessions of many groups in one plan, against a plain NumPy session of each group alone."""

import random

import numpy as np

from cyclelife.operators import model as mdl
from cyclelife.operators.model_runs import load_run, run_models, save_runs
from cyclelife.operators.split import split_and_fold

FEATURES = ["Cycle_Number", "x", "y", "gone"]
GRID = [(0, "euclidean", 3, "uniform"), (1, "euclidean", 3, "distance"), (2, "euclidean", 9, "uniform"), (3, "euclidean", 9, "distance"),
        (4, "manhattan", 3, "uniform"), (5, "manhattan", 3, "distance"), (6, "manhattan", 9, "uniform"), (7, "manhattan", 9, "distance")]


def _predict(fit, rows, metric, k, weights):
    """kNN regression of ``rows`` from ``fit``, both (keys, features, label), with medians and scales of ``fit``."""
    x, q = np.array([r[1] for r in fit], float), np.array([r[1] for r in rows], float)
    for j in range(x.shape[1]):
        known = x[~np.isnan(x[:, j]), j]
        middle = np.median(known) if len(known) else 0.0
        x[np.isnan(x[:, j]), j] = middle
        q[np.isnan(q[:, j]), j] = middle
        mean, scale = x[:, j].mean(), x[:, j].std() or 1.0
        x[:, j], q[:, j] = (x[:, j] - mean) / scale, (q[:, j] - mean) / scale
    out = []
    for row in q:
        d = np.abs(x - row).sum(1) if metric == "manhattan" else np.sqrt(((x - row) ** 2).sum(1))
        near = sorted(range(len(fit)), key=lambda i: (d[i], fit[i][0]))[:k]
        y, d = np.array([fit[i][2] for i in near], float), d[near]
        if weights == "distance":
            out.append(y[d == 0].mean() if (d == 0).any() else (y / d).sum() / (1 / d).sum())
        else:
            out.append(y.mean())
    return np.array(out)


def _session(rows):
    """(candidates, winner, its CV RMSE, test errors) of one group; rows are (is_test, fold, (key, features, label))."""
    train, test = [r for r in rows if not r[0]], [r[2] for r in rows if r[0]]
    if len(train) < 2:
        return 0, None, None, None
    grid = [g for g in GRID if g[2] < len(train)] or [(i, m, 1, w) for i, m, k, w in GRID if k == 3]
    folds = range(1, min(5, len(train)) + 1)
    tried = []
    for index, metric, k, weights in grid:
        scores = []
        for fold in folds:
            fit, held = [r[2] for r in train if r[1] != fold], [r[2] for r in train if r[1] == fold]
            if k > len(fit):
                break
            errors = np.array([r[2] for r in held]) - _predict(fit, held, metric, k, weights)
            scores.append(np.sqrt((errors**2).mean()))
        else:
            tried.append((np.mean(scores), index, (metric, k, weights)))
    score, _, best = min(tried)
    return len(grid), best, score, np.array([r[2] for r in test]) - _predict([r[2] for r in train], test, *best)


def test_each_group_equals_a_session_of_its_own(spark, scratch_dir):
    draw = random.Random(4)
    rows = []
    for group, size in enumerate((1, 2, 3, 5, 12, 13, 60)):
        for cycle in range(size):
            x = None if draw.random() < 0.1 else draw.gauss(0, 1)
            rows.append((group, f"B{cycle % 3}", cycle, x, draw.gauss(0, 1) + cycle, None, 2 * size - cycle + draw.randrange(4)))
    table = spark.createDataFrame(rows, "g long, Battery_ID string, Cycle_Number long, x double, y double, gone double, RUL_Cycles long")
    grid = spark.createDataFrame(GRID, "grid_index long, metric string, n_neighbors long, weights string")
    runs = run_models(table, grid, "g", FEATURES)
    found = {r["g"]: r for r in runs.summary.collect()}
    split = split_and_fold(table, ["Battery_ID", "Cycle_Number"], group_cols=["g"]).collect()
    assert set(found) == set(range(7))
    for group, run in found.items():
        own = [
            (r["Is_Test"], r["Fold"], ((r["Battery_ID"], r["Cycle_Number"]), [np.nan if r[f] is None else r[f] for f in FEATURES], r["RUL_Cycles"]))
            for r in split if r["g"] == group
        ]
        folds = [f for is_test, f, _ in own if not is_test]
        assert run["Test_Size"] == -(-len(own) // 5) == len(own) - len(folds)
        assert sorted(set(folds)) == list(range(1, min(5, len(folds)) + 1))
        count, best, score, errors = _session(own)
        assert (run["Candidates"], run["Cycle_Rows"], run["Train_Size"]) == (count, len(own), len(folds))
        if best is None:
            assert [run[c] for c in ("Best_Metric", "Best_K", "Best_Weights", "CV_RMSE", "MAE", "RMSE", "R2")] == [None] * 7
            continue
        assert (run["Best_Metric"], run["Best_K"], run["Best_Weights"]) == best
        assert np.allclose([run["CV_RMSE"], run["MAE"], run["RMSE"]], [score, abs(errors).mean(), np.sqrt((errors**2).mean())], rtol=1e-9)
    # A saved model scores its group's test rows as before.
    save_runs(runs, scratch_dir, "g")
    model = load_run(spark, scratch_dir, "g", 6, FEATURES)
    again = {(r["Battery_ID"], r["Cycle_Number"]): r["Predicted_RUL"] for r in mdl.transform(model, table.where("g = 6")).collect()}
    written = spark.read.parquet(f"{scratch_dir}/predictions").where("g = 6").collect()
    assert len(written) == found[6]["Test_Size"]
    assert np.allclose([r["Predicted_RUL"] for r in written], [again[r["Battery_ID"], r["Cycle_Number"]] for r in written])
