"""Statistics, split sizes and metrics on small built inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclelife.functions.quantiles import column_quantiles
from cyclelife.operators import evaluate as ev
from cyclelife.operators import explore as ex
from cyclelife.operators import prepare as prep
from cyclelife.operators import profile as prof
from cyclelife.operators.split import split_and_fold


def test_quartiles_and_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = prof.describe_numeric(df).first()
    assert (row["P25"], row["P50"], row["P75"]) == (1.75, 2.5, 4.75)
    assert row["Std"] == pytest.approx(4.082483, abs=1e-6) and row["Count"] == 4


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1001])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    vals = np.round(rng.exponential(size=n), 2)  # rounded so that ties occur
    df = spark.createDataFrame(
        [("g", float(v), float(-v)) for v in vals] + [("g", None, None), ("empty", None, None)], "g string, v double, w double"
    )
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    for accuracy in (100, 100_000):
        out = {r["g"]: r for r in column_quantiles(df, ["v", "w"], probs, ["g"], accuracy=accuracy).collect()}
        for i, p in enumerate(probs):
            assert out["g"][f"_q0_{i}"] == pytest.approx(np.quantile(vals, p), rel=1e-12)
            assert out["g"][f"_q1_{i}"] == pytest.approx(np.quantile(-vals, p), rel=1e-12)
        assert out["empty"]["_q0_2"] is None and out["empty"]["_n0"] == 0
    whole = column_quantiles(df.where("g = 'g'"), ["v"], probs).first()
    assert whole["_q0_2"] == pytest.approx(np.quantile(vals, 0.5), rel=1e-12)


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (4.0, 4.0), (None, 9.0), (7.0, None)], "a double, b double")
    rows = {(r["Column_A"], r["Column_B"]): r["Correlation"] for r in ex.correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] == pytest.approx(0.928571, abs=1e-6) == rows[("b", "a")]
    assert rows[("a", "a")] == 1.0
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    rows = {(r["Column_A"], r["Column_B"]): r["Correlation"] for r in ex.correlation_matrix(const, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("a", "a")] is None


def test_split_sizes_and_folds(spark):
    df = spark.createDataFrame([("U", i) for i in range(17)], "Battery_ID string, Cycle_Number long")
    out = split_and_fold(df, ["Battery_ID", "Cycle_Number"]).collect()
    assert sum(r["Is_Test"] for r in out) == 4
    sizes = sorted([sum(1 for r in out if r["Fold"] == f) for f in range(1, 6)], reverse=True)
    assert sizes == [3, 3, 3, 2, 2]
    folds = [sum(1 for r in out if r["Fold"] == f) for f in range(1, 6)]
    assert folds == [3, 3, 3, 2, 2]


def test_split_ignores_partitioning(spark):
    df = spark.createDataFrame([(f"U{i % 7}", i) for i in range(500)], "Battery_ID string, Cycle_Number long")
    a = split_and_fold(df, ["Battery_ID", "Cycle_Number"]).orderBy("Battery_ID", "Cycle_Number").collect()
    b = split_and_fold(df.repartition(13).orderBy(F.rand(3)), ["Battery_ID", "Cycle_Number"])
    assert a == b.orderBy("Battery_ID", "Cycle_Number").collect()
    assert sum(r["Is_Test"] for r in a) == 100


def test_regression_metrics(spark):
    res = spark.createDataFrame([(0, 1.0), (10, 8.0), (20, 20.0)], "Actual_RUL long, Predicted_RUL double")
    res = res.withColumn("Residual", F.col("Actual_RUL") - F.col("Predicted_RUL"))
    m = ev.regression_metrics(res).first()
    assert (m["Rows"], m["MAE"]) == (3, 1.0)
    assert m["RMSE"] == pytest.approx(1.290994, abs=1e-6) and m["R2"] == pytest.approx(0.975)
    for actual, pred, r2 in (([1, 1], [1.0, 1.0], 1.0), ([1, 1], [2.0, 1.0], 0.0), ([3], [1.0], None)):
        df = spark.createDataFrame(list(zip(actual, pred)), "Actual_RUL long, Predicted_RUL double")
        df = df.withColumn("Residual", F.col("Actual_RUL") - F.col("Predicted_RUL"))
        assert ev.regression_metrics(df).first()["R2"] == r2


def test_median_fill_and_scale(spark):
    df = spark.createDataFrame(
        [(1.0, 5.0, None), (2.0, 5.0, None), (3.0, None, None), (10.0, 5.0, None)], "a double, b double, c double"
    )
    st = {r["Feature"]: r for r in prep.fit_preprocessing(df, ["a", "b", "c"]).collect()}
    assert st["a"]["Median"] == 2.5 and st["a"]["Filled"] == 0
    assert st["a"]["Mean"] == pytest.approx(4.0) and st["a"]["Scale"] == pytest.approx(np.std([1, 2, 3, 10]))
    assert (st["b"]["Median"], st["b"]["Filled"], st["b"]["Mean"], st["b"]["Scale"]) == (5.0, 1, 5.0, 1.0)
    assert (st["c"]["Median"], st["c"]["Mean"], st["c"]["Scale"]) == (None, 0.0, 1.0)
    scaled = prep.apply_preprocessing(df, prep.fit_preprocessing(df, ["a", "b", "c"]), ["a", "b", "c"]).collect()
    assert all(r["c"] == 0.0 and r["b"] == 0.0 for r in scaled)
    assert np.mean([r["a"] for r in scaled]) == pytest.approx(0.0, abs=1e-12)


def test_fold_statistics_ignore_test_rows_and_their_own_fold(spark):
    from cyclelife.operators import tuning as tun

    rng = np.random.default_rng(11)
    rows = [("U", i, float(rng.normal()), float(rng.normal())) for i in range(60)]
    df = spark.createDataFrame(rows, "Battery_ID string, Cycle_Number long, a double, b double")
    split = split_and_fold(df, ["Battery_ID", "Cycle_Number"]).cache()
    train = split.where("NOT Is_Test")
    base = {(r["Fold"], r["Feature"]): tuple(r)[2:] for r in tun.fold_preprocessing_stats(train, ["a", "b"]).collect()}
    # Changing the values of fold 1 must leave fold 1's statistics unchanged.
    shifted = train.withColumn("a", F.when(F.col("Fold") == 1, F.col("a") + 100.0).otherwise(F.col("a")))
    moved = {(r["Fold"], r["Feature"]): tuple(r)[2:] for r in tun.fold_preprocessing_stats(shifted, ["a", "b"]).collect()}
    assert moved[(1, "a")] == base[(1, "a")] and moved[(1, "b")] == base[(1, "b")]
    assert moved[(2, "a")] != base[(2, "a")]
    assert len(base) == 10


def test_narrowed_brackets_stay_exact(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([np.round(rng.normal(size=3000), 3), np.full(1500, 0.25)])  # a heavy repeat
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    # A coarse sketch and a tiny bracket limit force several narrowing rounds.
    out = column_quantiles(df, ["v"], probs, accuracy=200, max_bracket_values=16).first()
    for i, p in enumerate(probs):
        assert out[f"_q0_{i}"] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)


def test_quantiles_of_heavily_repeated_values(spark):
    from cyclelife.functions.quantiles import column_quantiles

    rows = [(i % 2, float(i % 4 > 1), 5.0, float(i)) for i in range(4000)]
    table = spark.createDataFrame(rows, "g int, half double, same double, own double")
    for groups in ((), ("g",)):
        found = column_quantiles(table, ["half", "same", "own"], [0.25, 0.5, 0.75], groups, max_bracket_values=10).collect()
        for row in found:
            assert [row["_q0_0"], row["_q0_1"], row["_q0_2"]] == [0.0, 0.5, 1.0]
            assert row["_q1_1"] == 5.0
            own = [r[3] for r in rows if not groups or r[0] == row["g"]]
            assert row["_q2_1"] == (own[len(own) // 2 - 1] + own[len(own) // 2]) / 2
