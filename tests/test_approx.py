"""Approximate statistics stay within their stated error bounds."""

import numpy as np

from cyclelife.plans import model, profile


def test_approx_quartiles_are_close_in_rank(spark, small_tables):
    exact = {r["Column"]: r for r in profile.describe_numeric(spark, small_tables).collect()}
    approx = {r["Column"]: r for r in profile.approx_describe_numeric(spark, small_tables).collect()}
    df = spark.read.parquet(f"{small_tables}/readings.parquet").toPandas()
    for col, row in approx.items():
        vals = np.sort(df[col].dropna().to_numpy(dtype=float))
        n = len(vals)
        assert row["Count"] == exact[col]["Count"] == n
        assert row["Min"] == exact[col]["Min"] and row["Max"] == exact[col]["Max"]
        for name, p in (("P25", 0.25), ("P50", 0.5), ("P75", 0.75)):
            lo = np.searchsorted(vals, row[name], "left")
            hi = np.searchsorted(vals, row[name], "right") - 1
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert row["Min"] <= row["P25"] <= row["P50"] <= row["P75"] <= row["Max"]


def test_approx_distinct_units(spark, small_tables):
    est = profile.approx_distinct_units(spark, small_tables).first()["Batteries_Approx"]
    exact = profile.table_overview(spark, small_tables).first()["Batteries"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_medians_and_fill_counts(spark, small_tables):
    exact = {r["Feature"]: r for r in model.impute_median(spark, small_tables).collect()}
    approx = {r["Feature"]: r for r in model.approx_feature_medians(spark, small_tables).collect()}
    table = model.feature_table(spark, small_tables).toPandas()
    for f, row in approx.items():
        assert row["Filled"] == exact[f]["Filled"]
        vals = np.sort(table[f].dropna().to_numpy(dtype=float))
        lo = np.searchsorted(vals, row["Median_Approx"], "left")
        hi = np.searchsorted(vals, row["Median_Approx"], "right") - 1
        assert lo - 0.01 * len(vals) <= (len(vals) - 1) / 2 <= hi + 0.01 * len(vals)


def test_approx_search_recall_is_a_share_and_exact_when_complete(spark, small_tables):
    rows = model.approx_knn_recall(spark, small_tables).collect()
    exact = {(r[0], r[1]): r[2] for r in model.fit_predict(spark, small_tables).collect()}
    assert len(rows) == len(exact)
    for r in rows:
        assert 0.0 <= r["Recall"] <= 1.0
        assert abs(r["Exact_RUL"] - exact[(r["Battery_ID"], r["Cycle_Number"])]) <= 1e-9 * max(1.0, abs(r["Exact_RUL"]))
        if r["Recall"] == 1.0:
            assert abs(r["Approx_RUL"] - r["Exact_RUL"]) <= 1e-9 * max(1.0, abs(r["Exact_RUL"]))
