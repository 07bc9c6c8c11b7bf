"""The dashboard session reuses one neighbour ranking for all EOL ratios; at the default ratio
its model page must equal the end-to-end hold-out run."""

import pytest

from cyclelife.plans import dashboard, model


def test_session_at_default_ratio_equals_run_summary(spark, small_tables):
    rows = dashboard.dashboard_session(spark, small_tables).collect()
    summary = model.run_summary(spark, small_tables).first()
    assert rows
    for r in rows:
        assert r["Readings"] == summary["Readings"] and r["Cycle_Rows"] == summary["Cycle_Rows"]
        if r["eol_ratio"] == 0.8:
            assert r["Best_Params"] == (
                f"{{'knn__metric': '{summary['Best_Metric']}', 'knn__n_neighbors': {summary['Best_K']}, "
                f"'knn__weights': '{summary['Best_Weights']}'}}"
            )
            assert r["CV_RMSE"] == pytest.approx(summary["CV_RMSE"], rel=1e-9)
            assert r["Test_MAE"] == pytest.approx(summary["MAE"], rel=1e-9)
            assert r["Test_RMSE"] == pytest.approx(summary["RMSE"], rel=1e-9)
            assert r["Test_R2"] == pytest.approx(summary["R2"], rel=1e-9)
