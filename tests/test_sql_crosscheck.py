"""Jobs compared with their DuckDB cross-check SQL on the small and the irregular table folders."""

import os

import pytest

from cyclelife.plans import cycles, explore, merge, model, model_sql, profile, uploads
from tests.helpers import assert_same, duck_rows

CASES = [
    (cycles.cycle_features, cycles.CYCLE_FEATURES_SQL),
    (cycles.cycle_means, cycles.CYCLE_MEANS_SQL),
    (cycles.state_of_health, cycles.STATE_OF_HEALTH_SQL),
    (cycles.end_of_life, cycles.END_OF_LIFE_SQL),
    (cycles.remaining_life, cycles.REMAINING_LIFE_SQL),
    (cycles.normalized_cycle, cycles.NORMALIZED_CYCLE_SQL),
    (cycles.labelled_cycles, cycles.LABELLED_CYCLES_SQL),
    (cycles.eol_ratio_sensitivity, cycles.EOL_RATIO_SENSITIVITY_SQL),
    (profile.table_overview, profile.TABLE_OVERVIEW_SQL),
    (profile.column_profile, profile.COLUMN_PROFILE_SQL),
    (profile.describe_numeric, profile.DESCRIBE_NUMERIC_SQL),
    (profile.distinct_units, profile.DISTINCT_UNITS_SQL),
    (profile.readings_audit, profile.READINGS_AUDIT_SQL),
    (profile.preview_rows, profile.PREVIEW_ROWS_SQL),
    (explore.degradation_summary, explore.DEGRADATION_SUMMARY_SQL),
    (explore.fleet_kpis, explore.FLEET_KPIS_SQL),
    (explore.correlation_matrix, explore.CORRELATION_MATRIX_SQL),
    (explore.light_correlation_matrix, explore.LIGHT_CORRELATION_MATRIX_SQL),
    (explore.target_correlations, explore.TARGET_CORRELATIONS_SQL),
    (explore.filter_units, explore.FILTER_UNITS_SQL),
    (explore.health_curves, explore.HEALTH_CURVES_SQL),
    (explore.selection_report, explore.SELECTION_REPORT_SQL),
    (uploads.read_readings, uploads.READ_READINGS_SQL),
    (uploads.stage_table_roundtrip, cycles.LABELLED_CYCLES_SQL),
    (merge.merge_late_readings, cycles.LABELLED_CYCLES_SQL),
    (model.feature_table, model_sql.FEATURE_TABLE_SQL),
    (model.feature_profile, model_sql.FEATURE_PROFILE_SQL),
    (model.impute_median, model_sql.IMPUTE_MEDIAN_SQL),
    (model.standardize, model_sql.STANDARDIZE_SQL),
    (model.scaled_table, model_sql.SCALED_TABLE_SQL),
    (model.train_test_split, model_sql.TRAIN_TEST_SPLIT_SQL),
    (model.assign_folds, model_sql.ASSIGN_FOLDS_SQL),
    (model.fold_preprocessing_stats, model_sql.FOLD_PREPROCESSING_STATS_SQL),
    (model.knn_manhattan, model_sql.KNN_MANHATTAN_SQL),
    (model.knn_euclidean, model_sql.KNN_EUCLIDEAN_SQL),
    (model.predict_uniform, model_sql.PREDICT_UNIFORM_SQL),
    (model.predict_weighted, model_sql.PREDICT_WEIGHTED_SQL),
    (model.fit_predict, model_sql.FIT_PREDICT_SQL_FULL),
    (model.save_load_model, model_sql.FIT_PREDICT_SQL_FULL),
    (model.residuals, model_sql.RESIDUALS_SQL),
    (model.regression_metrics, model_sql.REGRESSION_METRICS_SQL),
    (model.parity_bounds, model_sql.PARITY_BOUNDS_SQL),
    (model.latest_field_rul, model_sql.LATEST_FIELD_RUL_SQL),
]

# The grid search runs 32 candidates on 5 folds; it is checked on the small folder only.
SEARCH_CASES = [
    (model.cv_fold_scores, model_sql.CV_FOLD_SCORES_SQL),
    (model.cv_leaderboard, model_sql.CV_LEADERBOARD_SQL),
    (model.best_params, model_sql.BEST_PARAMS_SQL),
    (model.tuned_predictions, model_sql.TUNED_PREDICTIONS_SQL),
    (model.run_summary, model_sql.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables).toPandas(), duck_rows(sql, tables))


@pytest.mark.parametrize("job,sql", SEARCH_CASES, ids=[c[0].__name__ for c in SEARCH_CASES])
def test_search_matches_sql(spark, small_tables, job, sql):
    assert_same(job(spark, small_tables).toPandas(), duck_rows(sql, small_tables))
