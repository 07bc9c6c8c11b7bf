"""DuckDB cross-check SQL for the modelling jobs, generated from the feature list.

The SQL states each result the plain way (global window ranks, full pair tables, one
quantile per group), as a cross-check of the distributed plans in ``model.py``.
"""

from __future__ import annotations

from cyclelife.plans.sql_common import labelled_ctes
from cyclelife.spec import BATTERY

FEATURES = BATTERY.feature_columns()
GRID_K_MAX = 31


def _long(src: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return "\n  UNION ALL ".join(
        f"SELECT {k}, '{f}' AS Feature, CAST({f} AS DOUBLE) AS v FROM {src}" for f in FEATURES
    )


def _stats(name: str, long: str, group: str = "") -> str:
    """CTEs {name}_med and {name} (group, Feature, Median, Filled, Mean, Scale) over a long table."""
    gby = f"{group}, " if group else ""
    gsel = f"m.{group}, " if group else ""
    on = f"l.{group} = m.{group} AND " if group else ""
    filled = "coalesce(l.v, m.Median)"
    return f"""
{name}_med AS (
  SELECT {gby}Feature, quantile_cont(v, 0.5) AS Median, count(*) FILTER (WHERE v IS NULL) AS Filled
  FROM {long} GROUP BY {gby}Feature
),
{name} AS (
  SELECT {gsel}m.Feature, m.Median, m.Filled,
         coalesce(avg({filled}), 0.0) AS Mean,
         CASE WHEN stddev_pop({filled}) IS NULL OR stddev_pop({filled}) = 0 THEN 1.0
              ELSE stddev_pop({filled}) END AS Scale
  FROM {long} l JOIN {name}_med m ON {on}l.Feature = m.Feature
  GROUP BY {gsel}m.Feature, m.Median, m.Filled
)"""


def _wide(name: str, group: str = "") -> str:
    """CTE {name}_w: one row (per group) with med_i, mean_i, scale_i columns."""
    cols = ",\n         ".join(
        f"max(CASE WHEN Feature = '{f}' THEN Median END) AS med_{i}, "
        f"max(CASE WHEN Feature = '{f}' THEN Mean END) AS mean_{i}, "
        f"max(CASE WHEN Feature = '{f}' THEN Scale END) AS scale_{i}"
        for i, f in enumerate(FEATURES)
    )
    g = f"{group}, " if group else ""
    gb = f" GROUP BY {group}" if group else ""
    return f"\n{name}_w AS (\n  SELECT {g}{cols}\n  FROM {name}{gb}\n)"


def _scaled_cols(src: str, w: str) -> str:
    return ",\n       ".join(
        f"coalesce((coalesce(CAST({src}.{f} AS DOUBLE), {w}.med_{i}) - {w}.mean_{i}) / {w}.scale_{i}, 0.0) AS {f}"
        for i, f in enumerate(FEATURES)
    )


def _dist(a: str, b: str, metric: str) -> str:
    if metric == "manhattan":
        return " + ".join(f"abs({a}.{f} - {b}.{f})" for f in FEATURES)
    return "sqrt(" + " + ".join(f"({a}.{f} - {b}.{f}) * ({a}.{f} - {b}.{f})" for f in FEATURES) + ")"


_FEATS = ", ".join(FEATURES)

LAB = "WITH " + labelled_ctes("readings", "lab_") + f""",
feat AS (SELECT Battery_ID, {_FEATS}, RUL_Cycles FROM lab_labelled),
feat_long AS (
  {_long('feat', ['Battery_ID', 'Cycle_Number AS Raw_Cycle_Number'])}
),""" + _stats("st", "feat_long") + "," + _wide("st")

FEATURE_TABLE_SQL = LAB + "\nSELECT * FROM feat"

FEATURE_PROFILE_SQL = LAB + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"Column\", '{'bigint' if c in ('Cycle_Number', 'RUL_Cycles') else 'double'}' AS Type, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS Missing, CAST(count({c}) AS BIGINT) AS Non_Missing FROM feat"
    for c in [*FEATURES, "RUL_Cycles"]
)

IMPUTE_MEDIAN_SQL = LAB + "\nSELECT Feature, Median, CAST(Filled AS BIGINT) AS Filled FROM st"

STANDARDIZE_SQL = LAB + "\nSELECT Feature, Mean, Scale FROM st"

SCALED_TABLE_SQL = LAB + f"""
SELECT feat.Battery_ID, feat.Cycle_Number AS Raw_Cycle_Number,
       {_scaled_cols('feat', 'st_w')},
       feat.RUL_Cycles
FROM feat CROSS JOIN st_w"""

# Field cycles scaled with the lab statistics, and the lab training rows.
FIELD = LAB + ",\n" + labelled_ctes("field_readings", "fld_") + f""",
field_feat AS (SELECT Battery_ID, {_FEATS}, RUL_Cycles FROM fld_labelled),
train_rows AS (
  SELECT feat.Battery_ID, feat.Cycle_Number AS Raw_Cycle_Number, {_scaled_cols('feat', 'st_w')}, feat.RUL_Cycles
  FROM feat CROSS JOIN st_w
),
query_rows AS (
  SELECT field_feat.Battery_ID, field_feat.Cycle_Number AS Raw_Cycle_Number,
         {_scaled_cols('field_feat', 'st_w')}, field_feat.RUL_Cycles
  FROM field_feat CROSS JOIN st_w
)"""


def _field_neighbours(metric: str, k: int) -> str:
    return f""",
pairs AS (
  SELECT q.Battery_ID, q.Raw_Cycle_Number AS Cycle_Number, t.Battery_ID AS Neighbour_Battery_ID,
         t.Raw_Cycle_Number AS Neighbour_Cycle_Number, t.RUL_Cycles AS y,
         {_dist('q', 't', metric)} AS Distance
  FROM query_rows q CROSS JOIN train_rows t
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Battery_ID, Cycle_Number
                               ORDER BY Distance, Neighbour_Battery_ID, Neighbour_Cycle_Number) AS rn
  FROM pairs
),
nb AS (SELECT * FROM ranked WHERE rn <= {k})"""


_WEIGHTED = """CASE WHEN count(*) FILTER (WHERE Distance = 0) > 0
            THEN avg(y) FILTER (WHERE Distance = 0)
            ELSE sum(y / Distance) / sum(1.0 / Distance) END"""


def _knn_sql(metric: str) -> str:
    return FIELD + _field_neighbours(metric, 5) + """
SELECT Battery_ID, Cycle_Number, CAST(rn AS BIGINT) AS Neighbour_Rank, Neighbour_Battery_ID,
       Neighbour_Cycle_Number, Distance
FROM nb"""


KNN_MANHATTAN_SQL = _knn_sql("manhattan")
KNN_EUCLIDEAN_SQL = _knn_sql("euclidean")

PREDICT_UNIFORM_SQL = FIELD + _field_neighbours("manhattan", 5) + """
SELECT Battery_ID, Cycle_Number, avg(y) AS Predicted_RUL FROM nb GROUP BY Battery_ID, Cycle_Number"""

PREDICT_WEIGHTED_SQL = FIELD + _field_neighbours("manhattan", 5) + f"""
SELECT Battery_ID, Cycle_Number, {_WEIGHTED} AS Predicted_RUL FROM nb GROUP BY Battery_ID, Cycle_Number"""

FIT_PREDICT_SQL = FIELD + _field_neighbours("manhattan", 3) + f""",
pred AS (SELECT Battery_ID, Cycle_Number, {_WEIGHTED} AS Predicted_RUL FROM nb GROUP BY Battery_ID, Cycle_Number)"""

_FIT_PREDICT_SELECT = "\nSELECT * FROM pred"

_RESIDUALS = """,
res AS (
  SELECT f.Battery_ID, f.Cycle_Number, f.RUL_Cycles AS Actual_RUL, p.Predicted_RUL,
         f.RUL_Cycles - p.Predicted_RUL AS Residual
  FROM field_feat f JOIN pred p ON f.Battery_ID = p.Battery_ID AND f.Cycle_Number = p.Cycle_Number
)"""

RESIDUALS_SQL = FIT_PREDICT_SQL + _RESIDUALS + "\nSELECT * FROM res"

_METRICS = """
SELECT CAST(count(*) AS BIGINT) AS Rows, avg(abs(Residual)) AS MAE, sqrt(avg(Residual * Residual)) AS RMSE,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN sum((Actual_RUL - m) * (Actual_RUL - m)) = 0
              THEN CASE WHEN sum(Residual * Residual) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(Residual * Residual) / sum((Actual_RUL - m) * (Actual_RUL - m)) END AS R2
FROM {src} CROSS JOIN (SELECT avg(Actual_RUL) AS m FROM {src})"""

REGRESSION_METRICS_SQL = FIT_PREDICT_SQL + _RESIDUALS + _METRICS.format(src="res")

PARITY_BOUNDS_SQL = FIT_PREDICT_SQL + _RESIDUALS + """
SELECT least(min(CAST(Actual_RUL AS DOUBLE)), min(Predicted_RUL)) AS Low,
       greatest(max(CAST(Actual_RUL AS DOUBLE)), max(Predicted_RUL)) AS High
FROM res"""

LATEST_FIELD_RUL_SQL = FIT_PREDICT_SQL + """
SELECT Battery_ID, max(Cycle_Number) AS Last_Cycle, arg_max(Predicted_RUL, Cycle_Number) AS Predicted_RUL
FROM pred GROUP BY Battery_ID"""

FIT_PREDICT_SQL_FULL = FIT_PREDICT_SQL + _FIT_PREDICT_SELECT

# Seeded split, folds, per-fold statistics and the grid search.
SPLIT = LAB + """,
hashed AS (
  SELECT *, md5(concat_ws('|', '42', Battery_ID, CAST(Cycle_Number AS VARCHAR))) AS h FROM feat
),
ranked_rows AS (
  SELECT *, row_number() OVER (ORDER BY h, Battery_ID, Cycle_Number) - 1 AS r, count(*) OVER () AS n
  FROM hashed
),
sized AS (
  SELECT *, CAST(ceil(0.2 * n) AS BIGINT) AS t FROM ranked_rows
),
split AS (
  SELECT *, r < t AS Is_Test,
         CASE WHEN r >= t THEN
           CASE WHEN r - t < ((n - t) % 5) * ((n - t) // 5 + 1) THEN (r - t) // ((n - t) // 5 + 1) + 1
                ELSE ((n - t) % 5) + (r - t - ((n - t) % 5) * ((n - t) // 5 + 1)) // greatest((n - t) // 5, 1) + 1
           END END AS Fold
  FROM sized
),
train AS (SELECT * FROM split WHERE NOT Is_Test),
folds AS (SELECT CAST(f AS BIGINT) AS f FROM range(1, 6) t(f)),
fold_long AS (
  SELECT folds.f, l.* FROM folds JOIN (
    """ + _long("train", ["Battery_ID", "Cycle_Number AS Raw_Cycle_Number", "Fold"]).replace("\n  ", "\n    ") + """
  ) l ON l.Fold <> folds.f
),""" + _stats("fst", "fold_long", "f") + "," + _wide("fst", "f")

TRAIN_TEST_SPLIT_SQL = SPLIT + "\nSELECT Battery_ID, Cycle_Number, Is_Test FROM split"

ASSIGN_FOLDS_SQL = SPLIT + "\nSELECT Battery_ID, Cycle_Number, CAST(Fold AS BIGINT) AS Fold FROM train"

FOLD_PREPROCESSING_STATS_SQL = SPLIT + "\nSELECT f AS Fold, Feature, Median, Mean, Scale FROM fst"

CV = SPLIT + f""",
fit_scaled AS (
  SELECT fst_w.f, train.Battery_ID, train.Cycle_Number AS Raw_Cycle_Number, train.RUL_Cycles,
         {_scaled_cols('train', 'fst_w')}
  FROM train JOIN fst_w ON train.Fold <> fst_w.f
),
val_scaled AS (
  SELECT fst_w.f, train.Battery_ID, train.Cycle_Number AS Raw_Cycle_Number, train.RUL_Cycles,
         {_scaled_cols('train', 'fst_w')}
  FROM train JOIN fst_w ON train.Fold = fst_w.f
),
cv_pairs AS (
  SELECT q.f, q.Battery_ID, q.Raw_Cycle_Number AS Cycle_Number, q.RUL_Cycles AS actual, t.Battery_ID AS tb,
         t.Raw_Cycle_Number AS tc,
         t.RUL_Cycles AS y, {_dist('q', 't', 'manhattan')} AS d_manhattan, {_dist('q', 't', 'euclidean')} AS d_euclidean
  FROM val_scaled q JOIN fit_scaled t ON q.f = t.f
),
cv_long AS (
  SELECT f, Battery_ID, Cycle_Number, actual, tb, tc, y, 'manhattan' AS metric, d_manhattan AS d FROM cv_pairs
  UNION ALL
  SELECT f, Battery_ID, Cycle_Number, actual, tb, tc, y, 'euclidean', d_euclidean FROM cv_pairs
),
cv_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY f, Battery_ID, Cycle_Number, metric ORDER BY d, tb, tc) AS rn
  FROM cv_long
),
cv_top AS (SELECT * FROM cv_ranked WHERE rn <= {GRID_K_MAX}),
cv_pred AS (
  SELECT g.grid_index, c.f, c.Battery_ID, c.Cycle_Number, any_value(c.actual) AS actual,
         CASE WHEN any_value(g.weights) = 'uniform' THEN avg(c.y)
              WHEN count(*) FILTER (WHERE c.d = 0) > 0 THEN avg(c.y) FILTER (WHERE c.d = 0)
              ELSE sum(c.y / c.d) / sum(1.0 / c.d) END AS p,
         count(*) AS got, any_value(g.n_neighbors) AS k
  FROM search_grid g JOIN cv_top c ON c.metric = g.metric AND c.rn <= g.n_neighbors
  GROUP BY g.grid_index, c.f, c.Battery_ID, c.Cycle_Number
),
cv_scores AS (
  SELECT grid_index, f, sqrt(avg((actual - p) * (actual - p))) AS RMSE
  FROM cv_pred WHERE got = k GROUP BY grid_index, f
),
fold_scores AS (
  SELECT g.grid_index, folds.f AS Fold, g.metric, g.n_neighbors, g.weights, s.RMSE
  FROM search_grid g CROSS JOIN folds LEFT JOIN cv_scores s ON s.grid_index = g.grid_index AND s.f = folds.f
),
results AS (
  SELECT grid_index, metric, n_neighbors, weights,
         CASE WHEN count(RMSE) = 5 THEN avg(RMSE) END AS CV_RMSE
  FROM fold_scores GROUP BY grid_index, metric, n_neighbors, weights
),
ranked_results AS (
  SELECT *, -CV_RMSE AS mean_test_score, CAST(rank() OVER (ORDER BY CV_RMSE ASC NULLS LAST) AS BIGINT) AS Rank
  FROM results
),
best AS (
  SELECT * FROM ranked_results WHERE CV_RMSE IS NOT NULL ORDER BY CV_RMSE, grid_index LIMIT 1
)"""

CV_FOLD_SCORES_SQL = CV + "\nSELECT * FROM fold_scores"

CV_LEADERBOARD_SQL = CV + """
SELECT grid_index, metric, n_neighbors, weights, mean_test_score, CV_RMSE, Rank
FROM ranked_results ORDER BY Rank, grid_index LIMIT 12"""

BEST_PARAMS_SQL = CV + """
SELECT grid_index, metric, n_neighbors, weights, CV_RMSE,
       '{''knn__metric'': ''' || metric || ''', ''knn__n_neighbors'': ' || CAST(n_neighbors AS VARCHAR)
       || ', ''knn__weights'': ''' || weights || '''}' AS Best_Params
FROM best"""

TRAIN_RUL_MODEL_SQL = CV + "\nSELECT grid_index, metric, n_neighbors, weights, CV_RMSE, Rank FROM ranked_results"

# Refit of the winner on all training rows, predictions for the test rows.
TUNED = CV + """,
train_long AS (
  """ + _long("train", ["Battery_ID", "Cycle_Number AS Raw_Cycle_Number"]) + """
),""" + _stats("tst", "train_long") + "," + _wide("tst") + f""",
t_train AS (
  SELECT train.Battery_ID, train.Cycle_Number AS Raw_Cycle_Number, train.RUL_Cycles, {_scaled_cols('train', 'tst_w')}
  FROM train CROSS JOIN tst_w
),
t_test AS (
  SELECT split.Battery_ID, split.Cycle_Number AS Raw_Cycle_Number, split.RUL_Cycles, {_scaled_cols('split', 'tst_w')}
  FROM split CROSS JOIN tst_w WHERE split.Is_Test
),
t_pairs AS (
  SELECT q.Battery_ID, q.Raw_Cycle_Number AS Cycle_Number, q.RUL_Cycles AS actual, t.Battery_ID AS tb,
         t.Raw_Cycle_Number AS tc, t.RUL_Cycles AS y,
         CASE WHEN (SELECT metric FROM best) = 'manhattan' THEN {_dist('q', 't', 'manhattan')}
              ELSE {_dist('q', 't', 'euclidean')} END AS d
  FROM t_test q CROSS JOIN t_train t
),
t_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Battery_ID, Cycle_Number ORDER BY d, tb, tc) AS rn FROM t_pairs
),
t_pred AS (
  SELECT Battery_ID, Cycle_Number, any_value(actual) AS Actual_RUL,
         CASE WHEN (SELECT weights FROM best) = 'uniform' THEN avg(y)
              WHEN count(*) FILTER (WHERE d = 0) > 0 THEN avg(y) FILTER (WHERE d = 0)
              ELSE sum(y / d) / sum(1.0 / d) END AS Predicted_RUL
  FROM t_ranked WHERE rn <= (SELECT n_neighbors FROM best)
  GROUP BY Battery_ID, Cycle_Number
),
t_res AS (SELECT *, Actual_RUL - Predicted_RUL AS Residual FROM t_pred)"""

TUNED_PREDICTIONS_SQL = TUNED + "\nSELECT Battery_ID, Cycle_Number, Actual_RUL, Predicted_RUL FROM t_pred"

EVALUATE_RUL_MODEL_SQL = TUNED + "\nSELECT * FROM t_res"

RUN_SUMMARY_SQL = TUNED + """,
m AS (""" + _METRICS.format(src="t_res") + """)
SELECT (SELECT count(*) FROM readings) AS Readings, (SELECT CAST(count(*) AS BIGINT) FROM split) AS Cycle_Rows,
       (SELECT CAST(count(*) AS BIGINT) FROM train) AS Train_Size,
       (SELECT CAST(count(*) AS BIGINT) FROM split WHERE Is_Test) AS Test_Size,
       best.metric AS Best_Metric, best.n_neighbors AS Best_K, best.weights AS Best_Weights, best.CV_RMSE,
       m.MAE, m.RMSE, m.R2
FROM best CROSS JOIN m"""
