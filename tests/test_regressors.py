"""The comparison of regressors on the small tables."""

import math
import os

from cyclelife.operators.trees import fit_trees
from cyclelife.plans import model


def test_all_models_share_rows_and_the_knn_row_is_the_tuned_model(spark, small_tables, scratch_dir):
    found = {r["Model"]: r for r in model.compare_regressors(spark, small_tables, f"{scratch_dir}/out").collect()}
    run = model.run_summary(spark, small_tables).first()
    assert set(found) == {"knn", "random_forest", "gradient_boosting"}
    for r in found.values():
        assert (r["Train_Size"], r["Test_Size"]) == (run["Train_Size"], run["Test_Size"])
        assert r["RMSE"] >= r["MAE"] and r["R2"] > 0.5
        assert r["Rank"] == 1 + sum(o["RMSE"] < r["RMSE"] for o in found.values())
    assert all(math.isclose(found["knn"][c], run[c], rel_tol=1e-9) for c in ("MAE", "RMSE", "R2"))
    written = spark.read.parquet(f"{scratch_dir}/out/predictions")
    assert written.count() == 3 * run["Test_Size"]
    assert os.listdir(f"{scratch_dir}/out/model") == [min(found.values(), key=lambda r: (r["Rank"], r["Model"]))["Model"]]


def test_missing_values_are_filled_with_training_medians(spark):
    rows = [(i, float(i), None, 2 * i) for i in range(40)]
    train = spark.createDataFrame(rows, "id long, x double, gone double, y long")
    asked = spark.createDataFrame([(0, None, 5.0), (1, 19.5, None)], "id long, x double, gone double")
    for fitted in fit_trees(train, ["x", "gone"], "y").values():
        missing, middle = (r["Predicted_RUL"] for r in fitted.transform(asked).orderBy("id").collect())
        assert missing == middle and abs(middle - 39) < 8
