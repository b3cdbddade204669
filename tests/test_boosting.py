"""Boosted trees: the objective, reproducibility, restarts, stored models and accuracy."""

import numpy as np
import pytest

FEATURES = ["f0", "f1", "f2"]
KEY = ["series_id", "season", "round", "driver"]
PARAMS = {"n_estimators": 30, "max_depth": 3, "learning_rate": 0.1, "min_child_weight": 2.0, "subsample": 0.8,
          "colsample_bytree": 0.7, "reg_alpha": 0.1, "reg_lambda": 1.0, "random_state": 7}


def training_rows(spark):
    rng = np.random.default_rng(3)
    rows = []
    for run in (1, 2):
        for i in range(80):
            f0 = float(rng.normal())
            f1 = None if i % 9 == 0 else float(rng.normal())
            label = int(10 + 5 * f0 + (3 if (f1 or 0) > 0 else 0) + rng.integers(0, 2))
            rows.append((run, run, 2020 + i % 3, i, f"D{i:02d}", f0, f1, float(i % 4), label))
    return spark.createDataFrame(
        rows, "run_id long, series_id long, season int, round int, driver string, f0 double, f1 double, f2 double, y int"
    )


def test_tree_table_is_complete(spark, data_root):
    from paddock.plans.forecast_jobs import tree_nodes

    rows = tree_nodes(spark, f"{data_root}/sf0.001").collect()
    found = {(r.series_id, r.tree, r.node): r for r in rows}
    assert len(found) == len(rows) > 0
    for (series, tree, node), r in found.items():
        children = [(series, tree, 2 * node + k) in found for k in (1, 2)]
        assert all(children) if r.leaf_value is None else not any(children)
        assert (r.feature is None) == (r.leaf_value is not None)


def test_stored_trees_score_alone(spark, data_root, scratch):
    from paddock.plans import forecast_jobs

    folder = f"{data_root}/sf0.001"
    forecast_jobs.tree_nodes(spark, folder, f"{scratch}/model")
    stored = {(r.series_id, r.driver): r.predicted_position for r in forecast_jobs.stored_predictions(spark, folder, f"{scratch}/model").collect()}
    fresh = {(r.series_id, r.driver): r.predicted_position for r in forecast_jobs.qualifying_forecast_run(spark, folder, f"{scratch}/run").collect()}
    assert stored and stored == pytest.approx(fresh, abs=1e-6)
