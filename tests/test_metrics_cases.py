import math

from pyspark.sql import functions as F

from panel_rows import SMALL_SPEC, case_panel, centroids
from reliefcast.operators import clean, evaluation, features


def _matched(spark, pairs):
    # made-up (actual, prediction) pairs of one invented run
    return spark.createDataFrame([("run", float(a), float(q)) for a, q in pairs],
                                 "model_run string, _actual double, _score double")


def test_metrics_of_a_small_holdout(spark):
    m = evaluation.backtest(_matched(spark, [(0, 0), (0, 2), (10, 5), (20, 25)]).withColumn(
        "date", F.current_date())).first()
    assert m["MAE_kits"] == 3.0 and m["RMSE_kits"] == 3.674 and m["MAPE_positive_months_percent"] == 37.5
    assert m["R2_all_rows"] == 0.8036 and m["positive_target_rows_in_test"] == 2 and m["test_rows"] == 4


def test_mape_is_nan_without_positive_actuals_and_r2_handles_constant_labels(spark):
    m = evaluation.regression_metrics(_matched(spark, [(0, 0), (0, 1)])).first()
    mape = evaluation.positive_mape(_matched(spark, [(0, 0), (0, 1)])).first()[1]
    assert math.isnan(mape)
    assert m["R2_all_rows"] == 0.0
    perfect = evaluation.regression_metrics(_matched(spark, [(3, 3), (3, 3)])).first()
    assert perfect["R2_all_rows"] == 1.0


def test_time_split_by_cutoff_and_by_row_share(spark):
    panel = clean.clean_panel(case_panel(spark), SMALL_SPEC)
    table = features.training_features(panel, centroids(spark), SMALL_SPEC)
    by_cut = evaluation.time_split(table, "2025-01-01", SMALL_SPEC)
    counts = {r["split"]: r["count"] for r in by_cut.groupBy("split").count().collect()}
    assert counts == {"train": 3, "test": 5}
    by_share = evaluation.time_split(table, "2030-01-01", SMALL_SPEC)
    counts = {r["split"]: r["count"] for r in by_share.groupBy("split").count().collect()}
    assert counts == {"train": 6, "test": 2}
    test_keys = sorted((r["object_id"], str(r["date"])) for r in by_share.where("split = 'test'").collect())
    assert test_keys == [("A", "2025-05-01"), ("B", "2025-05-01")]
    summary = evaluation.split_summary(by_cut, SMALL_SPEC).first()
    assert (summary["train_rows"], summary["test_start_date"], summary["test_end_date"]) == (
        3, "2025-03-01", "2025-05-01")
