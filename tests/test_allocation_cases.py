from pyspark.sql import functions as F

from reliefcast.operators import allocation


def _groups(spark, preds):
    # district rows with made-up names and predictions, for the rules only
    rows = [("run", "2025-06-01", f"D{i:02d}", p) for i, p in enumerate(preds)]
    return (spark.createDataFrame(rows, "model_run string, d string, district string, predicted_kits long")
            .withColumn("date", F.to_date("d")).drop("d"))


def test_bounds_risk_stock_and_shortage_follow_the_rules(spark):
    preds = [0, 6, 100, 507, 730, 750, 2000]
    out = allocation.allocate(_groups(spark, preds), None, ["model_run", "date"], mae=27.944)
    got = {r["predicted_kits"]: r for r in out.collect()}
    th = allocation.risk_thresholds(_groups(spark, preds)).first()
    assert th["q40"] == 507.0 and th["q75"] == 745.0 and th["positive_districts"] == 6
    expected = {
        0: (0, 28, "Low", 250, 0), 6: (0, 34, "Low", 250, 0), 100: (72, 128, "Low", 250, 0),
        507: (479, 535, "Medium", 250, 257), 730: (702, 758, "Medium", 255, 475),
        750: (722, 778, "High", 262, 488), 2000: (1972, 2028, "High", 700, 1300),
    }
    for p, (lo, hi, risk, stock, short) in expected.items():
        r = got[p]
        assert (r["lower_bound_kits"], r["upper_bound_kits"], r["risk_level"], r["current_stock_kits"],
                r["shortage_kits"]) == (lo, hi, risk, stock, short), p
        want = ("Pre-position additional kits before the forecast month" if short > 0
                else "Monitor; current stock sufficient")
        assert r["recommended_action"] == want


def test_published_forecast_shape_lone_large_district_is_high(spark):
    preds = [507, 6] + [0] * 33
    th = allocation.risk_thresholds(_groups(spark, preds)).first()
    assert abs(th["q40"] - 206.4) < 1e-9 and abs(th["q75"] - 381.75) < 1e-9
    out = {r["predicted_kits"]: r for r in allocation.allocate(_groups(spark, preds), mae=27.944).collect()}
    assert out[507]["risk_level"] == "High" and out[507]["shortage_kits"] == 257
    assert out[6]["risk_level"] == "Low" and out[0]["risk_level"] == "Low"


def test_no_positive_district_gives_thresholds_of_one(spark):
    th = allocation.risk_thresholds(_groups(spark, [0, 0, 0])).first()
    assert (th["q40"], th["q75"], th["positive_districts"]) == (1.0, 1.0, 0)


def test_circle_predictions_clip_and_round_half_to_even(spark):
    scores = spark.createDataFrame([(2.5,), (3.5,), (-0.4,), (0.5,), (1.4999,)], "raw_prediction double")
    got = [r["predicted_kits"] for r in allocation.entity_predictions(scores).collect()]
    assert got == [2, 4, 0, 0, 1]


def test_missing_run_mae_defaults_to_250(spark):
    groups = _groups(spark, [1000])
    runs = spark.createDataFrame([("other", 10.0)], "model_run string, MAE_kits double")
    r = allocation.allocate(groups, runs).first()
    assert (r["lower_bound_kits"], r["upper_bound_kits"]) == (750, 1250)
