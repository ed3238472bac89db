"""Changed input, corrections in any order, and jobs started again after a stop. All rows are made up."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from reliefcast.functions.scalars import period_start
from reliefcast.operators import clean, evaluation
from reliefcast.plans import monthly, panel_store, queries
from reliefcast.sources.tables import overwrite_partitions, write_table
from reliefcast.streaming.sink import upsert_by_month

PANEL = ("object_id string, timeperiod string, date date, district string, max_rain double, mean_rain double, "
         "sum_rain double, inundation_pct double, Population_affected_Total double, affected_population double, "
         "kits_required long")
REVISIONS = ("revision_id long, object_id string, timeperiod string, revised_at timestamp, source string, "
             "max_rain double, mean_rain double, sum_rain double, inundation_pct double, Population_affected_Total double")


def _panel(spark):
    return spark.createDataFrame(
        [("a", "2024_06", dt.date(2024, 6, 1), "X", 1.0, 1.0, 1.0, 0.0, 10.0, 10.0, 2),
         ("b", "2024_07", dt.date(2024, 7, 1), "X", 3.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0)], PANEL)


def _revision(number, day, rain, people):
    return (number, "a", "2024-06", dt.datetime(2024, 8, day), "field_survey", rain, None, None, None, people)


@pytest.mark.parametrize("deliveries", [[[1, 2]], [[1], [2]], [[2], [1]], [[2], [1], [2]]])
def test_corrections_give_the_same_panel_in_any_delivery(spark, scratch, deliveries):
    rows = {1: _revision(1, 1, 100.0, 51.0), 2: _revision(2, 2, None, 26.0)}
    for k, numbers in enumerate(deliveries):
        got = panel_store.merge_revisions_into_store(
            spark, _panel(spark), spark.createDataFrame([rows[n] for n in numbers], REVISIONS), scratch)
    found = {r.object_id: (r.max_rain, r.Population_affected_Total, r.kits_required, r.revision_id)
             for r in got.collect()}
    assert found == {"a": (1.0, 26.0, 6, 2), "b": (3.0, 0.0, 0, None)}


def test_a_stopped_first_write_does_not_count_as_a_table(spark, scratch):
    path = os.path.join(scratch, "table")
    os.makedirs(os.path.join(path, "_temporary", "0"))  # what a stopped write leaves
    rows = spark.createDataFrame([("a", "2024_06", 1)], "object_id string, _month string, n int")
    upsert_by_month(rows, path, ["object_id"], "_month")
    assert spark.read.parquet(path).count() == 1
    store = os.path.join(scratch, "store")
    os.makedirs(os.path.join(store, "panel", "_temporary", "0"))
    got = panel_store.merge_revisions_into_store(
        spark, _panel(spark), spark.createDataFrame([_revision(1, 1, 9.0, None)], REVISIONS), store)
    assert sorted(r.max_rain for r in got.collect()) == [3.0, 9.0]


def test_a_month_lost_in_a_stopped_overwrite_comes_back(spark, scratch):
    path = os.path.join(scratch, "table")
    schema = "object_id string, n int, _month string"
    write_table(spark.createDataFrame([("a", 1, "2024_06"), ("b", 1, "2024_07")], schema), path, "_month")
    overwrite_partitions(spark.createDataFrame([("a", 2, "2024_06")], schema), path, "_month")
    # A stop after the old month was deleted and before the new one was in place:
    shutil.rmtree(os.path.join(path, "_month=2024_06"))
    os.remove(os.path.join(f"{path}_pending", "_APPLIED"))
    upsert_by_month(spark.createDataFrame([("b", 3, "2024_07")], schema), path, ["object_id"], "_month")
    assert sorted((r.object_id, r.n) for r in spark.read.parquet(path).collect()) == [("a", 2), ("b", 3)]


def test_a_replaced_input_table_gives_new_results_in_the_same_session(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    for name in ("circle_months", "district_centroids", "circle_revisions"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), scratch)
    before = queries.clean_panel(spark, scratch).count()
    raw = spark.read.parquet(os.path.join(source, "circle_months.parquet"))
    some = raw.where(F.col("timeperiod").rlike("^2021"))
    os.remove(os.path.join(scratch, "circle_months.parquet"))
    some.write.parquet(os.path.join(scratch, "circle_months.parquet"))
    assert queries.clean_panel(spark, scratch).count() == clean.clean_panel(some).count() < before


def test_refreshing_a_month_that_is_stored_gives_the_same_features(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    full = queries._training(spark, d)
    last = full.agg(F.max("date")).first()[0]
    new = full.where(F.col("date") == last)
    centroids = queries._centroids(spark, d)
    got = monthly.refresh_month(spark, full, new, centroids).select(*full.columns)
    assert got.count() == new.count() and got.exceptAll(new).count() == 0


def test_equal_actuals_have_no_spread(spark):
    rows = spark.range(196).select(F.lit("r").alias("model_run"), F.lit(1.1).alias("_actual"), F.lit(2.0).alias("_score"))
    assert evaluation.regression_metrics(rows).first().R2_all_rows == 0.0
    exact = rows.withColumn("_score", F.col("_actual"))
    assert evaluation.regression_metrics(exact).first().R2_all_rows == 1.0


def test_a_period_with_a_line_break_is_an_error(spark):
    with pytest.raises(Exception, match="2021_06"):
        spark.createDataFrame([("2021_06\n",)], "p string").select(period_start(F.col("p"))).collect()


def test_unknown_columns_may_have_dots_in_their_names(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "circle_months.parquet"))
    got = clean.clean_panel(raw.withColumn("avg. depth", F.lit(2.5)))
    assert got.select("`avg. depth`").distinct().collect() == [(2.5,)]
