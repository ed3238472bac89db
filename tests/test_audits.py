"""Audits of corrections and allocations, on rows made up for the tests with results worked out by hand."""

import datetime as dt

from reliefcast.operators import allocation, evaluation, revisions

JUNE = dt.date(2025, 6, 1)
ALLOCATION = ("model_run string, date date, district string, predicted_kits long, lower_bound_kits long, "
              "upper_bound_kits long, current_stock_kits long, shortage_kits long")


def test_revision_impact_follows_the_newest_revision(spark):
    panel = spark.createDataFrame(
        [("a", JUNE, 0.0, 0.0, 0.0, 0.0, 10.0, 10.0, 2), ("b", JUNE, 0.0, 0.0, 0.0, 0.0, 10.0, 10.0, 2)],
        "object_id string, date date, max_rain double, mean_rain double, sum_rain double, inundation_pct double, "
        "Population_affected_Total double, affected_population double, kits_required long")
    at = dt.datetime(2025, 8, 1)
    rows = [(1, "a", "2025_06", at, "s", None, None, None, None, 500.0), (2, "a", "2025-06", at, "t", None, None, None, None, 1.0),
            (3, "b", "2025_06", at, "s", None, None, None, None, 90.0),
            (4, "b", "2025_06", at + dt.timedelta(1), "u", 7.0, None, None, None, None), (5, "c", "2025_06", at, "s", 1.0, None, None, None, 5.0)]
    given = spark.createDataFrame(
        rows + rows[:1], "revision_id long, object_id string, timeperiod string, revised_at timestamp, source string, "
        "max_rain double, mean_rain double, sum_rain double, inundation_pct double, Population_affected_Total double")
    got = {(r.object_id, r.revision_id, r.source, r.kits_before, r.kits_after, r.kits_change)
           for r in revisions.revision_impact(panel, given).collect()}
    assert got == {("a", 2, "t", 2, 1, -1), ("b", 4, "u", 2, 2, 0)}


def test_run_changes_skip_runs_that_did_not_score_the_month(spark):
    rows = [("r1", JUNE, "X", 100, 0, 0, 0, 40), ("r3", JUNE, "X", 70, 0, 0, 0, 45), ("r2", JUNE, "Y", 5, 0, 0, 0, 0),
            ("unknown", JUNE, "X", 1, 0, 0, 0, 1)]
    runs = spark.createDataFrame([(f"r{i}", dt.datetime(2025, i, 1)) for i in (3, 2, 1)], "model_run string, trained_at timestamp")
    got = allocation.run_changes(spark.createDataFrame(rows, ALLOCATION), runs).collect()
    assert [tuple(r) for r in got] == [(JUNE, "X", "r3", "r1", 70, 100, -30, 45, 40, 5)]


def test_hindsight_counts_each_observed_circle_once(spark):
    alloc = spark.createDataFrame([("r", JUNE, "X", 10, 5, 15, 4, 6), ("r", JUNE, "Y", 1, 0, 2, 1, 0)], ALLOCATION)
    scored = spark.createDataFrame([("r", JUNE, "X", "a"), ("r", JUNE, "X", "a"), ("r", JUNE, "X", "b"), ("r", JUNE, "X", "c"),
                                    ("r", JUNE, "Y", "d")], "model_run string, date date, district string, object_id string")
    panel = spark.createDataFrame([("a", JUNE, 9), ("b", JUNE, 8)], "object_id string, date date, kits_required long")
    got = evaluation.allocation_hindsight(alloc, scored, panel).collect()
    assert [tuple(r) for r in got] == [("r", JUNE, "X", 10, 5, 15, 17, 1, False, 10, 7)]
