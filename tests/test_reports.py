"""Report tables with and without their optional inputs."""

import os

import pytest

from reliefcast.plans import queries

REPORTS = ["forecast_domains", "forecast_kpis", "map_points", "top_need", "forecast_table", "group_history", "top_drivers"]


def linked(data_root, folder, names):
    """A data folder with some of the tables only."""
    for name in names:
        os.symlink(os.path.join(data_root, "sf0.001", f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_reports_without_history_metrics_and_importances(spark, data_root, scratch):
    d = linked(data_root, scratch, ["circle_forecasts"])
    rows = {r.report: r.rows for r in queries.publish_reports(spark, d).collect()}
    assert list(rows) == REPORTS
    assert rows["group_history"] == rows["top_drivers"] == 0 and rows["forecast_kpis"] == 1 and rows["forecast_table"] > 0
    root = queries._paths(spark, "publish_reports", d).root
    assert spark.read.parquet(f"{root}/group_history").columns == ["district", "date", "mean_rain", "inundation_pct", "kits_required"]
    assert spark.read.parquet(f"{root}/top_drivers").columns == ["model_run", "rank", "feature", "importance"]


def test_reports_of_all_tables_and_again(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    first = {r.report: r.rows for r in queries.publish_reports(spark, d).collect()}
    assert first == {r.report: r.rows for r in queries.publish_reports(spark, d).collect()}
    assert first["group_history"] == queries.group_history(spark, d).count() > 0 and first["top_drivers"] > 0


def test_missing_forecasts_are_named(spark, scratch):
    with pytest.raises(FileNotFoundError, match="circle_forecasts"):
        queries.publish_reports(spark, scratch)


def test_reports_share_one_allocation(spark, data_root, monkeypatch):
    calls, allocate = [], queries._allocation
    monkeypatch.setattr(queries, "_allocation", lambda *a: calls.append(a) or allocate(*a))
    queries.publish_reports(spark, os.path.join(data_root, "sf0.001"))
    assert len(calls) == 1
