"""Every job of the library as a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``: the raw panel
``circle_months``, ``circle_revisions``, ``district_centroids``, the stored
scores ``circle_forecasts``, ``model_runs`` and ``run_importances``. Each
function reads what it needs, runs the operators and returns a DataFrame.
Jobs that write tables write them to the folder that the session's
``spark.reliefcast.output.dir`` names, or else under its shared checkpoint
folder, replacing what an earlier run wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcast.operators import allocation as alloc_ops
from reliefcast.operators import clean as clean_ops
from reliefcast.operators import evaluation as eval_ops
from reliefcast.operators import features as feat_ops
from reliefcast.operators import kits as kit_ops
from reliefcast.operators import reports as report_ops
from reliefcast.operators import revisions as rev_ops
from reliefcast.functions.scalars import period_start
from reliefcast.plans import monthly
from reliefcast.sources.tables import (
    CENTROIDS, DELIVERIES, FORECASTS, MODEL_RUNS, RAW_PANEL, REVISIONS, RUN_IMPORTANCES, input_state, path_exists,
    read_optional_table, read_stage, read_table, workspace, write_table,
)
from reliefcast.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC
# The operations view's selection: one run and month, Medium and High risk.
VIEW_RUN = "rf-2025-03-b"
VIEW_DATE = "2025-06-01"
VIEW_RISKS = ("Medium", "High")

CLEAN_COLUMNS = ["object_id", "district", "timeperiod", "date", "dtname", "max_rain", "mean_rain", "sum_rain",
                 "inundation_pct", "rc_area", "sum_population", "population_density",
                 "Population_affected_Total", "affected_population", "kits_required", "Camp_Capacity"]
TRAINING_COLUMNS = ["object_id", "district", "timeperiod", "date", "mean_rain", "sum_rain", "inundation_pct",
                    "rc_area", "sum_population", "population_density", "Population_affected_Total",
                    "affected_population", "kits_required", "year", "month", "time_index", "is_monsoon",
                    *feat_ops.window_feature_names(SPEC), "latitude", "longitude"]
FORECAST_INPUT_COLUMNS = ["object_id", "district", "date", "timeperiod", "year", "month", "time_index",
                          "is_monsoon", *SPEC.drivers, "rc_area", "sum_population", "population_density",
                          "Population_affected_Total", "affected_population", "kits_required",
                          *feat_ops.window_feature_names(SPEC), "latitude", "longitude", "forecast_scenario"]


# ---------------------------------------------------------------- inputs

def _raw(spark, d):
    return read_table(spark, d, RAW_PANEL)


def _centroids(spark, d):
    return read_table(spark, d, CENTROIDS)


def _distinct(spark, d):
    """Distinct cleaned rows with copy and variant counts, written once and read back."""
    return _stored(spark, d, "distinct_rows")


def _clean(spark, d):
    """The clean panel: the stored distinct rows whose circle-month has one variant."""
    return clean_ops.clean_panel_from(_distinct(spark, d))


def _training(spark, d):
    """The training table, written once per application and input folder and read back."""
    return _stored(spark, d, "training_table")


_STORED: dict = {}


def _stored(spark, d, what):
    """Stage tables that many jobs start from, materialized once like the monthly cycle does.

    Downstream jobs read the written table instead of re-cleaning the raw
    panel; the write also cuts the lineage they would otherwise repeat.
    """
    key = (spark.sparkContext.applicationId, d, _state(spark, d), what)
    if key not in _STORED:
        paths = _paths(spark, "stage_tables", d)
        if what == "distinct_rows":
            path = f"{paths.root}/distinct_rows"
            write_table(clean_ops.distinct_rows(clean_ops.clean_rows(_raw(spark, d), SPEC), SPEC), path)
        else:
            path = paths.training
            table = feat_ops.training_features(_clean(spark, d), _centroids(spark, d), SPEC)
            monthly._write_training(table, path, SPEC)
        _STORED[key] = path
    path = _STORED[key]
    if what == "distinct_rows":
        return spark.read.parquet(path)
    return monthly.read_training(spark, path, SPEC)


def _split(spark, d):
    return eval_ops.time_split(_training(spark, d), SPEC.test_start, SPEC)


def _train_rows(spark, d):
    return _split(spark, d).where(F.col("split") == "train").drop("split")


def _forecasts(spark, d):
    return read_table(spark, d, FORECASTS)


def _runs(spark, d):
    return read_optional_table(spark, d, MODEL_RUNS)


def _allocation(spark, d):
    return alloc_ops.allocate_from_scores(_forecasts(spark, d), _runs(spark, d), spec=SPEC)


def _groups(spark, d):
    return alloc_ops.group_rollup(alloc_ops.entity_predictions(_forecasts(spark, d)), spec=SPEC)


def _matched(spark, d):
    return eval_ops.match_scores(_forecasts(spark, d), _clean(spark, d), SPEC)


#: Setting that names the folder where jobs keep their tables, for users who want to find them again.
OUTPUT_SETTING = "spark.reliefcast.output.dir"


def _paths(spark, name, d):
    """Stage folders of one job.

    With :data:`OUTPUT_SETTING` they are ``<that folder>/<job>``, whatever the
    input. Otherwise they lie in the shared checkpoint folder, apart for each
    state of the input files. Either way a job started again, also by another
    application, overwrites its tables or resumes its streams.
    """
    root = spark.conf.get(OUTPUT_SETTING, None)
    if root:
        return monthly.StagePaths(os.path.join(root, name))
    return monthly.StagePaths(workspace(spark, "runs", _state(spark, d), name))


def _state(spark, d):
    """Changes when any input table does, so that nothing derived from older files is used again."""
    return input_state(spark, *[f"{d}/{t}.parquet" for t in (RAW_PANEL, CENTROIDS, REVISIONS)])


_CYCLES: dict = {}


def _trained_cycle(spark, d):
    """Prepare and train once per application and input folder; reuse the saved bundle."""
    key = (spark.sparkContext.applicationId, d, _state(spark, d))
    if key not in _CYCLES:
        paths = _paths(spark, "model_cycle", d)
        monthly.train_demand_model(spark, _training(spark, d), paths, SPEC)
        _CYCLES[key] = paths
    return _CYCLES[key]


# ---------------------------------------------------------------- cleaning

def clean_panel(spark: SparkSession, d: str) -> DataFrame:
    """One typed row per circle-month; conflicting repeats written to a quarantine table."""
    paths = _paths(spark, "clean_panel", d)
    distinct = _distinct(spark, d)
    write_table(clean_ops.quarantined_rows(_raw(spark, d), clean_ops.conflicting_keys(distinct, SPEC), SPEC),
                paths.quarantine)
    return clean_ops.clean_panel_from(distinct).select(*CLEAN_COLUMNS)


def normalize_keys(spark: SparkSession, d: str) -> DataFrame:
    return clean_ops.normalize_keys(_raw(spark, d), SPEC)


def coerce_numeric(spark: SparkSession, d: str) -> DataFrame:
    cols = ["mean_rain", "Population_affected_Total", "max_rain", "rc_area", "Camp_Capacity"]
    return clean_ops.coerce_numeric(_raw(spark, d), cols, SPEC)


def parse_period(spark: SparkSession, d: str) -> DataFrame:
    return clean_ops.parse_period(_raw(spark, d), SPEC)


def population_density(spark: SparkSession, d: str) -> DataFrame:
    return _clean(spark, d).select("object_id", "date", "sum_population", "rc_area", "population_density")


def demand_target(spark: SparkSession, d: str) -> DataFrame:
    return _clean(spark, d).select("object_id", "date", "Population_affected_Total", "affected_population",
                                   "kits_required")


def entity_month_gaps(spark: SparkSession, d: str) -> DataFrame:
    return clean_ops.entity_month_gaps(_raw(spark, d), SPEC)


def validate_raw_panel(spark: SparkSession, d: str) -> DataFrame:
    """Repeated circle-months, collapsed or quarantined; quarantined raw rows written aside."""
    paths = _paths(spark, "validate_raw_panel", d)
    distinct = _distinct(spark, d)
    write_table(clean_ops.quarantined_rows(_raw(spark, d), clean_ops.conflicting_keys(distinct, SPEC), SPEC),
                paths.quarantine)
    return clean_ops.validate_raw_panel(distinct, SPEC)


# ---------------------------------------------------------------- features

def calendar_features(spark: SparkSession, d: str) -> DataFrame:
    return feat_ops.with_calendar(_clean(spark, d), spec=SPEC).select(
        "object_id", "date", "year", "month", "time_index", "is_monsoon")


def lag_features(spark: SparkSession, d: str) -> DataFrame:
    lags = feat_ops.lag_columns(SPEC)
    return _clean(spark, d).select("object_id", "date", *[c.alias(n) for n, c in lags.items()])


def rolling_features(spark: SparkSession, d: str) -> DataFrame:
    rolls = feat_ops.rolling_columns(SPEC)
    return _clean(spark, d).select("object_id", "date", *[c.alias(n) for n, c in rolls.items()])


def rolling_features_prior(spark: SparkSession, d: str) -> DataFrame:
    prior = feat_ops.prior_rolling_columns(SPEC)
    return _clean(spark, d).select("object_id", "date", *[c.alias(n) for n, c in prior.items()])


def attach_centroids(spark: SparkSession, d: str) -> DataFrame:
    return feat_ops.attach_centroids(_clean(spark, d), _centroids(spark, d), SPEC)


def prepare_training_table(spark: SparkSession, d: str) -> DataFrame:
    """Write the training table (and the quarantine) and return it."""
    paths = _paths(spark, "prepare_training_table", d)
    table = monthly.prepare_training_table(spark, _raw(spark, d), _centroids(spark, d), paths, SPEC)
    return table.select(*TRAINING_COLUMNS)


def refresh_latest_month_features(spark: SparkSession, d: str) -> DataFrame:
    """Store all but the newest month, then add the newest month incrementally.

    Returns the newest month's rows as stored in the training table.
    """
    paths = _paths(spark, "refresh_latest_month_features", d)
    clean = _clean(spark, d)
    last = clean.agg(F.max("date").alias("_last"))
    stored = clean.crossJoin(F.broadcast(last)).where(F.col("date") < F.col("_last")).drop("_last")
    arriving = clean.crossJoin(F.broadcast(last)).where(F.col("date") == F.col("_last")).drop("_last")
    base_year = feat_ops.min_year(clean, SPEC)
    history = feat_ops.training_features(stored, _centroids(spark, d), SPEC, base_year=base_year)
    monthly._write_training(history, paths.training, SPEC)
    stored_table = monthly.read_training(spark, paths.training, SPEC)
    rows = monthly.refresh_month(spark, stored_table, arriving, _centroids(spark, d), SPEC).checkpoint()
    monthly.append_month(spark, rows, paths.training, SPEC)
    new_month = rows.select(F.max("date")).first()[0]
    table = monthly.read_training(spark, paths.training, SPEC)
    return table.where(F.col("date") == F.lit(new_month)).select(*TRAINING_COLUMNS)


# ---------------------------------------------------------------- scenario


def build_forecast_input(spark: SparkSession, d: str) -> DataFrame:
    """Write the training table and the forecast input; return the forecast input."""
    paths = _paths(spark, "build_forecast_input", d)
    fi = monthly.build_forecast_input(spark, _training(spark, d), _centroids(spark, d), paths, SPEC)
    return fi.select(*FORECAST_INPUT_COLUMNS)


# ---------------------------------------------------------------- allocation from stored scores

def entity_predictions(spark: SparkSession, d: str) -> DataFrame:
    return alloc_ops.entity_predictions(_forecasts(spark, d)).select(
        "forecast_id", "model_run", *alloc_ops.ENTITY_OUTPUT_COLUMNS, "predicted_kits")


def group_rollup(spark: SparkSession, d: str) -> DataFrame:
    return _groups(spark, d).select(
        "model_run", "date", "district", "timeperiod", "forecast_scenario", "latitude", "longitude",
        "revenue_circles", "mean_rain", "sum_rain", "inundation_pct", "population", "predicted_kits")


def risk_thresholds(spark: SparkSession, d: str) -> DataFrame:
    return alloc_ops.risk_thresholds(_groups(spark, d), spec=SPEC)


def prediction_bounds(spark: SparkSession, d: str) -> DataFrame:
    return _allocation(spark, d).select("model_run", "date", "district", "predicted_kits",
                                        "lower_bound_kits", "upper_bound_kits")


def risk_level(spark: SparkSession, d: str) -> DataFrame:
    return _allocation(spark, d).select("model_run", "date", "district", "predicted_kits", "risk_level")


def stock_estimate(spark: SparkSession, d: str) -> DataFrame:
    return _allocation(spark, d).select("model_run", "date", "district", "predicted_kits", "current_stock_kits")


def shortage_action(spark: SparkSession, d: str) -> DataFrame:
    return _allocation(spark, d).select("model_run", "date", "district", "predicted_kits", "current_stock_kits",
                                        "shortage_kits", "recommended_action", "forecast_note")


def playbook_action(spark: SparkSession, d: str) -> DataFrame:
    return _allocation(spark, d).select("model_run", "date", "district", "risk_level", "shortage_kits",
                                        alloc_ops.playbook_column().alias("playbook_action"))


def allocate_from_scores(spark: SparkSession, d: str) -> DataFrame:
    """District allocation of every stored run and month; writes it and the circle predictions."""
    paths = _paths(spark, "allocate_from_scores", d)
    write_table(alloc_ops.entity_predictions(_forecasts(spark, d)), paths.circle_predictions)
    write_table(_allocation(spark, d), paths.allocation)
    return read_stage(spark, paths.allocation, ["model_run", *alloc_ops.ALLOCATION_COLUMNS])


def filter_forecast(spark: SparkSession, d: str) -> DataFrame:
    rows = report_ops.filter_forecast(_allocation(spark, d), None, VIEW_RISKS, VIEW_DATE, run=VIEW_RUN)
    return rows.select("model_run", "date", "district", "predicted_kits", "lower_bound_kits", "upper_bound_kits",
                       "risk_level", "current_stock_kits", "shortage_kits", "recommended_action")


def _view_rows(allocation):
    return allocation.where((F.col("model_run") == VIEW_RUN) & (F.col("date") == F.to_date(F.lit(VIEW_DATE))))


def map_points(spark: SparkSession, d: str) -> DataFrame:
    return report_ops.map_points(_view_rows(_allocation(spark, d)))


def forecast_kpis(spark: SparkSession, d: str) -> DataFrame:
    return report_ops.forecast_kpis(_view_rows(_allocation(spark, d)), _runs(spark, d), VIEW_RUN)


def forecast_domains(spark: SparkSession, d: str) -> DataFrame:
    return report_ops.forecast_domains(_allocation(spark, d))


def top_need(spark: SparkSession, d: str) -> DataFrame:
    return report_ops.top_need(_allocation(spark, d))


def forecast_table(spark: SparkSession, d: str) -> DataFrame:
    return report_ops.forecast_table(_allocation(spark, d))


def priority_list(spark: SparkSession, d: str) -> DataFrame:
    return report_ops.priority_list(_allocation(spark, d))


def top_drivers(spark: SparkSession, d: str) -> DataFrame:
    return report_ops.top_drivers(read_optional_table(spark, d, RUN_IMPORTANCES))


# ---------------------------------------------------------------- evaluation of stored scores

def holdout_errors(spark: SparkSession, d: str) -> DataFrame:
    return eval_ops.holdout_errors(_matched(spark, d), SPEC)


def regression_metrics(spark: SparkSession, d: str) -> DataFrame:
    return eval_ops.regression_metrics(_matched(spark, d))


def positive_mape(spark: SparkSession, d: str) -> DataFrame:
    return eval_ops.positive_mape(_matched(spark, d))


def backtest_model_runs(spark: SparkSession, d: str) -> DataFrame:
    return eval_ops.backtest(_matched(spark, d), spec=SPEC)


def district_backtest_errors(spark: SparkSession, d: str) -> DataFrame:
    """Where each stored run missed: per run and district, error and bias against actual kits."""
    return eval_ops.district_errors(_matched(spark, d), spec=SPEC)


# ---------------------------------------------------------------- training table reports

def panel_profile(spark: SparkSession, d: str) -> DataFrame:
    return report_ops.panel_profile(_training(spark, d), SPEC)


def describe_measures(spark: SparkSession, d: str) -> DataFrame:
    return report_ops.describe_measures(_training(spark, d))


def describe_measures_approx(spark: SparkSession, d: str) -> DataFrame:
    return report_ops.describe_measures(_training(spark, d), approx=True)


def group_history(spark: SparkSession, d: str) -> DataFrame:
    """Each district's monthly history; empty as long as there is no panel."""
    if not path_exists(spark, f"{d}/{RAW_PANEL}.parquet"):
        return spark.createDataFrame([], "district string, date date, mean_rain double, inundation_pct double, "
                                         "kits_required long")
    return report_ops.group_history(_clean(spark, d), SPEC)


def flood_episodes(spark: SparkSession, d: str) -> DataFrame:
    """When each circle was flooded, for how long and how badly, and the kits that it needed."""
    return report_ops.flood_episodes(_clean(spark, d), SPEC)


def publish_reports(spark: SparkSession, d: str) -> DataFrame:
    """Write every table that an operations dashboard shows, and return how many rows each has.

    A missing panel, metrics or importances table counts as one without rows;
    missing forecasts are an error. A rerun replaces the tables.
    """
    if not path_exists(spark, f"{d}/{FORECASTS}.parquet"):
        raise FileNotFoundError(f"no scored forecasts to report on: {d}/{FORECASTS}.parquet doesn't exist")
    paths, rows = _paths(spark, "publish_reports", d), []
    # Five reports read the allocation; it has a row per run, month and district only.
    write_table(_allocation(spark, d), paths.allocation)
    allocation = spark.read.parquet(paths.allocation)
    view = _view_rows(allocation)
    reports = {
        "forecast_domains": report_ops.forecast_domains(allocation),
        "forecast_kpis": report_ops.forecast_kpis(view, _runs(spark, d), VIEW_RUN),
        "map_points": report_ops.map_points(view),
        "top_need": report_ops.top_need(allocation),
        "forecast_table": report_ops.forecast_table(allocation),
        "group_history": group_history(spark, d),
        "top_drivers": top_drivers(spark, d),
    }
    for name, report in reports.items():
        path = os.path.join(paths.root, name)
        write_table(report, path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, rows long")


def top_historical_demand(spark: SparkSession, d: str) -> DataFrame:
    return report_ops.top_historical_demand(_training(spark, d), 15, SPEC)


def time_split(spark: SparkSession, d: str) -> DataFrame:
    return _split(spark, d).select("object_id", "date", "split")


def ratio_split(spark: SparkSession, d: str) -> DataFrame:
    """The row-share split of the training table: first 80% of rows by (date, circle) train."""
    return eval_ops.share_split(_training(spark, d), SPEC.train_share, SPEC).select("object_id", "date", "split")


def split_summary(spark: SparkSession, d: str) -> DataFrame:
    return eval_ops.split_summary(_split(spark, d), SPEC)


# ---------------------------------------------------------------- model


def train_demand_model(spark: SparkSession, d: str) -> DataFrame:
    """Fit and evaluate the forest; writes the bundle, metrics, holdout and importances."""
    paths = _trained_cycle(spark, d)
    return spark.read.schema(monthly.METRICS_SCHEMA).json(paths.metrics)


def train_leak_free_model(spark: SparkSession, d: str) -> DataFrame:
    """Fit and evaluate the forest on inputs that don't contain the month's own demand; kept apart from the other model."""
    paths = _paths(spark, "leak_free_model", d)
    table = _training(spark, d).withColumns(feat_ops.prior_rolling_columns(SPEC))
    return monthly.train_demand_model(spark, table, paths, SPEC.leak_free())[1]


def feature_importance(spark: SparkSession, d: str) -> DataFrame:
    return read_stage(spark, _trained_cycle(spark, d).importance, ["feature", "importance"])


def score_and_allocate(spark: SparkSession, d: str) -> DataFrame:
    """Score the forecast input with the saved model; write allocation and circle predictions."""
    paths = _trained_cycle(spark, d)
    fi = monthly.build_forecast_input(spark, _training(spark, d), _centroids(spark, d), paths, SPEC)
    return monthly.score_and_allocate(spark, fi, paths, SPEC)


def run_monthly_forecast(spark: SparkSession, d: str) -> DataFrame:
    """The whole cycle from the raw panel to the district allocation."""
    paths = _paths(spark, "run_monthly_forecast", d)
    return monthly.run_monthly_forecast(spark, _raw(spark, d), _centroids(spark, d), paths, SPEC)


# ---------------------------------------------------------------- revisions

def merge_panel_revisions(spark: SparkSession, d: str) -> DataFrame:
    """Upsert the newest corrections into the stored clean panel."""
    from reliefcast.plans.panel_store import merge_revisions_into_store
    paths = _paths(spark, "merge_panel_revisions", d)
    # A store belongs to one state of the panel; corrections may come and go.
    root = os.path.join(paths.root, input_state(spark, f"{d}/{RAW_PANEL}.parquet"))
    return merge_revisions_into_store(spark, _clean(spark, d), read_table(spark, d, REVISIONS), root, SPEC)


def panel_as_known(spark: SparkSession, d: str) -> DataFrame:
    """The corrected panel as each stored model run could know it, for backtests that don't look ahead."""
    known = rev_ops.panel_as_known(_clean(spark, d), read_table(spark, d, REVISIONS), _runs(spark, d), SPEC)
    return known.select("model_run", "object_id", "date", "district", *rev_ops.REVISED_MEASURES, "affected_population",
                        "kits_required", "revision_id")


def stream_latest_revisions(spark: SparkSession, d: str) -> DataFrame:
    from reliefcast.streaming.revisions import run_latest_revisions_stream
    root = _paths(spark, "stream_latest_revisions", d).root
    return run_latest_revisions_stream(spark, f"{d}/{REVISIONS}.parquet", root, SPEC)


def stream_clean_panel(spark: SparkSession, d: str) -> DataFrame:
    from reliefcast.streaming.panel import run_clean_panel_stream
    root = _paths(spark, "stream_clean_panel", d).root
    return run_clean_panel_stream(spark, f"{d}/{RAW_PANEL}.parquet", root, SPEC)


def refresh_revised_features(spark: SparkSession, d: str) -> DataFrame:
    """Carry corrections into a stored training table; returns the rows they reach."""
    paths = _paths(spark, "refresh_revised_features", d)
    monthly._write_training(_training(spark, d), paths.training, SPEC)
    corrected = rev_ops.apply_revisions(_clean(spark, d), rev_ops.latest_revisions(read_table(spark, d, REVISIONS), SPEC), SPEC)
    reached = monthly.refresh_revised(spark, corrected, _centroids(spark, d), paths.training, SPEC)
    return reached.select("max_rain", *TRAINING_COLUMNS)


def revision_impact(spark: SparkSession, d: str) -> DataFrame:
    """Per circle-month with a correction: the kits it needed before and after, to audit late corrections."""
    return rev_ops.revision_impact(_clean(spark, d), read_table(spark, d, REVISIONS), SPEC)


# ---------------------------------------------------------------- allocation over time

def shortage_trend(spark: SparkSession, d: str) -> DataFrame:
    """Per district and month: how predicted kits and shortage moved from one model run to the next."""
    return alloc_ops.run_changes(_allocation(spark, d), _runs(spark, d))


def allocation_hindsight(spark: SparkSession, d: str) -> DataFrame:
    """Past allocations beside the kits each district turned out to need."""
    return eval_ops.allocation_hindsight(_allocation(spark, d), _forecasts(spark, d), _clean(spark, d), SPEC)


def calibrated_bounds(spark: SparkSession, d: str) -> DataFrame:
    """Planning bounds sized by the run's errors in earlier months, with their coverage."""
    return eval_ops.calibrated_bounds(_allocation(spark, d), allocation_hindsight(spark, d), SPEC)


# ---------------------------------------------------------------- kits on hand

def kit_stock_ledger(spark: SparkSession, d: str) -> DataFrame:
    """Each district's monthly balance of kits from real deliveries and needs."""
    return kit_ops.kit_stock_ledger(read_table(spark, d, DELIVERIES), _clean(spark, d), SPEC)


def plan_kit_transfers(spark: SparkSession, d: str) -> DataFrame:
    """Which districts send spare kits where, so that shortages are covered over the least distance."""
    return kit_ops.plan_kit_transfers(_allocation(spark, d), kit_stock_ledger(spark, d), SPEC)
