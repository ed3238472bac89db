"""The monthly forecast cycle as four restartable stages.

1. :func:`prepare_training_table`: raw panel to the cleaned, featured
   training table (conflicting repeats written aside).
2. :func:`build_forecast_input`: the next month's stress-scenario rows.
3. :func:`train_demand_model`: fit on rows before the cutoff, evaluate on the
   rest; save the model bundle, metrics, holdout and importances.
4. :func:`score_and_allocate`: score the forecast input and roll it up to the
   district allocation.

Each stage reads the previous stage's written table and overwrites its own
outputs, so a rerun after a stop yields the same tables and never appends.
Tables between stages are Parquet; the training table is partitioned by
month, so later stages prune by date and a one-month refresh rewrites one
partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefcast.operators import allocation, clean, evaluation, features, model, scenario
from reliefcast.sources.tables import (
    finish_overwrite, overwrite_partitions, read_raw_csv, read_stage, require_columns, table_exists, write_clustered,
    write_json_record, write_table,
)
from reliefcast.spec import DEFAULT_SPEC, PanelSpec

METRICS_SCHEMA = T.StructType([
    T.StructField("MAE_kits", T.DoubleType()), T.StructField("RMSE_kits", T.DoubleType()),
    T.StructField("MAPE_positive_months_percent", T.DoubleType()), T.StructField("R2_all_rows", T.DoubleType()),
    T.StructField("positive_target_rows_in_test", T.LongType()), T.StructField("test_rows", T.LongType()),
    T.StructField("train_rows", T.LongType()), T.StructField("test_start_date", T.StringType()),
    T.StructField("test_end_date", T.StringType()), T.StructField("target_definition", T.StringType()),
])


class StagePaths:
    """Where one cycle writes its tables, under a root folder."""

    def __init__(self, root: str):
        self.root = root
        self.training = os.path.join(root, "training_table")
        self.delivered = os.path.join(root, "delivered_rows")
        self.distinct = os.path.join(root, "distinct_rows")
        self.quarantine = os.path.join(root, "quarantine")
        self.forecast_input = os.path.join(root, "forecast_input")
        self.model = os.path.join(root, "model")
        self.metrics = os.path.join(root, "metrics")
        self.scored = os.path.join(root, "scored_test_rows")
        self.holdout = os.path.join(root, "holdout")
        self.importance = os.path.join(root, "feature_importance")
        self.allocation = os.path.join(root, "group_allocation")
        self.circle_predictions = os.path.join(root, "circle_predictions")


def read_training(spark: SparkSession, path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Read the month-partitioned training table with the period back before ``date``."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != spec.period]
    cols.insert(cols.index(spec.date), spec.period)
    return df.select(*cols)


def _write_training(df: DataFrame, path: str, spec: PanelSpec, dynamic: bool = False) -> None:
    """Write (or, with ``dynamic``, replace the months of) the month-partitioned training table."""
    write_clustered(df, path, spec.period, spec.entity, dynamic=dynamic and table_exists(df.sparkSession, path))


def prepare_training_table(spark: SparkSession, raw: DataFrame, centroids: DataFrame, paths: StagePaths,
                           spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean the raw panel, add features and write the training table.

    The raw rows of conflicting circle-months go to ``paths.quarantine``. The
    distinct cleaned rows are persisted once, so the quarantine and the table
    share the cleaning and the copy-collapsing aggregation.
    """
    require_columns(raw, [spec.entity, spec.group, spec.period, spec.area, spec.population,
                          spec.target_source, *spec.drivers], "raw panel")
    distinct = clean.distinct_rows(clean.clean_rows(raw, spec), spec).persist()
    try:
        write_table(clean.quarantined_rows(raw, clean.conflicting_keys(distinct, spec), spec), paths.quarantine)
        table = features.training_features(clean.clean_panel_from(distinct), centroids, spec)
        _write_training(table, paths.training, spec)
    finally:
        distinct.unpersist()
    return read_training(spark, paths.training, spec)


def build_forecast_input(spark: SparkSession, training: DataFrame, centroids: DataFrame, paths: StagePaths,
                         spec: PanelSpec = DEFAULT_SPEC, approx: bool = False) -> DataFrame:
    """Write the next month's scenario rows, one per circle."""
    fi = scenario.build_forecast_input(training, centroids, spec, approx=approx)
    write_table(fi, paths.forecast_input)
    return read_stage(spark, paths.forecast_input, fi.columns)


def train_demand_model(spark: SparkSession, training: DataFrame, paths: StagePaths,
                       spec: PanelSpec = DEFAULT_SPEC, cutoff: str | None = None):
    """Fit, evaluate and save the model; write metrics, holdout and importances.

    Returns ``(model, metrics_df)``.
    """
    require_columns(training, [*spec.numeric_features, *spec.categorical_features, spec.target, spec.date],
                    "training table")
    split = evaluation.time_split(training, cutoff, spec)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    fitted = model.fit_demand_model(train, spec)
    # Scored once: the metrics and the holdout table both read the written rows.
    write_table(fitted.score(test).select(spec.date, *evaluation.HOLDOUT_CONTEXT, "prediction"), paths.scored)
    scored = spark.read.parquet(paths.scored)
    record = evaluation.evaluate_scores(scored, spec).crossJoin(
        evaluation.split_summary(split, spec))
    record = record.select(*[f.name for f in METRICS_SCHEMA.fields])
    metrics_row = record.first().asDict()
    fitted.metrics = {k: (None if isinstance(v, float) and v != v else v) for k, v in metrics_row.items()}
    fitted.save(paths.model)
    write_json_record(record, paths.metrics)
    holdout = scored.select(
        spec.date, *[c for c in evaluation.HOLDOUT_CONTEXT],
        F.bround("prediction", 0).cast("long").alias("predicted_kits"),
    ).withColumn("absolute_error", F.abs(F.col(spec.target) - F.col("predicted_kits")).cast("long"))
    write_table(holdout, paths.holdout)
    write_table(fitted.importances(spark), paths.importance)
    return fitted, spark.createDataFrame([tuple(metrics_row[f.name] for f in METRICS_SCHEMA.fields)],
                                         METRICS_SCHEMA)


def score_and_allocate(spark: SparkSession, forecast_input: DataFrame, paths: StagePaths,
                       spec: PanelSpec = DEFAULT_SPEC, fitted: model.DemandModel | None = None) -> DataFrame:
    """Score the forecast input with the saved model and write the allocation tables."""
    fitted = fitted or model.DemandModel.load(spark, paths.model, spec)
    mae = fitted.metrics.get("MAE_kits")
    mae = spec.default_mae if mae is None else float(mae)
    scored = fitted.score(forecast_input).withColumnRenamed("prediction", "raw_prediction")
    circle = allocation.entity_predictions(scored).select(*allocation.ENTITY_OUTPUT_COLUMNS, allocation.P)
    write_table(circle, paths.circle_predictions)
    circle = read_stage(spark, paths.circle_predictions, circle.columns)
    groups = allocation.group_rollup(circle, ["date"], spec)
    alloc = allocation.allocate(groups, None, ["date"], mae=mae, spec=spec).select(*allocation.ALLOCATION_COLUMNS)
    write_table(alloc, paths.allocation)
    return read_stage(spark, paths.allocation, allocation.ALLOCATION_COLUMNS)


def run_monthly_forecast(spark: SparkSession, raw: DataFrame, centroids: DataFrame, paths: StagePaths,
                         spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Prepare, build the scenario, train and evaluate, score and allocate."""
    training = prepare_training_table(spark, raw, centroids, paths, spec)
    forecast_input = build_forecast_input(spark, training, centroids, paths, spec)
    fitted, _ = train_demand_model(spark, training, paths, spec)
    return score_and_allocate(spark, forecast_input, paths, spec, fitted=None)


def refresh_month(spark: SparkSession, stored: DataFrame, arriving: DataFrame, centroids: DataFrame,
                  spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Training-table rows of an arriving month, from each circle's recent stored rows.

    Only the last ``max(window) - 1`` stored rows of the arriving circles and
    the stored table's smallest year are read; results equal a full
    recomputation for those rows.
    """
    depth = max(max(spec.windows) - 1, max(spec.lags))
    derived = set(features.window_feature_names(spec)) | {"year", "month", "time_index", "is_monsoon",
                                                          "latitude", "longitude"}
    base_cols = [c for c in arriving.columns if c not in derived]
    new_dates = arriving.select(spec.entity, spec.date)
    first_new = new_dates.groupBy(F.col(spec.entity).alias("_entity")).agg(F.min(spec.date).alias("_new_date"))
    # A rerun finds the month in the store already; only what lies before it is history.
    before = (stored.join(first_new, (F.col(spec.entity) == F.col("_entity")) & (F.col(spec.date) < F.col("_new_date")),
                          "left_semi").select(*base_cols))
    recent = scenario.latest_rows(before, depth, spec).drop("_recency").withColumn("_is_new", F.lit(False))
    batch = arriving.select(*base_cols).withColumn("_is_new", F.lit(True))
    y0 = stored.select(F.col("year").alias("_y")).unionByName(
        arriving.select(F.year(spec.date).alias("_y"))).agg(F.min("_y").alias("_min_year"))
    combined = recent.unionByName(batch).crossJoin(F.broadcast(y0)).withColumns(
        features.calendar_columns(spec)).drop("_min_year")
    out = features.with_window_features(combined, spec).where(F.col("_is_new")).drop("_is_new")
    out = features.with_centroids(out, centroids, spec)
    return out.select(*base_cols, "year", "month", "time_index", "is_monsoon",
                      *features.window_feature_names(spec), "latitude", "longitude")


def append_month(spark: SparkSession, rows: DataFrame, training_path: str, spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Add (or replace) one month's partition of the stored training table."""
    _write_training(rows, training_path, spec, dynamic=True)


def import_raw_csv(spark: SparkSession, delivery: str, paths: StagePaths, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean panel of a CSV delivery; raw rows of conflicting circle-months go to ``paths.quarantine``.

    A row without a circle belongs to the circle ``nan``. A missing delivery or
    required column is an error.
    """
    raw = read_raw_csv(spark, delivery)
    require_columns(raw, [spec.entity, spec.group, spec.period, spec.area, spec.population, spec.target_source,
                          *spec.drivers], "CSV delivery")
    # The text is parsed once; every later step reads only the columns it needs.
    write_table(raw.withColumn(spec.entity, F.coalesce(spec.entity, F.lit("nan"))), paths.delivered)
    raw = spark.read.parquet(paths.delivered)
    write_table(clean.distinct_rows(clean.clean_rows(raw, spec), spec), paths.distinct)
    distinct = spark.read.parquet(paths.distinct)
    write_table(clean.quarantined_rows(raw, clean.conflicting_keys(distinct, spec), spec), paths.quarantine)
    return clean.clean_panel_from(distinct)


def refresh_revised(spark: SparkSession, corrected: DataFrame, centroids: DataFrame, training_path: str,
                    spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Renew the stored training rows that corrections reach, and return those rows.

    ``corrected`` is the whole clean panel with corrections applied and their
    ``revision_id``. A correction reaches its own row and the following ones
    whose lags or rolling means count it. Only circles with corrections are
    recomputed and only months with reached rows rewritten; since all comes
    from the corrected panel, a rerun gives the same table.
    """
    finish_overwrite(spark, training_path, spec.period)
    stored = read_training(spark, training_path, spec)
    depth = max(max(spec.windows) - 1, max(spec.lags))
    circles = corrected.where("revision_id is not null").select(spec.entity).distinct()
    rows = features.with_calendar(corrected.join(circles, spec.entity, "left_semi"),
                                  features.min_year(corrected, spec), spec)
    reach = F.max(F.col("revision_id").isNotNull()).over(features.entity_window(spec).rowsBetween(-depth, 0))
    rows = features.with_window_features(rows.withColumn("_reached", reach), spec).where("_reached")
    path = f"{training_path}_reached"
    write_table(features.with_centroids(rows, centroids, spec).select(*stored.columns), path)
    reached = spark.read.parquet(path)
    months = [r[0] for r in reached.select(spec.period).distinct().collect()]
    if months:
        others = stored.where(F.col(spec.period).isin(months)).join(
            reached.select(spec.entity, spec.date), [spec.entity, spec.date], "left_anti").select(*stored.columns)
        overwrite_partitions(others.unionByName(reached), training_path, spec.period)
    return reached
