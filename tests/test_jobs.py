import os

from pyspark.sql import functions as F

from reliefcast.operators import clean, revisions
from reliefcast.plans import monthly, panel_store, queries


def test_training_table_rerun_overwrites_and_quarantine_is_written(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        d = os.path.join(data_root, "sf0.001")
    paths = monthly.StagePaths(scratch)
    first = monthly.prepare_training_table(spark, queries._raw(spark, d), queries._centroids(spark, d), paths)
    n = first.count()
    second = monthly.prepare_training_table(spark, queries._raw(spark, d), queries._centroids(spark, d), paths)
    assert second.count() == n and len(second.columns) == 83
    q = spark.read.parquet(paths.quarantine)
    report = queries.validate_raw_panel(spark, d)
    expected = report.where("status = 'quarantined'").agg(F.sum("raw_rows")).first()[0] or 0
    assert q.count() == expected


def test_refresh_appends_one_month_and_a_rerun_replaces_it(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    first = queries.refresh_latest_month_features(spark, d).count()
    second = queries.refresh_latest_month_features(spark, d).count()
    paths = queries._paths(spark, "refresh_latest_month_features", d)
    stored = monthly.read_training(spark, paths.training)
    last = stored.agg(F.max("date")).first()[0]
    assert stored.where(F.col("date") == last).count() == second == first
    full = queries._training(spark, d).count()
    assert stored.count() == full


def test_revision_merge_is_idempotent_and_keeps_unmatched_aside(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    panel = clean.clean_panel(queries._raw(spark, d))
    revs = spark.read.parquet(os.path.join(d, "circle_revisions.parquet"))
    once = panel_store.merge_revisions_into_store(spark, panel, revs, scratch)
    a = sorted(tuple(r) for r in once.collect())
    twice = panel_store.merge_revisions_into_store(spark, panel, revs, scratch)
    assert sorted(tuple(r) for r in twice.collect()) == a
    unmatched = spark.read.parquet(os.path.join(scratch, "unmatched_revisions"))
    dated = revisions.dated_revisions(revs)
    assert unmatched.count() == dated.join(panel.select("object_id", "date"), ["object_id", "date"],
                                           "left_anti").count()


def test_entry_query_plans_use_no_python_udf(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in ("allocate_from_scores", "prepare_training_table", "backtest_model_runs", "group_history"):
        plan = getattr(queries, name)(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_cleaning_and_all_window_features_take_two_exchanges(spark, data_root):
    from reliefcast.operators import features
    d = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        table = features.training_features(clean.clean_panel(queries._raw(spark, d)), queries._centroids(spark, d))
        plan = table._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    main = plan.split("BroadcastExchange")[0]
    # one exchange collapsing copies (keyed by every column), one keyed by the entity that
    # serves both the conflict check and all fifteen lag and rolling features
    entity_exchanges = [line for line in main.splitlines() if "Exchange hashpartitioning(object_id#" in line
                        and "district" not in line]
    assert len(entity_exchanges) == 1, plan
    assert main.count("Window [") == 2


def test_raw_panel_from_csv_cleans_like_parquet(spark, data_root, scratch):
    from reliefcast.sources.tables import read_raw_csv, write_csv
    d = os.path.join(data_root, "sf0.001")
    raw = queries._raw(spark, d)
    path = os.path.join(scratch, "raw_csv")
    write_csv(raw, path)
    from_csv = clean.clean_panel(read_raw_csv(spark, path))
    from_parquet = clean.clean_panel(raw)
    cols = ["object_id", "date", "district", "mean_rain", "max_rain", "kits_required"]
    a = sorted(tuple(r) for r in from_csv.select(*cols).collect())
    b = sorted(tuple(r) for r in from_parquet.select(*cols).collect())
    assert a == b


def test_missing_metrics_record_reads_as_empty(spark, scratch):
    from reliefcast.sources.tables import read_json_record
    df = read_json_record(spark, os.path.join(scratch, "absent"), monthly.METRICS_SCHEMA)
    assert df.count() == 0 and df.columns == [f.name for f in monthly.METRICS_SCHEMA.fields]
