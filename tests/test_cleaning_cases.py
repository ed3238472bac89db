from pyspark.sql import functions as F

from panel_rows import SMALL_SPEC, case_panel, centroids
from reliefcast.operators import clean, features


def _by_key(df, *cols):
    return {(r["object_id"], str(r["date"])): r for r in df.select("object_id", "date", *cols).collect()}


def test_cleaning_and_features_match_hand_computed_values(spark):
    panel = clean.clean_panel(case_panel(spark), SMALL_SPEC)
    table = features.training_features(panel, centroids(spark), SMALL_SPEC)
    got = _by_key(table, "district", "kits_required", "time_index", "rain_lag_1", "rain_rolling_3",
                  "kits_lag_1", "kits_rolling_3", "population_density", "latitude")
    expected = {
        ("A", "2023-06-01"): (3, 6, 0, 10, 0, 3, 50),
        ("A", "2024-06-01"): (1, 18, 10, 15, 3, 2, 50),
        ("A", "2025-04-01"): (0, 28, 20, 10, 1, 4 / 3, 50),
        ("A", "2025-05-01"): (6, 29, 0, 26 / 3, 0, 7 / 3, 50),
        ("B", "2025-04-01"): (0, 28, 0, 4, 0, 0, 0),
        ("B", "2025-05-01"): (1, 29, 4, 6, 0, 0.5, 0),
        ("C", "2025-03-01"): (10, 27, 0, 2, 0, 10, 20),
        ("D", "2024-06-01"): (0, 18, 0, 40, 0, 0, 25),
    }
    assert set(got) == set(expected)
    for key, (kits, ti, rl1, rr3, kl1, kr3, dens) in expected.items():
        r = got[key]
        assert r["kits_required"] == kits, key
        assert r["time_index"] == ti, key
        assert abs(r["rain_lag_1"] - rl1) < 1e-9, key
        assert abs(r["rain_rolling_3"] - rr3) < 1e-9, key
        assert abs(r["kits_lag_1"] - kl1) < 1e-9, key
        assert abs(r["kits_rolling_3"] - kr3) < 1e-9, key
        assert abs(r["population_density"] - dens) < 1e-9, key
    assert got[("A", "2023-06-01")]["district"] == "NORTH"
    assert got[("C", "2025-03-01")]["latitude"] == 26.2
    assert got[("A", "2023-06-01")]["latitude"] == 26.0


def test_copies_collapse_and_conflicts_are_quarantined(spark):
    rows = [
        ("E", "east", "2024_01", "1", 1.0, 10.0, "5"),
        ("E", " EAST\t", "2024-1", " 1 ", 1.0, 10.0, "5.0"),  # same row, spelled differently
        ("F", "east", "2024_01", "1", 1.0, 10.0, "5"),
        ("F", "east", "2024_01", "2", 1.0, 10.0, "5"),  # conflicting repeat
        ("F", "east", "2024_02", "3", 1.0, 10.0, "5"),
    ]
    from panel_rows import RAW_SCHEMA
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    distinct = clean.distinct_rows(clean.clean_rows(raw, SMALL_SPEC), SMALL_SPEC)
    panel = clean.clean_panel_from(distinct)
    keys = sorted((r["object_id"], str(r["date"])) for r in panel.collect())
    assert keys == [("E", "2024-01-01"), ("F", "2024-02-01")]
    report = {(r["object_id"], r["status"]): (r["raw_rows"], r["distinct_rows"])
              for r in clean.validate_raw_panel(distinct, SMALL_SPEC).collect()}
    assert report == {("E", "collapsed"): (2, 1), ("F", "quarantined"): (2, 2)}
    aside = clean.quarantined_rows(raw, clean.conflicting_keys(distinct, SMALL_SPEC), SMALL_SPEC)
    assert sorted(r["mean_rain"] for r in aside.collect()) == ["1", "2"]


def test_only_rows_of_repeated_months_are_grouped(spark, scratch):
    from panel_rows import RAW_SCHEMA
    # made-up circles with one row a month, but for the first, which has a copy and a conflicting row
    rows = [(f"C{i}", "east", "2024_01", "-0", 1.0, 10.0, "5") for i in [*range(500), 0]]
    rows.append(("C0", "east", "2024_01", "7", 1.0, 10.0, "5"))
    distinct = clean.distinct_rows(clean.clean_rows(spark.createDataFrame(rows, RAW_SCHEMA), SMALL_SPEC), SMALL_SPEC)
    single = distinct.where(F.col(clean.VARIANTS) == 1)
    assert single.count() == 499 and {str(r[0]) for r in single.select("mean_rain").collect()} == {"0.0"}
    assert sorted(tuple(r) for r in distinct.where("object_id = 'C0'").select("mean_rain", "_copies", "_variants").collect()) == [
        (0.0, 2, 2), (7.0, 1, 2)]
    plan = distinct._jdf.queryExecution().optimizedPlan().toString()
    single, several = plan.split("Union")[1].split("LeftAnti")
    assert "Aggregate" not in single and several.index("Aggregate") < several.index("LeftSemi")


def test_month_gaps_count_back_to_the_previous_reported_month(spark):
    from panel_rows import RAW_SCHEMA
    rows = [("G", "x", p, "1", 1.0, 1.0, "0") for p in ("2024_01", "2024_04", "2024_05", "2024_07")]
    gaps = clean.entity_month_gaps(spark.createDataFrame(rows, RAW_SCHEMA), SMALL_SPEC)
    got = sorted((str(r["date"]), r["months_since_previous"]) for r in gaps.collect())
    assert got == [("2024-02-01", 1), ("2024-03-01", 2), ("2024-06-01", 1)]


def test_prior_rolling_means_exclude_the_current_row(spark):
    panel = clean.clean_panel(case_panel(spark), SMALL_SPEC)
    prior = panel.select("object_id", "date", *[c.alias(n) for n, c in
                                               features.prior_rolling_columns(SMALL_SPEC).items()])
    got = {(r["object_id"], str(r["date"])): r for r in prior.collect()}
    assert got[("A", "2023-06-01")]["kits_prior_3"] == 0.0
    assert abs(got[("A", "2025-05-01")]["kits_prior_3"] - (3 + 1 + 0) / 3) < 1e-12
    assert abs(got[("A", "2025-05-01")]["rain_prior_6"] - (10 + 20 + 0) / 3) < 1e-12


def test_normalize_keys_is_idempotent_and_ignores_case_and_edge_space(spark):
    from reliefcast.functions.scalars import canonical_group
    df = spark.createDataFrame([(" káligaon ",), ("KÁLIGAON\n",), (None,), ("dima  hasao ",)], "d string")
    once = df.select(canonical_group(F.col("d")).alias("d"))
    twice = once.select(canonical_group(F.col("d")).alias("d"))
    assert [r[0] for r in once.collect()] == ["KÁLIGAON", "KÁLIGAON", "NAN", "DIMA  HASAO"]
    assert [r[0] for r in twice.collect()] == [r[0] for r in once.collect()]


def test_text_numbers_are_read_with_and_without_white_space_around_them(spark):
    from reliefcast.functions.scalars import text_to_number
    texts = ["5", " 5", "5\n", "5\u0085", "\u00a05\u2028", "5 5", "5x", "", None, "-.5e1"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(text_to_number(F.col("t")))
    assert [r[0] for r in got.collect()] == [5.0, 5.0, 5.0, 5.0, 5.0, 0.0, 0.0, 0.0, 0.0, -5.0]


def test_a_delivery_is_parsed_once_and_gives_the_same_panel(spark, scratch):
    from reliefcast.plans import monthly
    from reliefcast.sources.tables import write_csv
    raw, paths = case_panel(spark), monthly.StagePaths(f"{scratch}/out")
    write_csv(raw, f"{scratch}/delivery")
    imported = monthly.import_raw_csv(spark, f"{scratch}/delivery", paths, SMALL_SPEC)
    assert spark.read.parquet(paths.delivered).count() == raw.count()
    keys = ["object_id", "date", "kits_required"]
    assert sorted(map(tuple, imported.select(*keys).collect())) == sorted(
        map(tuple, clean.clean_panel(raw, SMALL_SPEC).select(*keys).collect()))
