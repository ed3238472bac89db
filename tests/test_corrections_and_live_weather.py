"""Corrections carried into stored features, live weather, CSV deliveries and leak-free inputs."""

import os

from pyspark.sql import functions as F

from panel_rows import SMALL_SPEC, case_panel
from reliefcast.operators import clean, features, revisions
from reliefcast.plans import monthly, queries
from reliefcast.sources.tables import write_csv
from reliefcast.spec import DEFAULT_SPEC


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(*a.columns)).count() == 0


def test_refreshed_table_equals_a_rebuild_from_the_corrected_panel(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    reached = queries.refresh_revised_features(spark, d)
    stored = monthly.read_training(spark, queries._paths(spark, "refresh_revised_features", d).training)
    winners = revisions.latest_revisions(spark.read.parquet(os.path.join(d, "circle_revisions.parquet")))
    corrected = revisions.apply_revisions(queries._clean(spark, d), winners)
    rebuilt = features.training_features(corrected.drop("revision_id"), queries._centroids(spark, d))
    assert _same(stored, rebuilt)
    order, due = {}, set()
    for r in corrected.orderBy("object_id", "date").select("object_id", "date", "revision_id").collect():
        order.setdefault(r.object_id, []).append(r)
    for rows in order.values():
        due |= {(r.object_id, r.date) for i, r in enumerate(rows)
                if any(x.revision_id is not None for x in rows[max(0, i - 5):i + 1])}
    assert {(r.object_id, r.date) for r in reached.collect()} == due and due


def test_csv_delivery_keeps_text_and_reads_empty_fields_as_missing(spark, scratch):
    raw = case_panel(spark).withColumn("dtname", F.lit(' "two\r\nlines", é '))
    odd = raw.limit(1).withColumns({"object_id": F.lit(""), "district": F.lit(None).cast("string"), "dtname": F.lit(""),
                                    "mean_rain": F.lit("")})
    write_csv(raw.unionByName(odd), f"{scratch}/delivery")
    got = monthly.import_raw_csv(spark, f"{scratch}/delivery", monthly.StagePaths(scratch), SMALL_SPEC)
    assert _same(got.where("object_id <> 'nan'"), clean.clean_panel(raw, SMALL_SPEC))
    row = got.where("object_id = 'nan'").first()
    assert (row.district, row.dtname, row.mean_rain) == ("NAN", None, 0.0)


def test_leak_free_inputs_leave_out_the_current_row(spark):
    names = DEFAULT_SPEC.leak_free().numeric_features
    assert len(names) == len(DEFAULT_SPEC.numeric_features) == 51
    assert sum("_prior_" in c for c in names) == 6 and not any("_rolling_" in c for c in names)
    panel = clean.clean_panel(case_panel(spark), SMALL_SPEC)
    last = F.col("date") == F.to_date(F.lit("2025-05-01"))
    more = panel.withColumn("affected_population", F.when(last, 999.0).otherwise(F.col("affected_population")))
    inputs = [p.select("object_id", "date", *[c.alias(n) for n, c in features.prior_rolling_columns(SMALL_SPEC).items()])
              .where(last) for p in (panel, more)]
    assert _same(*inputs)
