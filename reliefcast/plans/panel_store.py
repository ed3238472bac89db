"""The stored clean panel with late corrections applied.

Two tables are kept beside the corrected panel: the clean panel as it was
given, and the newest correction received for each circle-month. A delivery
of corrections updates the second, and the months it touches are rebuilt from
both. So the result doesn't depend on the order or number of deliveries, and a
correction's null values leave the panel's own values, not an older
correction's. All tables are Parquet by month (``timeperiod``); only touched
months are rewritten, and a stop at any point is made good by a rerun.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcast.operators import revisions as rev_ops
from reliefcast.sources.tables import (
    finish_overwrite, overwrite_partitions, table_exists, write_clustered, write_table,
)
from reliefcast.spec import DEFAULT_SPEC, PanelSpec
from reliefcast.streaming.sink import upsert_by_month

STORE_COLUMNS = ["object_id", "date", "district", "max_rain", "mean_rain", "sum_rain", "inundation_pct",
                 "Population_affected_Total", "affected_population", "kits_required", "revision_id"]


def _table(root: str, name: str) -> str:
    return os.path.join(root, name)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_table(root, "panel"))


def merge_revisions_into_store(spark: SparkSession, panel: DataFrame, revisions: DataFrame, root: str,
                               spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Apply the newest correction of each circle-month to the stored panel.

    ``panel`` is stored at the first call; ``root`` belongs to that panel.
    Corrections for circle-months absent from it are written to
    ``<root>/unmatched_revisions``. Returns the whole corrected panel.
    """
    base_path, newest_path, store_path = (_table(root, n) for n in ("clean_panel", "newest_revisions", "panel"))
    if not table_exists(spark, base_path):
        write_clustered(panel, base_path, spec.period, spec.entity)
    base = spark.read.parquet(base_path)
    if not table_exists(spark, store_path):
        write_clustered(base.withColumn("revision_id", F.lit(None).cast("long")), store_path, spec.period, spec.entity)
    finish_overwrite(spark, store_path, spec.period)
    keys = [spec.entity, spec.date]
    write_table(rev_ops.dated_revisions(revisions, spec).join(base.select(*keys), keys, "left_anti"),
                _table(root, "unmatched_revisions"))
    given = rev_ops.latest_revisions(revisions, spec).join(base.select(*keys), keys, "left_semi")
    given = given.withColumn(spec.period, F.date_format(spec.date, "yyyy_MM"))
    if table_exists(spark, newest_path):
        finish_overwrite(spark, newest_path, spec.period)
        known = spark.read.parquet(newest_path).join(given.select(*keys), keys, "left_semi")
        given = rev_ops.newest(given.unionByName(known), keys).withColumn(
            spec.period, F.date_format(spec.date, "yyyy_MM"))
    months = [r[0] for r in given.select(spec.period).distinct().collect()]
    if months:
        upsert_by_month(given, newest_path, keys, spec.period)
        touched = base.where(F.col(spec.period).isin(months))
        newest = spark.read.parquet(newest_path).where(F.col(spec.period).isin(months))
        merged = rev_ops.apply_revisions(touched, newest, spec)
        overwrite_partitions(merged.select(*base.columns, "revision_id"), store_path, spec.period)
    return read_store(spark, root).select(*STORE_COLUMNS)
