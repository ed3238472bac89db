"""Keep the clean panel current as raw circle-month records land.

Every record is cleaned on arrival. The stream is grouped by circle-month and
keeps the smallest and largest cleaned row (``min``/``max`` over a struct of
all cleaned columns) and the record count: an identical copy changes
neither, a differing repeat makes them differ, whichever batch it lands in.
So the result equals the batch clean panel regardless of arrival order or
batch boundaries. Each micro-batch upserts its changed circle-months into the
clean table (or deletes them once they conflict) and rewrites the quarantine
of the months it touched from a landing table of all cleaned records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcast.functions.scalars import period_key
from reliefcast.operators.clean import clean_rows
from reliefcast.sources.tables import ensure_checkpoint_dir, finish_overwrite, overwrite_partitions, write_table
from reliefcast.spec import DEFAULT_SPEC, PanelSpec
from reliefcast.streaming.sink import parquet_stream, upsert_by_month

OUTPUT_COLUMNS = ["object_id", "district", "timeperiod", "date", "mean_rain", "sum_rain", "inundation_pct",
                  "rc_area", "sum_population", "population_density", "Population_affected_Total",
                  "affected_population", "kits_required"]


def panel_state(cleaned: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per circle-month: smallest and largest cleaned row and the record count."""
    row = F.struct(*[F.col(c) for c in cleaned.columns])
    return cleaned.groupBy(spec.entity, spec.date).agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.count(F.lit(1)).alias("_records"))


def run_clean_panel_stream(spark: SparkSession, source: str, root: str, spec: PanelSpec = DEFAULT_SPEC,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Run the stream over the raw Parquet files at ``source``; return the clean table.

    ``root`` holds the query checkpoint, the landing table of cleaned records
    (one folder per batch id, so a replayed batch overwrites its own records),
    the clean table and the quarantine table. With ``available_now`` the
    stream processes what is there and the clean table is returned; otherwise
    the running query is returned.
    """
    ensure_checkpoint_dir(spark)
    clean_path = os.path.join(root, "clean_panel")
    landing = os.path.join(root, "landing")
    quarantine = os.path.join(root, "quarantine")
    stream = parquet_stream(spark, source, max_files_per_trigger)
    cleaned = clean_rows(stream, spec)
    columns = cleaned.columns
    key = [spec.entity, spec.date]

    def fold(batch: DataFrame, batch_id: int) -> None:
        records = batch.withColumn("_month", period_key(F.col(spec.date)))
        write_table(records, os.path.join(landing, f"_batch={batch_id}"), "_month")
        touched = spark.read.parquet(os.path.join(landing, f"_batch={batch_id}")).select(*key, "_month").distinct()
        months = [r[0] for r in touched.select("_month").distinct().collect()]
        if not months:
            return
        landed = spark.read.parquet(landing).where(F.col("_month").isin(months)).drop("_batch")
        # every record ever landed for the touched circle-months, whichever batch brought it
        history = landed.join(touched.select(*key), key, "left_semi").select(*columns)
        state = panel_state(history, spec)
        # A conflicting circle-month stays in the table as a tombstone
        # (_live false), so its month is rewritten even if no live row is left.
        rows = (state.select(*[F.col(f"_lo.{c}").alias(c) for c in columns],
                             F.col("_lo").eqNullSafe(F.col("_hi")).alias("_live"))
                .withColumn("_month", period_key(F.col(spec.date))).checkpoint())
        finish_overwrite(spark, quarantine, "_month")
        upsert_by_month(rows, clean_path, key, "_month")
        dead = (spark.read.parquet(clean_path).where(F.col("_month").isin(months) & ~F.col("_live"))
                .select(*key))
        aside = landed.join(dead, key, "left_semi")
        overwrite_partitions(aside, quarantine, "_month")

    writer = (cleaned.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint"))
              .foreachBatch(fold))
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return spark.read.parquet(clean_path).where(F.col("_live")).select(*OUTPUT_COLUMNS)
    return writer.trigger(processingTime="1 minute").start()
