"""Keep the newest correction of every circle-month from a stream of messages.

The stream is grouped by circle-month and reduced with ``max`` over a struct
ordered by (revised_at, revision_id): the newest message wins, an exact
repeat changes nothing, and the result does not depend on arrival order or
batch boundaries. No watermark is set, because a late message of any age
still counts; the state holds one row per circle-month. Each micro-batch's
changed circle-months are upserted into a month-partitioned table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcast.functions.scalars import period_key, period_start
from reliefcast.operators.revisions import REVISION_COLUMNS, WINNER_ORDER
from reliefcast.spec import DEFAULT_SPEC, PanelSpec
from reliefcast.streaming.sink import parquet_stream, upsert_by_month

OUTPUT_COLUMNS = ["object_id", "date", *REVISION_COLUMNS]


def latest_revision_updates(stream: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Streaming aggregate: the winning message per circle-month."""
    keyed = stream.withColumn(spec.date, period_start(F.col(spec.period)))
    winner = F.max(F.struct(*[F.col(c) for c in WINNER_ORDER])).alias("_w")
    return (keyed.groupBy(spec.entity, spec.date).agg(winner)
            .select(spec.entity, spec.date, *[F.col(f"_w.{c}").alias(c) for c in REVISION_COLUMNS]))


def run_latest_revisions_stream(spark: SparkSession, source: str, root: str, spec: PanelSpec = DEFAULT_SPEC,
                                max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Run the stream over the Parquet files at ``source`` and return the sink table.

    ``root`` holds the query checkpoint (``checkpoint``) and the sink
    (``latest_revisions``). Restarting with the same root resumes where the
    last committed batch ended.
    """
    sink = os.path.join(root, "latest_revisions")
    stream = parquet_stream(spark, source, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_month", period_key(F.col(spec.date))).persist()
        try:
            upsert_by_month(rows, sink, [spec.entity, spec.date], "_month")
        finally:
            rows.unpersist()

    writer = (latest_revision_updates(stream, spec).writeStream.outputMode("update")
              .option("checkpointLocation", os.path.join(root, "checkpoint"))
              .foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if not available_now:
        return query
    query.awaitTermination()
    return spark.read.parquet(sink).select(*OUTPUT_COLUMNS)
