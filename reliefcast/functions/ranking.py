"""A 0-based position of every row in a total order, without a global window.

A window ordered over the whole table runs in one task. Instead, rows are
range-partitioned by the order, sorted within each partition and numbered
there; the per-partition row counts (one small number per partition) turn
those local numbers into global positions. The numbered rows are
checkpointed, so a recomputed task cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefcast.sources.tables import ensure_checkpoint_dir


def with_global_position(df: DataFrame, order_cols, name: str = "_position",
                         partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 0-based position in ascending ``order_cols`` order.

    Ties keep an arbitrary but fixed order; pass a unique key last for a
    deterministic result.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = list(order_cols)
    numbered = (df.repartitionByRange(partitions, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_pid").cast("long"), 33))
                .checkpoint())
    sizes = numbered.groupBy("_pid").count().collect()
    offset, running = {}, 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offset[row["_pid"]] = running
        running += row["count"]
    # An empty table has no offsets; one made-up entry gives the map its type.
    offsets = F.create_map(*[F.lit(x) for pid, off in (offset or {-1: 0}).items() for x in (pid, off)])
    return (numbered.withColumn(name, (F.coalesce(offsets[F.col("_pid")], F.lit(0)) + F.col("_local"))
                                .cast("long"))
            .drop("_pid", "_local"))
