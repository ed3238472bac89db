"""An upsert sink for micro-batches: a month-partitioned Parquet table.

Each micro-batch carries the current value of every key it changed. The
months those keys fall in are read back (partition pruning), the changed keys
replaced, and only those months rewritten with dynamic partition overwrite.
The merged rows are written beside the table first, because the batch
overwrites files it has just read, and a stop in between must not lose a
month. Replaying a batch after a failure writes the same rows again,
so with the query's checkpoint the sink holds every message exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefcast.sources.tables import finish_overwrite, overwrite_partitions, table_exists, write_table


def upsert_by_month(updates: DataFrame, path: str, keys, month_col: str) -> None:
    """Replace ``updates``' keys in the table at ``path``, inserting new ones.

    ``updates`` carries ``month_col``; every other column is the stored row.
    """
    spark = updates.sparkSession
    finish_overwrite(spark, path, month_col)
    keys = list(keys)
    touched_rows = updates.select(*keys, month_col)
    months = [r[0] for r in touched_rows.select(month_col).distinct().collect()]
    if not months:
        return
    if not table_exists(spark, path):
        write_table(updates, path, month_col)
        return
    stored = spark.read.parquet(path).where(F.col(month_col).isin(months))
    kept = stored.join(touched_rows.select(*keys).distinct(), keys, "left_anti")
    merged = kept.unionByName(updates.select(*stored.columns))
    overwrite_partitions(merged, path, month_col)


def parquet_stream(spark, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet table at ``path`` (a folder or one file).

    The schema is taken from the files present; a one-file table is read as
    its folder filtered to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)
