"""Working tables that jobs write to the cluster's shared folder and read back."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reliefcast.sources.tables import workspace


def new_folder(spark: SparkSession, what: str) -> str:
    """A folder of its own for one run of one job; it goes when the application ends."""
    path = workspace(spark, "corpus", f"{what}-{uuid.uuid4().hex}")
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(jpath)
    fs.deleteOnExit(jpath)
    return path


def lasting_folder(spark: SparkSession, what: str) -> str:
    """A new folder for results that stay when the application ends.

    It lies in the folder that ``spark.reliefcast.output.dir`` names, or else in
    the shared one. Each run gets its own; nothing is replaced.
    """
    name, root = f"{what}-{uuid.uuid4().hex}", spark.conf.get("spark.reliefcast.output.dir", None)
    return f"{root}/{name}" if root else workspace(spark, "results", name)


def stored(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps start from the written rows: they don't repeat the work, and a
    lost executor costs only the tasks it was running.
    """
    path = new_folder(df.sparkSession, what) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, after :func:`share_package`."""
    share_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where this process did.

    Without it, a session started in another folder can't run the package's
    functions. On a cluster the package has to be installed on the executors.
    Workers also give the memory of large arrays back once they are done with
    them, since Spark keeps idle workers for later stages.
    """
    for name, size in (("MALLOC_MMAP_THRESHOLD_", 4 << 20), ("MALLOC_TRIM_THRESHOLD_", 16 << 20)):
        spark.sparkContext.environment.setdefault(name, str(size))
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
