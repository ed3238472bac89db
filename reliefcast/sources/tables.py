"""Reading the panel tables and writing stage tables.

Inputs are Parquet tables named after their content in one folder. Stage
outputs go to a shared folder: the one the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a fresh private folder, so that tests and single-machine runs work.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefcast.sources.csv_records import csv_records

# Raw input tables of the project, by name.
RAW_PANEL = "circle_months"
REVISIONS = "circle_revisions"
CENTROIDS = "district_centroids"
FORECASTS = "circle_forecasts"
MODEL_RUNS = "model_runs"
RUN_IMPORTANCES = "run_importances"
DELIVERIES = "kit_deliveries"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


#: Columns of the tables that reports can do without.
OPTIONAL_TABLES = {
    MODEL_RUNS: "model_run string, trained_at timestamp, MAE_kits double, RMSE_kits double, "
                "MAPE_positive_months_percent double, R2_all_rows double, positive_target_rows_in_test long, "
                "test_rows long, train_rows long, test_start_date string, test_end_date string, target_definition string",
    RUN_IMPORTANCES: "model_run string, feature string, importance double",
}


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but a table of :data:`OPTIONAL_TABLES` that doesn't exist yet reads as empty."""
    if path_exists(spark, os.path.join(data_dir, f"{name}.parquet")):
        return read_table(spark, data_dir, name)
    return spark.createDataFrame([], OPTIONAL_TABLES[name])


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw panel delivered as header CSV with an open schema.

    Every column is read as text, so unknown columns travel along and the
    cleaning rules decide what each value means. An empty field is null, quoted
    or not; all other text arrives unchanged, also over several lines. A
    missing path is an error. Files are read in blocks, so one large file keeps
    many tasks busy. All files have the columns of the first.
    """
    names = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path).columns
    fields = ", ".join(f"c{i} string" for i in range(len(names)))
    rows = csv_records(spark, path).select(F.from_csv("record", fields, {"escape": '"', "maxCharsPerColumn": "-1"}).alias("r"))
    values = [F.col(f"r.c{i}") for i in range(len(names))]
    return rows.select(*[F.when(c != "", c).alias(n) for c, n in zip(values, names)])


def write_csv(df: DataFrame, path: str) -> None:
    """Export a table as header CSV, replacing any earlier export."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def require_columns(df: DataFrame, required, what: str) -> None:
    """Fail naming every required column that ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing required columns: {', '.join(missing)}")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for stage tables under the session's shared checkpoint folder.

    The checkpoint folder comes from ``spark.checkpoint.dir`` or from one set
    on the SparkContext. A local-mode session without one gets a new private
    folder; a cluster session without one is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="reliefcast-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    return os.path.join(base, "reliefcast", *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    workspace(spark)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a stage table as Parquet, replacing any earlier one."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def write_clustered(df: DataFrame, path: str, partition_by: str, within: str, dynamic: bool = False) -> None:
    """Write a table partitioned by ``partition_by`` with few, large files.

    Rows are range-partitioned by (``partition_by``, ``within``) first, so
    each task holds a contiguous slice and writes one or two folders instead
    of one file per folder; a large folder value is still spread over many
    tasks. ``dynamic`` replaces only the folders present in ``df``.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = df.repartitionByRange(n, partition_by, within)
    if dynamic:
        overwrite_partitions(clustered, path, partition_by)
    else:
        write_table(clustered, path, partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for; survives a stop at any point.

    The rows are first written beside the table, as ``<path>_pending``, so
    ``df`` may read the table itself. A stop while partitions are being replaced
    is made good by :func:`finish_overwrite`, which every writer calls first.
    """
    write_table(df, f"{path}_pending", partition_by)
    finish_overwrite(df.sparkSession, path, partition_by)


def finish_overwrite(spark: SparkSession, path: str, partition_by: str) -> None:
    """Replace the partitions that a complete pending write has for ``path``, unless that was done."""
    pending, done = f"{path}_pending", f"{path}_pending/_APPLIED"
    if not table_exists(spark, pending) or path_exists(spark, done):
        return
    if any(name.endswith(".parquet") for name, _, _ in _files(spark, pending)):
        (spark.read.parquet(pending).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).parquet(path))
    fs, jpath = _file_system(spark, done)
    fs.create(jpath, True).close()


def read_stage(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read a stage table back, with its columns in the given order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return fs.exists(jpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table's first write was committed; a stopped one leaves a folder without this mark."""
    return path_exists(spark, f"{path}/_SUCCESS")


def _files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and modification time of every file at or below ``path``."""
    fs, jpath = _file_system(spark, path)
    out = []
    files = fs.listFiles(jpath, True) if fs.exists(jpath) else None
    while files is not None and files.hasNext():
        f = files.next()
        out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return out


def input_state(spark: SparkSession, *paths: str) -> str:
    """A text that changes whenever a file below ``paths`` is added, removed or rewritten."""
    found = sorted(f for path in paths for f in _files(spark, path))
    return hashlib.sha256(repr(found).encode()).hexdigest()[:16]


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a small record table as one JSON file, replacing any earlier one."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_json_record(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a record table written as JSON; a missing one reads as empty."""
    if not path_exists(spark, path):
        return empty_like(spark, schema)
    return spark.read.schema(schema).json(path)
