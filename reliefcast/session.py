"""A SparkSession configured for the forecast jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (coalescing small shuffles,
# splitting skewed join partitions), UTC dates and exact type handling.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Fall back from whole-stage code generation when a generated method
    # is too large for the JVM to compile (wide cleaning projections).
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None, app_name: str = "reliefcast",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`JOB_SETTINGS` applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**JOB_SETTINGS, **(extra or {})}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()
