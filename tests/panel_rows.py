"""Small hand-built panels for exact cases; the values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import types as T

from reliefcast.spec import PanelSpec

# One driver keeps the cases readable; the spec makes the driver list configurable.
SMALL_SPEC = PanelSpec(drivers=("mean_rain",))

RAW_SCHEMA = T.StructType([
    T.StructField("object_id", T.StringType()), T.StructField("district", T.StringType()),
    T.StructField("timeperiod", T.StringType()), T.StructField("mean_rain", T.StringType()),
    T.StructField("rc_area", T.DoubleType()), T.StructField("sum_population", T.DoubleType()),
    T.StructField("Population_affected_Total", T.StringType()),
])

# Entities A-D over two districts; B's affected count is missing, A has a
# junk rain reading and a negative affected count, D stopped reporting early.
CASE_ROWS = [
    ("A", " north ", "2023_06", "10", 2.0, 100.0, "11"),
    ("A", "north", "2024_06", "20", 2.0, 100.0, "5"),
    ("A", "north", "2025_04", "abc", 2.0, 100.0, "-3"),
    ("A", "north", "2025_05", "6", 2.0, 100.0, "26"),
    ("B", "NORTH", "2025_04", "4", 0.0, 100.0, None),
    ("B", "NORTH", "2025_05", "8", 0.0, 100.0, "1"),
    ("C", "south", "2025_03", "2", 5.0, 100.0, "50"),
    ("D", "NORTH", "2024_06", "40", 4.0, 100.0, "0"),
]


def case_panel(spark):
    return spark.createDataFrame(CASE_ROWS, RAW_SCHEMA)


def centroids(spark):
    return spark.createDataFrame([("NORTH", 26.0, 91.0)], "district string, latitude double, longitude double")
