import os

import pytest
from pyspark.sql import functions as F

from reliefcast.functions.scalars import period_start
from reliefcast.plans import queries


def _rank_band(values, v):
    """Positions (0-based) that value ``v`` occupies in the ascending ``values``."""
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v) - 1
    return lo, hi


def test_approximate_quartiles_lie_within_their_rank_bands(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = {r["measure"]: r for r in queries.describe_measures_approx(spark, d).collect()}
    exact = {r["measure"]: r for r in queries.describe_measures(spark, d).collect()}
    table = queries._training(spark, d)
    for m, r in rows.items():
        values = sorted(float(x[0]) for x in table.select(m).collect())
        n = len(values)
        assert r["count"] == exact[m]["count"] == n
        assert r["min"] <= r["p25"] <= r["p50"] <= r["p75"] <= r["max"]
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo, hi = _rank_band(values, r[col])
            assert lo - 0.01 * n <= q * (n - 1) <= hi + 0.01 * n, (m, col)


def test_malformed_period_text_stops_the_job_and_names_it(spark):
    df = spark.createDataFrame([("2024_06",), ("June 2024",)], "timeperiod string")
    with pytest.raises(Exception) as e:
        df.select(period_start(F.col("timeperiod"))).collect()
    assert "June 2024" in str(e.value)


def test_one_digit_months_and_hyphens_parse_alike(spark):
    df = spark.createDataFrame([("2021_06",), ("2021-06",), ("2021_6",), ("2021-6",)], "timeperiod string")
    got = {str(r[0]) for r in df.select(period_start(F.col("timeperiod"))).collect()}
    assert got == {"2021-06-01"}
