import os
import random

import pytest
from reliefcast.plans import queries


@pytest.fixture(scope="module")
def cycle(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    paths = queries._trained_cycle(spark, d)
    return d, paths


def test_metrics_record_obeys_its_laws(spark, cycle):
    d, paths = cycle
    m = queries.train_demand_model(spark, d).first()
    assert m["MAE_kits"] >= 0 and m["RMSE_kits"] >= m["MAE_kits"] and m["R2_all_rows"] <= 1
    assert m["test_rows"] > 0 and m["train_rows"] > 0
    assert m["test_start_date"] >= "2025-01-01"
    assert m["target_definition"] == "kits_required = ceil(Population_affected_Total / 5)"
