"""Each query against DuckDB SQL that states its result, on the small and odd-row tables."""

import os

import pytest

from compare import compare
from reliefcast.plans import queries
from reliefcast.plans.oracle_sql import oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    problems = compare(getattr(queries, name)(spark, d), d, SQL[name])
    assert not problems, problems
