import random

from pyspark.sql import functions as F

from reliefcast.functions.quantiles import grouped_quantiles, rank_selected_quantiles
from reliefcast.functions.ranking import with_global_position


def _rows(seed=7):
    rng = random.Random(seed)
    rows = []
    for _ in range(3000):  # one hot group holding most rows, with many ties
        rows.append(("hot", float(rng.randint(0, 50)), rng.random() * 100))
    for g in range(40):
        for _ in range(rng.randint(1, 6)):
            rows.append((f"g{g:02d}", float(rng.randint(-5, 5)), rng.gauss(0, 3)))
    rows.append(("nulls", None, float("nan")))
    rows.append(("nulls", 1.0, None))
    return rows


def test_rank_selected_quantiles_equal_percentile(spark):
    df = spark.createDataFrame(_rows(), "g string, a double, b double")
    for q in (0.0, 0.1, 0.5, 0.9, 1.0):
        exact = {r["g"]: (r["a"], r["b"]) for r in grouped_quantiles(df, ["g"], ["a", "b"], q).collect()}
        ranked = {r["g"]: (r["a"], r["b"]) for r in
                  grouped_quantiles(df, ["g"], ["a", "b"], q, skewed=True, partitions=13).collect()}
        assert set(exact) == set(ranked)
        for g in exact:
            for x, y in zip(exact[g], ranked[g]):
                assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(x)), (q, g, x, y)


def test_brackets_hold_the_ranks_of_large_groups(spark):
    """Many ties, few distinct values, infinite values, a null group and all levels at once, in groups that are bracketed."""
    rng = random.Random(11)
    draws = {"ties": lambda: float(rng.choice([0, 0, 0, 0, 0, 0, 0, 0, 0, rng.randint(1, 9)])), "even": rng.random,
             None: lambda: rng.gauss(0, 1) ** 9, "edge": lambda: rng.choice([float("-inf"), 1.0, float("inf")]),
             "small": lambda: float(rng.randint(0, 3))}
    rows = [(g, draw(), None if i % 5 == 0 else draw()) for g, draw in draws.items() for i in range(7 if g == "small" else 9000)]
    df = spark.createDataFrame(rows, "g string, a double, b double").repartition(5)
    levels = [0.0, 0.003, 0.25, 0.5, 0.9, 0.9999, 1.0]
    found = {(r["g"], r["column"], r["level"]): r["value"] for r in rank_selected_quantiles(df, ["g"], ["a", "b"], levels).collect()}
    for g in draws:
        for column, place in (("a", 1), ("b", 2)):
            values = sorted(r[place] for r in rows if r[0] == g and r[place] is not None)
            for q in levels:
                at = q * (len(values) - 1)
                low, high = values[int(at)], values[min(int(at) + 1, len(values) - 1)]
                expected = low if low == high or at == int(at) else low + (at - int(at)) * (high - low)
                got = found[g, column, q]
                assert got == expected or abs(got - expected) <= 1e-9 * max(1.0, abs(expected)), (g, column, q)


def test_whole_table_quantiles_in_long_form(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10]], "v double")
    got = {r["level"]: r["value"] for r in rank_selected_quantiles(df, [], ["v"], [0.9, 0.25, 0.5]).collect()}
    assert abs(got[0.9] - 7.9) < 1e-12 and abs(got[0.25] - 1.75) < 1e-12 and abs(got[0.5] - 2.5) < 1e-12


def test_global_position_matches_a_sort(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c"]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, id long")
    pos = with_global_position(df, ["k", "id"], partitions=7)
    got = [(r["k"], r["id"]) for r in pos.orderBy("_position").collect()]
    assert got == sorted(rows)
    assert sorted(r["_position"] for r in pos.collect()) == list(range(500))
    assert pos.agg(F.count_distinct("_position")).first()[0] == 500


def test_positions_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "v int")
    assert with_global_position(empty, ["v"], "at").collect() == []
