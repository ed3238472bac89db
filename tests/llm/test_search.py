import math
import random

from pyspark.sql import functions as F

from reliefcast.llm.search import embedding_neighbours, nearest


def brute_force(rows, k=20, asks=lambda i: i % 20 == 0):
    out = []
    for q, v in rows:
        if asks(q):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def vectors(n, size, most, seed):
    rng = random.Random(seed)
    return [(i, [rng.randint(-most, most) for _ in range(size)]) for i in range(n)]


def test_same_as_scoring_all(spark):
    # Small components make many ties; blocks smaller than the table make the merge matter.
    for rows in (vectors(700, 16, 3, 1), vectors(300, 5, 60, 2), [(i, [i % 3, 0]) for i in range(100)]):
        table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
        found = nearest(table, F.col("vec_id") % 20 == 0, block=130)
        assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_large_components_stay_exact(spark):
    rows = vectors(60, 4, 10 ** 8, 3)
    found = nearest(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_query_on_odd_embeddings(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(50)]
    odd = [(60, None), (61, [0.5, None]), (80, [math.nan] * 8), (100, [math.inf] * 8), (None, [0.1] * 8)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("id", F.lit(1)).withColumn(
        "asks", F.lit(None).cast("boolean")).write.parquet(str(tmp_path / "embeddings.parquet"))
    stored = spark.read.parquet(str(tmp_path / "embeddings.parquet")).where("vec_id < 50").collect()
    whole = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in stored]
    found = embedding_neighbours(spark, str(tmp_path))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(whole)


def test_few_or_no_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asks = F.col("vec_id") % 20 == 0
    assert nearest(table([]), asks).collect() == []
    assert nearest(table([(0, [1])]), asks).collect() == []
    assert [tuple(r) for r in nearest(table([(0, [1]), (7, [-2])]), asks).collect()] == [(0, 1, 7, -2)]
