import random

from pyspark.sql import functions as F

from reliefcast.llm.sharding import extendible_shards


def shards_of(rows):
    found = {}
    for r in rows:
        found.setdefault(r.shard, []).append(r.n_bytes)
    return found


def test_only_oversized_shards_split(spark):
    rng = random.Random(1)
    rows = [(i, "é" * rng.choice([0, 3, 50, 400])) for i in range(900)] + [(900, "x" * 9000), (901, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit(1)).repartition(4)
    out = extendible_shards(docs, 5000).collect()
    assert {r.doc_id: r.n_bytes for r in out} == {i: len((t or "").encode()) for i, t in rows}
    shards = shards_of(out)
    assert all(sum(sizes) <= 5000 or len(sizes) == 1 for sizes in shards.values())
    for shard in shards:
        assert not any(shard[:n] in shards for n in range(len(shard)))  # a directory: no prefix of another
        if shard:  # its parent had to split
            assert sum(sum(sizes) for s, sizes in shards.items() if s.startswith(shard[:-1])) > 5000


def test_one_shard_when_all_fits(spark):
    docs = spark.createDataFrame([(1, "a"), (None, "b"), (1, "a"), (2, None)], "doc_id long, text string")
    assert shards_of(extendible_shards(docs, 100).collect()).keys() == {""}
    assert extendible_shards(docs.limit(0), 100).collect() == []


def test_equal_rows_stay_together(spark):
    docs = spark.createDataFrame([(1, "abc")] * 10 + [(2, "abc")], "doc_id long, text string")
    out = extendible_shards(docs, 6).collect()
    assert len(out) == 11 and len({r.shard for r in out if r.doc_id == 1}) == 1
    assert len({r.shard for r in out}) == 2


def test_equals_a_directory_split_step_by_step(spark):
    rng = random.Random(4)
    rows = [(i, "x" * rng.choice([1, 9, 70, 600])) for i in range(700)] + [(1, "again")] * 3 + [(800, "y" * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bits = [(format(r.h & (1 << 64) - 1, "064b"), r.doc_id, r.n)
            for r in docs.select("doc_id", F.xxhash64("doc_id", "text").alias("h"), F.length("text").alias("n")).collect()]
    for limit in (60, 1000, 10**6):
        directory, open_ = {}, [""]
        while open_:
            shard = open_.pop()
            inside = [b for b in bits if b[0].startswith(shard)]
            if len(inside) < 2 or sum(n for _, _, n in inside) <= limit or len(shard) == 64:
                directory[shard] = inside
            else:
                open_ += [shard + "0", shard + "1"]
        expected = sorted((i, n, shard) for shard, inside in directory.items() for _, i, n in inside)
        assert sorted(tuple(r) for r in extendible_shards(docs, limit).collect()) == expected
