"""CSV deliveries read in small blocks, so that records and quoted fields span them."""

import csv
import random

import pytest

from reliefcast.sources.tables import read_raw_csv


@pytest.fixture()
def small_blocks(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_survive_any_block_border(spark, scratch, small_blocks, line_end):
    rng = random.Random(8)
    notes = ["plain", "", 'a "quoted" word', "two\nlines", '",\n"', "x" * 900 + "\n" + "y" * 900, "é,\n\n;", " edge ", '"']
    expected = []
    for name in ("one", "two"):
        rows = [(f"{name}-{i}", rng.choice(notes), rng.choice(notes)) for i in range(150)]
        with open(f"{scratch}/{name}.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator=line_end).writerows([("id", "note.1", "other"), *rows])
        expected += [tuple(v or None for v in r) for r in rows]
    got = read_raw_csv(spark, scratch)
    assert got.columns == ["id", "note.1", "other"] and got.rdd.getNumPartitions() > 10
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])


def test_stray_quotes_short_rows_and_empty_lines(spark, scratch, small_blocks):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write('a,b\n5" pipe,1\n\nonly\n"x, y",2')
    got = {tuple(r) for r in read_raw_csv(spark, scratch).collect()}
    assert got == {('5" pipe', "1"), ("only", None), ("x, y", "2")}
