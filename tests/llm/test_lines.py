import hashlib
import os
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from reliefcast.llm.lines import LINE_DEDUP_SQL, drop_shared_lines, line_dedup_report

BLANKS = " \t\n\x0b\x0c\r"
UPPER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows):
    """The texts that stay, from (id, text) rows with distinct ids."""
    split = {i: (text or "").split("\n") for i, text in rows}
    key = lambda line: line.strip(BLANKS).translate(UPPER)
    homes = defaultdict(set)
    for i, lines in split.items():
        for line in lines:
            homes[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 10 and len(homes[key(line)]) > 1 and i != min(homes[key(line)])
    return {i: "\n".join(x for x in lines if not gone(i, x)) for i, lines in split.items()}


ROWS = [
    (5, "A shared line here\nonly in five\n\tshared LINE again  "),
    (2, "  a SHARED line here\r\nshared line again\nshared line again"),
    (9, "a shared line here"),
    (3, None),
    (4, ""),
    (6, "short\nshort"),
    (7, "short\n\n\nÄ shared line here\nä shared line here"),
    (8, "ä shared line here\n"),
    (10, "\n".join(["one line over and over"] * 3000 + ["the end of a long text"])),
    (11, "one line over and over\nthe end of a long text!"),
]


def test_same_as_brute_force_with_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(4)
    kept = {r.doc_id: r.text or "" for r in drop_shared_lines(docs).collect()}
    assert kept == brute_force(ROWS)


def test_null_and_repeated_ids_and_clashing_columns(spark):
    rows = [(1, "a line that repeats", 1), (1, "a line that repeats", 2), (1, "its other version", 3),
            (None, "a line that repeats", 4), (2, "a line that repeats\nmore", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int").select(
        "*", F.lit(0).alias("lines"), F.lit("x").alias("h1"), F.lit("y").alias("a.b"), F.lit(3).alias("n"))
    out = drop_shared_lines(docs, counts=("n", "dropped"))
    assert out.columns == ["doc_id", "text", "id", "lines", "h1", "a.b", "n", "dropped"]
    found = {r.id: (r.doc_id, r.text, r.n, r.dropped) for r in out.collect()}
    assert found == {1: (1, "a line that repeats", 1, 0), 2: (1, "a line that repeats", 1, 0),
                     3: (1, "its other version", 1, 0), 4: (None, "a line that repeats", 1, 0), 5: (2, "more", 2, 1)}


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_report_same_as_sql(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(data_dir, 'documents.parquet')}'")
    expected = sorted(con.execute(LINE_DEDUP_SQL).fetchall())
    found = sorted(map(tuple, line_dedup_report(spark, data_dir).collect()))
    assert found == expected
    assert sum(r[2] for r in found) > 0


def test_report_digest_of_a_null_text(spark, tmp_path):
    spark.createDataFrame([(1, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert [tuple(r) for r in line_dedup_report(spark, str(tmp_path)).collect()] == [
        (1, 1, 0, hashlib.sha256(b"").hexdigest())]
