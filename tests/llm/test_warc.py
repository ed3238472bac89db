import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from reliefcast.llm.warc import archive_records, archived_pages, normalise, read_archives, records_of, write_archives

SCHEMA = "page_id long, url string, html string"
SAME = "the same page, " * 10


def pages():
    rng = random.Random(3)
    rows = [(i, f"http://example.org/{i}", f"<p>{i} " + "x" * rng.randrange(300)) for i in range(40)]
    return rows + [(50, "http://example.org/a", SAME), (49, None, SAME), (51, "http://example.org/b", SAME),
                   (60, "http://example.org/short", "short"), (61, "http://example.org/short", "short"), (62, "u\r\nX: y", None),
                   (63, "http://example.org/empty", ""), (64, "http://example.org/ends", "WARC/1.1\r\n\r\n\r\n\r\nend\0\r\n" * 9),
                   (65, "http://example.org/wide", "漢字é" * 200_000),
                   (66, "http://example.org/noise", "".join(chr(rng.randrange(32, 50_000)) for _ in range(300_000)))]


def expected(rows):
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html, i)
    out = []
    for i, _, html in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != i
        out.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                    first[html] if again else None))
    return sorted(out)


def test_round_trip_of_every_page(spark, tmp_path):
    rows = pages()
    spark.createDataFrame(rows, SCHEMA).withColumn("body", F.lit(1)).withColumn("digest", F.lit("")).repartition(
        3).write.parquet(str(tmp_path / "pages.parquet"))
    found = archived_pages(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_each_record_is_a_member_of_its_own(spark, tmp_path):
    rows = pages()
    write_archives(archive_records(spark.createDataFrame(rows, SCHEMA).coalesce(1)), f"{tmp_path}/whole", per_file=20)
    index = normalise(spark, f"{tmp_path}/whole", str(tmp_path)).collect()
    assert len(index) == len(rows)
    texts = dict((i, html or "") for i, _, html in rows)
    for place in index:
        data = open(place.path.removeprefix("file:"), "rb").read()
        record = zlib.decompress(data[place.offset:place.offset + place.length], 31)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
    # Whole archives can also be read from start to end by any gzip reader.
    whole = b"".join(gzip.decompress(open(p, "rb").read()) for p in {x.path.removeprefix("file:") for x in index})
    assert whole.count(b"WARC-Record-ID") == len(rows)
    read = read_archives(spark, str(tmp_path)).where("record_type = 'response'").collect()
    assert all(bytes(r.payload).decode() == texts[r.page] for r in read)


def test_empty_table_and_rows_without_id(spark, tmp_path):
    for name, rows in (("none", []), ("odd", [(None, "u", "x"), (1, "u", "x"), (1, "u", "x")])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/pages.parquet")
    assert archived_pages(spark, f"{tmp_path}/none").collect() == []
    assert [r.page_id for r in archived_pages(spark, f"{tmp_path}/odd").collect()] == [1, 1]


def test_stream_of_several_members_and_a_cut_one():
    records = [b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (n, b"y" * n) for n in (0, 5, 3_000_000)]
    assert list(records_of(gzip.compress(records[0] + records[1]) + b"\0\0" + gzip.compress(records[2]))) == records
    with pytest.raises(ValueError, match="inside a record"):
        list(records_of(gzip.compress(records[1][:-3])))
