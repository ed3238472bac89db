"""Web pages as WARC archives: written by Spark, made seekable record by record, and read back.

Spark's text writer can only compress a whole file as one stream, in which no
record can be read without all before it. :func:`normalise` turns such files
into archives with a gzip member for every record and an index of their places.
"""

from __future__ import annotations

import hashlib
import zlib
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import new_folder, read_table

_BREAK = "\r\n"
#: Bytes that are inflated at a time.
_STEP = 1 << 20
RECORD = pa.schema([("page", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64())])


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                    least_bytes: int = 100) -> DataFrame:
    """One WARC record per page, as text without its final line breaks, in the column ``value``.

    Of pages with equal bodies of at least ``least_bytes`` bytes, the one with
    the smallest id is a ``response`` and the others are ``revisit`` records that
    refer to it and have no body; smaller ones are all responses. A null body
    counts as empty and a null URL as ``about:blank``. Pages without an id are
    left out. Other columns are ignored.
    """
    page = pages.select(F.col(f"`{id_col}`").cast("long").alias("page"),
                        F.coalesce(F.col(f"`{url_col}`"), F.lit("about:blank")).alias("url"),
                        F.coalesce(F.col(f"`{body_col}`"), F.lit("")).alias("body")).where("page is not null")
    page = page.select("*", F.sha2(F.col("body").cast("binary"), 256).alias("digest"),
                       F.octet_length("body").cast("long").alias("bytes"))
    # Bodies stay out of the search for equal ones; only groups of several travel to the join.
    first = (page.where(F.col("bytes") >= least_bytes).groupBy("digest")
             .agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    page = page.join(first, "digest", "left")
    again = F.coalesce(F.col("page") != F.col("first"), F.lit(False))
    header = F.concat_ws(
        _BREAK, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page", F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", " ")),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.concat(F.lit("Payload-Length: "), "bytes"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first", F.lit(">"))),
        F.concat(F.lit("Content-Length: "), F.when(again, 0).otherwise(F.col("bytes"))))
    return page.select(F.concat(header, F.lit(2 * _BREAK), F.when(again, "").otherwise(F.col("body"))).alias("value"))


def write_archives(records: DataFrame, path: str, per_file: int = 5000) -> None:
    """Write records as WARC files that are compressed as a whole, of at most ``per_file`` records each."""
    (records.write.option("compression", "gzip").option("lineSep", 2 * _BREAK)
     .option("maxRecordsPerFile", per_file).text(path))


def _header(data: bytes | bytearray, at: int) -> tuple[dict[str, str], int] | None:
    """The fields of the record at ``at`` and where its content begins, if the header is complete."""
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return None
    lines = bytes(data[at:end]).decode().split(_BREAK)
    return dict(line.split(": ", 1) for line in lines[1:]), end + 4


def _inflated(archive: bytes):
    """The contents of a gzip file, about a megabyte at a time; it may have several members."""
    inflater, at = zlib.decompressobj(31), 0
    rest = out = b""
    while rest or out or at < len(archive):
        if not rest:
            rest, at = archive[at:at + _STEP], at + _STEP
        if inflater.eof:
            rest = rest.lstrip(b"\0")  # padding between members
            if not rest:
                out = b""
                continue
            inflater = zlib.decompressobj(31)
        out = inflater.decompress(rest, _STEP)
        yield out
        rest = inflater.unused_data if inflater.eof else inflater.unconsumed_tail


def records_of(archive: bytes):
    """Inflate an archive once and give each record's bytes as soon as they are complete."""
    held = bytearray()
    for part in _inflated(archive):
        held += part
        place = 0
        while (found := _header(held, place)) is not None:
            fields, start = found
            end = start + int(fields["Content-Length"]) + 4
            if end > len(held):
                break
            yield bytes(held[place:end])
            place = end
        del held[:place]
    if held:
        raise ValueError(f"the archive ends inside a record, after {len(held)} bytes of it")


def member(record: bytes) -> bytes:
    """A record as a gzip member of its own."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def members(archive: bytes):
    """(offset, length, content) of every gzip member of an archive, in order; padding between them is skipped."""
    at = 0
    while at < len(archive):
        inflater, size, content = zlib.decompressobj(31), 0, []
        while not inflater.eof:
            part = archive[at + size:at + size + (1 << 16)]
            if not part:
                raise ValueError(f"the archive ends inside the member at {at}")
            content.append(inflater.decompress(part))
            size += len(part)
        size -= len(inflater.unused_data)
        yield at, size, b"".join(content)
        at += size
        while archive[at:at + 1] == b"\0":
            at += 1


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every archive in ``source`` with one gzip member per record, and index the members.

    Writes the archives to ``target``/archives, one in each folder there, and
    the index to ``target``/index. Returns the index: ``path``, ``offset`` and
    ``length`` of every member.
    """
    def rewrite(batches):
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                archive = int.from_bytes(hashlib.sha256(name.encode()).digest()[:7])
                for at, record in enumerate(records_of(content.as_py())):
                    # A member ends with the highest byte of its size, which is 0 below 16 MB. The writer ends each
                    # value with a zero byte, so that one is left to it; after a larger record it is padding.
                    packed = member(record)
                    yield pa.RecordBatch.from_pydict({"archive": pa.array([archive], pa.int64()), "at": pa.array([at], pa.int64()),
                                                      "member": pa.array([packed.removesuffix(b"\0")], pa.binary())})

    files = spark.read.format("binaryFile").load(source).select("path", "content")
    (files.mapInArrow(rewrite, "archive long, at long, member binary").sortWithinPartitions("archive", "at")
     .select("archive", F.col("member").cast("string").alias("value"))
     .write.partitionBy("archive").option("lineSep", "\0").text(f"{target}/archives"))

    def places(batches):
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                found = [(at, size) for at, size, _ in members(content.as_py())]
                yield pa.RecordBatch.from_pydict({"path": [name] * len(found), "offset": [x[0] for x in found],
                                                  "length": [x[1] for x in found]})

    written = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{target}/archives")
    written.select("path", "content").mapInArrow(places, "path string, offset long, length long").write.parquet(
        f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def read_archives(spark: SparkSession, target: str) -> DataFrame:
    """All records of normalised archives, member by member; single ones can be read by the index instead.

    A response's digest and length are those of the payload read; a revisit
    has no payload and gives what its header says. A payload that doesn't match
    its header is an error.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{target}/archives")

    def read(batches):
        for batch in batches:
            for content in batch.column("content"):
                found = members(content.as_py())
                while rows := [_record(record) for _, _, record in islice(found, 500)]:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    return files.select("content").mapInArrow(
        read, "page long, url string, record_type string, payload binary, payload_digest string, payload_bytes long, refers_to long")


def _record(data: bytes) -> dict:
    fields, start = _header(data, 0)
    body = data[start:start + int(fields["Content-Length"])]
    response = fields["WARC-Type"] == "response"
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["Payload-Length"])
    if response and (hashlib.sha256(body).hexdigest(), len(body)) != (digest, size):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
    return {"page": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload": body if response else None, "payload_digest": digest, "payload_bytes": size,
            "refers_to": page("WARC-Refers-To")}


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and report every record as it is read back."""
    folder = new_folder(spark, "warc")
    write_archives(archive_records(read_table(spark, data_dir, "pages")), f"{folder}/whole")
    normalise(spark, f"{folder}/whole", folder)
    return read_archives(spark, folder).select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest",
                                               "record_type", "refers_to")
