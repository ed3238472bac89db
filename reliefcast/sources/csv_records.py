"""Split large CSV files into records in many tasks, line breaks inside quotes included.

Spark reads a file in blocks that start at any line, and only the text before a
line tells whether it lies inside quotes. So a first pass finds how each block
ends, whichever way it starts; chained in file order, this gives every block's
true start. A second pass cuts the blocks into records. Records that span
blocks are put together from their parts.
"""

from __future__ import annotations

import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The rest of a quoted field, up to its closing quote; two quotes stand for one.
_QUOTED = re.compile(r'(?:[^"]++|"")*+"')


def open_after(line: str, inside: bool) -> bool:
    """Whether a quoted field is still open at the end of ``line``; ``inside`` tells the same of its start.

    Only a quote at the start of a field opens one.
    """
    if '"' not in line:
        return inside
    at = 0
    while True:
        if inside or line.startswith('"', at):
            closed = _QUOTED.match(line, at + (not inside))
            if not closed:
                return True
            at, inside = closed.end(), False
        at = line.find(",", at) + 1
        if not at:
            return False


def _blocks(batches):
    """((file, start), lines) for each stretch of a block's lines, in order."""
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("file", "start", "line")))
        for block, lines in groupby(rows, key=lambda r: r[:2]):
            yield block, (r[2] for r in lines)


def _ends(batches):
    ends = {}
    for block, lines in _blocks(batches):
        a, b = ends.get(block, (False, True))
        for line in lines:
            if '"' in line:
                a, b = open_after(line, a), open_after(line, b)
        ends[block] = a, b
    rows = [(*block, *end) for block, end in ends.items()]
    yield pa.RecordBatch.from_pylist([dict(zip(("file", "start", "outside", "inside"), r)) for r in rows],
                                     pa.schema([("file", pa.int64()), ("start", pa.int64()), ("outside", pa.bool_()),
                                                ("inside", pa.bool_())]))


def _cut(inside_at_start):
    """Records of each block. ``part`` is 0 for the end of an earlier block's record, 1 for one that goes on, or null."""
    schema = pa.schema([("file", pa.int64()), ("start", pa.int64()), ("part", pa.int32()), ("header", pa.bool_()),
                        ("record", pa.string())])

    def run(batches):
        block, held, part, inside, header, out = None, [], None, False, False, []

        def emit(part):
            out.append((*block, part, header, "\n".join(held)))

        for now, lines in _blocks(batches):
            if now != block:
                if held:
                    emit(1 if part is None else part)
                block, held, inside = now, [], now in inside_at_start.value
                part, header = 0 if inside else None, now[1] == 0
            for line in lines:
                held.append(line)
                inside = open_after(line, inside)
                if not inside:
                    emit(part)
                    held, part, header = [], None, False
            if len(out) >= 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out.clear()
        if held:
            emit(1 if part is None else part)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return run


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of every CSV record below ``path`` but each file's first, its header. Empty lines are left out.

    The driver keeps one flag for each block that starts inside quotes.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"))
    ends = lines.mapInArrow(_ends, "file long, start long, outside boolean, inside boolean").collect()
    starts_inside, file, inside = set(), None, False
    for e in sorted(ends):
        inside = inside and e.file == file
        if inside:
            starts_inside.add((e.file, e.start))
        file, inside = e.file, e.inside if inside else e.outside
    cut = lines.mapInArrow(_cut(spark.sparkContext.broadcast(starts_inside)),
                           "file long, start long, part int, header boolean, record string")
    whole = cut.where("part is null").select("header", "record")
    if starts_inside:
        # A part that goes on begins a record; the ends that follow it belong to it.
        in_file = Window.partitionBy("file").orderBy("start", "part")
        parts = cut.where("part is not null").withColumn("n", F.sum("part").over(in_file))
        texts = F.array_sort(F.collect_list(F.struct("start", "part", "record")))
        whole = whole.unionByName(parts.groupBy("file", "n").agg(
            F.max("header").alias("header"), F.array_join(F.transform(texts, lambda p: p["record"]), "\n").alias("record"))
                                 .select("header", "record"))
    else:
        whole = cut.select("header", "record")
    return whole.where("not header").select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")
