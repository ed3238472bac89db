"""Deal documents into shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import read_table, stored

#: Bits looked ahead of the average depth in the first step, and of the oversized shards in later ones.
FIRST, AHEAD = 2, 5


def extendible_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8, null counts 0), and ``shard``.

    A shard is a prefix of the hash bits of its rows, written as text. The
    directory starts with one shard, the empty prefix; only a shard over
    ``max_bytes`` splits, on its next bit. A document larger than that gets a
    shard of its own. Rows are hashed by id and text, so null and repeated ids
    spread like others; only rows equal in both can't be split.

    A step sums several levels of the directory from counts of short hash
    ranges, and later steps see only the rows of shards that are still too
    large. So the number of jobs doesn't grow with the number of shards. The
    directory is joined by its hash ranges and never sent whole to a task.
    """
    h = F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    left = stored(docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0))
                              .cast("long").alias("n_bytes"), h.alias("h")), "hashes")
    total = left.agg(F.sum("n_bytes")).first()[0] or 0
    depth, top = 0, min(60, math.ceil(math.log2(max(total / max_bytes, 1))) + FIRST)
    done = []
    while True:
        left = left.withColumn("cell", F.shiftrightunsigned("h", 64 - top))
        cells = stored(left.groupBy("cell").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n")), "cells")
        directory = _directory(cells, depth, top, max_bytes)
        placed = left.join(directory.hint("merge"), "cell", "left")
        shard = F.substring(F.lpad(F.bin("h"), 64, "0"), F.lit(1), F.col("depth"))
        done.append(placed.where("depth is not null").select("id", "n_bytes", shard.alias("shard")))
        if top == 64 or cells.where((F.col("n_bytes") > max_bytes) & (F.col("n") > 1)).isEmpty():
            break
        left = stored(placed.where("depth is null").select("id", "n_bytes", "h"), "oversized")
        depth, top = top + 1, min(64, top + AHEAD)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.withColumnRenamed("id", id_col)


def _directory(cells: DataFrame, depth: int, top: int, max_bytes: int) -> DataFrame:
    """``(cell, depth)``: how many bits the shard of a hash range has; ranges whose shard is still too large are absent.

    ``cells`` are ranges of ``top`` bits; prefixes shorter than ``depth`` are known to be too large.
    """
    levels = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(top))).alias("depth"))
    prefix = F.expr(f"shiftrightunsigned(cell, {top} - depth)")
    fits = (F.sum("n_bytes") <= max_bytes) | (F.sum("n") == 1) | (F.col("depth") == 64)
    small = levels.groupBy("depth", prefix.alias("prefix")).agg(fits.alias("fits")).where("fits").drop("fits")
    # A prefix is a shard when it fits and the one that is a bit shorter doesn't.
    above = small.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("half"))
    shards = small.withColumn("half", F.shiftrightunsigned("prefix", 1)).join(above.hint("merge"), ["depth", "half"], "left_anti")
    first = F.expr(f"shiftleft(prefix, {top} - depth)")
    last = first + F.expr(f"shiftleft(1L, {top} - depth) - 1")
    return shards.select(F.explode(F.sequence(first, last)).alias("cell"), "depth")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, with shards of at most 4 MB of text."""
    return extendible_shards(read_table(spark, data_dir, "documents"), 4 << 20)
