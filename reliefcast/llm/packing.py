"""Pack tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from pathlib import Path
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .grouping import Packer
from .scratch import read_table, stored
from .tokens import encoder

#: Pieces packed together; more waste less space but take longer.
SHARD = 8000
#: More sequences than a shard can have.
BINS = 1 << 24


def token_pieces(docs: DataFrame, tokenizer: str | Path, length: int = 4096, end: int = 1, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False, squeeze: bool = False) -> DataFrame:
    """Tokenize whole texts, add the id ``end`` to each, and cut those over ``length`` ids into pieces.

    One row per piece: the id column, ``piece`` from 0, ``start`` (ids before
    it), ``length`` and ``ids_crc32`` over its little-endian 32-bit ids, and
    with ``with_ids`` the ``ids`` themselves, or with ``squeeze`` as
    :func:`squeezed` makes them. A null text counts as empty, which is a piece of one id. ``tokenizer`` is a JSON file whose tokenizer drops
    white space; only the driver reads it. Null and repeated document ids are
    kept as they are.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def run(batches):
        encode = encoder(definition.value).encode
        last = np.array([end], "<u4").tobytes()
        names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary() if squeeze else pa.list_(pa.int32())]
        pack = squeezed if squeeze else np.array
        for batch in batches:
            for part in (batch.slice(i, 32) for i in range(0, batch.num_rows, 32)):
                rows, of = [], []
                for row, data in enumerate(encode([text or "" for text in part.column("text").to_pylist()])):
                    data += last
                    for piece, at in enumerate(range(0, len(data), 4 * length)):
                        ids = data[at:at + 4 * length]
                        of.append(row)
                        rows.append((piece, at // 4, len(ids) // 4, crc32(ids),
                                     *[pack(np.frombuffer(ids, "<i4")) for _ in range(with_ids)]))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(of)), *columns], names=names)

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" 
    if with_ids:
        schema += ", ids binary" if squeeze else ", ids array<int>"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def pack_pieces(pieces: DataFrame, capacity: int = 4096, islands: int = 3, epochs: int = 2, population: int = 6,
                children: int = 12, shard: int = SHARD) -> DataFrame:
    """Assign every piece a ``sequence_id`` and its ``offset`` there, in as few sequences as the search finds.

    Pieces have a ``length`` of 1 to ``capacity``; all their columns are kept.
    They are dealt at random into shards of about ``shard`` pieces. For each,
    several islands evolve solutions of their own with a grouping genetic
    algorithm; after each epoch but the last they get the best solution of
    every island. A shard's best solution leaves about one sequence partly
    empty: what lies in those is packed once more across shards.
    """
    columns = pieces.columns
    full = pieces.where(F.col("length") >= capacity)
    rest = pieces.where(F.col("length") < capacity)
    first = stored(_evolved(rest, capacity, islands, epochs, population, children, shard), "packed")
    again = _evolved(first.where("not tight").select("item.*"), capacity, islands, epochs, population, children, shard)
    numbered = [x.select("item.*", (F.col("shard") * BINS + F.col("bin")).alias("sequence_id"), "offset")
                for x in (first.where("tight"), again)]
    alone = full.select(*columns, F.monotonically_increasing_id().alias("sequence_id"),
                        F.lit(0).cast("long").alias("offset"))
    parts = [x.withColumn("sequence_id", F.col("sequence_id") * 3 + k) for k, x in enumerate([*numbered, alone])]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def training_sequences(packed: DataFrame, ids: DataFrame, key: str = "key") -> DataFrame:
    """One row per sequence: ``sequence_id``, its ``length``, its token ``ids`` and the ``pieces`` they come from.

    ``packed`` holds the placed pieces, ``ids`` the squeezed ``ids`` of each piece;
    ``key`` names a piece in both. ``pieces`` lists the other columns of
    ``packed`` by offset. A sequence is as long as its capacity at most, so no
    group grows with the corpus.
    """
    about = [c for c in packed.columns if c not in (key, "sequence_id", "offset")]
    piece = F.struct("offset", F.struct("offset", *about).alias("piece"), "ids")
    rows = packed.join(ids.select(key, "ids").hint("merge"), key).groupBy("sequence_id").agg(
        F.sum("length").alias("length"), F.collect_list(piece).alias("all"))
    by_offset = F.array_sort("all", lambda a, b: (a["offset"] - b["offset"]).cast("int"))
    rows = rows.withColumn("all", by_offset).select("sequence_id", "length", F.col("all.ids").alias("ids"),
                                                    F.col("all.piece").alias("pieces"))
    whole = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())) if f.name == "ids" else f for f in rows.schema])
    return rows.mapInArrow(_restore, whole)


def squeezed(ids: np.ndarray) -> bytes:
    """32-bit ids in little space: all their lower halves, then the upper ones, which are mostly zero."""
    return compress(ids.astype("<i4").view("<u2").reshape(-1, 2).T.tobytes(), 1)


def restored(data: bytes) -> np.ndarray:
    """The ids that :func:`squeezed` made ``data`` from."""
    return np.frombuffer(decompress(data), "<u2").reshape(2, -1).T.copy().view("<i4").ravel()


def _restore(batches):
    for batch in batches:
        at = batch.schema.get_field_index("ids")
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            rows = [np.concatenate([restored(x) for x in some]) for some in part.column(at).to_pylist()]
            ends = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
            yield part.set_column(at, "ids", pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rows))))


def _evolved(pieces, capacity, islands, epochs, population, children, shard):
    """(item, shard, bin, offset, tight) for every piece; ``tight`` is false in each shard's emptiest bin."""
    shards = max(1, -(-pieces.count() // shard))
    deal = F.pmod(F.xxhash64(*pieces.columns), F.lit(shards))
    items = (pieces.select(deal.alias("shard"), F.struct("length", F.struct(*pieces.columns).alias("item")).alias("x"))
             .groupBy("shard").agg(F.sort_array(F.collect_list("x"), asc=False).alias("x")))
    items = stored(items, "shards")
    lengths = items.select("shard", F.col("x.length").alias("lengths"))
    found = None
    for epoch in range(epochs):
        world = lengths.select("*", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
        if found is None:
            world = world.withColumn("elites", F.array().cast("array<array<int>>"))
        else:
            world = world.join(found.groupBy("shard").agg(F.collect_list("bins").alias("elites")), "shard")
        solved = world.repartition(min(shards * islands, 10_000), "shard", "island").mapInArrow(
            _island(capacity, epoch, population, children), "shard long, island int, bins array<int>, cost double")
        found = stored(solved, "islands")
    best = found.groupBy("shard").agg(F.min_by("bins", F.struct("cost", "island")).alias("bins"))
    placed = items.join(best, "shard").select("shard", F.posexplode(F.arrays_zip("x", "bins")).alias("at", "z")).select(
        "shard", "at", F.col("z.x.item").alias("item"), F.col("z.x.length").alias("length"), F.col("z.bins").alias("bin"))
    inside = Window.partitionBy("shard", "bin")
    placed = placed.select("*", F.sum("length").over(inside).alias("filled"),
                           (F.sum("length").over(inside.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
                            - F.col("length")).alias("offset"))
    least = F.min("filled").over(Window.partitionBy("shard"))
    return placed.select("item", "shard", "bin", "offset", (F.col("filled") > least).alias("tight"))


def _island(capacity: int, epoch: int, population: int, children: int):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                packer = Packer(row["lengths"], capacity, hash((row["shard"], row["island"], epoch)))
                elites = []
                for bins in row["elites"]:
                    groups: dict[int, list[int]] = {}
                    for i, b in enumerate(bins):
                        groups.setdefault(b, []).append(i)
                    elites.append(list(groups.values()))
                best = packer.evolve(elites, population, children)
                bins = [0] * len(packer.sizes)
                for b, items in enumerate(best):
                    for i in items:
                        bins[i] = b
                count, even = packer.quality(best)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]], pa.int64()), "island": pa.array([row["island"]], pa.int32()),
                    "bins": pa.array([bins], pa.list_(pa.int32())), "cost": pa.array([count + even / (count + 1)])})
    return run


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, cut and packed into sequences of at most 4096."""
    docs = read_table(spark, data_dir, "documents")
    pieces = stored(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), "pieces")
    return pack_pieces(pieces).select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length",
                                      "ids_crc32", "sequence_id", "offset")
