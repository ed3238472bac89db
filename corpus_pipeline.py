"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept. :func:`run` writes
every stage's result to the session's shared folder and reads it back, so a
lost executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcast.llm.contamination import find_items
from reliefcast.llm.lines import drop_shared_lines
from reliefcast.llm.packing import pack_pieces, token_pieces, training_sequences
from reliefcast.llm.scratch import lasting_folder, read_table, share_package, stored
from reliefcast.llm.similar import similar_groups
from reliefcast.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not, as learned from the labelled ones among them."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    labelled = docs.select("doc_id", "text").join(labels, "doc_id").select("text", "toxic")
    return without_toxic(docs, fit_toxicity(labelled))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that several documents share from all but one; every document stays, with its new length."""
    out = drop_shared_lines(docs)
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles.

    Documents without a word share nothing and stay. Rows without an id stay, and
    rows that repeat an id stay or go together.
    """
    share_package(spark)
    # Written ids have a known size: if they are few, the texts aren't shuffled to find them.
    gone = stored(similar_groups(docs).where("component_id <> doc_id").select("doc_id").distinct(), "copies")
    return docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item, also a slightly changed one; rows without an id stay."""
    found = stored(find_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(found, docs["doc_id"] == found["doc_id"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of at most 4096 tokens.

    The sequences with their token ids are written to a lasting folder, which
    the column ``sequences`` of the returned pieces names.
    """
    share_package(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer, with_ids=True, squeeze=True)
    pieces = stored(pieces.withColumn("key", F.monotonically_increasing_id()), "pieces")
    # Only lengths are packed; the ids join their places afterwards, squeezed since they are shuffled twice.
    packed = stored(pack_pieces(pieces.drop("ids")), "packed")
    folder = lasting_folder(spark, "sequences")
    training_sequences(packed, pieces).write.option("compression", "zstd").parquet(folder)
    return packed.drop("key").withColumn("sequences", F.lit(folder))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put the documents of ``sf_dir`` through all stages; returns the packed pieces.

    Their column ``sequences`` names the folder with the token ids to train on.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
