import os
import random
import struct
from zlib import crc32

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("rin", "sto", "nel", "pak")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: clean ones, and a toxic, a copied and a leaked one to catch."""
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    rows = [(i, text(60) + f"\nline {i}") for i in range(100)]
    rows += [(i, f"{text(30)} zorkface {text(20)} blimbert") for i in range(100, 140)]
    item = text(30)
    rows += [(200, rows[0][1].replace(" ", "  ", 3)), (201, text(20) + " " + item + " " + text(20)),
             (202, rows[1][1].split("\n")[0] + "\nanother line " + text(40)), (203, None), (204, ""), (None, text(5))]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, "xx", "made up", len(t or "")) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(100 <= i < 140)) for i in range(130)], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages_catch_what_they_should_and_keep_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.collect()}
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        left = {r.doc_id for r in docs.collect()}
        assert docs.columns == columns
        gone[name], ids = ids - left, left
    assert gone == {"toxicity": set(range(100, 140)), "line dedup": set(), "near copies": {200},
                    "decontamination": {201}}
    lengths = {r.doc_id: (r.n_chars, len(r.text or "")) for r in docs.where("text is not null").collect()}
    assert all(a == b for a, b in lengths.values())


def test_run_packs_the_documents_that_stay(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {*range(100), 202, 203, 204, None}
    assert all(r.offset + r.length <= 4096 for r in packed)
    sequences = {r.sequence_id: r for r in spark.read.parquet(packed[0].sequences).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in packed:
        row = sequences[r.sequence_id]
        ids = row.ids[r.offset:r.offset + r.length]
        assert crc32(struct.pack(f"<{len(ids)}I", *ids)) == r.ids_crc32 and len(row.ids) == row.length
        assert (r.doc_id, r.piece, r.offset) in {(p.doc_id, p.piece, p.offset) for p in row.pieces}
        if r.doc_id in range(2, 100):  # documents that no stage changes
            assert ids == [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
