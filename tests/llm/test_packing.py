import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from reliefcast.llm.grouping import Packer
from reliefcast.llm.packing import pack_pieces, restored, squeezed, token_pieces, training_sequences
from reliefcast.llm.tokens import TextEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


def test_encodes_like_the_tokenizer(tokenizer):
    encode, rng = TextEncoder(open(TOKENIZER).read()), random.Random(1)
    parts = ["Hello", "WORLD", "don't", "it's", "'", "--", "…", "_", "a_b", "12", "3.5", "é", "é", "Σ", "ΑΣ", "İ", "漢字",
             "\x1c", " ", "​", "🙂", "👩‍🚀", " ", "  ", "\n", "\t", "<|endoftext|>", "<|", "ß", "ﬁ", "x²", "٣", "'re", "'LL"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u4").tolist() == expected, repr(text)


def test_every_character_next_to_letters_and_signs(tokenizer):
    encode = TextEncoder(open(TOKENIZER).read())
    points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x110000, 997)]
    for some in (points[i:i + 10_000] for i in range(0, len(points), 10_000)):
        texts = [f"ab{chr(c)}cd ({chr(c)}) {chr(c)}. x" for c in some]
        for text, expected in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
            assert np.frombuffer(encode(text), "<u4").tolist() == expected.ids, ascii(text)


def check_places(rows, capacity):
    """Each sequence is filled from 0 without gaps, up to the capacity; returns the number of sequences."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_of_odd_texts(spark, tokenizer):
    rows = [(1, None), (2, ""), (3, "a b c " * 4000), (None, "Some words"), (4, "again"), (4, "again"), (5, "w " * 4095)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"id": F.lit(1), "length": F.lit(2), "piece": F.lit(3)})
    out = token_pieces(docs, TOKENIZER, with_ids=True).collect()
    whole = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t in rows]
    joined = {}
    for r in sorted(out, key=lambda r: (r.doc_id or 0, r.piece)):
        assert r.length == len(r.ids) and r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes())
        if r.doc_id != 4:
            assert r.start == len(joined.setdefault(r.doc_id, []))
            joined[r.doc_id] += r.ids
    assert joined == {i: ids for (i, _), ids in zip(rows, whole) if i != 4}
    assert sum(r.doc_id == 4 for r in out) == 2
    assert [r.length for r in out if r.doc_id == 5] == [4096]


def test_packs_close_to_the_least_possible(spark):
    rng = random.Random(2)
    lengths = [rng.choice([rng.randint(1, 300), rng.randint(200, 1000), 1000]) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long").withColumn("shard", F.lit(0))
    out = pack_pieces(pieces, capacity=1000, shard=800).collect()
    assert sorted((r.doc_id, r.length) for r in out) == list(enumerate(lengths))
    assert check_places(out, 1000) <= 1.01 * sum(lengths) / 1000 + 1


def test_packs_ties_repeats_and_nothing(spark):
    pieces = spark.createDataFrame([(1, 4)] * 9 + [(None, 10), (2, 1)], "doc_id long, length long")
    out = pack_pieces(pieces, capacity=10).collect()
    assert len(out) == 11 and check_places(out, 10) == 6
    assert pack_pieces(pieces.limit(0), capacity=10).collect() == []


def test_crossing_keeps_every_document_once():
    rng = random.Random(3)
    packer = Packer([rng.randint(1, 60) for _ in range(200)], 100)
    one, other = packer.best_fit([], list(range(200))), packer.best_fit([], rng.sample(range(200), 200))
    for _ in range(50):
        one = packer.cross(one, other)
        assert sorted(i for b in one for i in b) == list(range(200))
        assert all(packer.fill(b) <= 100 for b in one)


def test_ids_travel_compressed_and_arrive_whole(spark):
    ids = np.array([0, 1, 49_407, 65_535, 65_536, 2 ** 31 - 1] + [7] * 1000, "i4")
    assert restored(squeezed(ids)).tolist() == ids.tolist() and len(squeezed(ids)) < 100
    placed = spark.createDataFrame([(1, 5, 2, 1), (2, 5, 0, 2), (3, 6, 0, 1)], "key long, sequence_id long, offset long, length long")
    pieces = spark.createDataFrame([(k, bytearray(squeezed(np.array(x)))) for k, x in ((1, [70_000]), (2, [3, 4]), (3, [9]))],
                                   "key long, ids binary")
    out = training_sequences(placed, pieces).collect()
    assert {r.sequence_id: (r.length, r.ids, [p.offset for p in r.pieces]) for r in out} == {
        5: (3, [3, 4, 70_000], [0, 2]), 6: (1, [9], [0])}
    docs = spark.createDataFrame([(1, "some words " * 500)], "doc_id long, text string")
    plain, small = (token_pieces(docs, TOKENIZER, with_ids=True, squeeze=x).first() for x in (False, True))
    assert restored(small.ids).tolist() == plain.ids and small[:-1] == plain[:-1]
