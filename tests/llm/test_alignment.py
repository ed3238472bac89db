import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from reliefcast.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
A_FILE, B_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

# Made up: signs of several bytes, special tokens' strings, blanks of all kinds.
TEXTS = ["hello world", "Hello, world! It's 5 o'clock.", "", None, " two  blanks  ", "a\tb\n\nc \n d", "naïve café 中文字 \U0001f600!",
         "ሴ�\U00012345 x\U0001f468‍\U0001f469", "<|endoftext|> <s> </s> <unk> <0x41>", "has ▁ mark", "x" * 5000,
         "\x00 \x1f a\x1cb", "é é ﬁ Ⅳ", "hello world", "\xa0a 　b", "the end of the end " * 50, " ", "\n", "ab" * 300 + " c"]


@pytest.fixture(scope="module")
def whole():
    """Both tokenizers applied to whole texts, placed by decoded bytes alone."""
    a = Tokenizer.from_file(A_FILE)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    letters = alignment._byte_letters()

    def tokens(text):
        ids_a = a.encode(" " + text, add_special_tokens=False).ids
        ids_b = b.encode(text)
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids_b]
        raw = (" " + text).encode()
        if not text or b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
            return [], []
        out = []
        for ids, parts in ((ids_a, bytes_a), (ids_b, bytes_b)):
            at, spans = 0, []
            for i, p in zip(ids, parts):
                spans.append((i, at, at + len(p)))
                at += len(p)
            out.append(spans)
        return out

    return tokens


def by_hand(tokens, texts):
    found = []
    for text in texts:
        a, b = tokens(text or "")
        links, j = [], 0
        for i, x, y in a:
            while j and b[j][1] > x:
                j -= 1
            while j < len(b) and b[j][2] <= x:
                j += 1
            k = j
            while k < len(b) and b[k][1] < y:
                links.append((i, b[k][0]))
                k += 1
        cuts = sorted({y for *_, y in a} & {y for *_, y in b})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, x, y in side if low < y <= high) for side in (a, b)))
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    return found


def test_equals_whole_texts_placed_by_bytes(spark, whole):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(3)
    aligned = {r.doc_id: r for r in alignment.align_tokens(docs, A_FILE, B_FILE).collect()}
    b_size = sentencepiece.SentencePieceProcessor(model_file=B_FILE).get_piece_size()
    for i, (n_a, n_b, n_groups, links, groups) in enumerate(by_hand(whole, TEXTS)):
        r = aligned[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, n_groups, len(links), groups), TEXTS[i]
        assert dict(zip(r.pairs, r.times)) == Counter(a * b_size + b for a, b in links)


@pytest.mark.parametrize("frequent", [3, 1 << 17])
def test_documents_with_the_support_of_their_links(spark, whole, data_dir, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = by_hand(whole, [r.text for r in rows])
    counts = Counter(link for *_, links, _ in expected for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    found = {tuple(r) for r in alignment.token_alignment(spark, data_dir).collect()}
    assert found == {
        (r.doc_id, n_a, n_b, n_groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         sha256(groups.encode()).hexdigest() if groups else "")
        for r, (n_a, n_b, n_groups, links, groups) in zip(rows, expected)}


def test_no_rows(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), A_FILE, B_FILE).count() == 0
