import random
import re
from collections import Counter

import pytest

from reliefcast.llm.phrases import collocations, phrase_collocations

SCHEMA = "text string, lang string, phrase string, n int"


def by_hand(rows, least, longest, top, covered=80):
    """The same result with plain counters over every phrase."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    counts[lang, tuple(words[i:i + n])] += 1
    around = Counter()
    for (lang, q), f in counts.items():
        for part in {q[i:j] for i in range(len(q)) for j in range(i + 2, len(q) + 1)} - {q}:
            around[lang, part] = max(around[lang, part], f)
    out = {}
    for (lang, p), a in counts.items():
        if len(p) < 2 or a < least:
            continue
        score, k = min((2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p)))
        if 100 * around[lang, p] < covered * a:
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
            for lang, found in out.items() for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("longest,least,top", [(4, 5, 2000), (4, 3, 7), (2, 4, 2000), (3, 4, 50)])
def test_equals_plain_counting(spark, longest, least, top):
    draw = random.Random(longest + top)
    words = ["New", "york", "is", "a", "b", "été", "ÉTÉ", "x-1", "<b>", "中文", "the", "en", "fr", "und", *"cdefghijklmnopqrstuv"]
    rows = []
    for _ in range(300):
        text = "".join(draw.choice(words) + draw.choice([" "] * 6 + ["  ", "\t", ". ", ",", "\n", "\r\n", " \x0b"])
                       for _ in range(draw.randrange(90)))
        rows += [(text, draw.choice(["en", "en", None, "fr"]))] * draw.choice([1, 1, 1, 5])
    rows += [(None, "en"), ("", "en"), (" \t ", None), ("...", "de"), ("new york " * 3000, "en"), (" a b", "fr")]
    docs = spark.createDataFrame([(t, lang, "clash", 1) for t, lang in rows], SCHEMA).repartition(3)
    found = {tuple(r) for r in collocations(docs, least, longest, top).collect()}
    assert found == by_hand(rows, least, longest, top)


def test_no_rows_and_no_words(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert collocations(docs).count() == 0
    assert collocations(spark.createDataFrame([(None, None, "", 0)], SCHEMA)).count() == 0


def test_the_documents_table(spark, data_dir):
    found = phrase_collocations(spark, data_dir)
    assert found.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), ("a", "bigint"), ("l", "bigint"),
                            ("r", "bigint"), ("n", "bigint"), ("score", "bigint")]
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang").collect()]
    counted = {tuple(r) for r in found.collect()}
    assert counted and all(r[3] >= 30 for r in counted)
    totals = Counter()
    for text, lang in rows:
        totals[lang or "und"] += len(re.findall("[^ \t.,;:!?\n-\r]+", text or ""))
    assert all(r[6] == totals[r[0]] for r in counted)
