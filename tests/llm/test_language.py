import math
import random

import numpy as np
from pyspark.sql import functions as F

from reliefcast.llm.language import BEGIN, Likelihood, fit_languages, identify_language

ENDINGS = {"aa": ["ung", "heit", "lich"], "bb": ["zione", "ità", "mente"], "cc": ["ość", "nie", "ski"]}


def over_all_cuts(word, pieces, unknown, k):
    """The summed probability of every way to cut the marked word into pieces."""
    if not word:
        return 1.0
    total = 0.0
    for end in range(1, len(word) + 1):
        p = pieces.get(word[:end], unknown if end == 1 else None)
        if p is not None:
            total += p[k] * over_all_cuts(word[end:], pieces, unknown, k)
    return total


def test_forward_pass_same_as_listing_all_cuts():
    rng = random.Random(1)
    names = {"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 4))) for _ in range(15)}
    names |= {BEGIN + n for n in sorted(names)[:5]}
    pieces = {n: (rng.random() / 20, rng.random() / 20) for n in sorted(names)}
    unknown = (0.001, 0.002)
    words = ["".join(rng.choice("abcéz") for _ in range(rng.randrange(1, 9))) for _ in range(200)]
    found = Likelihood(pieces, unknown).of_words(words)
    for word, row in zip(words, found):
        for k in (0, 1):
            # Every word is scaled by its length, the same for all languages.
            scaled = math.log(over_all_cuts(BEGIN + word, pieces, unknown, k)) + (len(word) + 1) * math.log(16)
            assert math.isclose(row[k], scaled, rel_tol=1e-9, abs_tol=1e-9)


def test_very_long_words_stay_finite():
    found = Likelihood({"a": (0.2, 0.1), BEGIN: (0.1, 0.1)}, (1e-6, 1e-6)).of_words(["a" * 5000, "z" * 5000, "a"])
    assert np.isfinite(found).all() and found[0, 0] > found[0, 1]


def texts(n, seed):
    rng, rows = random.Random(seed), []
    for i in range(n):
        lang = sorted(ENDINGS)[i % 3]
        words = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(2)) + rng.choice(ENDINGS[lang])
                 for _ in range(rng.randrange(4, 40))]
        rows.append((i, " ".join(words).capitalize() + ".", lang))
    return rows


def test_held_out_and_odd_texts(spark):
    schema = "doc_id long, text string, lang string"
    pieces = [BEGIN, *"abcdefghijklmnoprstuz", "ung", "heit", "lich", "zione", "mente", "nie", "ski"]
    model = fit_languages(spark.createDataFrame([*texts(300, 1), (1, None, "aa"), (2, "x", None)], schema), pieces)
    rows = texts(150, 2) + [(900, None, "und"), (901, "", "und"), (902, "12 - 3!", "und"), (903, "½ ² ① Ⅳ", "und"), (None, "besamente " * 40_000, "bb")]
    docs = spark.createDataFrame(rows, schema).withColumns({"id": F.lit(0), "score": F.lit("x")})
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, model).collect()}
    assert sum(found[i][0] == lang for i, _, lang in rows) >= 0.98 * len(rows)
    assert all(0 <= score <= 1 for _, score in found.values())
    assert {found[i] for i in (900, 901, 902, 903)} == {("und", 0.0)}


def test_learns_from_whole_words_of_any_length(spark):
    rows = [("a" * 100 + "b" * 300, "aa"), ("c " * 1_000_000, "bb"), ("語" * 3000, "bb")]
    languages, pieces, unknown = fit_languages(spark.createDataFrame(rows, "text string, lang string"), [BEGIN, *"abc"])
    assert languages == ["aa", "bb"] and np.isfinite([*pieces.values(), unknown]).all()
    assert math.isclose(pieces["b"][0] / pieces["a"][0], 300.1 / 100.1)
    assert math.isclose(pieces["c"][1] / pieces["a"][1], 1_000_000.1 / 0.1)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "words")], "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    model = fit_languages(docs, ["w", "o"])
    assert [tuple(r) for r in identify_language(docs, model).collect()] == [(1, "und", 0.0)]
