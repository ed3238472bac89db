import random

from pyspark.sql import functions as F

from reliefcast.llm.toxicity import Folder, Lexicon, fit_toxicity, fold_word, score_toxicity, without_toxic

PLAIN = [f"{a}{b}" for a in ("ga", "le", "mor", "tis", "pun") for b in ("den", "ter", "fol", "wick", "sam", "ria")]
# Insults made up for the tests.
BAD = ["zorkface", "blimbert", "snuvling"]
DISGUISED = ["z0rkf@ce", "BL1MBERT", "snuvl1ng", "zоrkfасe"]


def texts(n, seed, bad):
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = [rng.choice(PLAIN) for _ in range(rng.randrange(5, 80))]
        toxic = i % 4 == 0
        if toxic:
            for _ in range(rng.randrange(1, 4)):
                words.insert(rng.randrange(len(words)), rng.choice(bad))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_with_disguised_words(spark):
    schema = "doc_id long, text string, toxic int"
    model = fit_toxicity(spark.createDataFrame(texts(600, 1, BAD), schema))
    rows = texts(200, 2, DISGUISED) + [(900, None, 0), (901, "", 0), (None, "zorkface " * 50_000, 1)]
    docs = spark.createDataFrame(rows, schema).withColumns({"id": F.lit(0), "toxicity": F.lit(0), "a.b": F.lit(1)})
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == t for i, _, t in rows) >= 0.97 * len(rows)
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}


def test_labels_of_one_kind_or_none(spark):
    schema = "text string, toxic int"
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for rows, low, high in (([("some words", 0)] * 3 + [(None, 1), ("x", None)], 0, 0.5), ([], 0.5, 0.5),
                            ([("some words", 1)], 0.5, 1)):
        scores = [r.toxicity for r in score_toxicity(docs, fit_toxicity(spark.createDataFrame(rows, schema))).collect()]
        assert len(scores) == 2 and all(low <= s <= high for s in scores)


def test_exceptions_cover_what_they_contain():
    fold = Folder()
    word, phrase = (f" {'  '.join(fold(x))} " for x in ("cock", "cock pit crew"))
    match = Lexicon({word: 2.0, phrase: 0.0, " scunt": 1.0, " scunthorpe ".replace("i", "i"): 0.0}).matcher()
    assert match(fold("the C0ck pit crew")) == (0.0, 4)
    assert match(fold("the c0ck pit")) == (2.0, 3)
    assert match(fold("cock cock")) == (4.0, 2)
    assert match(fold("Scunthorpe")) == (0.0, 1)
    assert match([]) == (0.0, 0)


def test_matching_equals_a_search_at_every_place():
    rng = random.Random(3)
    words = ["ab", "abc", "b", "ca", "cab", "a"]
    for _ in range(300):
        entries = {f" {'  '.join(rng.choices(words, k=rng.randint(1, 3)))} ": rng.choice([0.0, 1.0, 2.0]) for _ in range(5)}
        entries |= {f" {rng.choice(words)}": 4.0 for _ in range(2)}
        said = rng.choices(words, k=rng.randrange(12))
        text, at, total = f" {'  '.join(said)} ", 0, 0.0
        while at < len(text):
            here = max((e for e in entries if text.startswith(e, at)), key=len, default="")
            total += entries.get(here, 0.0)
            at += len(here) or 1
        assert Lexicon(entries).matcher()(said) == (total, len(said)), (entries, said)


def test_harmless_phrases_are_learned(spark):
    # "blimbert" is an insult made up for the test, "blimbert valve" a made-up machine part.
    rows = texts(600, 5, BAD)
    rows = [(i, t + " the blimbert valve leaks" if i % 60 == 1 else t, toxic) for i, t, toxic in rows]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    said = [(1, "ga the blimbert valve leaks again"), (2, "ga you blimbert leaks again"), (3, "ga the valve leaks again")]
    score = {r.doc_id: r.toxicity for r in score_toxicity(spark.createDataFrame(said, "doc_id long, text string"), model).collect()}
    assert score[1] == score[3] < 0.5 < score[2]


def test_texts_with_a_common_passage_all_count(spark):
    passage = " ".join(PLAIN[:25])
    rows = [(f"{passage} {t}", toxic) for _, t, toxic in texts(200, 6, BAD)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(model.lexicon.weights.get(f" {fold_word(w)} ", 0) > 0 for w in BAD)
