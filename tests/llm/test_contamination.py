import random

import numpy as np
from pyspark.sql import functions as F

from reliefcast.llm.contamination import ItemIndex, edit_distance, find_items

WORDS = [f"word{i}" for i in range(300)]


def fewest_edits(item, text):
    """Edits that turn ``item`` into some part of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(rng, words, n, new=None):
    new = new or (lambda: rng.choice(WORDS))
    words = list(words)
    for _ in range(n):
        at, kind = rng.randrange(len(words)), rng.randrange(3)
        if kind == 0:
            words[at] = new()
        elif kind == 1:
            words.insert(at, new())
        else:
            del words[at]
    return words


def test_edit_distance_same_as_cell_by_cell():
    rng = random.Random(1)
    for _ in range(300):
        item, text = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (8, 15))
        assert edit_distance(np.array(item), np.array(text)) == fewest_edits(item, text)


def test_finds_items_within_the_edits_and_no_others(spark):
    rng = random.Random(2)
    items = [(k, [rng.choice(WORDS) for _ in range(rng.choice([8, 12, 25, 60]))]) for k in range(40)]
    docs, texts = [], {}
    for i in range(200):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(100))]
        if i % 2:
            item = rng.choice(items)[1]
            at = rng.randrange(len(words) + 1)
            words[at:at] = edited(rng, item, rng.randrange(len(item) // 4 + 1))
        texts[i] = words
        docs.append((i, " ".join(words).capitalize().replace(" word7", ", (Word7")))
    due = {(i, k): n for i, words in texts.items() for k, item in items
           if (n := fewest_edits(item, words)) <= int(0.2 * len(item))}
    found = {(r.doc_id, r.item_id): r.edits for r in find_items(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
        spark.createDataFrame([(k, " ".join(x)) for k, x in items], "item_id long, text string")).collect()}
    assert set(found) <= set(due) and all(found[x] >= due[x] for x in found)
    assert len(found) >= 0.97 * len(due) > 50


def test_finds_long_items_with_as_many_edits_as_allowed():
    rng = random.Random(3)
    for n in (41, 150, 300, 600):
        items = [(k, np.array([rng.randrange(1 << 60) for _ in range(n)], np.uint64)) for k in range(30)]
        texts = [edited(rng, x.tolist(), n // 5, lambda: rng.randrange(1 << 60)) for _, x in items]
        counts = np.array([len(x) for x in texts])
        found = ItemIndex(items, 0.2, 0.99).search(np.array(sum(texts, []), np.uint64), np.cumsum(counts) - counts, counts)
        assert all(doc == item and edits <= n // 5 for doc, item, edits, *_ in found)
        assert len(found) >= 29


def test_odd_rows(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, None), (2, ""), (3, item), (3, f"x {item}"), (None, item), (4, "far " * 50_000 + item + " end" * 50_000),
            (5, item.upper().replace(" ", "\n-- ")), (6, "one two three four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"id": F.lit(1), "item_id": F.lit(2), "item": F.lit(3)})
    items = spark.createDataFrame([(9, item), (9, item), (8, None), (7, ""), (None, item), (6, "one two three")],
                                  "item_id long, text string")
    found = find_items(docs, items)
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [
        (3, 6, 0), (3, 9, 0), (4, 6, 0), (4, 9, 0), (5, 6, 0), (5, 9, 0), (6, 6, 0)]
    assert find_items(docs, items.limit(0)).collect() == []
    assert find_items(docs.limit(0), items).collect() == []


def test_short_items_word_for_word_within_one_text(spark):
    docs = spark.createDataFrame([(1, "so: Alpha, beta gamma!"), (2, "x alpha"), (3, "beta gamma alpha beta"), (4, ""),
                                  (5, "alpha beta x gamma alpha beta gamma alpha beta gamma")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "alpha beta gamma"), (2, "alpha beta gamma"), (3, "x")], "item_id long, text string")
    assert sorted(tuple(r) for r in find_items(docs, items).collect()) == [
        (1, 1, 0, 1, 3), (1, 2, 0, 1, 3), (2, 3, 0, 0, 1), (5, 1, 0, 4, 3), (5, 2, 0, 4, 3), (5, 3, 0, 2, 1)]
