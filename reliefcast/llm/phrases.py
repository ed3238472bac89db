"""Phrases whose words keep company, counted over a prefix-free parse of the corpus.

Texts are cut where their own words say so: a word whose hash is a multiple of
:data:`EVERY` begins a new chunk. Equal passages are therefore cut alike wherever
they stand. A chunk reaches into the next one by one word less than the longest
phrase, so every phrase lies whole in the chunk it begins in and is counted
there, once. The distinct chunks are a dictionary, and each counts as often as
the parse uses it: copied passages are looked into only once.

Longer phrases are counted only where all their parts are frequent. A bitmap of
fixed size says which are; what it lets through by chance is counted too and
goes when the exact counts are known.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .scratch import read_table, stored
from .shingles import mix, text_buffer, word_hashes

#: One word in so many begins a chunk.
EVERY = 16
#: The bitmap of frequent phrases has 64 bits in each of so many slots, whatever the size of the corpus.
SLOTS = 1 << 20
#: Bytes of text that a task looks into at once.
AT_ONCE = 8_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CUTS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_BLANKS = np.isin(np.arange(256), [0x20, 0x09])


class Words:
    """The words of many texts: hash, piece and text of each, and their letters joined by single blanks."""

    def __init__(self, texts: pa.Array):
        none, end = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
        texts = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(none), none, end)
        raw, offsets = text_buffer(texts)
        raw = _LOWER[raw]
        inside = ~(_CUTS | _BLANKS)[raw]
        turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        turns = np.append(0, turns) if len(inside) and inside[0] else turns
        at, to = turns[::2], turns[1::2]
        self.hashes = word_hashes(raw, at, to - 1)
        self.text = np.searchsorted(offsets, at, "right") - 1
        self.piece = np.cumsum(_CUTS[raw])[at]
        inside[to] = True
        raw[to] = 0x20
        self.letters = raw[inside]
        self.ends = np.cumsum(to - at + 1) - 1
        self.starts = self.ends - (to - at)

    def __len__(self) -> int:
        return len(self.hashes)

    def phrases(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The text from each word ``first`` to ``last``."""
        start, size = self.starts[first], self.ends[last] - self.starts[first]
        offsets = np.append(0, np.cumsum(size))
        letters = self.letters[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)),
                                                pa.py_buffer(letters)).cast(pa.string())


def _gathered(batches):
    """The batches' rows in tables of about ``AT_ONCE`` bytes; a text is never cut."""
    held, size = [], 0
    for batch in batches:
        for row in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
            held.append(row)
            size += row.nbytes
            if size > AT_ONCE:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _parse(longest: int):
    """Chunks of a task's texts with ``own``, the number of their words that phrases are counted from."""
    def run(batches):
        for part in _gathered(batches):
            words = Words(part.column("text"))
            if not len(words):
                continue
            new = np.append(True, words.piece[1:] != words.piece[:-1])
            begin = np.flatnonzero(new | (words.hashes % np.uint64(EVERY) == 0))
            own = np.diff(np.append(begin, len(words)))
            piece_end = np.append(np.flatnonzero(new)[1:], len(words))[np.cumsum(new)[begin] - 1]
            last = np.minimum(begin + own + longest - 1, piece_end) - 1
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(pa.array(words.text[begin])), words.phrases(begin, last),
                 pa.array(own.astype(np.int32))], names=["lang", "text", "own"])
    return run


def _keys(phrases: np.ndarray, langs: np.ndarray) -> np.ndarray:
    # Mixed once more, since a language's name can be a word of another language.
    return mix(phrases ^ mix(langs))


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    known = langs.dictionary_encode()
    raw, offsets = text_buffer(known.dictionary)
    return (word_hashes(raw, offsets[:-1], offsets[1:] - 1) if len(raw) else np.zeros(1, np.uint64))[known.indices]


def _joined(hashes: np.ndarray, n: int) -> np.ndarray:
    """A number for every run of ``n`` words."""
    out = hashes[:max(0, len(hashes) - n + 1)].copy()
    for k in range(1, n):
        out = mix(out) + hashes[k:k + len(out)]
    return out


def _count(lengths: range, frequent):
    """Phrases of the given numbers of words in a task's chunks, as often as the parse uses them."""
    def run(batches):
        marks = frequent and frequent.value
        for part in _gathered(batches):
            words = Words(part.column("text"))
            if not len(words):
                continue
            langs = _lang_hashes(part.column("lang"))[words.text]
            sizes = np.bincount(words.text, minlength=part.num_rows)
            place = np.arange(len(words)) - (np.cumsum(sizes) - sizes)[words.text]
            left, counts = sizes[words.text] - place, part.column("n").to_numpy()
            mine = place < part.column("own").to_numpy()[words.text]
            if marks is not None:
                # The longest parts known: single words for pairs, and pairs for what is longer.
                size = min(2, lengths[0] - 1)
                parts = _joined(words.hashes, size)
                known = np.zeros(len(words) + lengths[-1], bool)
                known[:len(parts)] = _marked(marks, _keys(parts, langs[:len(parts)]))
            for n in lengths:
                good = mine & (left >= n)
                if marks is not None:
                    for k in range(n - size + 1):
                        good &= known[k:k + len(words)]
                first = np.flatnonzero(good)
                if not len(first):
                    continue
                keys = _keys(_joined(words.hashes, n)[first], langs[first])
                order = np.argsort(keys, kind="stable")
                new = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
                total = np.add.reduceat(counts[words.text[first[order]]], new)
                first = first[order[new]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang").take(pa.array(words.text[first])), words.phrases(first, first + n - 1),
                     pa.array(np.full(len(first), n, np.int32)), pa.array(total)], names=["lang", "phrase", "words", "n"])
    return run


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & np.uint64(64 * SLOTS - 1)
    return (marks[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _bits(batches):
    for part in _gathered(batches):
        words = Words(part.column("phrase"))
        sizes = np.bincount(words.text, minlength=part.num_rows)
        first, langs = np.cumsum(sizes) - sizes, _lang_hashes(part.column("lang"))
        for n in np.unique(sizes):
            own = sizes == n
            bit = _keys(_joined(words.hashes, int(n))[first[own]], langs[own]) & np.uint64(64 * SLOTS - 1)
            yield pa.RecordBatch.from_pydict({"slot": (bit >> np.uint64(6)).astype(np.int32), "bits": (
                np.uint64(1) << (bit & np.uint64(63))).view(np.int64)})


def _bitmap(frequent: DataFrame):
    found = frequent.mapInArrow(_bits, "slot int, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    marks = np.zeros(SLOTS, np.uint64)
    marks[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return frequent.sparkSession.sparkContext.broadcast(marks)


def phrase_counts(docs: DataFrame, least: int = 30, longest: int = 4, text_col: str = "text",
                  lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, f) of phrases of 1 to ``longest`` words used ``least`` times or more; (lang, n) of all words.

    Words are runs of characters other than blank and tab, with A-Z in lower
    case; phrases don't reach over ``.,;:!?`` or a line's end. A null language
    is ``und``; null and blank texts have no words. Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                       F.col(f"`{text_col}`").alias("text"))
    chunks = stored(rows.mapInArrow(_parse(longest), "lang string, text string, own int")
                    .groupBy("lang", "text", "own").agg(F.count("*").alias("n")), "chunks")
    schema, found, marks = "lang string, phrase string, words int, n long", [], None
    for lengths in (range(1, 2), range(2, min(longest, 2) + 1), range(3, longest + 1)):
        if not lengths:
            continue
        counted = (chunks.mapInArrow(_count(lengths, marks), schema).groupBy("lang", "phrase", "words")
                   .agg(F.sum("n").alias("f")))
        if lengths[0] == 1:
            counted = stored(counted, "words")
            totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
        found.append(stored(counted.where(F.col("f") >= least), "frequent"))
        if lengths[-1] < longest:
            marks = _bitmap(found[-1])
    counts = found[0]
    for more in found[1:]:
        counts = counts.unionByName(more)
    return counts, totals


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words whose parts seldom go without each other.

    A phrase used ``a`` times and cut into parts used ``l`` and ``r`` times
    scores 2,000,000 a / (l + r), rounded down; its weakest cut counts, the first of
    equals. Phrases that lie inside a longer one ``covered`` % of the time or more are
    left out. Equal scores are ranked by ``a``, then by the phrase's bytes. See
    :func:`phrase_counts` for words, nulls and blank texts; no words give no rows.
    """
    counts, totals = phrase_counts(docs, least, longest, text_col, lang_col)
    candidates = counts.where("words > 1").withColumnRenamed("f", "a")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    # A decimal keeps the product exact where it would pass 64 bits.
    score = F.expr("(CAST(a AS DECIMAL(19,0)) * 2000000) DIV (CAST(l AS DECIMAL(19,0)) + r)")
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
                      at -> array_join(slice(split(phrase, ' '), at, size), ' '))))""")
    inside = (candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("inside")))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("inside").isNull() | (F.col("inside").cast("decimal(19,0)") * 100 < F.col("a").cast("decimal(19,0)") * covered))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
