"""Score texts for toxicity with a weighted lexicon that is learned from labelled documents.

Texts are folded first, so that disguised spellings meet the lexicon: letters
of other scripts that look Latin become Latin, digits and signs that stand for
letters become letters, and ``l`` and ``i``, which ``1`` can stand for, become
one. The lexicon's words, word beginnings and exceptions, which can be phrases,
are matched together, the longest one first; what an exception covers doesn't
count.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import read_table, stored
from .shingles import mix, shingles

_WORD = re.compile(r"[\w@$]*[^\W\d_][\w@$]*")
#: Letters, digits and signs by the Latin letter they are read as.
_READ_AS = {
    "a": "аαɑ4@", "b": "вƅ", "c": "сϲ", "d": "ԁ", "e": "еє3", "g": "ɡ", "h": "һн", "i": "іιıl1", "j": "ј",
    "k": "кκ", "m": "м", "n": "п", "o": "оοσ0", "p": "рρ", "q": "ԛ", "s": "ѕ5$", "t": "тτ7", "u": "υ",
    "v": "ѵν", "w": "ԝω", "x": "хχ", "y": "уγ",
}
_FOLD = str.maketrans({seen: letter for letter, all_seen in _READ_AS.items() for seen in all_seen})
#: Words whose folded form a task remembers; it starts anew when there are more.
MOST_WORDS = 300_000


def fold_word(word: str) -> str:
    """One word with disguises undone; signs at its ends are decoration."""
    return word.lower().strip("@$_").translate(_FOLD)


class Folder:
    """Splits texts into folded words, remembering the words it has seen."""

    def __init__(self):
        self.known: dict[str, str] = {}

    def __call__(self, text: str) -> list[str]:
        words = _WORD.findall(text)
        known = self.known
        if len(known) > MOST_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = fold_word(w)
        return [known[w] for w in words]


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded words (``" word "``) and word beginnings (``" wo"``); exceptions have weight 0."""

    weights: dict[str, float]

    def matcher(self):
        """A function from a text's folded words to (sum of matched weights, number of words)."""
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight))
        automaton.make_automaton()
        some = bool(self.weights)

        def match(words: list[str]) -> tuple[float, int]:
            # Two blanks between words let neighbouring words match, each with its own.
            longest = {}  # by start; longer matches end later, so they come later
            for end, (length, weight) in automaton.iter(_entry(words)) if some else ():
                longest[end - length] = end, weight
            total, covered = 0.0, -1
            for start in sorted(longest):
                if start >= covered:
                    covered, weight = longest[start]
                    total += weight
            return total, len(words)

        return match


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and how its findings turn into a probability."""

    lexicon: Lexicon
    total: float
    density: float
    intercept: float

    def probability(self, features: tuple[float, float]) -> float:
        z = self.intercept + self.total * features[0] + self.density * features[1]
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def _features(found: float, words: int) -> tuple[float, float]:
    """The weight found, and the weight found per hundred words, both on a logarithmic scale."""
    return math.log1p(found), math.log1p(100 * found / max(words, 20))


#: Hashes that two labelled texts must share to count as near copies.
SIGNS = 4


def _vocabulary(batches):
    """Each text's folded words, under a number that near copies mostly share and other texts don't."""
    fold = Folder()
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            hashes, counts = shingles(part.column("text"), 3)
            ends = np.cumsum(counts)
            # The least of all hashes, in several orders: one common passage doesn't decide them all.
            orders = [mix(hashes ^ np.uint64(k)) for k in range(SIGNS)]
            sign = [hash(tuple(int(o[b - n:b].min()) for o in orders)) if n else 0 for b, n in zip(ends, counts)]
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.array(sign, pa.int64()),
                 pa.array([fold(t.as_py()) for t in part.column("text")], pa.list_(pa.string()))],
                names=["toxic", "sign", "words"])


def _entry(words) -> str:
    """Folded words as the matcher reads them."""
    return f" {'  '.join(words)} "


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", most_rows: int = 20_000,
                 exceptions: tuple[str, ...] = (), most_entries: int = 5000, seed: int = 23) -> ToxicityModel:
    """Learn a lexicon and its scale from texts labelled 0 or 1.

    Rows with a null text or label are ignored. At most about ``most_rows``
    rows, drawn at random, are used. Of near copies with the same label one is
    counted. A word or a beginning of four to eight letters enters the lexicon
    when it is at least ten times likelier in toxic texts. Exceptions are
    learned too: ordinary words that share a toxic beginning, and phrases of two
    or three words around a toxic word that at least three clean texts use and
    toxic ones hardly more often. ``exceptions`` adds phrases that never count.
    Of entries, of ordinary words and of phrases the ``most_entries`` most
    frequent are kept each, which bounds the lexicon.
    Without toxic texts every score is near the share of toxic labels, which
    is 0, and without any labels it is a half.
    """
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{label_col}`").cast("int").alias("toxic")).dropna()
    share = min(1.0, most_rows / max(rows.count(), 1))
    rows = stored(rows.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) < (1 << 20) * share), "labelled")
    texts = stored(rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
                   .mapInArrow(_vocabulary, "toxic int, sign long, words array<string>")
                   .groupBy("sign", "toxic").agg(F.min_by("words", F.size("words")).alias("words")), "vocabulary")
    of = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, toxic = of.get(0, 0), of.get(1, 0)
    weights = {}
    if toxic:
        odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
        weights = _learned(texts, odds, most_entries)
        weights |= _harmless_phrases(texts, Lexicon(weights), odds, most_entries)
    folder = Folder()
    weights |= {_entry(folder(e)): 0.0 for e in exceptions}
    return _scaled(rows, Lexicon(weights))


def _counted(texts: DataFrame, parts, name: str) -> DataFrame:
    """How many toxic and clean texts have each element of the array ``parts``."""
    return (texts.select("toxic", F.explode(F.array_distinct(parts)).alias(name)).groupBy(name)
            .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))


def _learned(texts: DataFrame, odds, most_entries: int) -> dict[str, float]:
    words = stored(_counted(texts, "words", "word"), "words")
    starts = F.transform(F.sequence(F.lit(4), F.lit(8)), lambda n: F.concat(F.lit(" "), F.substring("word", F.lit(1), n)))
    entry = F.when(F.length("word") >= 4, F.array_union(F.array(F.concat(F.lit(" "), "word", F.lit(" "))),
                                                        F.filter(starts, lambda s: F.length(s) <= F.length("word"))))
    entry = F.coalesce(entry, F.array(F.concat(F.lit(" "), "word", F.lit(" "))))
    scored = (words.select(F.explode(entry).alias("entry"), "bad", "good").groupBy("entry")
              .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).withColumn("weight", odds))
    chosen = (scored.where((F.col("bad") >= 5) & (F.col("weight") >= math.log(10)))
              .orderBy(F.desc("bad"), "entry").limit(most_entries).select("entry", "weight").collect())
    weights = {r.entry: r.weight for r in chosen}
    begins = sorted(e for e in weights if not e.endswith(" "))
    if begins:
        # The entries are few, so they can travel to the words.
        known = texts.sparkSession.createDataFrame([(b,) for b in begins], "start string")
        plain = (words.where("good >= 3").withColumn("weight", odds).where("weight < 1")
                 .select("word", "good", F.explode(starts).alias("start")).join(F.broadcast(known), "start")
                 .select("word", "good").distinct().orderBy(F.desc("good"), "word").limit(most_entries).collect())
        weights |= {_entry([r.word]): 0.0 for r in plain}
    return weights


def _harmless_phrases(texts: DataFrame, lexicon: Lexicon, odds, most_entries: int) -> dict[str, float]:
    """Phrases around toxic words that clean texts use as well, as exceptions."""
    def run(batches):
        match, bad = lexicon.matcher(), {}
        for batch in batches:
            found = []
            for words in batch.column("words").to_pylist():
                for w in set(words).difference(bad):
                    bad[w] = match([w])[0] > 0
                spans = ((i + a, i + b) for i, w in enumerate(words) if bad[w] for a, b in ((-1, 1), (0, 2), (-1, 2)))
                found.append([_entry(words[a:b]) for a, b in spans if a >= 0 and b <= len(words)])
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))],
                                             names=["toxic", "phrases"])

    phrases = _counted(texts.select("toxic", "words").mapInArrow(run, "toxic int, phrases array<string>"), "phrases", "phrase")
    plain = phrases.where("good >= 3").where(odds < 1).orderBy(F.desc("good"), "phrase").limit(most_entries).collect()
    return {r.phrase: 0.0 for r in plain}


def _scaled(rows: DataFrame, lexicon: Lexicon) -> ToxicityModel:
    """Fit how the matched weight, in total and by length, turns into a probability."""
    def run(batches):
        fold, match = Folder(), lexicon.matcher()
        for batch in batches:
            found = [_features(*match(fold(t.as_py()))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([f[0] for f in found], pa.float64()),
                                              pa.array([f[1] for f in found], pa.float64())], names=["toxic", "a", "b"])

    seen = stored(rows.mapInArrow(run, "toxic int, a double, b double"), "features")
    counts = seen.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).first()
    if not counts.n or counts.bad in (0, counts.n):
        rate = ((counts.bad or 0) + 0.5) / (counts.n + 1)
        return ToxicityModel(lexicon, 0.0, 0.0, math.log(rate / (1 - rate)))
    points = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(seen)
    fitted = LogisticRegression(labelCol="toxic", regParam=1e-3, maxIter=50, family="binomial",
                                lowerBoundsOnCoefficients=Matrices.dense(1, 2, [0.0, 0.0])).fit(points)
    total, density = fitted.coefficients.toArray().tolist()
    return ToxicityModel(lexicon, total, density, fitted.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id and ``toxicity``, the probability that the text is toxic.

    Null and empty texts score as texts without a match. Ids are kept as they
    are, null and repeated ones too; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model, fold = shared.value, Folder()
        match = model.lexicon.matcher()
        for batch in batches:
            scores = [model.probability(_features(*match(fold(t.as_py() or "")))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], names=["id", "toxicity"])

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, toxicity double").withColumnRenamed("id", id_col)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four of five documents; the others are held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = fit_toxicity(docs.join(labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: ToxicityModel, below: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns included, whose toxicity is below the bound; null texts count as empty."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches):
        model, fold = shared.value, Folder()
        match = model.lexicon.matcher()
        for batch in batches:
            texts = batch.column(place)
            yield batch.filter(pa.array([model.probability(_features(*match(fold(t.as_py() or "")))) < below
                                         for t in texts], pa.bool_()))

    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])  # any names can pass this way
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)
