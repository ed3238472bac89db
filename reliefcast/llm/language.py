"""Identify the language of texts from the pieces of a fixed vocabulary.

Each language has a probability for every piece. A word can be cut into pieces
in many ways; its probability is the sum over all of them, which one forward
pass over the word gives. A text's language is the one in which its words are
likeliest.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import read_table, stored
from .shingles import slices

#: Runs of letters; everything else separates words.
WORD = re.compile(r"[^\W\d_]+")
#: Marks the beginning of a word in the vocabulary.
BEGIN = "▁"
#: Words whose probabilities a task remembers; it starts anew when there are more.
MOST_WORDS = 300_000
#: Multiplies a piece's probability for each of its characters, so that long words neither vanish nor overflow.
SCALE = 16.0
_POWERS = np.multiply.accumulate(np.full(256, 0xD6E8FEB86659FD93, np.uint64))


def letter_words(text: str) -> list[str]:
    """A text's words in lower case; runs of nothing but signs like ``½``, ``²`` and ``Ⅳ`` aren't words."""
    return [w for w in WORD.findall(text.lower()) if w.isascii() or any(map(str.isalpha, w))]


def vocabulary(path: str | Path) -> list[str]:
    """The pieces of a SentencePiece model that consist of letters, in lower case, with or without a word's beginning."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return list(dict.fromkeys(p for p in pieces if WORD.fullmatch(p.removeprefix(BEGIN)) or p == BEGIN))


def _ending(word: str, end: int, pieces, longest: int, unknown):
    """The (begin, probabilities) of the pieces that end there in the marked word; characters are always pieces."""
    found = [(b, p) for b in range(max(0, end - longest), end) if (p := pieces.get(word[b:end])) is not None]
    if not found or found[-1][0] != end - 1:
        found.append((end - 1, unknown))
    return found


def _codes(words: list[str]) -> np.ndarray:
    """The code points of words with their begin mark, one row each, padded with zeros."""
    marked = np.array([BEGIN + w for w in words])
    return marked.view(np.uint32).reshape(len(words), -1).astype(np.uint64)


class Likelihood:
    """Log probabilities of words in every language, summed over their segmentations."""

    def __init__(self, pieces: dict[str, tuple[float, ...]], unknown: tuple[float, ...]):
        self.longest = max(map(len, pieces), default=1)
        names = [BEGIN + p for p in pieces] or [BEGIN]
        codes = _codes(list(pieces) or [""])[:, 1:]
        hashes = np.zeros(len(names), np.uint64)
        for i in range(codes.shape[1]):
            # As substrings are hashed below: from the last character to the first.
            size = np.array([len(n) - 1 for n in names])
            at = size - 1 - i
            hashes += np.where(at >= 0, codes[np.arange(len(names)), at] * _POWERS[i], np.uint64(0))
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        # The last two rows: a character outside the vocabulary, and a longer substring outside it.
        probabilities = np.array([*pieces.values(), unknown]) if pieces else np.array([unknown, unknown])
        probabilities *= SCALE ** np.array([*map(len, pieces or [""]), 1])[:, None]
        self.rows = np.concatenate([probabilities[order], probabilities[-1:], np.zeros((1, len(unknown)))])
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(self.hashes)] = True
        self.place: dict[str, int] = {}
        self.table = np.empty((0, len(unknown)))

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def _pieces(self, hashes: np.ndarray, single: bool) -> np.ndarray:
        """The probability row of each substring."""
        found = np.full(len(hashes), len(self.rows) - (2 if single else 1))
        try_ = np.flatnonzero(self.maybe[self._slot(hashes)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[try_]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[try_]
        found[try_[same]] = at[same]
        return found

    def of_words(self, words: list[str]) -> np.ndarray:
        """One row of log probabilities per word; words of similar length go through the forward pass together."""
        out = np.empty((len(words), self.rows.shape[1]))
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        while order:
            width = len(words[order[-1]]) + 1
            some = order[-max(1, 200_000 // width):]
            del order[-len(some):]
            out[some] = self._forward([words[i] for i in some])
        return out

    def _forward(self, words: list[str]) -> np.ndarray:
        """``words`` are in order of length, so that those still going on are always the last rows."""
        sizes = np.array([len(w) + 1 for w in words])
        codes = _codes(words).T
        out, lost = np.zeros((2, len(words), self.rows.shape[1]))
        forward = [np.ones_like(out)]
        for end in range(1, sizes[-1] + 1):
            on = int(np.searchsorted(sizes, end))  # rows before are complete
            total = np.zeros_like(out)
            hashes = np.zeros(len(words) - on, np.uint64)
            for k in range(min(end, self.longest)):
                hashes += codes[end - 1 - k, on:] * _POWERS[k]
                total[on:] += forward[-1 - k][on:] * self.rows[self._pieces(hashes, k == 0)]
            forward = [*forward[-self.longest:], total]
            done = slice(on, int(np.searchsorted(sizes, end, "right")))
            out[done] = np.log(total[done]) + lost[done]
            if end % 32 == 0:  # keep very long words within range
                by = np.where(total > 0, total, 1.0)
                forward = [f / by for f in forward]
                lost += np.log(by)
        return out

    def learn(self, texts: list[list[str]]) -> None:
        """Work out the words of ``texts`` that aren't remembered yet."""
        new = {w for words in texts for w in words}.difference(self.place)
        if len(self.place) + len(new) > MOST_WORDS:
            self.place.clear()
            self.table = self.table[:0]
            new = {w for words in texts for w in words}
        if new:
            new = list(new)
            self.place.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate([self.table, self.of_words(new)])

    def of_texts(self, texts: list[str]) -> list[np.ndarray | None]:
        """For each text the sums over its words, or None if it has no letter."""
        split = [letter_words(t) for t in texts]
        self.learn(split)
        return [self.table[[self.place[w] for w in words]].sum(axis=0) if words else None for words in split]


def _expected(model, languages: list[str]):
    """How often each piece is used over all segmentations of a language's words, weighted by their probability."""
    def run(batches):
        pieces, unknown = model.value
        longest = max(map(len, pieces), default=1)
        number = {name: k for k, name in enumerate(languages)}
        sums: dict[tuple[str, str], float] = defaultdict(float)
        for batch in batches:
            for lang, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "word", "n"))):
                k, word = number[lang], BEGIN + word
                # Logarithms of the summed probability up to each letter stay in range however long the word is.
                logs = [0.0]
                for end in range(1, len(word) + 1):
                    found = _ending(word, end, pieces, longest, unknown)
                    most = max(logs[b] for b, _ in found)
                    logs.append(most + math.log(sum(p[k] * math.exp(logs[b] - most) for b, p in found)))
                cut = [0.0] * len(word) + [float(n)]  # how often the word is cut at each place
                for end in range(len(word), 0, -1):
                    for b, p in _ending(word, end, pieces, longest, unknown):
                        share = cut[end] * p[k] * math.exp(logs[b] - logs[end])
                        cut[b] += share
                        sums[lang, word[b:end]] += share
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": [x[0] for x in sums], "piece": [x[1] for x in sums],
                                              "n": list(sums.values())})
    return run


def fit_languages(labelled: DataFrame, pieces: list[str], most_rows: int = 5000, rounds: int = 3,
                  text_col: str = "text", lang_col: str = "lang", seed: int = 17):
    """Piece probabilities of every language, by expectation maximisation over ``rounds``.

    Rows with a null text or language are ignored. The model is fitted on a
    random sample of about ``most_rows`` labelled rows (all, if there are no
    more). Returns (languages, {piece: probabilities}, probabilities of an
    unknown character).
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).dropna()
    total = rows.count()
    part = rows.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) < (1 << 20) * min(1.0, most_rows / max(total, 1)))

    def count(batches):
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found[lang].update(letter_words(text))
            for lang, words in found.items():
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(words), "word": pa.array(words, pa.string()),
                                                  "n": pa.array(words.values(), pa.int64())})

    words = stored(part.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word")
                   .agg(F.sum("n").alias("n")), "words")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    width = max(1, len(languages))
    even = (1.0 / max(1, len(pieces)),) * width
    model = dict.fromkeys(pieces, even), even
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)
        used = (words.repartition(spark.sparkContext.defaultParallelism, "word")
                .mapInArrow(_expected(shared, languages), "lang string, piece string, n double")
                .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
        # A count for every piece and language of a fixed vocabulary; pieces outside it are unknown characters.
        counts = {p: [0.1] * width for p in pieces}
        for r in used:
            if r.piece in counts:
                counts[r.piece][languages.index(r.lang)] += r.n
        sums = np.sum(list(counts.values()), axis=0) if counts else np.ones(width)
        model = {p: tuple((np.array(c) / sums).tolist()) for p, c in counts.items()}, tuple((0.1 / sums).tolist())
    return languages, *model


def identify_language(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``lang_pred`` and ``score``, the probability of that language among the learned ones.

    Texts that are null, empty or without a letter, and all texts when no
    language was learned, give ``und`` with score 0. Ids are kept as they are,
    null and repeated ones too; other columns are ignored.
    """
    languages, pieces, unknown = model
    shared = docs.sparkSession.sparkContext.broadcast((pieces, unknown))

    def run(batches):
        likelihood = Likelihood(*shared.value)
        for batch in batches:
            names, scores = [], []
            for part in slices(batch, "text"):
                for logs in likelihood.of_texts([t or "" for t in part.column("text").to_pylist()]):
                    if logs is None or not languages:
                        names.append("und"), scores.append(0.0)
                    else:
                        best = int(np.argmax(logs))
                        names.append(languages[best]), scores.append(float(1 / np.exp(logs - logs[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three of four documents; the others are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    pieces = vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = fit_languages(docs.where(~held_out), pieces)
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
