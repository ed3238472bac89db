"""Align two tokenizers' tokens of the same texts, and count which tokens stand for each other.

Both tokenizers say which part of a text a token comes from. These spans are
the first, coarse cuts. They only know whole characters, so a token that holds
some of a character's bytes is placed by its own decoded bytes. Where tokens of
both end, a group ends; two tokens that overlap inside a group are linked.

Neither tokenizer joins letters over a single blank between words, so a text is
aligned word by word and every word only once in a worker.
"""

from __future__ import annotations

import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import read_table, stored

#: Pairs of ids, the most frequent ones, whose counts every executor gets; others are joined.
FREQUENT = 1 << 17
#: Characters of the words that a worker remembers; it starts anew when there are more.
MOST_LETTERS = 20_000_000

_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
_BLANK = "▁"


def _byte_letters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write bytes with: most stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of every token, end to end, and every id as text."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.names = [str(i) for i in range(len(tokens))]
        self.digits = np.array([len(n) for n in self.names], np.int64)

    def ends(self, ids: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where each token's bytes end, in texts that begin at ``at`` with their tokens from ``first``.

        That is where its span ends, unless the span covers more or less than the token's own bytes.
        """
        sizes = self.sizes[ids]
        run = np.append(0, np.cumsum(sizes))
        text = np.searchsorted(first, np.arange(len(ids)), "right") - 1
        own = run[1:] - run[first[text]] + at[text]
        return np.where((end - begin == sizes) & (end == own), end, own)


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _flat(lists, count: int) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64, count)


class Aligner:
    """Aligns texts, each with a blank in front, between a byte-level tokenizer A and a SentencePiece model B."""

    def __init__(self, a_definition: str, b_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(a_definition), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        letters, pieces = _byte_letters(), [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_tokens = Vocabulary([bytes(letters.get(c, 0) for c in self.a.id_to_token(i) or "")
                                    for i in range(self.a.get_vocab_size())])
        self.b_tokens = Vocabulary([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_BLANK, " ").encode()
                                    for i, p in enumerate(pieces)])
        self.by_word = not any(_BLANK in p.lstrip(_BLANK) for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.letters = 0
        self.groups: list[str] = []
        #: Per word: tokens of A, tokens of B, first of its links, number of links; no tokens if bytes were changed.
        self.table, self.links = np.empty((0, 4), np.int64), np.empty(0, np.int64)

    def words(self, text: str) -> list[str]:
        """The text's words, each without the blank before it; a null or empty text has none."""
        if not text:
            return []
        words = _BETWEEN.split(" " + text) if self.by_word else [" " + text]
        words[0] = words[0][1:]
        return words

    def learn(self, words: set[str]) -> None:
        """Align the words that aren't remembered yet, all at once."""
        if self.letters > MOST_LETTERS:
            self.forget()
        new = list(words.difference(self.known))
        for some in (new[i:i + 20_000] for i in range(0, len(new), 20_000)):
            self.known.update(zip(some, range(len(self.groups), len(self.groups) + len(some))))
            self.letters += sum(map(len, some)) + 20 * len(some)
            self._align(some)

    def _align(self, words: list[str]) -> None:
        texts = [" " + w for w in words]
        raw = np.frombuffer("".join(texts).encode(), np.uint8)
        # Where each character begins, and each text by characters and by bytes.
        chars = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))
        first_char = np.append(0, np.cumsum([len(t) for t in texts]))
        at = chars[first_char]
        a = self.a.encode_batch(texts, add_special_tokens=False)
        b = self.b.encode(words, return_type="offset_mapping", num_threads=1)
        sides = []
        for vocabulary, ids, spans, shift in (
                (self.a_tokens, [e.ids for e in a], [e.offsets for e in a], 0),
                (self.b_tokens, [e["ids"] for e in b], [e["offsets"] for e in b], 1)):  # B adds the blank itself
            counts = np.array([len(i) for i in ids])
            ids = _flat(ids, counts.sum())
            begin, end = _flat(chain.from_iterable(spans), 2 * len(ids)).reshape(-1, 2).T + np.repeat(first_char[:-1], counts) + shift
            first = np.cumsum(counts) - counts
            begin[first] -= shift
            last = len(chars) - 1
            ends = vocabulary.ends(ids, chars[np.minimum(begin, last)], chars[np.minimum(end, last)], first, at[:-1])
            sizes = np.add.reduceat(vocabulary.sizes[ids], first)
            same = sizes == np.diff(at)
            checked = np.repeat(same, counts)
            read = vocabulary.bytes[_slices(vocabulary.starts[ids[checked]], vocabulary.sizes[ids[checked]])]
            texts_of = np.flatnonzero(same)
            if len(texts_of):
                equal = read == raw[_slices(at[:-1][same], sizes[same])]
                same[texts_of] = np.logical_and.reduceat(equal, np.cumsum(sizes[same]) - sizes[same])
            sides.append((ids, counts, ends, same))
        good = sides[0][3] & sides[1][3]
        (a_ids, a_counts, a_ends), (b_ids, b_counts, b_ends) = (
            (ids[np.repeat(good, counts)], np.where(good, counts, 0), ends[np.repeat(good, counts)])
            for ids, counts, ends, _ in sides)
        # Tokens of B from the one that holds A's first byte to the one that holds its last.
        low = np.searchsorted(b_ends, a_ends - self.a_tokens.sizes[a_ids], "right")
        many = np.searchsorted(b_ends, a_ends) - low + 1
        links = np.repeat(a_ids, many) * len(self.b_tokens.names) + b_ids[_slices(low, many)]
        word = np.repeat(np.arange(len(words)), a_counts)
        n_links = np.bincount(word, many, len(words)).astype(np.int64)
        start = len(self.links) + np.cumsum(n_links) - n_links
        self.links = np.concatenate([self.links, links])
        self.table = np.concatenate([self.table, np.stack([a_counts, b_counts, start, n_links], axis=1)])
        self.groups += self._texts(a_ids, a_ends, b_ids, b_ends, a_counts + b_counts)

    def _texts(self, a_ids, a_ends, b_ids, b_ends, counts) -> list[str]:
        """Each word's groups as text: tokens by group, those of A before those of B, with a sign after each."""
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        group = np.concatenate([np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)])
        side = np.repeat([0, 1], [len(a_ids), len(b_ids)])
        order = np.argsort(2 * group + side, kind="stable")
        group, side = group[order], side[order]
        new_group, new_side = np.append(group[1:] != group[:-1], True)[:len(group)], np.append(side[1:] != side[:-1], True)[:len(group)]
        signs = map(",|;".__getitem__, np.where(new_group, 2, np.where(new_side, 1, 0)).tolist())
        names = [*map(self.a_tokens.names.__getitem__, a_ids.tolist()), *map(self.b_tokens.names.__getitem__, b_ids.tolist())]
        text = "".join(chain.from_iterable(zip(map(names.__getitem__, order.tolist()), signs)))
        sizes = np.concatenate([self.a_tokens.digits[a_ids], self.b_tokens.digits[b_ids]])[order] + 1
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))].tolist()
        return [text[i:max(i, j - 1)] for i, j in zip(ends, ends[1:])]

    def __call__(self, texts: list[str | None]):
        """For each text: tokens of A and of B, groups as text, and its links; none if a tokenizer changes its bytes."""
        split = [self.words(t) for t in texts]
        self.learn(set(chain.from_iterable(split)))
        for words in split:
            numbers = [self.known[w] for w in words]
            rows = self.table[numbers]
            if len(rows) and rows[:, 0].all():
                yield (int(rows[:, 0].sum()), int(rows[:, 1].sum()), ";".join(map(self.groups.__getitem__, numbers)),
                       self.links[_slices(rows[:, 2], rows[:, 3])])
            else:
                yield 0, 0, "", self.links[:0]


def align_tokens(docs: DataFrame, a_tokenizer: str | Path, b_model: str | Path, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document, with its tokens of both kinds, their groups and links.

    ``row`` is a number of its own, ``groups`` the groups as text (``a1,a2|b1;a3|b2``),
    ``pairs`` the distinct linked pairs as A's id times B's vocabulary size plus B's id, and
    ``times`` how many links each has. Null and empty texts, and texts of which a
    tokenizer changes the bytes, have no tokens. Null and repeated ids are kept as they
    are; other columns are ignored. Only the driver reads the two files.
    """
    shared = docs.sparkSession.sparkContext.broadcast((Path(a_tokenizer).read_text(), Path(b_model).read_bytes()))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def run(batches):
        align, row = _aligner(*shared.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                out = []
                for n_a, n_b, groups, links in align(part.column("text").to_pylist()):
                    pairs, times = np.unique(links, return_counts=True)
                    out.append((row, n_a, n_b, groups.count("|"), len(links), groups, pairs, times))
                    row += 1
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, zip(*out), _KINDS)], names=["id", *_NAMES])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, row long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                 "pairs array<long>, times array<long>").withColumnRenamed("id", id_col)


_NAMES = ("row", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times")
_KINDS = [pa.int64()] * 5 + [pa.string()] + [pa.list_(pa.int64())] * 2

_aligners: dict[int, Aligner] = {}


def _aligner(a_definition: str, b_model: bytes) -> Aligner:
    """The worker's aligner for two tokenizers, kept between tasks."""
    key = hash((a_definition, b_model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(a_definition, b_model)
    return _aligners[key]


def link_support(aligned: DataFrame, b_size: int) -> DataFrame:
    """Per ``row`` of a stored :func:`align_tokens`: ``n_best`` and ``count_sum`` of its links.

    A link counts as often as the corpus links its pair of ids. ``n_best`` are the links
    whose count is the highest for their id of B. Rows without links are left out.
    """
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    counts = stored(links.groupBy("pair").agg(F.sum("times").alias("n")), "pairs")
    b = (F.col("pair") % b_size).alias("b")
    most = counts.groupBy(b).agg(F.max("n").alias("most"))  # no more rows than B has ids
    rated = stored(counts.withColumn("b", b).join(F.broadcast(most), "b")
                   .select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "rated")
    usual = stored(rated.orderBy(F.desc("n"), "pair").limit(FREQUENT), "usual")
    rare = rated.join(F.broadcast(usual), "pair", "left_anti")
    near = links.join(F.broadcast(usual), "pair")
    far = links.join(F.broadcast(usual.select("pair")), "pair", "left_anti").join(rare, "pair")
    sums = [x.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                 F.sum(F.col("times") * F.col("n")).alias("count_sum")) for x in (near, far)]
    return sums[0].unionByName(sums[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment between a byte-level and a SentencePiece vocabulary, with the support of its links."""
    from sentencepiece import SentencePieceProcessor

    folder = os.environ["TOKENIZER_DIR"]
    a, b = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    docs = align_tokens(read_table(spark, data_dir, "documents"), a, b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    docs = stored(docs.select("doc_id", "row", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), "aligned")
    support = link_support(docs, SentencePieceProcessor(model_file=b).get_piece_size())
    return docs.join(support, "row", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
