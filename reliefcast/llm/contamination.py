"""Find benchmark items in documents, also when some of their words were changed.

Items and texts are compared as sequences of words, without case and
punctuation. A window as long as an item is embedded by a random walk that
turns edits into few changed positions (Chakraborty, Goldenberg and Koucky,
2016): the walk repeats each word or moves on, as a random bit of the word and
the step says, so that two texts fall into step again after an edit. Windows
whose embeddings agree at a few sampled positions are compared exactly. Many
samples from several walks make it unlikely that all of them miss.

Embeddings agree less the longer the windows are, so long items are looked up
by parts. If an item is within its allowed edits, at least one part is within
its own share of them. Around each part found, the whole item is compared.
Items of a few words are looked up word for word.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import read_table
from .shingles import mix, slices, words

#: Bytes between words: ASCII white space, signs and control characters.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Cells of the table that says which runs of words occur in any item.
_CELLS = 1 << 22
#: Items searched in one pass over the documents.
ITEMS = 10_000
#: Windows embedded at once; each takes some kilobytes.
AT_ONCE = 4_000
#: Longest part of an item that is looked up as one; up to here, half of all embedded positions agree.
PART = 40


def samples_needed(recall: float, agree: float, positions: int) -> int:
    """Samples of ``positions`` each, of which one agrees throughout with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - agree ** positions))


def runs(text: np.ndarray, n: int) -> np.ndarray:
    """A number for every run of ``n`` words in ``text``."""
    out = np.zeros(max(0, len(text) - n + 1), np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + text[i:i + len(out)]
    return mix(out)


class ShortItems:
    """Items that are only found word for word."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.by_length = defaultdict(lambda: defaultdict(list))
        for key, item in items:
            self.by_length[len(item)][int(runs(item, len(item))[0])].append(key)
        self.by_length = {n: dict(keys) for n, keys in self.by_length.items()}

    def search(self, text: np.ndarray, starts: np.ndarray, counts: np.ndarray):
        """As :meth:`ItemIndex.search`, with each item's first place in a text."""
        out = []
        for n, keys in self.by_length.items():
            seen = runs(text, n)
            at = np.flatnonzero(np.isin(seen, np.array(list(keys), np.uint64)))
            docs = np.searchsorted(starts, at, "right") - 1
            inside = at + n <= (starts + counts)[docs]
            at, docs = at[inside], docs[inside]
            _, first = np.unique(np.stack([docs.astype(np.uint64), seen[at]]), axis=1, return_index=True)
            out += [(int(docs[i]), key, 0, int(at[i] - starts[docs[i]]), n) for i in first for key in keys[int(seen[at[i]])]]
        return out


class ItemIndex:
    """The items of one pass and their parts, by length, with the signatures of the parts' embeddings."""

    def __init__(self, items: list[tuple[int, np.ndarray]], edits: float, recall: float, walks: int = 8,
                 positions: int = 4, agree: float = 0.5, seed: int = 41):
        self.edits, self.walks, self.positions = edits, walks, positions
        self.samples = -(-samples_needed(recall, agree, positions) // walks)
        self.random = np.random.default_rng(seed)
        self.bits = self.random.integers(0, 1 << 63, walks, dtype=np.int64).astype(np.uint64)
        self.vocabulary = np.zeros(_CELLS, bool)
        self.items = items
        lengths = defaultdict(list)
        for number, (_, item) in enumerate(items):
            begin = 0
            for part in np.array_split(item, -(-len(item) // PART)):
                lengths[len(part)].append((number, begin, part))
                begin += len(part)
        # The longest runs of which every part keeps one whatever the edits.
        self.run = next(r for r in (3, 2, 1) if all(self.kept(n, r) > 0 for n in lengths) or r == 1)
        self.by_length = {}
        for n, group in lengths.items():
            at = self.random.integers(0, 2 * n, (walks, self.samples, positions))
            found = defaultdict(list)
            for k, signs in enumerate(self.signatures(np.stack([x for *_, x in group]), at).T):
                for i, sign in enumerate(signs.tolist()):
                    found[k, sign].append(i)
            signs = np.unique(np.array([sign for _, sign in found], np.uint64))
            own = np.unique(np.concatenate([self.cell(x) for *_, x in group]))
            self.vocabulary[own] = True
            self.by_length[n] = [x[:2] for x in group], own, at, dict(found), signs

    def cell(self, text: np.ndarray) -> np.ndarray:
        """The table cell of every run of words in ``text``."""
        return (runs(text, self.run) >> np.uint64(42)).astype(np.int64)

    def kept(self, n: int, run: int) -> int:
        """Runs of a part of ``n`` words that are left after as many edits as are allowed; one spoils ``run``."""
        return n - run + 1 - run * self.allowed(n)

    def likely_starts(self, at: np.ndarray, n: int) -> np.ndarray:
        """Where a part of ``n`` words may begin, if its runs of words are at ``at``. None is missed."""
        k, need = self.allowed(n), max(1, self.kept(n, self.run))
        span = n + k - self.run
        low, high = at[need - 1:] - span, at[:max(0, len(at) - need + 1)]
        low, high = np.maximum(low[low <= high], 0), high[low <= high]
        size = high - low + 1
        return np.unique(np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum()))

    def signatures(self, windows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A number per window and sample, from the words of its embedding at the sampled positions."""
        m, n = windows.shape
        padded = np.concatenate([windows, np.zeros((m, 1), np.uint64)], axis=1)
        place = np.zeros((self.walks, m), np.int64)
        steps = np.empty((2 * n, self.walks, m), np.uint64)
        for t in range(2 * n):
            steps[t] = now = padded[np.arange(m), place]
            turn = mix(now ^ (self.bits + np.uint64(t))[:, None]) >> np.uint64(63)
            place = np.minimum(place + turn.astype(np.int64), n)
        walk = np.arange(self.walks)[:, None]
        sign = np.zeros((self.walks, self.samples, m), np.uint64)
        for k in range(self.positions):
            sign = mix(sign ^ steps[at[:, :, k], walk])
        return sign.reshape(-1, m).T

    def allowed(self, n: int) -> int:
        return int(self.edits * n)

    def search(self, text: np.ndarray, starts: np.ndarray, counts: np.ndarray):
        """(text number, item id, edits, first word, item length) for the texts whose words follow each other in ``text``."""
        cells = self.cell(text)
        seen_at = np.flatnonzero(self.vocabulary[cells])
        cells = cells[seen_at]
        ends = starts + counts
        near: dict[tuple[int, int], set[int]] = defaultdict(set)
        for n, (group, own, at, found, signs) in self.by_length.items():
            first = self.likely_starts(seen_at[np.isin(cells, own)], n)
            for some in np.array_split(first, -(-len(first) // AT_ONCE) or 1):
                if not len(some):
                    continue
                docs = np.searchsorted(starts, some, "right") - 1
                index = some[:, None] + np.arange(n)
                inside = index < ends[docs][:, None]
                windows = np.where(inside, text[np.minimum(index, len(text) - 1)], np.uint64(0))
                seen = self.signatures(windows, at)
                pairs = {(w, i) for w, s in zip(*np.nonzero(np.isin(seen, signs)))
                         for i in found.get((int(s), int(seen[w, s])), ())}
                for w, i in pairs:
                    number, begin = group[i]
                    near[int(docs[w]), number].add(int(some[w]) - begin)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for (doc, number), places in near.items():
            key, item = self.items[number]
            n, k, done = len(item), self.allowed(len(item)), -math.inf
            for a in sorted(places):
                least = best.get((doc, key), (k + 1,))[0]
                if a <= done or not least:
                    continue
                done = a + k  # the words compared now hold every match that begins up to here
                some = text[max(int(starts[doc]), a - k):min(int(ends[doc]), done + n + k)]
                # Words of the item that the text lacks each take an edit.
                if n - np.isin(item, some).sum() < least and (edits := edit_distance(item, some)) < least:
                    best[doc, key] = edits, max(0, a - int(starts[doc])), n
        return [(doc, item, *rest) for (doc, item), rest in best.items()]


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest insertions, deletions and changes of words that turn the item into some part of the text."""
    along = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item):
        new = np.minimum(np.append(i + 1, row[:-1] + (text != word)), row + 1)
        row = np.minimum.accumulate(new - along) + along
    return int(row.min())


def find_items(docs: DataFrame, items: DataFrame, edits: float = 0.2, recall: float = 0.99, least_words: int = 8,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """Documents that contain an item, give or take ``edits`` changed words per word of it.

    One row per document and item found: the document's id, ``item_id``,
    ``edits``, ``first_word`` (about where it begins) and ``n_words`` of the
    item. An item within the edits is found with probability ``recall``; what is
    reported is exact. Items of under ``least_words`` words are found word for
    word only. Null items, items without a word and null ids are left out; null
    and empty texts contain nothing. Rows that repeat an
    id are searched each, and the closest match is reported. Other columns are
    ignored. Items are searched in blocks of 10,000, each in one pass.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id is not null")
    known = items.select(F.col(f"`{item_col}`").cast("long").alias("item"), F.col(f"`{item_text_col}`").alias("text")).dropna()
    blocks = max(1, -(-known.count() // ITEMS))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, item_id long, edits int, first_word long, n_words int"
    out = None
    for block in range(blocks):
        own = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        hashes, counts = words(own.column("text").combine_chunks(), _BETWEEN)
        cuts = np.split(hashes, np.cumsum(counts)[:-1]) if len(counts) else []
        keyed = [(k, x) for k, x in zip(own.column("item").to_pylist(), cuts) if len(x)]
        index = (ItemIndex([x for x in keyed if len(x[1]) >= least_words], edits, recall),
                 ShortItems([x for x in keyed if len(x[1]) < least_words]))
        found = texts.mapInArrow(_search(spark.sparkContext.broadcast(index)), schema)
        out = found if out is None else out.unionByName(found)
    best = out.groupBy("id", "item_id").agg(F.min(F.struct("edits", "first_word", "n_words")).alias("best"))
    return best.select(F.col("id").alias(id_col), "item_id", "best.*")


def _search(shared):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                text, counts = words(part.column("text"), _BETWEEN)
                starts = np.cumsum(counts) - counts
                found = [x for index in shared.value for x in index.search(text, starts, counts)] if len(text) else []
                if found:
                    doc, item, edits, first, n = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(doc)), pa.array(item, pa.int64()), pa.array(edits, pa.int32()),
                         pa.array(first, pa.int64()), pa.array(n, pa.int32())],
                        names=["id", "item_id", "edits", "first_word", "n_words"])
    return run


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
