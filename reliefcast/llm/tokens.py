"""Token ids of whole texts inside Spark tasks."""

from __future__ import annotations

import os
import re
import sys
from functools import cache
from itertools import groupby, islice
from unicodedata import category, is_normalized

import numpy as np

#: Runs of letters and digits, and runs of signs.
_PART = re.compile(r"[^\W_]+|[^\w\s]+(?:_+[^\w\s]*)*|_+(?:[^\w\s]+_*)*")


@cache
def _bound() -> re.Pattern:
    """What would make a part depend on its neighbours, or on Python's view of letters, white space and case.

    Characters that this Python doesn't know are among it; a tokenizer may know them as letters.
    """
    points = (c for c in range(0x80, sys.maxunicode + 1) if category(chr(c)) == "Cn")
    runs = (list(run) for _, run in groupby(enumerate(points), lambda x: x[1] - x[0]))
    unknown = "".join(f"{chr(run[0][1])}-{chr(run[-1][1])}" for run in runs)
    return re.compile(f"['\x1c-\x1f\u03a3\u0130{unknown}]")


#: Parts, and what lies between white space, whose ids a worker remembers; about 100 MB. When there are more, it keeps the
#: half that it met first: frequent ones are among them.
MOST_PARTS = 250_000


class TextEncoder:
    """Encodes texts with a tokenizer, each run of letters, digits or signs only once.

    That is right for tokenizers that lower-case, drop white space and part
    letters from signs; for others whole texts are encoded, as is any text with
    a special token, an apostrophe's contraction or unusual characters.
    ``definition`` is the tokenizer's JSON. Ids are little-endian 32-bit.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        probe = "Ab-cd, EF12  gh_i .J\tk(lm)."
        self.comma = self._encode([","])[0]
        self.in_parts = self._joined([probe]) == self._encode([probe])

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode runs of letters and digits in one go, with commas between them."""
        data = self._encode([",".join(words) + ","])[0]
        ends = (4 * np.flatnonzero(np.frombuffer(data, "<u4") == np.frombuffer(self.comma, "<u4")[0])).tolist()
        if len(self.comma) != 4 or len(ends) != len(words):  # the tokenizer doesn't part them at commas
            return self._encode(words)
        return [data[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends)]

    def _joined(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > MOST_PARTS:
            self.known = dict(islice(self.known.items(), MOST_PARTS // 2))
        found = [text.lower().split() for text in texts]
        new = set().union(*found).difference(self.known)
        mixed = {chunk: _PART.findall(chunk) for chunk in new if not chunk.isalnum()}
        new = new.difference(mixed).union(*mixed.values()).difference(self.known)
        words, signs = [p for p in new if p.isalnum()], [p for p in new if not p.isalnum()]
        for some, encode in ((words, self._encode_words), (signs, self._encode)):
            if some:
                self.known.update(zip(some, encode(some)))
        ids = self.known.__getitem__
        self.known.update([(chunk, b"".join(map(ids, parts))) for chunk, parts in mixed.items()])
        return [b"".join(map(ids, chunks)) for chunks in found]

    def __call__(self, text: str) -> bytes:
        return self.encode([text])[0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Many texts at once take less time than one by one."""
        out, plain = [b""] * len(texts), []
        for i, text in enumerate(texts):
            if not self.in_parts or any(t in text for t in self.special) or not is_normalized("NFC", text):
                out[i] = self._encode([text])[0]
                continue
            unusual = set(_bound().findall("".join(set(text))))
            if not unusual:
                plain.append(i)
                continue
            # Words with such characters are encoded whole; white space always parts them.
            words = re.findall(r"(?:[^\s]|[\x1c-\x1f])+", text)
            usual = iter(self._joined([w for w in words if unusual.isdisjoint(w)]))
            out[i] = b"".join(next(usual) if unusual.isdisjoint(w) else self._encode([w])[0] for w in words)
        for i, data in zip(plain, self._joined([texts[i] for i in plain])):
            out[i] = data
        return out


_encoders: dict[int, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizer, kept between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]
