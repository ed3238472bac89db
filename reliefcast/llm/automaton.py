"""Deterministic automata over bytes for a set of regular expressions.

Patterns may use literals, ``\\xhh`` and escaped characters, classes such as
``[A-Za-z_-]``, groups, ``|`` and the repeats ``? * + {n} {n,} {n,m}``. Letters in
a group ``(?i:...)`` stand for either case.
All patterns are compiled together: a set of positions in the patterns becomes
one state, and states that no continuation can tell apart are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class _Parts:
    """A non-deterministic automaton under construction: empty moves and moves on byte sets."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.on: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.on.append([])
        return len(self.free) - 1


class _Pattern:
    """Adds one pattern to the parts, read left to right or, for finding starts from ends, reversed."""

    def __init__(self, text: str, parts: _Parts, backwards: bool):
        self.text, self.at, self.parts, self.backwards = text, 0, parts, backwards
        self.either_case = False

    def build(self) -> tuple[int, int]:
        ends = self._either()
        if self.at != len(self.text):
            raise ValueError(f"unexpected {self.text[self.at]!r} at {self.at} in {self.text!r}")
        return ends

    def _next(self) -> str:
        return self.text[self.at:self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _either(self) -> tuple[int, int]:
        start, end = self.parts.state(), self.parts.state()
        while True:
            a, b = self._sequence()
            self.parts.free[start].append(a)
            self.parts.free[b].append(end)
            if self._next() != "|":
                return start, end
            self.at += 1

    def _sequence(self) -> tuple[int, int]:
        pieces = []
        while self._next() and self._next() not in "|)":
            pieces += self._repeated()
        start = end = self.parts.state()
        for a, b in reversed(pieces) if self.backwards else pieces:
            self.parts.free[end].append(a)
            end = b
        return start, end

    def _repeated(self) -> list[tuple[int, int]]:
        begin = self.at
        piece = self._atom()
        sign = self._next()
        least, most = 1, 1
        if sign and sign in "?*+":
            self.at += 1
            least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        elif sign == "{":
            inner = self.text[self.at + 1:self.text.index("}", self.at)]
            self.at += len(inner) + 2
            low, comma, high = inner.partition(",")
            least, most = int(low), (int(high) if high else None) if comma else int(low)
        after = self.at

        def again() -> tuple[int, int]:
            self.at = begin
            copy = self._atom()
            self.at = after
            return copy

        out = []
        for k in range(max(least, 1) if most is None else most):
            a, b = piece if k == 0 else again()
            if k >= least:
                self.parts.free[a].append(b)
            out.append((a, b))
        if most is None and out:
            a, b = out[-1]
            self.parts.free[b].append(a)
        return out

    def _atom(self) -> tuple[int, int]:
        if self._next() == "(":
            self.at += 1
            outer = self.either_case
            if self.text.startswith("?i:", self.at):
                self.at += 3
                self.either_case = True
            inside = self._either()
            self.either_case = outer
            if self._next() != ")":
                raise ValueError(f"unclosed group in {self.text!r}")
            self.at += 1
            # States of their own keep a repeat's empty moves out of the group.
            start, end = self.parts.state(), self.parts.state()
            self.parts.free[start].append(inside[0])
            self.parts.free[inside[1]].append(end)
            return start, end
        chars = self._class() if self._next() == "[" else frozenset([self._byte()])
        if self.either_case:
            chars |= {b ^ 32 for b in chars if chr(b).isascii() and chr(b).isalpha()}
        start, end = self.parts.state(), self.parts.state()
        self.parts.on[start].append((chars, end))
        return start, end

    def _byte(self) -> int:
        c = self._take()
        if c == "\\":
            c = self._take()
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
        if ord(c) > 127:
            raise ValueError(f"only ASCII characters can stand in a pattern: {c!r}")
        return ord(c)

    def _class(self) -> frozenset[int]:
        self.at += 1
        turned = self._next() == "^"
        self.at += turned
        found: set[int] = set()
        while self._next() != "]":
            low = high = self._byte()
            if self._next() == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                high = self._byte()
            found.update(range(low, high + 1))
        self.at += 1
        return frozenset(range(256)) - found if turned else frozenset(found)


@dataclass
class Automaton:
    """``moves[state][byte class]`` is the next state; 0 can't match any more, 1 is the start.

    ``classes`` maps a byte to its class, for :meth:`bytes.translate`.
    ``accepts[state]`` has the numbers of the patterns that end there; states
    in which any does come last, from ``first_accepting`` on.
    """

    classes: bytes
    moves: list[list[int]]
    accepts: list[tuple[int, ...]]

    @property
    def first_accepting(self) -> int:
        return next((s for s, found in enumerate(self.accepts) if found), len(self.accepts))


def compile_patterns(patterns: list[str], anywhere: bool = False, backwards: bool = False) -> Automaton:
    """One minimal automaton for all patterns; with ``anywhere``, a match may begin at any byte."""
    parts = _Parts()
    start = parts.state()
    ends = {}
    for k, text in enumerate(patterns):
        a, b = _Pattern(text, parts, backwards).build()
        parts.free[start].append(a)
        ends[b] = k

    # Bytes that every pattern treats alike share a class.
    sets = list(dict.fromkeys(chars for moves in parts.on for chars, _ in moves))
    kinds: dict[tuple[bool, ...], int] = {}
    classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    sample = [classes.index(k) for k in range(len(kinds))]

    def closed(states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in parts.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)

    begin = closed([start])
    number = {frozenset(): 0, begin: 1}
    subsets = [frozenset(), begin]
    moves: list[list[int]] = []
    for subset in subsets:  # grows while it is walked
        row = []
        for b in sample:
            to = closed({t for s in subset for chars, t in parts.on[s] if b in chars})
            if anywhere:
                to |= begin
            if to not in number:
                number[to] = len(subsets)
                subsets.append(to)
            row.append(number[to])
        moves.append(row)
    if any(s in ends for s in begin):
        raise ValueError("a pattern must not match the empty string")
    accepts = [tuple(sorted({ends[s] for s in subset if s in ends})) for subset in subsets]
    return Automaton(classes, *_merged(np.array(moves), accepts))


def _merged(moves: np.ndarray, accepts: list[tuple[int, ...]]):
    """Split states by what they accept, then by where they lead, until nothing splits."""
    kinds: dict[tuple[int, ...], int] = {}
    block = np.array([kinds.setdefault(a, len(kinds)) for a in accepts])
    while True:
        look = np.column_stack([block, block[moves]])
        _, finer = np.unique(look, axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == block.max():
            break
        block = finer
    # The dead state and the start keep the numbers 0 and 1; accepting states come last.
    first = {int(b): int(np.flatnonzero(block == b)[0]) for b in set(block.tolist())}
    rest = sorted((b for b in first if b not in (block[0], block[1])), key=lambda b: bool(accepts[first[b]]))
    order = [int(block[0]), int(block[1]), *rest]
    place = {b: i for i, b in enumerate(order)}
    return [[place[int(block[t])] for t in moves[first[b]]] for b in order], [accepts[first[b]] for b in order]
