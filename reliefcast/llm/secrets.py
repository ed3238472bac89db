"""Find credentials in texts: every rule is scanned in one pass of a combined automaton."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .automaton import compile_patterns
from .scratch import read_table


@dataclass(frozen=True)
class Rule:
    """A secret is ``lead`` followed by as many characters of the class ``value`` as there are, ``least`` or more.

    Matches of a rule don't overlap; a shorter one is dropped, and what it
    covered isn't searched again.
    """

    name: str
    lead: str
    value: str
    least: int


ASSIGN = Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
              "[A-Za-z0-9+/_.=-]", 6)
ACCESS = Rule("access", "AKIA", "[A-Z0-9]", 16)
HEX = Rule("hex", "", "[0-9a-f]", 24)
RULES = (
    ASSIGN, ACCESS, HEX,
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 10),
)


@lru_cache(maxsize=8)
def scanner(rules: tuple[Rule, ...]):
    """A function from UTF-8 bytes to the secrets in them: (rule number, start byte, end byte), in text order."""
    # A rule reports as soon as a value may have begun, or, without a lead, when it is long enough.
    opening = [1 if r.lead else r.least for r in rules]
    triggers = [f"{r.lead}{r.value}{{{n}}}" for r, n in zip(rules, opening)]
    whole = compile_patterns(triggers, anywhere=True)
    moves, accepts, accepting, classes = whole.moves, whole.accepts, whole.first_accepting, whole.classes
    starts = [compile_patterns([t], backwards=True) for t in triggers]
    values = [compile_patterns([r.value]) for r in rules]
    allowed = [bytes(b for b in range(256) if v.accepts[v.moves[1][v.classes[b]]]) for v in values]

    def scan(data: bytes) -> list[tuple[int, int, int]]:
        found, done = [], [0] * len(rules)
        state = 1
        for at, kind in enumerate(data.translate(classes)):
            state = moves[state][kind]
            if state >= accepting:
                for k in accepts[state]:
                    if at < done[k]:
                        continue
                    start = _start(data, at, done[k], starts[k])
                    if start is None:
                        continue
                    end = at + 1
                    while end < len(data) and data[end] in allowed[k]:
                        end += 1
                    done[k] = end
                    if end - (at + 1 - opening[k]) >= rules[k].least:
                        found.append((k, start, end))
        return sorted(found, key=lambda x: (x[1], x[0]))

    return scan


def _start(data: bytes, last: int, first: int, back) -> int | None:
    """The leftmost start, not before ``first``, of a match that ends with the byte at ``last``."""
    state, found, at = 1, None, last
    while at >= first and state:
        state = back.moves[state][back.classes[data[at]]]
        if back.accepts[state]:
            found = at
        at -= 1
    return found


def _spans(rules: tuple[Rule, ...]):
    def run(batches):
        scan = scanner(rules)
        for batch in batches:
            out = []
            for text in batch.column("text"):
                data = (text.as_py() or "").encode()
                at = chars = 0
                spans = []
                for k, start, end in scan(data):
                    chars += len(data[at:start].decode()) if start >= at else -len(data[start:at].decode())
                    at = start
                    # A secret is ASCII from its start to its end.
                    spans.append({"kind": rules[k].name, "start": chars, "end": chars + end - start})
                out.append(spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(out, pa.list_(pa.struct(
                    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], names=["id", "spans"])
    return run


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``spans``, an array of (kind, start, end) in code points, end exclusive.

    Spans are ordered by start, then by the order of ``rules``. Null and empty
    texts have none. Every row is scanned by itself, so null or repeated ids
    come back as they are; other columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return texts.mapInArrow(_spans(tuple(rules)), f"id {kind}, spans {spans}").withColumnRenamed("id", id_col)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of the three basic kinds it has, their digest, and the spans of all rules."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    basic = [r.name for r in (ASSIGN, ACCESS, HEX)]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(basic))
    return found.select("doc_id", *map(number, basic), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
