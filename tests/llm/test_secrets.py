import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from reliefcast.llm.automaton import compile_patterns
from reliefcast.llm.secrets import ACCESS, ASSIGN, HEX, RULES, find_secrets, scanner, secret_report

ASSIGNED = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def brute_force(text):
    """(rule, start, end) of the three basic rules, with Python's own regular expressions."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(k, a, b) for a, k, b in sorted(found)]


# All credentials here are made up for the tests.
PARTS = ["password", "PassWd", "secret", "Token", "api_key", "APIKEY", "apikey", "=", ":", " ", "  ", '"', "'", "AKIA",
         "AKI", "ABCDEFGH12345678", "Z9", "0123456789abcdef", "beef", "g", "-._/+", "\n", "é", "漢字", "x1", "=="]


def test_same_as_regular_expressions():
    scan, rng = scanner((ASSIGN, ACCESS, HEX)), random.Random(8)
    hits = 0
    for _ in range(6000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 25)))
        data = text.encode()
        found = [(k, len(data[:a].decode()), len(data[:b].decode())) for k, a, b in scan(data)]
        assert found == brute_force(text), text
        hits += len(found)
    assert hits > 1000


def test_more_rules_leave_the_basic_ones_alone():
    scan, rng = scanner(RULES), random.Random(9)
    for _ in range(1500):
        text = "".join(rng.choice([*PARTS, "ghp_", "xoxb-", "eyJ", "a" * 36]) for _ in range(rng.randrange(1, 25)))
        text = text.replace("é", "e").replace("漢字", "k")
        assert [x for x in scan(text.encode()) if x[0] < 3] == brute_force(text), text


def test_odd_rows(spark):
    key = "AKIA" + "Q7" * 8
    rows = [(1, None, 0), (2, "", 0), (None, f"ü {key}", 0), (3, key, 0), (3, key, 0), (4, "word " * 100_000 + key, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int").withColumn("id", F.lit(7))
    found = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in find_secrets(docs).collect()), key=str)
    one = [("access", 0, 20)]
    assert found == [(1, []), (2, []), (3, one), (3, one), (4, [("access", 500_000, 500_020)]), (None, [("access", 2, 22)])]
    assert find_secrets(docs.limit(0)).collect() == []


def test_report(spark, tmp_path):
    text = "é password = hunter22 and " + "0a" * 12 + " ghp_" + "A" * 36
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    one, two = sorted(secret_report(spark, str(tmp_path)).collect())
    base = "assign:2:21,hex:26:50"
    assert tuple(one) == (1, 1, 0, 1, hashlib.sha256(base.encode()).hexdigest(), f"{base},github:51:91")
    assert tuple(two) == (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


@pytest.mark.parametrize("pattern, letters", [
    ("a(b|cd)*e", "abcde"), ("[^a-c]{2,3}x", "abcxy"), (r"(?i:ab?)\.[0-9]+", "aAbB.1"), ("(a|b)(a|b){3}", "abc"),
    (r"\x41{2,}b?c", "AAbc")])
def test_automaton_same_as_re(pattern, letters):
    machine, rng = compile_patterns([pattern]), random.Random(10)
    matched = 0
    for _ in range(4000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(1, 7)))
        state = 1
        for b in text.encode():
            state = machine.moves[state][machine.classes[b]]
        assert bool(machine.accepts[state]) == bool(re.fullmatch(pattern, text)), text
        matched += bool(machine.accepts[state])
    assert matched
