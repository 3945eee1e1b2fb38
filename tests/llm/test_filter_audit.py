"""The filter audit against a plain replay of every order, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from eventlens.llm import filter_audit

DOC = "doc_id long, text string, source string, failed string"


def made_up_rows() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(3)
    texts = [None, "", "One word", "é" * 30, "a # b"]
    for _ in range(60):
        words = [rng.choice(["A", "b", "cé", "D|", "wort", "mot", "x"] + [f"w{i}" for i in range(rng.choice([3, 90]))])
                 for _ in range(rng.choice([3, 49, 50, 51, 200]))]
        texts.append(rng.choice([" ", "\t", "\n", "  "]).join(words))
    texts += rng.choices(texts, k=40)
    rows = [(i, t, rng.choice(["web", "", None, "book"]), "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    rows += [rows[0], (None, "no id", None, "x"), (None, "no id", None, "x")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)] + [(4, 1, 1), (None, 1, 1)]
    return rows, labels


def plain_audit(rows: list[tuple], labels: list[tuple]) -> set[tuple]:
    first: dict[str, int] = {}
    for i, t, *_ in rows:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    fails, out = [], set()
    for i, t, source, _ in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * sum("A" <= c <= "Z" for c in t) > 5 * len(t), "D": any(c in "#$%&*|" for c in t),
                  "E": i is not None and i > first[t]}
        good, toxic = (any(i is not None and x[0] == i and x[k] == 1 for x in labels) for k in (1, 2))
        fails.append((source or "", {k for k, v in failed.items() if v}, good, toxic))
    for part in {f[0] for f in fails}:
        docs = [f[1:] for f in fails if f[0] == part]
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                total[name] += len(gone)
                steps.append((name, (part, "".join(order), step, len(left), len(gone),
                                     sum(name in d[0] for d in docs) - len(gone), sum(d[0] == {name} for d in docs),
                                     sum(d[1] for d in gone), sum(d[2] for d in gone))))
        out |= {(*row, total[name]) for name, row in steps}
    return out


def test_audit_matches_plain_replay(spark):
    rows, labels = made_up_rows()
    docs = spark.createDataFrame(rows, DOC).repartition(4)
    got = filter_audit.audit_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain_audit(rows, labels)


def test_audit_of_nothing_is_empty(spark):
    empty = spark.createDataFrame([], DOC)
    assert filter_audit.audit_documents(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()


@pytest.mark.parametrize("name", ["A", "ABC"])
def test_any_number_of_filters(spark, name):
    docs = spark.createDataFrame([("p", 1, True, False), (None, 0, False, False)],
                                 "part string, failed int, good boolean, toxic boolean")
    got = [r for r in filter_audit.audit_filters(docs, name).collect() if r["part"] == "p"]
    assert sum(r["removed"] for r in got) == len({r["filter_order"] for r in got})
