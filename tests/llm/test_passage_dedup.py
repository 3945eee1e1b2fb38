"""Passage deduplication against a plain search for every string, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from eventlens.llm import passage_dedup
from eventlens.llm.suffix_array import suffix_array

DOC = "doc_id long, text string, id string, key int"


def made_up_rows(seed: int) -> list[tuple]:
    """Invented texts with copied passages of all lengths, periodic stretches, copies, nulls and repeated rows."""
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    texts: list[str | None] = [None, "", "short", "x" * 49, "x" * 50, "x" * 51, "ab" * 200, "y" + "ab" * 90, "\0" * 60]
    for _ in range(140):
        parts = [letters(rng.choice([5, 40, 300]))]
        for _ in range(rng.randint(0, 4)):
            source = rng.choice(texts) or ""
            at = rng.randint(0, len(source))
            parts += [source[at:at + rng.choice([20, 45, 49, 50, 51, 80, 500])], letters(rng.choice([0, 1, 30]))]
        texts.append("".join(parts))
    texts += rng.choices(texts, k=20)
    order = list(range(-3, len(texts) - 3))
    rng.shuffle(order)
    rows = [(i, t, "x", 1) for i, t in zip(order, texts)]
    return rows + [rows[9], rows[12], (None, texts[14], None, None), (None, texts[14], None, None), (None, "z" * 70, "", 0)]


def plain_dedup(rows: list[tuple], length: int) -> list[tuple]:
    first: dict[bytes, float] = {}
    place = lambda i: float("inf") if i is None else i
    raw = [(i, (t or "").encode()) for i, t, *_ in rows]
    for i, t in raw:
        for a in range(len(t) - length + 1):
            first[t[a:a + length]] = min(place(i), first.get(t[a:a + length], float("inf")))
    out = []
    for i, t in raw:
        gone = np.zeros(len(t) + 1, bool)
        for a in range(len(t) - length + 1):
            if first[t[a:a + length]] < place(i):
                gone[a:a + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if t else 0, kept))
    return sorted(out, key=repr)


@pytest.mark.parametrize("length, block", [(50, 1 << 19), (50, 400), (31, 3000)])
def test_matches_plain_search(spark, monkeypatch, length, block):
    monkeypatch.setattr(passage_dedup, "BLOCK_BYTES", block)  # small ones send frequent anchors the other way
    rows = made_up_rows(length)
    got = passage_dedup.drop_repeated_passages(spark.createDataFrame(rows, DOC).repartition(4), length).collect()
    assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got), key=repr) == plain_dedup(rows, length)


def test_no_documents(spark):
    assert passage_dedup.drop_repeated_passages(spark.createDataFrame([], DOC)).isEmpty()


def test_suffix_array_is_in_order():
    rng = random.Random(4)
    for n in [*range(12), 50, 301, 1000]:
        for letters in (1, 2, 30):
            text = [rng.randint(1, letters) for _ in range(n)]
            assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(n), key=lambda i: text[i:])


def test_long_texts_are_scanned_in_slices(monkeypatch):
    monkeypatch.setattr(passage_dedup, "SLICE_BYTES", 64)
    rng = random.Random(6)
    texts = [bytes(rng.choices(b"ab", k=n)) for n in (10, 50, 700, 49, 120)]
    found = set()
    for part in passage_dedup._slices(texts, 50):
        whole, at, count, _ = passage_dedup._stretches(part, 50)
        found.update(whole[a + i:a + i + 50] for a, n in zip(at, count) for i in range(n))
    assert found == {t[i:i + 50] for t in texts for i in range(len(t) - 49)}
