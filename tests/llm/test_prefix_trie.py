"""The conversation trie against plain Python, on invented chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from eventlens.llm import prefix_trie
from eventlens.llm.prefix_trie import Node, ZFastTrie, two_fattest

TURN = "conv_id long, position long, role string, text string"


def made_up_conversations(seed: int) -> dict[int, list[tuple]]:
    """Invented conversations that share starts of all lengths; some are equal, some empty, one is long."""
    rng = random.Random(seed)
    found: dict[int, list[tuple]] = {7: []}
    for c in rng.sample(range(-50, 20_000), 150):
        start = rng.choice(list(found.values()))
        turns = start[:rng.randint(0, len(start))] + [(rng.choice(["user", "", None]), rng.choice(["hi", "ä", "", None]))
                                                      for _ in range(rng.choice([0, 0, 1, 2, 9]))]
        found[c] = turns
    found[3] = [("user", str(i % 3)) for i in range(60)]
    found[5] = found[3][:41] + [("user", "other")]
    return found


def plain_trie(found: dict[int, list[tuple]]) -> set[tuple]:
    nodes, kids = defaultdict(list), defaultdict(set)
    for c, turns in found.items():
        path = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(path) + 1):
            nodes[path[:d]].append((c, len(path)))
            if d:
                kids[path[:d - 1]].add(path[:d])

    def subtree(path):
        todo = [path]
        while todo:
            yield (p := todo.pop())
            todo += kids[p]
    out = set()
    for path, members in nodes.items():
        inside, ends = list(subtree(path)), ",".join(str(c) for c, n in sorted(members) if n == len(path))
        out.add((min(members)[0], len(path), min(nodes[path[:-1]])[0] if path else None, len(members), len(kids[path]),
                 sum(not kids[p] for p in inside), sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in inside if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def tables(spark, found):
    rows = [(c, i, *t) for c, turns in found.items() for i, t in enumerate(turns, 1)]
    random.Random(2).shuffle(rows)
    return (spark.createDataFrame([(c,) for c in found], "conv_id long"),
            spark.createDataFrame(rows, TURN).repartition(3))


@pytest.mark.parametrize("span", [1024, 8])
def test_trie_matches_plain_python(spark, monkeypatch, span):
    monkeypatch.setattr(prefix_trie, "SPAN", span)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 64)
    found = made_up_conversations(span)
    got = prefix_trie.conversation_trie(*tables(spark, found)).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain_trie(found)


def test_conversations_without_turns_and_without_rows(spark):
    ids, turns = tables(spark, {4: [], 2: []})
    (root,) = prefix_trie.conversation_trie(ids, turns).collect()
    assert tuple(root) == (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())
    assert prefix_trie.conversation_trie(ids.where("false"), turns).isEmpty()


def test_two_fattest_number():
    for low in range(40):
        for high in range(low + 1, 41):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


def test_exit_nodes_match_all_prefixes():
    """Each node lies between two forks or ends, and every inserted prefix is on exactly one."""
    rng, trie, prefixes = random.Random(9), ZFastTrie(), set()
    for member in range(400):
        word = "".join(rng.choice("ab") for _ in range(rng.randint(1, 12)))
        path = [word[:d].encode() for d in range(1, len(word) + 1)]
        trie.insert(path, 0, 0, member)
        prefixes.update(path)
    nodes: list[Node] = trie.branches()
    assert sorted(n.prefix(d) for n in nodes for d in range(n.start + 1, n.end + 1)) == sorted(prefixes)
    assert sum(n.members for n in nodes if n.start == 0) == 400
