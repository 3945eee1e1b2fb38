"""What conversations share from their start: the trie of all their turns.

Each turn sequence from the start of a conversation is known by a fingerprint,
the XOR of the hashes of its turns with their places, so that all prefixes of a
conversation come from one running aggregate. Tasks insert conversations into
Z-fast tries: compacted tries whose nodes are hashed at one well-chosen depth
each, where a binary search finds them. The nodes of all tries, expanded to one
row for each depth, are then summed up. A conversation enters in stretches of
``SPAN`` turns, so that its length is not bounded by what a task holds.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ordered import with_running
from eventlens.storage import materialize

#: Turns in a stretch, turns that one trie takes before its nodes are handed on, and ids joined at a time.
SPAN, TRIE_TURNS, ID_BLOCK = 1024, 1_000_000, 4096
_NODE = "depth long, hi long, lo long, parent_hi long, parent_lo long, size long, n_convs long, conv_id long"


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


@dataclass
class Node:
    """A branch without forks: the prefixes of lengths (start, end] of ``path``, which begins at length ``base``."""

    start: int
    end: int
    path: list[bytes]
    base: int
    rows: int
    members: int = 0
    smallest: int | None = None

    def prefix(self, length: int) -> bytes:
        return self.path[length - self.base - 1]


class ZFastTrie:
    """A compacted trie over sequences given as the fingerprints of their prefixes."""

    def __init__(self) -> None:
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}  # by the first prefix on the branch
        self.ends: dict[bytes, Node] = {}

    def _put(self, node: Node) -> None:
        self.handles[node.prefix(two_fattest(node.start, node.end))] = node
        self.edges[node.prefix(node.start + 1)] = node
        self.ends[node.prefix(node.end)] = node

    def exit_node(self, path: list[bytes], base: int) -> tuple[int, Node | None]:
        """How far a sequence surely follows the trie, and the branch on which it then ends or leaves it, if any."""
        low, high = base, base + len(path)
        while low < high:
            length = two_fattest(low, high)
            node = self.handles.get(path[length - base - 1])
            if node is None:
                high = length - 1
            elif node.end <= base + len(path) and path[node.end - base - 1] == node.prefix(node.end):
                low = node.end
            else:
                return length, node
        return low, self.edges.get(path[low - base]) if low < base + len(path) else None

    def insert(self, path: list[bytes], base: int, rows: int, member: int) -> None:
        """Add the prefixes of lengths (base, base + len(path)]; ``rows`` is where the caller keeps the first."""
        end = base + len(path)
        shared, node = self.exit_node(path, base)
        if node is not None:
            # Prefixes agree up to some length and differ from there on.
            longer = range(shared + 1, min(node.end, end) + 1)
            shared += bisect_left(longer, True, key=lambda d: path[d - base - 1] != node.prefix(d))
            if shared < node.end:
                del self.handles[node.prefix(two_fattest(node.start, node.end))]
                upper = Node(node.start, shared, node.path, node.base, node.rows)
                node.start = shared
                self._put(upper)
                self._put(node)
        if shared < end:
            self._put(Node(shared, end, path, base, rows))
        last = self.ends[path[-1]]
        last.members += 1
        last.smallest = member if last.smallest is None else min(member, last.smallest)

    def branches(self) -> list[Node]:
        """All branches, with the members of those that go on from them."""
        nodes = sorted(self.ends.values(), key=lambda n: -n.start)
        for node in nodes:
            if node.start > node.base:  # else it starts the stretch
                above = self.ends[node.prefix(node.start)]
                above.members += node.members
                above.smallest = node.smallest if above.smallest is None else min(above.smallest, node.smallest)
        return nodes


def _fingerprints(hi: np.ndarray, lo: np.ndarray) -> list[bytes]:
    return np.stack([hi, lo], axis=1).view("V16").ravel().tolist()


def _trie_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert stretches ``(conv_id, turns array<struct>)`` and return the nodes found, one row for each depth."""
    names = ("depth", "hi", "lo", "parent_hi", "parent_lo", "size")

    def expanded(trie: ZFastTrie, held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        nodes = trie.branches()
        columns, lengths = np.concatenate(held, axis=1), [n.end - n.start for n in nodes]
        if nodes:
            at = np.concatenate([np.arange(n.start, n.end) - n.base + n.rows for n in nodes])
            out = [*columns[:, at], np.repeat([n.members for n in nodes], lengths),
                   np.repeat([n.smallest for n in nodes], lengths)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], [*names, "n_convs", "conv_id"])

    trie, held, rows = ZFastTrie(), [np.empty((6, 0), np.int64)], 0
    for batch in batches:
        turns = batch.column(1)
        values, bounds = turns.flatten(), np.append(0, np.cumsum(turns.value_lengths()))
        columns = np.stack([values.field(name).to_numpy() for name in names])
        keys = _fingerprints(columns[1], columns[2])
        for member, start, end in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            trie.insert(keys[start:end], int(columns[0, start]) - 1, rows + start, member)
        held.append(columns)
        rows += columns.shape[1]
        if rows >= TRIE_TURNS:
            yield from expanded(trie, held)
            trie, held, rows = ZFastTrie(), held[:1], 0
    yield from expanded(trie, held)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ``ids`` of each ``(hi, lo)``, whose rows follow each other in order."""
    key, digest = None, None
    for batch in batches:
        out = []
        for hi, lo, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (hi, lo) == key:
                digest.update(b"," + ids.encode())
            else:
                if key is not None:
                    out.append((*key, digest.hexdigest()))
                key, digest = (hi, lo), hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("hi", "lo", "ends_sha256"), x)) for x in out], _ENDS)
    if key is not None:
        yield pa.RecordBatch.from_pylist([{"hi": key[0], "lo": key[1], "ends_sha256": digest.hexdigest()}], _ENDS)


_ENDS = pa.schema([("hi", pa.int64()), ("lo", pa.int64()), ("ends_sha256", pa.string())])


def _hash_of_ends(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ascending, comma-joined ids of ``ends (hi, lo, conv_id)`` by ``(hi, lo)``.

    Ids are joined in blocks of at most ``ID_BLOCK``. One task hashes a node's
    blocks in order, as SHA-256 demands, but never holds more than a few.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    blocks = ends.groupBy("hi", "lo", block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast(
        "array<string>"), ",").alias("ids"))
    return (blocks.repartition("hi", "lo").sortWithinPartitions("hi", "lo", "block").select("hi", "lo", "ids")
            .mapInArrow(_hash_ids, "hi long, lo long, ends_sha256 string"))


def _paths(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation with its fingerprint, its parent's one and its last text's bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    own = turns.select("conv_id", F.col("position").alias("depth"), F.octet_length(text).cast("long").alias("size"),
                       *(F.xxhash64(F.lit(seed), "position", role, text).alias(name)
                         for seed, name in enumerate(("own_hi", "own_lo"))))
    run = with_running(own, ["conv_id"], ["depth"], F.floor(F.col("depth") / SPAN),
                       [("hi", "xor", "own_hi"), ("lo", "xor", "own_lo")])
    return run.select("conv_id", "depth", "hi", "lo", F.col("hi").bitwiseXOR(F.col("own_hi")).alias("parent_hi"),
                      F.col("lo").bitwiseXOR(F.col("own_lo")).alias("parent_lo"), "size")


def _with_root(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    root = conversations.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    zero = [F.lit(0).cast("long").alias(c) for c in ("depth", "hi", "lo")]
    return nodes.unionByName(root.select(*zero, F.lit(None).cast("long").alias("parent_hi"),
                                         F.lit(None).cast("long").alias("parent_lo"),
                                         F.lit(0).cast("long").alias("size"), "n_convs", "conv_id"))


def conversation_trie(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """The trie of ``turns (conv_id, position, role, text)``, one row for each distinct start of a conversation.

    ``conversations (conv_id)`` has all distinct ids, also those without turns;
    positions count from 1 without gaps. A null role or text equals an empty one.
    Returns for each node: ``conv_id``, its smallest member; ``depth``, its turns;
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves``, the
    childless nodes in its subtree; ``saved_tokens``, the bytes of text in its
    subtree that need not be read again when shared turns are read once;
    ``ends_sha256``, a hash of the ids of the members that end here. The root
    stands for no turns; without conversations there are no rows.
    """
    paths = materialize(_paths(turns), "conversation-paths")
    turn = F.struct("depth", "hi", "lo", "parent_hi", "parent_lo", "size")
    stretches = paths.groupBy("conv_id", F.floor((F.col("depth") - 1) / SPAN).alias("stretch")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))  # at most SPAN turns
    found = stretches.select("conv_id", "turns").mapInArrow(_trie_nodes, _NODE)
    names = ["depth", "hi", "lo", "parent_hi", "parent_lo", "size"]
    nodes = materialize(_with_root(found.groupBy(*names).agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")), conversations), "trie-nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent_hi").alias("hi"), F.col("parent_lo").alias("lo")).agg(
        F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, ["hi", "lo"], "left").fillna(0, ["n_children"]), "trie-forks")
    # A leaf's smallest member stands for the leaf: a node has as many leaves below it as such paths go through it.
    leaves = nodes.where("n_children = 0 and depth > 0").select("conv_id")
    leaf_paths = materialize(paths.join(leaves, "conv_id").select("conv_id", "depth", "hi", "lo"), "leaf-paths")
    owners = leaf_paths.groupBy("hi", "lo").agg(F.min("conv_id").alias("owner"))
    # Each node's own saving is booked on one of these paths, and counts for all that lies above it there.
    saved = (F.col("n_convs") - 1) * F.col("size")
    savings = nodes.join(owners, ["hi", "lo"]).select(F.col("owner").alias("conv_id"), "depth", saved.alias("saved"))
    upward = with_running(
        leaf_paths.join(savings, ["conv_id", "depth"], "left").withColumn("up", -F.col("depth")),
        ["conv_id"], ["up"], F.floor(F.col("up") / SPAN), [("saved_tokens", "sum", "saved")])
    totals = upward.groupBy("hi", "lo").agg(F.count("*").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    zero = [F.lit(0).cast("long").alias(c) for c in ("hi", "lo")]
    totals = totals.unionByName(nodes.agg(F.count_if(F.col("n_children") == 0).alias("n_leaves"),
                                          F.sum(saved).alias("saved_tokens")).select(*zero, "n_leaves", "saved_tokens"))

    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "hi", "lo")).alias("last"))
    ends = _hash_of_ends(conversations.join(last, "conv_id", "left").select(
        *(F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in ("hi", "lo")), "conv_id"))
    parents = nodes.select(F.col("hi").alias("parent_hi"), F.col("lo").alias("parent_lo"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, ["parent_hi", "parent_lo"], "left").join(totals, ["hi", "lo"], "left")
            .join(ends, ["hi", "lo"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

