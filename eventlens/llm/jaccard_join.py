"""Near-duplicate detection: documents whose word-shingle sets overlap almost fully.

Each set is cut into slices by hash. The hashes of a slice are XORed into one
key, so two documents meet under a key when no difference between them falls
into that slice. Documents that may be similar have few differences and hence
meet under some key of their size band; the groups that meet are compared
exactly, after a bit sketch whose Hamming distance is a lower bound of the
difference has excluded most pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.texts import keep_rows, row_hash, row_id
from eventlens.storage import materialize

#: Ratio between the bounds of a size band.
BAND = 1.4
#: Documents and shingles of one side of a comparison that a task holds at once.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 2_000_000
#: Words of 64 bits in the sketch that precedes an exact comparison.
SKETCH_WORDS = 32

_ODD = np.random.default_rng(7).integers(0, 2**63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z lower-cased.

    A text with fewer words than ``width`` has its whole sequence as one
    shingle; one without words has none.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = max(1, len(h) - width + 1)
    out = np.full(n, min(width, len(h)), np.uint64)
    for k in range(min(width, len(h))):
        out = _mix(out + h[k:k + n])
    return np.unique(out)


def most_differences(a: int, b: int, similarity: Fraction) -> int:
    """The largest symmetric difference of sets of these sizes that are still similar."""
    return math.floor((a + b) * (1 - similarity) / (1 + similarity))


def band_keys(hashes: np.ndarray, band: int, similarity: Fraction, slices: int, intact: int) -> list[int]:
    """The slice keys of a set in one size band.

    With d differences allowed in the band, a slice covers the share f of all
    hashes for which ``slices * (1 - f) ** d`` is ``intact``. The chance that a
    similar pair meets under no key is then below exp(-intact) at the threshold
    itself and falls fast above it.
    """
    top = math.floor(BAND ** (band + 1))
    differences = most_differences(top, top, similarity)
    if differences == 0:
        return [int(np.bitwise_xor.reduce(_mix(hashes + np.uint64(band))).view(np.int64))]
    share = 1 - (intact / slices) ** (1 / differences)
    limit = np.uint64(int(share * 2**64))
    keys = np.empty(slices, np.uint64)
    step = max(1, 1_000_000 // len(hashes))
    for i in range(0, slices, step):
        # An odd factor moves every hash to another place, so each slice holds a share of its own.
        inside = hashes * _ODD[i:min(i + step, slices), None] < limit
        keys[i:i + step] = np.bitwise_xor.reduce(np.where(inside, hashes, np.uint64(0)), axis=1)
    return _mix(keys ^ _mix(_ODD[:slices] + np.uint64(band))).view(np.int64).tolist()


def set_keys(hashes: np.ndarray, similarity: Fraction, slices: int, intact: int) -> list[int]:
    """Keys in the set's own size band, and in the next where a larger partner may lie there."""
    band = math.floor(math.log(len(hashes)) / math.log(BAND))
    largest = math.floor(len(hashes) / similarity)
    last = math.floor(math.log(largest) / math.log(BAND))
    return [key for b in range(band, last + 1) for key in band_keys(hashes, b, similarity, slices, intact)]


def _set_id(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def describe_sets(docs: DataFrame, width: int, similarity: Fraction, slices: int, intact: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, set_id, keys`` for each document; empty sets have no id."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            sizes, ids, keys = [], [], []
            for text in texts:
                hashes = shingle_set(text.as_py(), width)
                sizes.append(len(hashes))
                ids.append(_set_id(hashes) if len(hashes) else None)
                keys.append(set_keys(hashes, similarity, slices, intact) if len(hashes) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "text_hash", "n_shingles", "set_id", "keys"])

    rows = docs.select(F.col("doc_id").cast("long"), row_hash().alias("text_hash"), "text")
    return rows.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, set_id long, keys array<long>")


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray] | None,
                  similarity: Fraction) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets of a block (``right`` is None) or between two blocks.

    Pairs already connected through earlier links are passed over.
    """
    every = left + (right or [])
    sizes = np.array([len(x) for x in every])
    sketches = np.zeros((len(every), SKETCH_WORDS), np.uint64)
    for i, hashes in enumerate(every):
        bits = np.bincount((hashes >> np.uint64(7)).astype(np.int64) % (64 * SKETCH_WORDS),
                           minlength=64 * SKETCH_WORDS) & 1
        sketches[i] = np.packbits(bits.astype(np.uint8)).view(np.uint64)
    parent = list(range(len(every)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    share = float((1 - similarity) / (1 + similarity))
    for i in range(len(left)):
        first = i + 1 if right is None else len(left)
        distance = np.bitwise_count(sketches[first:] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        for j in first + np.flatnonzero(distance <= share * (sizes[first:] + sizes[i]) + 1e-9):
            if find(i) == find(int(j)):
                continue
            shared = len(np.intersect1d(every[i], every[j], assume_unique=True))
            if shared * similarity.denominator >= similarity.numerator * int(sizes[i] + sizes[j] - shared):
                parent[find(i)] = find(int(j))
                yield i, int(j)


def _compare(docs: DataFrame, members: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Links ``(a, b)`` between similar sets that are in one group of ``members``.

    ``members`` has ``doc_id, text_hash, set_id, n_shingles, root``. A group
    too large for one task is dealt into blocks, and each pair of blocks is
    compared in a task of its own.
    """
    groups = members.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    # Small groups share a task with others: the bundle number replaces the root there.
    bundles = max(1, members.count() // BLOCK_DOCS)
    # Once written, the table has a known size: Spark sends a small one to the texts and shuffles for a large one.
    dealt = materialize(
        members.join(groups, "root").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(row_id().alias("id"), "text_hash", "set_id", "root", "block",
                F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(bundles)))
                .otherwise(F.col("root")).alias("task")), "comparisons")
    texts = docs.select(row_id().alias("id"), row_hash().alias("text_hash"), "text")
    with_text = dealt.join(texts, ["id", "text_hash"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.drop_duplicates(["root", "set_id"]).groupby("root"):
            sets = {block: ([shingle_set(t.encode(), width) for t in part["text"]], part["set_id"].tolist())
                    for block, part in group.groupby("block")}
            if group["first"].iloc[0] == group["second"].iloc[0]:
                (left, ids), = sets.values()
                found += [(ids[i], ids[j]) for i, j in similar_pairs(left, None, similarity)]
            elif len(sets) == 2:
                (left, ids), (right, more) = sets.values()
                ids = ids + more
                found += [(ids[i], ids[j]) for i, j in similar_pairs(left, right, similarity)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (with_text.drop("id", "text_hash").groupBy("task", "first", "second")
            .applyInPandas(compare, "a long, b long"))


def _meetings(keys: DataFrame) -> DataFrame:
    """Groups ``(set_id, root)`` such that any two sets with a common key are in one group.

    Sets under one key form a group. Joining all groups that overlap would
    chain unrelated sets into ever larger ones, so only keys with more sets than
    a block are joined: there, near copies share many keys and would otherwise
    be compared once for each. Keys with the same sets count once.
    """
    # Most keys belong to one set. Once written, the few others have a known size, and Spark need not
    # shuffle all keys again to pick them where that size is small.
    shared = materialize(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    meetings = materialize(keys.join(shared, "key").select("set_id", "key", "n"), "meetings")
    sizes = meetings.groupBy("key", "n").agg(F.min("set_id").alias("first"),
                                             F.bit_xor(F.xxhash64("set_id")).alias("members"))
    distinct = sizes.groupBy("members", "n", "first").agg(F.min("key").alias("key"))
    met = materialize(meetings.drop("n").join(distinct, "key").select("set_id", "key", "first", "n"), "distinct-meetings")
    large = connected_components(
        met.where(F.col("n") > BLOCK_DOCS).select(F.col("set_id").alias("a"), F.col("first").alias("b")))
    return (met.where(F.col("n") <= BLOCK_DOCS).select("set_id", F.col("key").alias("root"))
            .union(large.select(F.col("v").alias("set_id"), "root")))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: Fraction = Fraction(4, 5),
                    slices: int = 128, intact: int = 14) -> DataFrame:
    """Group the documents of ``docs (doc_id, text, ...)`` whose shingle sets are linked.

    Two documents link when the Jaccard similarity of their sets reaches
    ``similarity``; a group holds all that links connect. ``slices`` and
    ``intact`` set the keys for each size band and the chance to miss a pair (see
    ``band_keys``). Returns a row for each
    document: ``doc_id, text_hash, n_shingles, set_id, component_id`` with the
    smallest doc_id of its group. Documents without words stand alone, and a
    group without any doc_id has a null component.
    """
    described = materialize(describe_sets(docs, width, similarity, slices, intact), "shingle-keys")
    # One document stands for each distinct set, so copies meet no one twice.
    sets = described.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash", "n_shingles")).alias("doc"), F.any_value("keys").alias("keys"))
    sets = materialize(sets.select("set_id", "doc.*", "keys"), "shingle-sets")
    groups = _meetings(sets.select("set_id", F.explode("keys").alias("key")))
    links = _compare(docs, materialize(sets.drop("keys").join(groups, "set_id"), "candidates"), width, similarity)
    linked = connected_components(links).select(F.col("v").alias("set_id"), "root")
    named = sets.select("set_id", "doc_id").join(linked, "set_id", "left")
    named = named.withColumn("root", F.coalesce("root", "set_id"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    names = materialize(named.join(smallest, "root").select("set_id", "component_id"), "components-by-set")
    return described.join(names, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", "set_id",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with one document of each group: the one with the smallest doc_id.

    Documents without words and those without a doc_id in their group stay.
    """
    found = near_duplicates(docs, **options)
    return keep_rows(docs, found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
