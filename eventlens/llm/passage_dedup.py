"""Removal of passages that an earlier document already has, byte for byte.

A passage counts from a fixed number of bytes on. To bring equal strings of that
length together without shuffling all of the text, each is filed under its
anchor, the least of its 16-byte grams by hash. Only anchors that several
documents have are followed up: the stretches of text around them are dealt out
by anchor, and every task sorts the suffixes of its stretches, so that equal
strings become neighbours and their first document is known.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.suffix_array import equal_neighbours, suffix_array
from eventlens.storage import materialize, released_shuffles

#: Bytes of text that a task scans at once, bytes of stretches that it sorts at once, most strings in a stretch.
SLICE_BYTES, BLOCK_BYTES, LONGEST_STRETCH = 1 << 21, 1 << 19, 64
#: Bytes of text in a bucket of the stored documents, and the most buckets that Spark allows.
BUCKET_BYTES, MOST_BUCKETS = 64 << 20, 100_000
#: Partitions of anchors for each bucket, so that sorting them stays in memory, and parts in which stretches are compared.
ANCHOR_PARTS, COMPARED_PARTS = 4, 2
GRAM = 16
_MIX = np.uint64(0x9E3779B97F4A7C15)


def string_anchors(text: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes, the least hash of its grams."""
    x = (text.astype(np.uint64) + np.uint64(1)) * _MIX
    for width in (1, 2, 4, 8):
        x = (x[:-width] ^ x[:-width] >> np.uint64(31)) * _MIX + x[width:]
    x = (x ^ x >> np.uint64(32)) * _MIX
    width, grams = 1, length - GRAM + 1
    while 2 * width <= grams:
        x = np.minimum(x[:-width], x[width:])
        width *= 2
    return np.minimum(x[:len(x) - (grams - width)], x[grams - width:]).view(np.int64)


def _slices(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Deal texts out in slices, as ``(text, offset, bytes)``; long ones are cut so that no string is lost."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, SLICE_BYTES):
            held.append((i, at, text[at:at + SLICE_BYTES + length - 1]))
            size += len(held[-1][2])
            if size >= SLICE_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _stretches(part: list[tuple[int, int, bytes]], length: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """A slice as one buffer, and its stretches of strings with one anchor: where, how many strings, the anchor."""
    whole = b"".join(text for _, _, text in part)
    anchors = string_anchors(np.frombuffer(whole, np.uint8), length)
    sizes = np.array([len(text) for _, _, text in part])
    ends = np.cumsum(sizes)
    new = np.append(True, anchors[1:] != anchors[:-1])
    new[(ends - sizes)] = True
    past = ends[:-1] - length + 1  # strings from here on would run into the next text
    new[past] = True
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(anchors)))
    inside = ~np.isin(at, np.concatenate([np.arange(p, p + length - 1) for p in past] or [at[:0]]))
    return whole, at[inside], count[inside], anchors[at[inside]]


def _anchors(length: int):
    """Each document's anchors; ``known`` if another document of the slice has it, 2 if that one also reports it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in _slices(batch.column(1).cast(pa.binary()).to_pylist(), length):
                _, at, _, anchor = _stretches(part, length)
                starts = np.cumsum([0, *(len(text) for _, _, text in part[:-1])])
                owner = ids[np.array([i for i, _, _ in part])][np.searchsorted(starts, at, "right") - 1]
                order = np.lexsort([owner, anchor])
                anchor, owner = anchor[order], owner[order]
                again = anchor[1:] == anchor[:-1]
                keep = np.append(True, ~(again & (owner[1:] == owner[:-1])))
                anchor, owner = anchor[keep], owner[keep]
                again = np.append(False, anchor[1:] == anchor[:-1])
                known = np.where(again, 2, np.append(again[1:], False))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(owner), pa.array(known.astype(np.int8))], ["anchor", "id", "known"])
    return find


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows ``(anchor, id, known)`` in the order of anchors, those whose anchor has several ids or is known."""
    held = None  # the last anchor with one of its ids, whether it is shared, and whether this row is still to be told
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, owner = (batch.column(i).to_numpy() for i in (0, 1))
        known, told = batch.column(2).to_numpy() > 0, np.zeros(len(anchor), bool)
        if held is not None:
            anchor, owner, known, told = (np.append(h, x) for h, x in zip(held, (anchor, owner, known, told)))
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        shared = np.logical_or.reduceat(known, first) | (
            np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first))
        out = np.repeat(shared, np.diff(np.append(first, len(anchor)))) & ~told
        yield pa.RecordBatch.from_arrays([pa.array(anchor[out]), pa.array(owner[out])], ["anchor", "id"])
        held = anchor[-1], owner[-1], shared[-1], shared[-1]


def _copies(strings: list[bytes], owners: np.ndarray) -> np.ndarray:
    """0 for a string that a smaller owner has too, else 1, or 2 if others have it."""
    role, first = np.zeros(len(strings), np.int8), {}
    for i in np.argsort(owners, kind="stable").tolist():
        at = first.setdefault(strings[i], i)
        role[at] += at == i or role[at] == 1
    return role


def _cut_stretches(length: int):
    """The stretches of ``(id, variant, text, anchors)`` whose anchor is among the text's ``anchors``.

    ``role`` tells copies within a slice apart (see ``_copies``), so that only one of them has to be compared.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, variants, anchors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for part in _slices(batch.column(2).cast(pa.binary()).to_pylist(), length):
                whole, at, count, anchor = _stretches(part, length)
                rows = np.array([i for i, _, _ in part])
                # An anchor that one text shares is shared by all that have it.
                found = np.isin(anchor, anchors.take(pa.array(np.unique(rows))).flatten().to_numpy())
                at, count, anchor = at[found], count[found], anchor[found]
                times = -(-count // LONGEST_STRETCH)
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                at = np.repeat(at, times) + nth * LONGEST_STRETCH
                count = np.minimum(LONGEST_STRETCH, np.repeat(count, times) - nth * LONGEST_STRETCH)
                starts = np.cumsum([0, *(len(text) for _, _, text in part[:-1])])
                of = np.searchsorted(starts, at, "right") - 1
                offset = np.array([o for _, o, _ in part])[of] + at - starts[of]
                strings = [whole[a:b] for a, b in zip(at.tolist(), (at + count + length - 1).tolist())]
                owner = ids[rows[of]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner), pa.array(variants[rows[of]]), pa.array(offset),
                     pa.array(np.repeat(anchor, times)), pa.array(_copies(strings, owner)), pa.array(strings, pa.binary())],
                    ["id", "variant", "at", "anchor", "role", "stretch"])
    return cut


def first_owners(stretches: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For runs of strings in the stretches, the least owner of a stretch that has the same string.

    Returns the number of the stretch, the run's first string and the one after
    its last, and the owner.
    """
    text = np.frombuffer(b"\0".join(stretches), np.uint8)
    sizes = np.array([len(x) for x in stretches])
    begin = np.cumsum(sizes + 1) - sizes - 1
    stretch = np.repeat(np.arange(len(sizes)), sizes - length + 1)
    counts = sizes - length + 1
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begin[stretch] + at
    number = np.full(len(text), -1)
    number[starts] = np.arange(len(starts))
    order = number[suffix_array(text.astype(np.int64) + 1)]
    order = order[order >= 0]
    groups = np.flatnonzero(np.append(True, ~equal_neighbours(text, starts[order], length)))
    least = np.empty(len(starts), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owners[stretch[order]], groups),
                             np.diff(np.append(groups, len(order))))
    run = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (stretch[1:] != stretch[:-1])))
    size = np.diff(np.append(run, len(starts)))
    return stretch[run], at[run], at[run] + size, least[run]


def _sort_stretches(length: int):
    """Find first owners for ``(anchor, stretch, first, copied, key, key2)`` in the order of anchors."""
    def block(rows: pa.Table) -> pa.RecordBatch:
        anchor, first = rows.column("anchor").to_numpy(), rows.column("first").to_numpy()
        sizes = pc.binary_length(rows.column("stretch")).to_numpy()
        same = anchor[1:] == anchor[:-1]
        met = np.append(False, same) | np.append(same, False)  # others are alone with their anchor
        alone, met = np.flatnonzero(~met), np.flatnonzero(met)
        of, start, end, owner = alone, np.zeros(len(alone), np.int64), sizes[alone] - length + 1, first[alone]
        if len(met):
            found = first_owners(rows.column("stretch").take(pa.array(met)).to_pylist(), first[met], length)
            of, start, end, owner = (np.append(x, y) for x, y in zip((of, start, end, owner), (met[found[0]], *found[1:])))
        useful = (owner < first[of]) | rows.column("copied").to_numpy()[of]
        keys = [pa.array(rows.column(c).to_numpy()[of[useful]]) for c in ("key", "key2")]
        return pa.RecordBatch.from_arrays([*keys, *(pa.array(x[useful]) for x in (start, end.astype(np.int64), owner))],
                                          ["key", "key2", "start", "end", "owner"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def blocks(last: bool) -> Iterator[pa.RecordBatch]:
            """Whole groups of one anchor, in blocks; unless it is the last time, the last group is held back."""
            rows = pa.Table.from_batches(held)
            anchor = rows.column("anchor").to_numpy()
            first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            sizes = np.cumsum(pc.binary_length(rows.column("stretch")).to_numpy().astype(np.int64) + 1)
            number = np.append(0, sizes[first[1:] - 1]) // BLOCK_BYTES
            bounds = first[np.flatnonzero(np.append(True, number[1:] != number[:-1]))].tolist()
            bounds = [b for b in bounds if b < first[-1]] + ([] if last else [int(first[-1])])
            bounds = bounds or [0]
            ends = [*bounds[1:], len(rows)] if last else bounds[1:]
            for a, b in zip(bounds, ends):
                yield block(rows.slice(a, b - a))
            held[:] = [] if last else rows.slice(bounds[-1]).combine_chunks().to_batches()

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(x.column(1).nbytes for x in held) >= BLOCK_BYTES:
                yield from blocks(False)
        if held:
            yield from blocks(True)
    return sort


_KEPT = T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                      T.StructField("kept", T.BinaryType())])


@F.arrow_udf(_KEPT)
def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove spans, given in order of their starts, and count the stretches that this leaves out."""
    out = []
    for raw, found in zip(text.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        kept, end, n_spans = [], 0, 0
        for span in found:
            if span["start"] > end or not n_spans:
                kept.append(raw[end:span["start"]])
                n_spans += 1
                end = span["start"]
            end = max(end, span["end"])
        kept.append(raw[end:])
        kept = b"".join(kept)
        out.append({"n_removed": len(raw) - len(kept), "n_spans": n_spans, "kept": kept})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def _owners_of_large(stretches: DataFrame, length: int) -> DataFrame:
    """First owners where one anchor has too many stretches for a task: string by string."""
    strings = stretches.select("key", "key2", "first", "copied", "stretch", F.explode(
        F.sequence(F.lit(0), F.octet_length("stretch") - length)).alias("start"))
    strings = strings.withColumn("string", F.substring("stretch", F.col("start") + 1, F.lit(length))).drop("stretch")
    owners = strings.groupBy("string").agg(F.min("first").alias("owner"))
    return strings.join(owners, "string").where("copied or owner < first").select(
        "key", "key2", F.col("start").cast("long"), (F.col("start") + 1).cast("long").alias("end"), "owner")


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove from ``docs (doc_id, text, ...)`` what a document with a smaller doc_id has too.

    A byte goes if it lies in a string of ``length`` bytes of UTF-8 that also
    starts in such a document, removed there or not. Strings do not span
    documents. Returns for each row ``doc_id, n_bytes, n_removed, n_spans`` (the
    stretches removed) and ``kept``, the other bytes, joined. A null text counts
    as empty. Rows without doc_id come after all others, in a fixed order of
    their texts; rows that repeat a doc_id do not come before each other.
    ``length`` is 24 at least.
    """
    spark = docs.sparkSession
    hashes = [F.xxhash64(F.lit(seed), "text").alias(name) for seed, name in enumerate(("name", "name2"))]
    beyond = F.lit(2**63 - 1) - F.pmod(F.xxhash64("text"), F.lit(2**40))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.coalesce(F.col("doc_id").cast("long"), beyond).alias("id"), *hashes)
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets, table = min(MOST_BUCKETS, 8 + total // BUCKET_BYTES), f"passage_texts_{uuid.uuid4().hex[:12]}"
    # Texts are shuffled once; all that is learnt about them comes to their buckets.
    with released_shuffles(spark):
        rows.repartition(buckets, "id").write.option("compression", "zstd").bucketBy(buckets, "id").sortBy("id").saveAsTable(table)
    stored = spark.table(table)
    firsts = materialize(stored.groupBy("name", "name2").agg(F.min("id").alias("id")).groupBy("id").agg(
        F.collect_set("name").alias("firsts")), "first-texts")
    # Tells apart the texts of a repeated doc_id; 0 or null for a copy of another document's text.
    variant = F.array_position("firsts", F.col("name"))

    anchors = (stored.join(firsts, "id").where(variant > 0).select("id", "text")
               .mapInArrow(_anchors(length), "anchor long, id long, known tinyint"))
    # Where an anchor is frequent, only one row of each slice has to meet the others.
    meeting = F.when(F.col("known") == 2, F.xxhash64("id", "anchor")).otherwise(F.col("anchor"))
    # Each step is stored before the next one, so that the disk holds the shuffle files of one at a time.
    shared = materialize(anchors.repartition(ANCHOR_PARTS * buckets, meeting).sortWithinPartitions("anchor")
                         .mapInArrow(_shared, "anchor long, id long"), "shared-anchors", compression="zstd")
    shared = shared.repartition(buckets, "id").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    stretches = materialize(
        stored.join(firsts, "id").where(variant > 0).join(shared, "id").select(
            "id", variant.alias("variant"), "text", "anchors")
        .mapInArrow(_cut_stretches(length), "id long, variant long, at long, anchor long, role tinyint, stretch binary"),
        "stretches", compression="zstd")

    keys = {"key": F.xxhash64("stretch"), "key2": F.xxhash64(F.lit(1), "stretch")}
    compared = stretches.where("role > 0").select("anchor", "stretch", "id", "role")
    large = materialize(compared.groupBy("anchor").agg(F.sum(F.octet_length("stretch") + 1).alias("size"))
                        .where(F.col("size") > BLOCK_BYTES).select("anchor"), "large-anchors")

    def distinct(rows: DataFrame) -> DataFrame:
        return rows.groupBy("anchor", "stretch").agg(
            F.min("id").alias("first"), ((F.count("*") > 1) | (F.max("role") > 1)).alias("copied")).withColumns(keys)

    # Dealt out by anchor, equal stretches meet as well: the text is shuffled once for both.
    def first_of(rows: DataFrame) -> DataFrame:
        return (distinct(rows.join(large, "anchor", "left_anti").repartition("anchor")).sortWithinPartitions("anchor")
                .select("anchor", "stretch", "first", "copied", "key", "key2")
                .mapInArrow(_sort_stretches(length), "key long, key2 long, start long, end long, owner long")
                .unionByName(_owners_of_large(distinct(rows.join(large, "anchor", "left_semi")), length)))

    owners = reduce(DataFrame.unionByName, [
        materialize(first_of(compared.where(F.pmod("anchor", F.lit(COMPARED_PARTS)) == part)), "first-owners", compression="zstd")
        for part in range(COMPARED_PARTS)])
    # Spans, too, are brought to the buckets.
    spans = materialize(stretches.withColumns(keys).select("id", "variant", "at", *keys).join(owners, ["key", "key2"]).where("owner < id")
                        .select("id", (F.col("at") + F.col("start")).alias("start"),
                                (F.col("at") + F.col("end") + (length - 1)).alias("end"), "variant"), "spans", compression="zstd")
    spans = spans.repartition(buckets, "id").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "variant"))).alias("spans"))

    size = F.octet_length("text").cast("long")
    nothing = F.array().cast("array<struct<start: bigint, end: bigint>>")
    own = F.transform(F.filter("spans", lambda s: s["variant"] == variant), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end")))
    return stored.join(firsts, "id", "left").join(spans, "id", "left").select(
        "doc_id", size.alias("n_bytes"), "text",
        F.when(variant > 0, F.coalesce(own, nothing))
        .when(size >= length, F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end"))))
        .otherwise(nothing).alias("spans")).select("doc_id", "n_bytes", _cut("text", "spans").alias("x")).select(
        "doc_id", "n_bytes", "x.*")
