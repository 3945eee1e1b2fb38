"""Best-fit packing of documents into fixed-length training sequences.

Every bin (one training sequence) takes at most one piece of a source and at
most one copy of a duplicate cluster, so no sequence repeats itself and
sources stay mixed.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACED = ("doc_id long, source string, cluster long, piece int, start long, length long, "
          "group int, bin int, offset long")


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """Place pieces, longest first, and return ``(bin, offset)`` for each in order.

    ``sources`` and ``clusters`` are small numbers; -1 is a cluster of one.
    Open bins are ordered by residual space and carry bitmaps of their sources
    and clusters. The search starts at the tightest bin with room and moves to
    the next larger one until neither bitmap conflicts; else a new bin opens.
    """
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    open_bins: list[tuple[int, int]] = []
    taken_sources: list[int] = []
    taken_clusters: list[int] = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        length, source, cluster = lengths[i], 1 << sources[i], 1 << clusters[i] if clusters[i] >= 0 else 0
        at = bisect_left(open_bins, (length, -1))
        while at < len(open_bins):
            number = open_bins[at][1]
            if not (taken_sources[number] & source or taken_clusters[number] & cluster):
                break
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room, number = capacity, len(taken_sources)
            taken_sources.append(0)
            taken_clusters.append(0)
        taken_sources[number] |= source
        taken_clusters[number] |= cluster
        placed[i] = (number, capacity - room)
        if room > length:
            insort(open_bins, (room - length, number))
    return placed


def _pack_group(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "cluster", "start"], kind="stable", na_position="first")
    sources = pd.factorize(rows["source"], use_na_sentinel=False)[0]
    # Only clusters with several pieces here can conflict; the others (-1) need no bit.
    shared = rows["cluster"].duplicated(keep=False).to_numpy()
    clusters = np.full(len(rows), -1)
    clusters[shared] = pd.factorize(rows["cluster"][shared])[0]
    lengths = rows["length"].tolist()
    placed = best_fit(lengths, sources.tolist(), clusters.tolist(), capacity)
    return rows.assign(bin=[b for b, _ in placed], offset=[o for _, o in placed])


def pack(docs: DataFrame, length: Column, cluster: Column, capacity: int,
         group_rows: int = 5000) -> DataFrame:
    """Pack ``docs (doc_id, source, ...)`` into bins of ``capacity`` units.

    ``length`` gives a document's size and ``cluster`` (long) its duplicate
    cluster. A document longer than a bin is cut into full pieces, which fill
    bins of their own, and a rest; nothing is cut off. Returns a row for each
    piece: ``doc_id, source, cluster, piece, start, length`` and its place
    ``group, bin, offset``; ``(group, bin)`` names the bin. Documents are dealt
    by hash into groups of about ``group_rows``, each packed in one task, so a
    source or cluster with many rows is spread over all groups. An empty or
    null text has length 0 and still gets a place; a null source is a source.
    """
    groups = max(1, -(-docs.count() // group_rows))
    pieces = (
        docs.select("doc_id", "source", cluster.alias("cluster"),
                    F.coalesce(length, F.lit(0)).cast("long").alias("size"))
        .withColumn("piece", F.explode(F.sequence(
            F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("size") / capacity) - 1).cast("int"))))
        .withColumn("start", F.col("piece").cast("long") * capacity)
        .withColumn("length", F.least(F.lit(capacity), F.col("size") - F.col("start")))
        .withColumn("group", F.pmod(F.xxhash64("doc_id", "cluster", "piece"), F.lit(groups)).cast("int"))
        .drop("size"))

    names = [column.split()[0] for column in PLACED.split(", ")]
    return pieces.groupBy("group").applyInPandas(lambda rows: _pack_group(rows, capacity)[names], PLACED)
