"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.storage import materialize

#: Edges that a task holds at once while it joins paths among them.
CHUNK_EDGES = 1_000_000


def star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each vertex to the smallest one that paths in this chunk lead to."""
    vertices, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(vertices))
    while (root[left] != root[right]).any():
        high, low = np.maximum(root[left], root[right]), np.minimum(root[left], root[right])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(vertices))
    return vertices[moved], vertices[root[moved]]


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each chunk by stars that connect the same vertices."""
    held: list[pa.RecordBatch] = []

    def stars() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        a, b = star_edges(table.column(0).to_numpy(), table.column(1).to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) >= CHUNK_EDGES:
            yield stars()
            held = []
    if held:
        yield stars()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the vertices of ``edges (a long, b long)`` by component.

    Returns ``(v, root)``, one row per vertex that has an edge to another one;
    vertices share a root exactly when a path joins them. In each round every
    task first joins the paths among the edges it reads, then each vertex points
    to the first of its neighbours and itself in an order that changes with the
    round, and the graph is contracted along these pointers. Long chains and
    large stars both vanish within few rounds. Each round is written to shared
    storage.
    """
    edges = materialize(
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    orders = np.random.default_rng(11)
    steps: list[DataFrame] = []
    while not steps or not edges.isEmpty():
        # XOR with one number reorders all vertices and undoes itself.
        order = F.lit(int(orders.integers(-2**63, 2**63 - 1)))
        placed = edges.select(F.col("a").bitwiseXOR(order).alias("a"), F.col("b").bitwiseXOR(order).alias("b"))
        short = placed.mapInArrow(_shorten, "a long, b long")
        both = short.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                            .alias("edge")).select("edge.*")
        step = materialize(
            both.groupBy("a").agg(F.min("b").alias("b"))
            .select(F.col("a").bitwiseXOR(order).alias("v"), F.least("a", "b").bitwiseXOR(order).alias("root")),
            "contraction")
        steps.append(step)
        edges = materialize(
            edges.join(step.select(F.col("v").alias("a"), F.col("root").alias("ra")), "a")
            .join(step.select(F.col("v").alias("b"), F.col("root").alias("rb")), "b")
            .where(F.col("ra") != F.col("rb"))
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "edges")
    labels = steps[0]
    for step in steps[1:]:
        following = step.select(F.col("v").alias("root"), F.col("root").alias("next"))
        labels = labels.join(following, "root", "left").select("v", F.coalesce("next", "root").alias("root"))
    return materialize(labels, "components") if len(steps) > 1 else labels
