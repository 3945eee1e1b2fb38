"""Stream routing: tags per record, selection by tag, labelled merges.

A record may carry one or more tags (a ``tags`` array column); selecting a set
of tags keeps the records that carry any of them. Merging two inputs labels
each record with the side it came from; no state is kept and nothing is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_by_rules(df: DataFrame, rules: Sequence[tuple[Column, Sequence[str]]], default: Sequence[str],
                 name: str = "tags") -> DataFrame:
    """Add ``name``: the tags of the first rule whose condition holds, else ``default``."""
    expr = None
    for cond, tags in rules:
        arr = F.array(*[F.lit(t) for t in tags])
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    fallback = F.array(*[F.lit(t) for t in default])
    return df.withColumn(name, fallback if expr is None else expr.otherwise(fallback))


def select_tags(df: DataFrame, wanted: Sequence[str], name: str = "tags") -> DataFrame:
    """Records carrying at least one of the ``wanted`` tags."""
    return df.where(F.arrays_overlap(F.col(name), F.array(*[F.lit(t) for t in wanted])))


def merge_labelled(inputs: Sequence[tuple[DataFrame, int, Column]], columns: Sequence[str]) -> DataFrame:
    """Union of inputs, each projected to ``columns`` plus ``side`` and ``label``.

    ``inputs`` holds ``(frame, side number, label expression)``.
    """
    out = None
    for df, side, label in inputs:
        part = df.select(*columns, F.lit(side).cast("int").alias("side"), label.alias("label"))
        out = part if out is None else out.unionByName(part)
    return out
