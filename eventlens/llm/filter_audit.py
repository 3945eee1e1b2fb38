"""How document filters interact: what each one removes, alone and in every order.

Filters applied one after another remove overlapping sets of documents, so what
a filter removes depends on its place. Counts per combination of failed filters
are enough to replay every order, and a filter's fair share of the removals is
its Shapley value, taken from the potential of the game in which a coalition of
filters earns the documents that it removes.
"""

from __future__ import annotations

import hashlib
import math
import string
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.storage import materialize

#: Few words, few different words, many capitals, markup symbols, copy of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 65, 5
CAPITALS, SYMBOLS = string.ascii_uppercase.encode(), b"#$%&*|"

_FACTS = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("failed", T.IntegerType())])


def text_failures(text: bytes, n_chars: int) -> int:
    """The filters A to D that a text fails, as bits 0 to 3."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * n_chars) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


@F.arrow_udf(_FACTS)
def _text_facts(text: pa.Array) -> pa.Array:
    text = pc.fill_null(text, "")
    raw, sizes = text.cast(pa.binary()).to_pylist(), pc.utf8_length(text).to_pylist()
    return pa.StructArray.from_arrays(
        [pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in raw], pa.binary()),
         pa.array(list(map(text_failures, raw, sizes)), pa.int32())], ["digest", "failed"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, source, failed`` for each row of ``docs (doc_id, text, source, ...)``.

    ``failed`` has bit i set if the document fails the i-th of ``FILTERS``. A
    null text counts as empty. The last filter fails every document whose text
    also belongs to a smaller doc_id; a row without doc_id never fails it, nor
    does one that repeats the smallest.
    """
    facts = materialize(docs.select("doc_id", "source", _text_facts("text").alias("x")).select(
        "doc_id", "source", "x.*"), "filter-facts")
    # A text's first document is found by doc_id too, so that many copies do not meet in one task.
    firsts = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return facts.join(firsts, ["digest", "doc_id"], "left").select(
        "doc_id", "source", (F.col("failed") + F.when(copy, 1 << 4).otherwise(0)).alias("failed"))


class _Orders:
    """All orders of some filters, with the coalitions before and after each step."""

    def __init__(self, names: str):
        self.names, self.everyone = names, (1 << len(names)) - 1
        orders = list(permutations(range(len(names))))
        self.filter = np.array(orders).ravel()
        self.after = np.cumsum(1 << np.array(orders), axis=1).ravel()
        self.before = self.after - (1 << self.filter)
        self.order = np.repeat(["".join(names[i] for i in o) for o in orders], len(names))
        self.step = np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders))


def scaled_shapley(removed: np.ndarray, filters: int) -> np.ndarray:
    """Each filter's removals summed over all orders, from what each coalition removes.

    The potential of a coalition is the mean, over its members, of its worth plus
    the potentials without each member: ``|S| P(S) = v(S) + sum P(S - i)``. A
    filter's Shapley value is the potential of all filters minus the one without
    it. With ``Q(S) = |S|! P(S)`` all numbers stay whole.
    """
    potential = np.zeros(1 << filters, np.int64)
    for coalition in range(1, 1 << filters):
        members = [i for i in range(filters) if coalition >> i & 1]
        potential[coalition] = math.factorial(len(members) - 1) * removed[coalition] + sum(
            potential[coalition ^ 1 << i] for i in members)
    everyone = (1 << filters) - 1
    return np.array([potential[everyone] - filters * potential[everyone ^ 1 << i] for i in range(filters)])


def audit_filters(docs: DataFrame, names: str = FILTERS) -> DataFrame:
    """Replay every order of the filters within each part of ``docs (part, failed, good, toxic)``.

    ``failed`` has bit i set where a document fails filter ``names[i]``; ``good``
    and ``toxic`` are booleans. Returns one row for each ``part``,
    ``filter_order`` and ``step`` with ``kept`` and ``removed`` (after and by this
    step), ``redundant`` (failing this filter, but removed earlier),
    ``unique_fails`` (failing this filter only), ``good_lost`` and ``toxic_lost``
    (of the removed), and ``shapley``, the filter's removals summed over all orders.
    A null part counts as an empty one; without documents there are no rows.
    """
    orders, size = _Orders(names), 1 << len(names)
    counts = docs.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed").agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def replay(group: pd.DataFrame) -> pd.DataFrame:  # a row for each combination of failed filters
        found = np.zeros((size, 3), np.int64)
        found[group["failed"]] = group[["docs", "good", "toxic"]]
        outside = np.arange(size)[:, None] & np.arange(size) == 0
        removed = found.sum(axis=0) - outside.astype(np.int64) @ found
        here = removed[orders.after] - removed[orders.before]
        alone = 1 << orders.filter
        return pd.DataFrame({
            "part": group["part"].iloc[0], "filter_order": orders.order, "step": orders.step,
            "kept": found[:, 0].sum() - removed[orders.after, 0], "removed": here[:, 0],
            "redundant": removed[alone, 0] - here[:, 0], "unique_fails": found[alone, 0],
            "good_lost": here[:, 1], "toxic_lost": here[:, 2],
            "shapley": scaled_shapley(removed[:, 0], len(names))[orders.filter]})

    return counts.groupBy("part").applyInPandas(
        replay, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit ``FILTERS`` over ``docs`` by source, with ``labels (doc_id, quality, toxic)``.

    A document without a label is neither good nor toxic; where a doc_id has
    several labels, one that says so is enough.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return audit_filters(failed_filters(docs).join(marks, "doc_id", "left").select(
        F.col("source").alias("part"), "failed", (F.col("quality") == 1).alias("good"),
        (F.col("toxic") == 1).alias("toxic")))
