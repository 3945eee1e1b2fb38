"""Sharding along a Hilbert curve over several metadata dimensions.

Rows that are near each other in source, language and size get near positions
on the curve, so each shard covers a small box of the metadata and a reader
that filters on any of them can skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.storage import materialize

#: Bits per dimension: each is cut into 2**BITS cells that hold about equally many rows.
BITS = 4


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points given as rows of cell numbers below ``2**bits``.

    Works from the highest bit down: each level's orientation is undone by
    exchanging or inverting the lower bits of the coordinates, and the Gray
    code that remains is decoded and interleaved.
    """
    x = cells.T.astype(np.int64).copy()
    dims = len(x)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(dims):
            inverted = (x[i] >> bit) & 1 == 1
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for i in range(dims):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


def _ordered_number(df: DataFrame, name: str) -> Column:
    """A number that orders a string column: its next six bytes after the common start of all values."""
    first, last = df.agg(F.min(name), F.max(name)).first()
    shared = 0
    while first and last and shared < min(len(first), len(last)) and first[shared] == last[shared]:
        shared += 1
    rest = F.substring(F.encode(F.substring(F.col(name), shared + 1, 6), "UTF-8"), 1, 6)
    return F.conv(F.rpad(F.hex(rest), 12, "0"), 16, 10).cast("double")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Cut ``docs (doc_id, text, lang, source, ...)`` into shards along the curve.

    Returns ``doc_id, size, text_crc32, curve, shard, slot`` for each row. Shards
    are runs of the curve and their row counts differ by one at most; slots
    count from 0 in each. Size is the text's UTF-8 length plus 8; a null text
    counts as empty, and null metadata lies before all values. Equal texts with
    equal metadata lie next to each other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    rows = materialize(rows, "shard-metadata")
    numbers = {"source": _ordered_number(rows, "source"), "lang": _ordered_number(rows, "lang"),
               "size": F.col("size").cast("double")}
    cuts = [i / 2**BITS for i in range(1, 2**BITS)]
    bounds = rows.agg(*(F.percentile_approx(value, cuts).alias(name) for name, value in numbers.items())).first()
    cells = [sum((F.coalesce(value > bound, F.lit(False)).cast("int") for bound in sorted(set(bounds[name] or []))),
                 F.lit(0)) for name, value in numbers.items()]

    @F.pandas_udf("long")
    def curve(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack([a, b, c]), BITS))

    order = ["curve", "text_crc32", "doc_id"]
    placed = rows.select("doc_id", "size", "text_crc32", curve(*cells).alias("curve"))
    # An id made up of the partition and the row in it turns into a rank once the partitions are counted.
    placed = materialize(placed.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("at", F.monotonically_increasing_id()), "curve-order")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    counts = placed.groupBy("part").agg(F.count("*").alias("n"))  # one row for each partition
    starts = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    total = placed.count()
    rank = F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)
    shard = F.floor(rank * shards / total)
    first = F.ceil(shard * total / shards)
    ranked = placed.join(F.broadcast(starts), "part")
    return ranked.select("doc_id", "size", "text_crc32", "curve", shard.cast("int").alias("shard"),
                         (rank - first).alias("slot"))
