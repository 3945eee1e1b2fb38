"""Order-sensitive scans per key that stay balanced when one key is huge.

Jobs such as "the previous failure of this user", "the first payment after this
order's creation" or "the running total of this sensor" scan each key's rows in
order. A plain ``Window.partitionBy(key)`` sends every row of a key to one task,
so a key holding a third of the data becomes a third of the job in one task.

Each scan here splits a key's rows into ordered *buckets* (for example the hour
of the event, or a range of arrival numbers): the scan runs inside
``(key, bucket)`` partitions, each bucket is summarised in one small row
(its last rows, its first match or its totals), a scan over those summaries
gives every bucket what came before (or after) it, and a join on
``(key, bucket)`` hands that carry back to the rows. The summary table has one
row per key and bucket, so it is small next to the rows and its scan per key
is bounded by the number of buckets, not by the number of rows.

``bucket`` must never decrease along the order within a key: with order
``(epoch_s, seq)`` use ``floor(epoch_s / B)``; with order ``seq`` use
``floor(seq / B)``. Order columns are ascending and must be unique within a
key (end them with an arrival number).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNBOUNDED_PRECEDING = Window.unboundedPreceding
UNBOUNDED_FOLLOWING = Window.unboundedFollowing

_AGG = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count, "xor": F.bit_xor}
_MERGE = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.sum, "xor": F.bit_xor}


def time_bucket(epoch_col: str, seconds: int) -> Column:
    """Bucket of an epoch-seconds column, for scans ordered by that time."""
    return F.floor(F.col(epoch_col) / F.lit(seconds))


def seq_bucket(seq_col: str, span: int) -> Column:
    """Bucket of an arrival number, for scans in arrival order."""
    return F.floor(F.col(seq_col) / F.lit(span))


def _with_parts(df: DataFrame, keys: Sequence[str], bucket: Column) -> tuple[DataFrame, list[str]]:
    """Add the keys and the bucket (``_b``) in columns without nulls, and name those of the keys.

    Windows and joins of a scan use these same columns, so that its rows are
    shuffled once. Null keys equal each other.
    """
    parts = {}
    for i, k in enumerate(keys):
        kind = df.schema[k].dataType
        if isinstance(kind, (T.StringType, T.IntegralType)):
            blank = F.lit("" if isinstance(kind, T.StringType) else 0).cast(kind)
            parts |= {f"_k{i}": F.coalesce(F.col(k), blank), f"_k{i}_null": F.col(k).isNull()}
        else:
            parts[f"_k{i}"] = F.struct(k)
    parts = parts or {"_k": F.lit(0)}
    return df.withColumns(parts | {"_b": F.coalesce(bucket.cast("long"), F.lit(-2**63))}), list(parts)


def _slice_last(arr: Column, k: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(k - 1), F.lit(1)), k)


def with_previous_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       fields: Sequence[str], bucket: Column, k: int = 1,
                       name: str = "prev") -> DataFrame:
    """Add ``name``: the up to ``k`` previous rows of the same key, oldest first.

    Each element is a struct of the order columns and ``fields``.
    """
    rec_cols = list(dict.fromkeys([*order, *fields]))
    d, parts = _with_parts(df, keys, bucket)
    d = d.withColumn("_rec", F.struct(*rec_cols))
    w = Window.partitionBy(*parts, "_b").orderBy(*order)
    whole = w.rowsBetween(UNBOUNDED_PRECEDING, UNBOUNDED_FOLLOWING)
    d = (d.withColumn("_inb", F.array(*[F.lag("_rec", j).over(w) for j in range(k, 0, -1)]))
          .withColumn("_pos", F.row_number().over(w))
          .withColumn("_cnt", F.count(F.lit(1)).over(whole)))
    tails = (d.where(F.col("_pos") > F.col("_cnt") - F.lit(k))
              .groupBy(*parts, "_b")
              .agg(F.sort_array(F.collect_list("_rec")).alias("_tail")))
    wt = Window.partitionBy(*parts).orderBy("_b").rowsBetween(-k, -1)
    carry = tails.select(*parts, "_b", F.flatten(F.collect_list("_tail").over(wt)).alias("_carry"))
    joined = d.join(carry, [*parts, "_b"], "left")
    inb = F.filter(F.col("_inb"), lambda r: r.isNotNull())
    # An empty array of the record type stands in for a missing carry.
    both = F.concat(F.coalesce(F.col("_carry"), F.slice(F.col("_inb"), 1, 0)), inb)
    out = joined.withColumn(name, _slice_last(both, k))
    return out.drop(*parts, "_b", "_rec", "_inb", "_pos", "_cnt", "_carry")


def with_previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      fields: Sequence[str], bucket: Column, name: str = "prev") -> DataFrame:
    """Add ``name``: the previous row of the same key as a struct, or null."""
    out = with_previous_rows(df, keys, order, fields, bucket, k=1, name="_prevs")
    return out.withColumn(name, F.try_element_at(F.col("_prevs"), F.lit(1))).drop("_prevs")


def with_next_match(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    is_target: Column, fields: Sequence[str], bucket: Column,
                    name: str = "next") -> DataFrame:
    """Add ``name``: the first later row of the same key where ``is_target`` holds.

    Later means strictly after in ``order``. The struct holds the order columns
    and ``fields``; it is null when no later target exists.
    """
    rec_cols = list(dict.fromkeys([*order, *fields]))
    d, parts = _with_parts(df, keys, bucket)
    d = (d.withColumn("_rec", F.struct(*rec_cols))
          .withColumn("_tgt", F.coalesce(is_target, F.lit(False))))
    target_rec = F.when(F.col("_tgt"), F.col("_rec"))
    # Rows after the current one are the rows before it in descending order;
    # a frame growing from the start is computed incrementally.
    wdesc = (Window.partitionBy(*parts, "_b").orderBy(*[F.col(c).desc() for c in order])
             .rowsBetween(UNBOUNDED_PRECEDING, -1))
    d = d.withColumn("_nxt", F.min(target_rec).over(wdesc))
    heads = d.groupBy(*parts, "_b").agg(F.min(target_rec).alias("_head"))
    wt = Window.partitionBy(*parts).orderBy(F.col("_b").desc()).rowsBetween(UNBOUNDED_PRECEDING, -1)
    carry = heads.select(*parts, "_b", F.min("_head").over(wt).alias("_carry"))
    joined = d.join(carry, [*parts, "_b"], "left")
    out = joined.withColumn(name, F.coalesce(F.col("_nxt"), F.col("_carry")))
    return out.drop(*parts, "_b", "_rec", "_tgt", "_nxt", "_carry")


def with_running(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                 aggs: Sequence[tuple[str, str, object]], inclusive: bool = True) -> DataFrame:
    """Add running aggregates per key along ``order``.

    ``aggs`` holds ``(name, kind, column)`` with kind ``sum``, ``min``, ``max``,
    ``xor`` or ``count`` (non-null values of the column; ``F.lit(1)`` counts rows).
    Nulls are skipped, so a running sum, min or max is null until the first
    non-null value. With ``inclusive=False`` a row sees only the rows before it.
    """
    d, parts = _with_parts(df, keys, bucket)
    w = Window.partitionBy(*parts, "_b").orderBy(*order)
    frame = w.rowsBetween(UNBOUNDED_PRECEDING, 0 if inclusive else -1)
    specs = [(name, kind, F.col(c) if isinstance(c, str) else c) for name, kind, c in aggs]
    d = d.withColumns({f"_in_{name}": _AGG[kind](c).over(frame) for name, kind, c in specs})
    totals = d.groupBy(*parts, "_b").agg(*[_AGG[kind](c).alias(f"_t_{name}") for name, kind, c in specs])
    wt = Window.partitionBy(*parts).orderBy("_b").rowsBetween(UNBOUNDED_PRECEDING, -1)
    carry = totals.select(*parts, "_b",
                          *[_MERGE[kind](f"_t_{name}").over(wt).alias(f"_c_{name}") for name, kind, _ in specs])
    joined = d.join(carry, [*parts, "_b"], "left")
    combined = {}
    for name, kind, _ in specs:
        c, i = F.col(f"_c_{name}"), F.col(f"_in_{name}")
        if kind == "min":
            combined[name] = F.least(c, i)
        elif kind == "max":
            combined[name] = F.greatest(c, i)
        elif kind == "count":
            combined[name] = F.coalesce(c, F.lit(0)) + F.coalesce(i, F.lit(0))
        elif kind == "xor":
            combined[name] = F.coalesce(c, F.lit(0)).bitwiseXOR(F.coalesce(i, F.lit(0)))
        else:
            combined[name] = F.when(c.isNull(), i).when(i.isNull(), c).otherwise(c + i)
    out = joined.withColumns(combined)
    drop = [f"_in_{n}" for n, _, _ in specs] + [f"_c_{n}" for n, _, _ in specs]
    return out.drop(*parts, "_b", *drop)
