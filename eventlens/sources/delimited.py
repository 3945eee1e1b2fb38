"""Schema-driven ingest of delimited log lines (no header, no quoting).

Fields are taken by position after splitting on the separator with empty
fields kept; extra fields are ignored. A line is rejected, with a reason, if it
has too few fields or a numeric field does not hold a valid number. Strings
are kept exactly, spaces included. In lenient mode rejected lines are returned
for quarantine; strict mode fails on the first one.

Numbers are validated by shape before casting, so ``1.5`` or ``12abc`` is not
accepted as an integer and the empty string is never a number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted number shapes: optionally signed decimal integers, and decimals with
# an optional fraction and exponent.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "string"            # string, long or double
    empty_as_null: bool = False     # for strings: '' becomes null


class RejectedLine(ValueError):
    """Raised by strict ingest for the first line that does not parse."""


def _typed(text: Column, fld: Field) -> tuple[Column, Column]:
    """(value, valid) for one field's text."""
    if fld.kind == "long":
        return text.try_cast("bigint"), text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull()
    if fld.kind == "double":
        return text.try_cast("double"), text.rlike(DECIMAL_TEXT) & text.try_cast("double").isNotNull()
    value = F.when(text == F.lit(""), F.lit(None).cast("string")).otherwise(text) if fld.empty_as_null else text
    return value, F.lit(True)


def parse_delimited(lines: DataFrame, fields: Sequence[Field], line_col: str = "line",
                    sep: str = ",", keep: Sequence[str] = (), time_field: str | None = None) -> DataFrame:
    """All lines with typed fields and ``reason`` (null when accepted).

    ``reason`` is ``too_few_fields`` or ``bad_<field>`` for the first field
    that fails. With ``time_field`` an epoch-seconds field also yields ``ts``.
    """
    parts = F.split(F.col(line_col), sep if sep not in ".|*+?^$()[]{}\\" else "\\" + sep, -1)
    d = lines.select(*keep, F.col(line_col).alias("line"), parts.alias("_f"))
    enough = F.size("_f") >= len(fields)
    cols, flags, labels = [], [enough], [F.lit("too_few_fields")]
    for i, fld in enumerate(fields):
        value, valid = _typed(F.get(F.col("_f"), i), fld)
        cols.append(F.when(enough, value).alias(fld.name))
        if fld.kind != "string":
            flags.append(valid)
            labels.append(F.lit(f"bad_{fld.name}"))
    # The first failing check names the reason. Every check is an array element,
    # evaluated for each line, so Spark computes the split once for all of them
    # (conditional branches would repeat it after filters are pushed down).
    first_bad = F.array_position(F.array(*flags), False)
    reason = F.element_at(F.array(F.lit(None).cast("string"), *labels), (first_bad + F.lit(1)).cast("int"))
    out = d.select(*keep, *cols, "line", reason.alias("reason"))
    if time_field:
        out = out.withColumn("ts", F.timestamp_seconds(time_field))
    return out


def accepted(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")


def ensure_clean(parsed: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Strict mode: raise ``RejectedLine`` for the first rejected line, else return ``parsed``."""
    bad = rejected(parsed, order)
    if order:
        bad = bad.orderBy(*order)
    first = bad.take(1)
    if first:
        raise RejectedLine(f"rejected line: {first[0].asDict()}")
    return parsed


def write_ingested(parsed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write accepted rows and quarantined lines in one pass.

    The output is one Parquet dataset partitioned by ``quarantined``: the
    ``quarantined=false`` partition is the typed table, ``quarantined=true``
    holds the rejected lines with their reason.
    """
    (parsed.withColumn("quarantined", F.col("reason").isNotNull())
           .write.mode(mode).partitionBy("quarantined").parquet(path))
