"""Web-server access-log ingest.

A line is ``IP USER - dd/MM/yyyy:HH:mm:ss +0000 METHOD URL STATUS BYTES``
split on single spaces with empty tokens kept, so a doubled space shifts the
fields and the line is usually rejected. Field 3 is the time, with a four- or
two-digit year (two digits mean 20yy), read as UTC; the zone field is not read.
Lines with fewer than seven fields or an unreadable time are quarantined with a
reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shapes of the time field: dd/MM/yyyy:HH:mm:ss or dd/MM/yy:HH:mm:ss.
LONG_YEAR_TIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
SHORT_YEAR_TIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss XX"
MIN_FIELDS = 7


def log_time(field: Column) -> Column:
    """Parse the time field as UTC; null when it matches neither year width."""
    long_form = F.when(field.rlike(LONG_YEAR_TIME), field).when(
        field.rlike(SHORT_YEAR_TIME), F.concat(F.substring(field, 1, 6), F.lit("20"), F.substring(field, 7, 100)))
    return F.try_to_timestamp(F.concat(long_form, F.lit(" +0000")), F.lit(TIME_FORMAT))


def parse_access_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """All lines with parsed fields and ``reason`` (null when accepted).

    Columns: ``keep``, ``ip, user, ts, method, url``, ``line`` and ``reason``
    (``too_few_fields`` or ``bad_time``).
    """
    f = F.split(F.col(line_col), " ", -1)
    parsed = lines.select(*keep, F.col(line_col).alias("line"), f.alias("_f"))
    enough = F.size("_f") >= MIN_FIELDS
    ts = F.when(enough, log_time(F.get("_f", F.lit(3))))
    parsed = parsed.select(
        *keep,
        F.get("_f", F.lit(0)).alias("ip"), F.get("_f", F.lit(1)).alias("user"), ts.alias("ts"),
        F.get("_f", F.lit(5)).alias("method"), F.get("_f", F.lit(6)).alias("url"),
        "line",
        F.when(~enough, F.lit("too_few_fields")).when(ts.isNull(), F.lit("bad_time")).alias("reason"),
    )
    return parsed


def accepted_access_records(parsed: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*keep, "ip", "user", "ts", "method", "url")


def rejected_access_lines(parsed: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
