"""Ingest of comma-separated event logs into typed tables.

Each log type declares its fields by position. A line with too few fields or a
numeric field that is not a valid number is rejected with a reason; accepted
rows gain ``ts``, the event time as a UTC timestamp. Use
:func:`eventlens.sources.delimited.write_ingested` to write the typed rows and
the quarantined lines in one pass, or :func:`ensure_clean` for strict mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.delimited import Field, accepted, ensure_clean, parse_delimited

# Field layouts of the comma-separated logs, in file order.
BEHAVIOR_FIELDS = (Field("user_id", "long"), Field("item_id", "long"), Field("category_id", "long"),
                   Field("behavior"), Field("epoch_s", "long"))
AD_CLICK_FIELDS = (Field("user_id", "long"), Field("ad_id", "long"), Field("province"), Field("city"),
                   Field("epoch_s", "long"))
LOGIN_FIELDS = (Field("user_id", "long"), Field("ip"), Field("event_type"), Field("epoch_s", "long"))
ORDER_FIELDS = (Field("order_id", "long"), Field("event_type"), Field("tx_id", empty_as_null=True),
                Field("epoch_s", "long"))
RECEIPT_FIELDS = (Field("tx_id"), Field("pay_channel"), Field("epoch_s", "long"))
SENSOR_FIELDS = (Field("id"), Field("epoch_s", "long"), Field("level", "double"))


def _ingest(lines: DataFrame, fields, keep, strict: bool) -> DataFrame:
    parsed = parse_delimited(lines, fields, keep=keep, time_field="epoch_s")
    if strict:
        ensure_clean(parsed, keep)
    return accepted(parsed, [*keep, *[f.name for f in fields], "ts"])


def parse_lines(lines: DataFrame, fields, keep=("seq",)) -> DataFrame:
    """Every line parsed, with ``reason`` set on rejected ones (for quarantine)."""
    return parse_delimited(lines, fields, keep=keep, time_field="epoch_s")


def ingest_behavior_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``seq, user_id, item_id, category_id, behavior, epoch_s, ts`` from numbered lines."""
    return _ingest(lines, BEHAVIOR_FIELDS, ("seq",), strict)


def ingest_ad_click_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``user_id, ad_id, province, city, epoch_s, ts`` from lines."""
    return _ingest(lines, AD_CLICK_FIELDS, (), strict)


def ingest_login_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``seq, user_id, ip, event_type, epoch_s, ts`` from numbered lines."""
    return _ingest(lines, LOGIN_FIELDS, ("seq",), strict)


def ingest_order_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``seq, order_id, event_type, tx_id, epoch_s, ts``; an empty tx_id becomes null."""
    return _ingest(lines, ORDER_FIELDS, ("seq",), strict)


def ingest_receipt_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``tx_id, pay_channel, epoch_s, ts`` from lines."""
    return _ingest(lines, RECEIPT_FIELDS, (), strict)


def ingest_sensor_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``seq, id, epoch_s, level, ts``; ids stay strings, so leading zeros remain."""
    return _ingest(lines, SENSOR_FIELDS, ("seq",), strict)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder as ``line``, for files without line numbers."""
    return spark.read.text(path).withColumnRenamed("value", "line")
