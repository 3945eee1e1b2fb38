"""Late-row classification under a bounded-disorder watermark, for tables.

A stream's watermark after a row is the highest event time seen so far minus a
delay. Replayed over a table in arrival order, each row is judged against the
watermark left by the rows that arrived before it:

* ``on_time``: no watermark yet, or it is below the end of the row's window
  (end minus 1 ms);
* ``late_allowed``: its window has closed, but less than ``lateness`` ago, so
  the window is emitted again with the row included;
* ``too_late``: the row goes to the side output.

The running maximum over arrival order is split into ranges of arrival numbers
with a carry from the earlier ranges, so no single task scans the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to
from eventlens.operators.ordered import seq_bucket, with_running

ON_TIME, LATE_ALLOWED, TOO_LATE = "on_time", "late_allowed", "too_late"


def classify_late_rows(df: DataFrame, epoch_col: str, seq_col: str, window_s: int, delay_ms: int,
                       lateness_ms: int, arrival_span: int = 1 << 20) -> DataFrame:
    """Add ``window_start`` (epoch seconds), ``watermark_ms`` and ``class`` to every row."""
    d = with_running(df, [], [seq_col], seq_bucket(seq_col, arrival_span),
                     [("_prev_max", "max", epoch_col)], inclusive=False)
    ws = floor_to(F.col(epoch_col), window_s)
    wm = F.col("_prev_max") * F.lit(1000) - F.lit(delay_ms)
    last = (ws + F.lit(window_s)) * F.lit(1000) - F.lit(1)
    cls = (F.when(wm.isNull() | (wm < last), F.lit(ON_TIME))
           .when(wm < last + F.lit(lateness_ms), F.lit(LATE_ALLOWED))
           .otherwise(F.lit(TOO_LATE)))
    return d.withColumns({"window_start": ws, "watermark_ms": wm, "class": cls}).drop("_prev_max")
