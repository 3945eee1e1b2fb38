"""Text expressions: word splitting, character access and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line) -> Column:
    """Words of a line: split on U+0020 only, empty tokens dropped.

    Tabs, punctuation and case stay inside a token, so ``the``, ``The`` and
    ``the\\tend`` are three different words.
    """
    return F.filter(F.split(_col(line), " ", -1), lambda t: t != F.lit(""))


def second_char(s) -> Column:
    """Second character (a code point) of a string, or '' if it is shorter."""
    return F.substring(_col(s), 2, 1)


def double_text(c) -> Column:
    """Shortest decimal text that reads back as the same double, e.g. 20.0 -> '20.0'.

    Spark's double-to-string cast already yields the shortest round-trip form;
    plain numbers keep at least one digit after the point, and exponent forms
    such as '1.0E-5' are kept as Spark writes them.
    """
    return _col(c).cast("string")
