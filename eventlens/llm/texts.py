"""What the text operators share: ASCII words and picking whole rows of a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.storage import materialize

#: The characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACES_PATTERN = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array of strings; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES_PATTERN), "")


def row_id(doc_id: Column | str = "doc_id") -> Column:
    """A doc_id without nulls, so that joins on it need no null-safe comparison."""
    return F.coalesce(doc_id, F.lit(0)).cast("long")


def row_hash(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A hash of a row's text that also tells a null doc_id from 0; with ``row_id`` it names the row."""
    return F.xxhash64(text, F.col(doc_id).isNull())


def keep_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``verdicts (doc_id, text_hash, kept)`` keeps.

    Verdicts come from the same rows, with ``text_hash`` as ``row_hash``. Only
    the names of dropped rows meet the texts: Spark sends a small table of them
    to all tasks and shuffles for a large one. Rows that repeat both doc_id and
    text share a name; if they stay, one of them does.
    """
    named = materialize(
        verdicts.groupBy(row_id().alias("__id"), F.col("text_hash").alias("__hash"))
        .agg(F.count("*").alias("n"), F.count_if("kept").alias("kept")).where((F.col("kept") == 0) | (F.col("n") > 1)), "dropped")
    keyed = docs.withColumns({"__id": row_id(), "__hash": row_hash()})
    names = ["__id", "__hash"]
    kept = keyed.join(named.select(*names), names, "left_anti")
    partly = named.where(F.col("kept") > 0).select(*names)
    if not partly.isEmpty():
        kept = kept.union(keyed.join(partly, names, "left_semi").dropDuplicates(names))
    return kept.select(*docs.columns)
