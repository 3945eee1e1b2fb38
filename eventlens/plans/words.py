"""Word counts over text lines, and routing of word records by tag.

Words are found by splitting a line on the space character U+0020 only and
dropping empty tokens: case, tabs, punctuation and accents stay as they are.
Reading order is line ``seq``, then position in the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import second_char, split_words
from eventlens.operators.ordered import seq_bucket, with_running
from eventlens.operators.routing import merge_labelled, select_tags, tag_by_rules
from eventlens.sources.tables import read_table

ARRIVAL_SPAN = 1 << 16   # lines per bucket of the running count


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or of every file in a folder, as ``line`` (batch)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def word_occurrences(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: ``seq, pos`` (1-based among the line's words), ``word``."""
    return lines.select("seq", F.posexplode(split_words("line")).alias("_p", "word")) \
        .select("seq", (F.col("_p") + 1).cast("int").alias("pos"), "word")


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct word (partial counts are combined map-side)."""
    words = lines.select(F.explode(split_words("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_word_count(lines: DataFrame, arrival_span: int = ARRIVAL_SPAN) -> DataFrame:
    """Every word occurrence with the number of times its word was seen so far.

    The count runs per word over ranges of line numbers with a carry from the
    earlier ranges, so a word as common as "the" is counted by many tasks.
    """
    occ = word_occurrences(lines)
    r = with_running(occ, ["word"], ["seq", "pos"], seq_bucket("seq", arrival_span), [("n", "count", F.lit(1))])
    return r.select("seq", "pos", "word", F.col("n").cast("bigint").alias("n"))


# Routing tags by the key's second character.
TAG_RULES = (("a", ("a", "aa")), ("b", ("b", "bb")))
DEFAULT_TAGS = ("c", "cc")
WANTED_TAGS = ("a", "b")


def tag_records(records: DataFrame) -> DataFrame:
    """Add ``tags`` from the second character of ``key``."""
    rules = [(second_char("key") == F.lit(ch), tags) for ch, tags in TAG_RULES]
    return tag_by_rules(records, rules, DEFAULT_TAGS)


def route_by_tags(records: DataFrame, wanted=WANTED_TAGS) -> DataFrame:
    """Records ``seq, pos, key, value, tags`` carrying any of the ``wanted`` tags."""
    return select_tags(tag_records(records), list(wanted)).select("seq", "pos", "key", "value", "tags")


def co_process_label(records: DataFrame) -> DataFrame:
    """Merge the records tagged 'a' (side 1) and 'b' (side 2), labelled by side."""
    tagged = tag_records(records)
    side1 = tagged.where(F.array_contains("tags", "a"))
    side2 = tagged.where(F.array_contains("tags", "b"))
    return merge_labelled([(side1, 1, F.concat(F.lit("key1="), F.col("key"))),
                           (side2, 2, F.concat(F.lit("key2="), F.col("key")))], ["seq", "pos"])


def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(read_table(spark, base_dir, "text_lines"))


def running_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_word_count(read_table(spark, base_dir, "text_lines"))


# --- The same results in SQL (DuckDB) over a table named text_lines --------------------

_OCCURRENCES_SQL = """
SELECT seq, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS word
FROM (SELECT seq, list_filter(string_split(line, ' '), lambda t: t <> '') AS ws FROM text_lines)
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({_OCCURRENCES_SQL}) GROUP BY word"

RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM ({_OCCURRENCES_SQL})
"""
