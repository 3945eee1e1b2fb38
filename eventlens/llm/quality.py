"""Quality rules for documents: repetition and length limits, then a likelihood ratio.

Words and word endings are hashed into a fixed number of buckets. A document's
score is the mean log-likelihood ratio of its buckets between trusted
documents and the whole corpus. All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.texts import SPACES, words
from eventlens.storage import released_shuffles

#: Buckets of the multinomials, added to each count, and words in a repetition window.
BUCKETS, SMOOTHING, WINDOW = 8192, 0.5, 5
#: The columns that ``judge_quality`` adds.
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "kept")
#: Below this many trusted documents the quantiles of their scores are exact; beyond, a rank is off by 1 in as many.
QUANTILE_ACCURACY = 100_000


def _buckets(word: Column) -> list[Column]:
    """The buckets of a word and of its last three characters."""
    return [F.pmod(F.xxhash64(F.lit(kind), gram), F.lit(BUCKETS)).cast("int")
            for kind, gram in enumerate((word, F.right(word, F.lit(3))))]


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The ids of all good, clean documents of ``labels``, dealt out by hash where they are joined.

    The list grows with the labels, so it is never sent whole to every task.
    """
    trusted = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id").distinct()
    return trusted.withColumn("trusted", F.lit(True)).hint("shuffle_hash")


def fit_ratio(docs: DataFrame, labels: DataFrame) -> tuple[list[float], float]:
    """Learn the buckets' log-likelihood ratios and the threshold of the score.

    The corpus side counts every document of ``docs``, the target side the
    trusted ones among them. The threshold lies as far below the lowest thousandth of
    the trusted scores as that lies below their median, so that documents like
    the trusted ones stay. Without labels everything passes.
    """
    trusted = trusted_documents(labels)
    # Each join moves the texts once; its shuffle files go before the next step needs room.
    with released_shuffles(docs.sparkSession):
        marked = docs.select("doc_id", "text").join(trusted, "doc_id", "left")
        counts = (marked.select("trusted", F.explode(words(F.col("text"))).alias("word"))
                  .select("trusted", F.explode(F.array(*_buckets(F.col("word")))).alias("bucket"))
                  .groupBy("bucket").agg(F.count("*").alias("raw"), F.count_if("trusted").alias("target"))
                  .collect())  # at most BUCKETS rows
    raw, target = [0] * BUCKETS, [0] * BUCKETS
    for row in counts:
        raw[row.bucket], target[row.bucket] = row.raw, row.target

    def log_share(n: list[int]) -> list[float]:
        total = math.log(sum(n) + SMOOTHING * BUCKETS)
        return [math.log(x + SMOOTHING) - total for x in n]

    weights = [round(t - r, 5) for t, r in zip(log_share(target), log_share(raw))]
    with released_shuffles(docs.sparkSession):
        scores = docs.select("doc_id", "text").join(trusted, "doc_id").select(score(words(F.col("text")), weights).alias("score"))
        quantiles = scores.agg(F.percentile_approx("score", [0.001, 0.5], QUANTILE_ACCURACY)).first()[0]
    low, median = quantiles or (-math.inf, 0.0)
    return weights, 2 * low - median


def score(word_list: Column, weights: list[float]) -> Column:
    """Mean log-likelihood ratio over the buckets of a document's words; null without words."""
    ratios = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")

    def add(total: Column, word: Column) -> Column:
        whole, ending = _buckets(word)
        return total + F.get(ratios, whole) + F.get(ratios, ending)

    return F.aggregate(word_list, F.lit(0.0), add) / F.nullif(2 * F.size(word_list), F.lit(0))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(word_list: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more.

    Where some windows are equal, sorting their hashes with their positions
    brings these together; back in order, each position found adds the words
    up to the next one, ``WINDOW`` at most.
    """
    starts = F.when(F.size(word_list) >= WINDOW, F.sequence(F.lit(0), F.size(word_list) - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(word_list, i + k) for k in range(WINDOW))))

    def repeated(placed: Column) -> Column:
        def equals(x: Column, j: Column) -> Column:
            return F.coalesce(F.get(placed, j)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(placed, lambda x, j: equals(x, j - 1) | equals(x, j + 1)), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _let(_let(placed, repeated), covered))

    return _let(windows, count).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the figures and the verdict to every row of ``docs (doc_id, text, ...)``.

    Adds ``FIGURES``. A document fails with under 10 words, with more
    than a fifth of its words in repeated 5-word windows, or with a ratio under
    the fitted threshold. A null or blank text has no words and fails.
    """
    weights, threshold = fit_ratio(docs, labels)
    text = F.coalesce("text", F.lit(""))

    def figures(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            repeated_words(found).alias("n_repeat_words"),
            score(found, weights).alias("ratio"))

    def judge(x: Column) -> Column:
        failed = (x["n_words"] < 10) | (100 * x["n_repeat_words"] > 20 * x["n_words"])
        return F.struct(*(x[name].alias(name) for name in ("n_words", "word_chars", "n_repeat_words", "ratio")),
                        failed.alias("base_failed"), (~failed & (x["ratio"] >= threshold)).alias("kept"))

    # One expression binds the words, so a filter on the verdict splits each text once.
    verdict = _let(_let(words(F.col("text")), figures), judge)
    symbols = F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))
    names = ["n_words", "word_chars", "n_repeat_words", "ratio", "base_failed", "kept"]
    return (docs.withColumn("__verdict", verdict)
            .withColumns({"n_symbols": symbols.cast("long"), "n_dup_lines": repeated_lines(text)}
                         | {name: F.col(f"__verdict.{name}") for name in names}).drop("__verdict"))
