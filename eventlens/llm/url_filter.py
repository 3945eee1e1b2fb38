"""URL filtering: explicit rules first, then a character language-model ratio.

Two smoothed variable-order Markov models over characters are trained on the
URLs that rules allow and block. URLs without a rule are judged by the
difference of their mean log-likelihoods, against a threshold calibrated on
rule-decided URLs held out from training. All of it is DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.storage import materialize

#: Longest n-gram of the models and the weight of the next lower order.
ORDER, BACKOFF = 4, 2.0
_PAD = "\x02" * (ORDER - 1)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rule_column(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the rules (``host/path``) that fits, or null.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(on_host & path.startswith(slash + rule_path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _windows(urls: DataFrame) -> DataFrame:
    """Add ``gram``, in one row for each character of host and path and for their end: it and the ones before."""
    chars = F.concat(F.lit(_PAD), "host", "path", F.lit("\x03"))
    at = F.explode(F.sequence(F.lit(1), F.length(chars) - (ORDER - 1)))
    return urls.withColumns({"chars": chars, "at": at}).select(
        *urls.columns, F.substring("chars", F.col("at"), F.lit(ORDER)).alias("gram"))


def train(urls: DataFrame, known: DataFrame) -> DataFrame:
    """The model's log-likelihood ratios for all n-grams of the URLs ``known (host, path)``.

    Learns from ``urls (host, path, allowed boolean)``. Each ``gram`` of ``ORDER``
    characters gets as ``ratio`` the log-probability of its last character after
    the others in allowed URLs, less that in blocked ones. Counts are exact; each
    order is smoothed with the next lower one.
    """
    allowed = F.col("allowed").cast("long")
    seen = _windows(urls).groupBy("gram").agg(F.sum(allowed).alias("n1"), F.sum(1 - allowed).alias("n0"))
    grams = materialize(_windows(known).select("gram").distinct().join(seen, "gram", "full").fillna(0), "url-grams")
    found, p = grams, {1: F.lit(1 / 256), 0: F.lit(1 / 256)}
    for k in range(1, ORDER + 1):
        for name, part in ((f"last{k}", F.right("gram", F.lit(k))), (f"before{k}", F.substring("gram", ORDER + 1 - k, k - 1))):
            counts = grams.groupBy(part.alias(name)).agg(*(F.sum(f"n{x}").alias(f"{name}_{x}") for x in p))
            found = found.withColumn(name, part).join(counts, name)
        p = {x: (F.col(f"last{k}_{x}") + BACKOFF * lower) / (F.col(f"before{k}_{x}") + BACKOFF) for x, lower in p.items()}
    return materialize(found.select("gram", (F.log(p[1]) - F.log(p[0])).alias("ratio")), "url-model")


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Mean log-likelihood as allowed minus as blocked for each of the distinct ``urls (host, path)``."""
    return _windows(urls).join(model, "gram").groupBy("host", "path").agg(F.avg("ratio").alias("score"))


def judge_urls(pages: DataFrame, allow: list[str], block: list[str]) -> DataFrame:
    """Judge every row of ``pages (page_id, url, ...)``.

    Returns ``page_id, host, path, rule, verdict, score``. The longest fitting
    rule decides; without one, the URL is allowed if its score reaches the
    threshold that lies between the held-out allowed and blocked URLs, equally
    many standard deviations from both means. Without URLs of both kinds to
    learn from, the threshold is 0 and ties are allowed. A null URL or one
    without ``://`` has an empty host and path and is scored as such.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", rule_column(F.col("host"), F.col("path"), allow + block))
    ruled = (parts.where("rule is not null").select("host", "path", F.col("rule").isin(allow).alias("allowed"))
             .distinct())
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    urls = parts.select("host", "path").distinct()
    scores = materialize(score(urls, train(ruled.where(~held_out), urls)), "url-scores")

    mean, spread = ({kind: of(F.when(F.col("allowed") == kind, F.col("score"))) for kind in (True, False)}
                    for of in (F.avg, F.stddev_pop))
    threshold = scores.join(ruled.where(held_out), ["host", "path"]).agg(
        (mean[True] * spread[False] + mean[False] * spread[True]) / F.nullif(spread[True] + spread[False], F.lit(0.0)))
    allowed = F.when(F.col("rule").isNotNull(), F.col("rule").isin(allow)).otherwise(
        F.col("score") >= F.coalesce(threshold.scalar(), F.lit(0.0)))
    return parts.join(scores, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"), "score")
