"""The corpus operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import glob
import hashlib
import inspect
import math
import random
import tempfile
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from eventlens.llm import (bpe, exact_dedup, html_text, jaccard_join, line_dedup, lm_scoring, packing, quality,
                           sharding, url_filter)
from eventlens.llm.components import connected_components
from eventlens.llm.ngram_trie import EliasFano
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOC = "doc_id long, text string, lang string, source string, extra string"


def made_up_texts(n: int, seed: int = 1) -> list[tuple]:
    """Documents of invented words with exact copies, near copies, null and empty texts, and repeated rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    texts: list[str | None] = [None, "", "  \n ", "One", "one", "a b", "É a", "é a"]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.3 and len(texts) > 20:
            words = (rng.choice(texts[8:]) or "x").split(" ")
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            texts.append("".join(rng.choice(vocabulary) + rng.choice("     \n\t")
                                 for _ in range(rng.choice([3, 12, 60, 200, 900]))))
    rows = [(i, t, rng.choice(["en", "fr", None]), f"src{min(4, rng.randint(0, 9))}", "x") for i, t in enumerate(texts)]
    return rows + [rows[9], (None, "lost id", None, None, None), (None, "lost id", None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts(300)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC).repartition(5)


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(200)] + [(500, i) for i in range(501, 600)]
    edges += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)]
    parent = {v: v for e in edges for v in e}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b in edges:
        parent[find(a)] = find(b)
    got = {r.v: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    groups, expected = defaultdict(set), defaultdict(set)
    for v in parent:
        if any(v in e and e[0] != e[1] for e in edges):
            groups[got[v]].add(v)
            expected[find(v)].add(v)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_exact_dedup_over_two_batches(spark, rows, docs):
    index = exact_dedup.fresh_index(spark)
    got = exact_dedup.dedup_batch(docs, index).collect()
    by_text = defaultdict(list)
    for r in rows:
        by_text[hashlib.sha256(ascii_lower(r[1])).digest()].append(r[0])
    assert len(got) == len(rows)
    for r in got:
        ids = by_text[bytes(r.digest)]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
    assert Counter(bytes(r.digest) for r in got if r.kept) == Counter(by_text.keys())
    again = exact_dedup.dedup_batch(docs, index)
    assert again.where("kept").count() == 0
    assert exact_dedup.drop_copies(docs, exact_dedup.fresh_index(spark)).columns == docs.columns
    assert exact_dedup.drop_copies(docs, exact_dedup.fresh_index(spark)).count() == len(by_text)


def test_exact_dedup_in_parts_and_after_a_failure(docs, spark):
    columns = ["doc_id", "text_hash", "digest", "keep_id", "group_size", "kept"]

    def judged(index, **options):
        return Counter(map(repr, exact_dedup.dedup_batch(docs, index, **options).select(*columns).collect()))

    want = judged(exact_dedup.fresh_index(spark))
    index = exact_dedup.fresh_index(spark)
    assert judged(index, batch="monday", parts=3) == want
    texts = index.read().count()
    assert judged(index, batch="monday", parts=3) == judged(index, batch="monday") == want
    assert index.read().count() == texts == index.read().select("digest").distinct().count()
    assert exact_dedup.dedup_batch(docs, index, batch="tuesday", parts=2).where("kept").count() == 0


@pytest.mark.parametrize("width,similarity,block", [
    (3, Fraction(9, 10), jaccard_join.BLOCK_DOCS), (5, Fraction(4, 5), jaccard_join.BLOCK_DOCS), (5, Fraction(4, 5), 3)])
def test_near_duplicates_match_all_pairs(rows, docs, width, similarity, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block)  # with small blocks, groups span several tasks
    sets = []
    for doc_id, text, *_ in rows:
        words = ascii_lower(text).split()
        n = min(width, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and group[i] != group[j]:
                if len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                    group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
                for g in set(group)}
    expected = Counter((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    got = jaccard_join.near_duplicates(docs, width, similarity).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected
    kept = [r.doc_id for r in jaccard_join.drop_near_duplicates(docs, width=width, similarity=similarity).collect()]
    wordless = [r[0] for r, s in zip(rows, sets) if not s]
    assert Counter(kept) == Counter([*set(smallest[g] for g, s in zip(group, sets) if s), *wordless])


def test_near_duplicates_miss_less_than_one_pair_in_a_million():
    intact = inspect.signature(jaccard_join.near_duplicates).parameters["intact"].default
    assert math.exp(-intact) < 1e-6


def test_packing_keeps_all_bytes_and_conflicts_apart(rows, docs):
    got = packing.pack(docs, F.octet_length("text"), F.xxhash64("text"), 512, group_rows=100).collect()
    size = Counter()
    bins = defaultdict(list)
    for r in got:
        size[r.doc_id] += r.length
        bins[r.group, r.bin].append(r)
    expected = Counter()
    for doc_id, text, *_ in rows:
        expected[doc_id] += len((text or "").encode())
    assert size == expected
    for pieces in bins.values():
        spans = sorted((p.offset, p.offset + p.length) for p in pieces)
        assert spans[-1][1] <= 512 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        assert len({p.source for p in pieces}) == len(pieces) == len({p.cluster for p in pieces})


def test_best_fit_takes_the_tightest_bin_without_conflict():
    placed = packing.best_fit([6, 7, 3, 3], [0, 1, 1, 2], [-1, -1, -1, -1], 10)
    assert placed == [(1, 0), (0, 0), (1, 6), (0, 7)]


def test_hilbert_neighbours_touch_and_shards_are_even(rows, docs):
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    index = sharding.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()
    got = sharding.assign_shards(docs, 7).collect()
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in counts.items() for i in range(n)}
    texts = Counter((r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == texts


def test_common_lines_go_everywhere(spark, rows):
    rows = rows + [(1000 + i, f" Shared LINE\t\nown {i}\n\nshared line", "en", "s", "x") for i in range(12)]
    docs = spark.createDataFrame(rows, DOC)
    keyed = Counter(k for r in rows for k in {x.strip().lower() for x in (r[1] or "").encode().split(b"\n")} if k)
    expected = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if keyed[x.encode().strip().lower()] < 10]
        expected[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    runs = line_dedup.LineRuns(spark, "test_runs_a", fan_in=3, buckets=2)
    got = line_dedup.drop_common_lines(docs, runs, 10).collect()
    assert Counter(map(tuple, got)) == expected


def test_line_runs_are_compacted_without_losing_counts(spark):
    runs = line_dedup.LineRuns(spark, "test_runs_b", fan_in=3, buckets=2)
    batch = spark.createDataFrame([("x\ny",), ("X",)], "text string").select(line_dedup.line_keys("text").alias("keys"))
    for _ in range(7):
        runs.add(batch)
    assert {level: len(tables) for level, tables in runs.levels.items() if tables} == {0: 1, 1: 2}
    assert sorted(r.n_docs for r in runs.counts().collect()) == [7, 14]
    assert len(line_dedup.LineRuns(spark, "test_runs_b").levels[1]) == 2


def test_url_rules_and_models(spark):
    urls = [f"https://shop{i % 9}.example.{'org' if i % 2 else 'com'}/{'news' if i % 2 else 'win'}/{i}" for i in range(400)]
    urls += ["HTTP://Sub.Example.ORG/es/a?x#y", "http://example.org?q", "no scheme", None, "x://y.net/news/5", "x://y.net/win/4"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, ["org/"], ["com/", "example.org/es/"]).collect()}
    assert len(got) == len(urls)
    assert tuple(got[400])[1:5] == ("sub.example.org", "/es/a", "example.org/es/", "block")
    assert tuple(got[401])[1:4] == ("example.org", "", None)
    assert tuple(got[402])[1:4] == tuple(got[403])[1:4] == ("", "", None)
    assert (got[404].verdict, got[405].verdict) == ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), ["org/"], ["com/"]).count() == 0


def test_url_scores_match_a_plain_model(spark):
    """Invented URLs scored by exact counts of what follows what."""
    rng = random.Random(8)
    urls = [(f"{rng.choice('abcé')}.{rng.choice(['org', 'com'])}", "/" + "".join(rng.choices("xyz/1é", k=rng.randint(0, 9))))
            for _ in range(150)] + [("", "")]
    trained = [(h, p, rng.random() < 0.5) for h, p in urls[:80]]
    follows = {kind: defaultdict(Counter) for kind in (True, False)}
    steps = lambda h, p: [(text[i - 3:i], text[i]) for text in ["\x02" * 3 + h + p + "\x03"] for i in range(3, len(text))]
    for host, path, allowed in trained:
        for before, char in steps(host, path):
            for k in range(4):
                follows[allowed][before[3 - k:]][char] += 1

    def log_p(counts, before, char):
        p = 1 / 256
        for k in range(4):
            seen = counts[before[3 - k:]]
            p = (seen[char] + 2 * p) / (sum(seen.values()) + 2)
        return math.log(p)
    known = spark.createDataFrame(urls, "host string, path string").distinct()
    model = url_filter.train(spark.createDataFrame(trained, "host string, path string, allowed boolean"), known)
    got = {(r.host, r.path): r.score for r in url_filter.score(known, model).collect()}
    assert got.keys() == set(urls)
    for (host, path), score in got.items():
        ratios = [log_p(follows[True], *x) - log_p(follows[False], *x) for x in steps(host, path)]
        assert score == pytest.approx(sum(ratios) / len(ratios), abs=1e-9)


def test_quality_learns_from_all_trusted_documents(spark):
    labels = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    docs = labels.select("doc_id", F.concat(F.lit("w"), F.col("doc_id").cast("string")).alias("text"))
    # With every document trusted, both sides have the same counts, so that no bucket tells them apart.
    assert set(quality.fit_ratio(docs, labels)[0]) == {0.0}


def test_quality_shuffles_the_same_way_at_any_size(spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    plan = spark.range(9).withColumnRenamed("id", "doc_id").join(quality.trusted_documents(labels), "doc_id", "left")
    assert "ShuffledHashJoin" in plan._jdf.queryExecution().executedPlan().toString()


def test_quality_leaves_no_shuffled_texts(spark):
    def shuffle_files() -> set[str]:
        root = spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
        return set(glob.glob(f"{root}/blockmgr-*/*/shuffle_*"))

    docs = spark.range(500).selectExpr("id as doc_id", "concat('word ', id) as text")
    labels = spark.range(500).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    before = shuffle_files()
    quality.fit_ratio(docs, labels)
    end = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffle_files() - before


def test_digest_index_has_one_file_a_bucket_with_more_tasks(spark, monkeypatch):
    repartition = DataFrame.repartition
    # A session may deal rows over more tasks than the index has buckets.
    monkeypatch.setattr(DataFrame, "repartition", lambda df, n, *by: repartition(df, 29, *by))
    index = exact_dedup.DigestIndex(spark, exact_dedup.fresh_index(spark).table, buckets=4)
    index.append_new(spark.range(400).selectExpr("unhex(sha2(string(id), 256)) as digest", "id as keep_id"), "first")
    assert len(index.read().inputFiles()) == 4 and index.read().count() == 400


def test_quality_figures_and_verdicts(spark, rows):
    loud = [(2000 + i, " ".join(f"{w}!!" for w in "THE AND OF TO IN IS IT FOR ON AS".split()) + f" N{i}!!", "en", "s", "x")
            for i in range(40)]
    rows = [(*r[:4], "x") for r in rows] + loud
    docs = spark.createDataFrame(rows, DOC)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(8, 300)] + [(2001, 0, 0)], "doc_id long, quality int, toxic int")
    got = quality.judge_quality(docs, labels).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.text or ""
        words = ascii_lower(text).decode().split(None)
        raw = [w.decode() for w in text.encode().split()]
        windows = [tuple(raw[i:i + 5]) for i in range(len(raw) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.encode().strip()]
        assert len(words) == len(raw) == r.n_words
        assert r.word_chars == sum(map(len, raw)) and r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(raw) < 10 or 100 * len(repeated) > 20 * len(raw))
        if not r.base_failed and r.doc_id is not None:
            assert r.kept == (r.doc_id < 2000), r
    kept = quality.judge_quality(docs, labels).where("kept").select(*docs.columns)
    assert kept.count() == sum(r.kept for r in got)


def test_elias_fano_finds_exactly_its_members():
    rng = np.random.default_rng(3)
    for universe, n in ((100, 100), (1000, 30), (10**7, 5000), (64, 0)):
        values = np.sort(rng.choice(universe, n, replace=False))
        found = EliasFano(values, universe).find(queries := rng.integers(0, universe, 3000))
        expected = {v: i for i, v in enumerate(values.tolist())}
        assert found.tolist() == [expected.get(q, -1) for q in queries.tolist()]


def test_lm_scores(spark):
    rng = random.Random(2)
    follow = {w: rng.sample(range(40), 3) for w in range(40)}
    rows = [(0, None), (1, "")]
    for i in range(2, 400):
        at, text = rng.randrange(40), []
        for _ in range(50):
            text.append(f"W{at}" if rng.random() < 0.95 else f"rare{rng.randrange(10**6)}")
            at = rng.choice(follow[at])
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", F.col("doc_id") % 10 == 0)
    got = {r.doc_id: r for r in lm_scoring.score_texts(docs).collect()}
    tokens = {i: [*ascii_lower(t).split(), b"\n"] for i, t in rows}
    counts = Counter(w for i, x in tokens.items() if i % 10 for w in x)
    total = sum(counts.values())
    for i, x in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in x)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(x), sum(w in counts for w in x), total)
        assert got[i].base_score == pytest.approx(base)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)  # well above, as both are negative


def test_lm_scores_use_the_pairs_of_all_words(spark):
    rng = random.Random(4)
    follow = {w: rng.sample(range(5000), 2) for w in range(5000)}  # far more words than the trie holds
    tokens = []
    for i in range(600):
        at, text = rng.randrange(5000), []
        for _ in range(100):
            text.append(f"w{at}" if rng.random() < 0.95 else "the")
            at = rng.choice(follow[at])
        tokens.append([*text, "\n"])
    docs = spark.createDataFrame([(i, " ".join(x[:-1]), i % 10 == 0) for i, x in enumerate(tokens)],
                                 "doc_id long, text string, held_out boolean").repartition(3)
    training = [x for i, x in enumerate(tokens) if i % 10]
    words = Counter(w for x in training for w in x)
    pairs = Counter(p for x in training for p in zip(["", *x], x))
    total, kinds = Counter(), Counter(c for c, _ in pairs)
    for (c, _), n in pairs.items():
        total[c] += n
    for r in lm_scoring.score_texts(docs).collect():
        expected = 0.0
        for c, w in zip(["", *tokens[r.doc_id]], tokens[r.doc_id]):
            p = (words[w] + 0.1) / (words.total() + 0.1 * (len(words) + 1))
            if total[c]:
                p = (max(0, pairs[c, w] - 0.75) + 0.75 * kinds[c] * p) / total[c]
            expected += math.log10(p)
        assert r.score == pytest.approx(expected, rel=2e-2)  # the trie rounds to 255 levels


def test_lm_scoring_memory_does_not_grow_with_the_texts_of_a_batch():
    vocabulary = lm_scoring.Vocabulary(lm_scoring.token_hashes(b"w1 w2 w3"), np.full(4, 0.1))

    def peak(n: int) -> int:
        texts = [" ".join(f"w{i * k % 9973}" for i in range(50_000)) for k in range(1, n + 1)]
        rows = pa.RecordBatch.from_pydict({"doc_id": range(n), "held_out": [False] * n, "text": texts, "row": range(n)})
        tracemalloc.start()
        dealt = sum(sum(x.column("n").to_pylist()) for x in lm_scoring.token_blocks(iter([rows]), vocabulary, 8, False))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert dealt == n * 50_001
        return most

    assert peak(60) < 1.2 * peak(30)


def test_lm_scoring_has_more_partitions_for_more_text(spark, monkeypatch):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(rng.paretovariate(0.5)) % 9000}" for _ in range(200)), i % 10 == 0)
                                  for i in range(300)], "doc_id long, text string, held_out boolean")
    expected = {r.doc_id: r for r in lm_scoring.score_texts(docs).collect()}
    parts, deal = [], lm_scoring._deal_tokens

    def watched(*args, **options):
        dealt = deal(*args, **options)
        parts.append(dealt.rdd.getNumPartitions())
        return dealt

    monkeypatch.setattr(lm_scoring, "_deal_tokens", watched)
    monkeypatch.setattr(lm_scoring, "PART_BYTES", 10_000)
    got = lm_scoring.score_texts(docs).collect()
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    assert parts == [-(-n_bytes // 10_000)] * 2 and parts[0] > 8
    assert len(got) == len(expected)
    for r in got:
        assert (r.score, r.base_score) == pytest.approx((expected[r.doc_id].score, expected[r.doc_id].base_score))


PAGE = """<!DOCTYPE html><html><head><title>Site</title><script>var t="</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
<div class="cookie-notice">We use cookies for everything you can think of and more.</div>
{open}<h2>Title &amp; more</h2><p>The first   paragraph is <b>rather</b> long, with many words in it.<p>Short.
<div class="ad">Buy now</div><p>Another paragraph that has a good number&nbsp;of words &lt;here&gt;.</p>
<form><input name="q">Search</form>{close}
<section id="comments"><p>A reader says that all of this is quite wrong and has been for years.</p></section>
<aside>Related</aside><footer>&copy; Site</footer>"""


@pytest.mark.parametrize("tag", ["article", "main", 'div class="content"'])
def test_main_text(tag):
    page = PAGE.format(open=f"<{tag}>", close=f"</{tag.split()[0]}>")
    assert html_text.main_text(page).split("\n") == [
        "Title & more", "The first paragraph is rather long, with many words in it.", "Short.",
        "Another paragraph that has a good number of words <here>."]


LONG = "<p>A long paragraph of the body, with a good number of words that all belong to the text.</p>" * 9


@pytest.mark.parametrize("page", [
    "<div class=content><h1>Title</h1><p>Lead</p><div class=text>{body}</div><p>Last words</p></div>",
    "<div><h1>Title</h1><p>Lead</p><ol><li>{body}</ol><p>Last words</p><p><a>Tag</a> | <a>Other tag</a></div>",
    "<main><h1>Title</h1><p>Lead</p><article>{body}</article><p>Last words</p></main>"])
def test_text_beside_the_dense_region_stays(page):
    menu = "<div><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div>"
    got = html_text.main_text(f"<body>{menu}{page.format(body=LONG)}").split("\n")
    assert got[:2] == ["Title", "Lead"] and got[-1] == "Last words" and len(got) == 12


@pytest.mark.parametrize("furniture", [
    '<p class="ad">Buy now', '<ul><li class="share">Share</ul>', '<ul><li class="share">Share<li>Item</ul>',
    '<div><span class="ad">Buy now</div>', '<table><tr><td class="ad">Buy now<td>Item</table>',
    '<div class="ad"><p>Buy<ul><li>now</ul></div>'])
def test_furniture_ends_where_html_ends_it(furniture):
    page = f"<body><article>{furniture}<p>The first paragraph.</p><p>The second one.</p></article>"
    item = ["Item"] if "Item" in furniture else []
    assert html_text.main_text(page).split("\n") == [*item, "The first paragraph.", "The second one."]


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p"), (4, "u", "plain")],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages).collect()}
    assert got[1] == got[2] == ("", 0) and got[4] == ("plain", 5)


def test_bpe_round_trip_appends_and_edits(docs, rows):
    path = bpe.default_ranks_path()
    ranks = bpe.load_ranks(path)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        expected[doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                 hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, bpe.encode_texts(docs, path).collect())) == expected
    encoder = bpe.PrefixEncoder(ranks)
    table = encoder.extend([], b"unbeliev")
    assert encoder.ids(encoder.extend(table, b"unbelievably")) == encoder.ids(encoder.extend([], b"unbelievably"))
    assert encoder.edit(table, b"unbending", 4) == encoder.extend([], b"unbending")


def test_sorted_pieces_go_on_from_shared_prefixes():
    encoder, steps = bpe.PrefixEncoder(bpe.load_ranks(bpe.default_ranks_path())), []
    pieces = [b"", b" un", *sorted(f" unbeliev{a}{b}zq".encode() for a in "abcdeé" for b in "abcdeé")]
    want = [encoder.encode_piece(data) for data in pieces]
    extend = encoder.extend
    encoder.extend = lambda last, data: steps.append(len(data) - len(last)) or extend(last, data)
    assert list(encoder.encode_sorted(pieces)) == want
    assert sum(steps) < sum(map(len, pieces)) / 2


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOC)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [exact_dedup.dedup_batch(empty, exact_dedup.fresh_index(spark)), jaccard_join.near_duplicates(empty),
               packing.pack(empty, F.octet_length("text"), F.xxhash64("text"), 512), sharding.assign_shards(empty, 3),
               line_dedup.drop_common_lines(empty, line_dedup.LineRuns(spark, "test_runs_c"), 10),
               quality.judge_quality(empty, labels), lm_scoring.score_texts(empty.withColumn("held_out", F.lit(False))),
               bpe.encode_texts(empty, bpe.default_ranks_path())]
    assert [r.count() for r in results] == [0] * len(results)


BODY = "".join(f"<p>{'Paragraph %d of a long text that says something about its subject. ' % i * 4}</p>" for i in range(4))
MENU = '<div class="menu"><a href="1">One</a> <a href="2">Two</a></div>'


@pytest.mark.parametrize("wrapper", ['div class="site has-sidebar"', 'div class="content-sidebar-wrap"', "form",
                                     'section id="with-nav"'])
@pytest.mark.parametrize("inner", ["div", "article"])
def test_density_tells_wrappers_from_furniture(monkeypatch, wrapper, inner):
    """Made-up pages within an element named like a sidebar, form or menu, with a real sidebar inside and many links below."""
    links = "".join(f"<li><b><a href='{i}'>Subject {i}</a></b></li>" for i in range(60))
    page = (f"<body><{wrapper}>{MENU}<{inner}><h1>Title</h1>{BODY}</{inner}>"
            f"<div class='sidebar'><p>See also</p><p>More</p></div></{wrapper.split()[0]}><ul>{links}</ul></body>")
    lines = html_text.main_text(page).split("\n")
    assert lines[0] == "Title" and len(lines) == 5
    monkeypatch.setattr(html_text, "dense_lines", lambda sizes, tags: np.ones(len(sizes), bool))
    assert html_text.main_text(page).split("\n") != lines  # the names alone would not do


def test_title_and_lead_before_the_article_element():
    page = f"<body>{MENU}<div><h1>Title</h1><p>The lead.</p><article>{BODY}</article><p>Imprint</p></div></body>"
    assert html_text.main_text(page).split("\n")[:2] == ["Title", "The lead."]
    titled = page.replace("<article>", "<article><h1>Own title</h1>")
    assert html_text.main_text(titled).split("\n")[0] == "Own title"


def test_advert_longer_than_a_short_article():
    page = "<div class='ad'>A long advert that has more words than the text.</div><article><h1>Hi</h1><p>Short.</p></article>"
    assert html_text.main_text(page) == "Hi\nShort."
