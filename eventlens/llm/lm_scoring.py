"""Scoring texts with an n-gram language model learnt from the corpus itself.

All words and all pairs of neighbouring words are counted. Each token goes, with
the word before it, to the partition that counts this pair, and is scored there.
Only the pairs of the most frequent words, too common for one partition, are
counted everywhere and scored with a trie that every task holds. The counts of
rare words, which grow with the corpus, are joined to their occurrences.

What a task holds at a time does not grow with the corpus: texts are read in
slices of bounded size, there are more partitions for more text, and each
partition is worked through in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventlens.llm.ngram_trie import PairTrie
from eventlens.storage import materialize

#: Words whose counts every task holds, and words whose pairs among themselves are in the trie.
FREQUENT_WORDS, TRIE_WORDS = 131_072, 2048
#: Added to each word's count, and taken from each pair's for unseen ones.
SMOOTHING, DISCOUNT = 0.1, 0.75
#: The hash that stands for the end of a text; no word contains a line feed.
END = xxhash.xxh3_64_intdigest(b"\n")
#: Bytes of text that are split into tokens at a time, and whose tokens one partition gets on average, at most.
SLICE_BYTES, PART_BYTES = 4 << 20, 24 << 20
#: Parts of a partition that are scored one after the other.
PIECES = 8
#: What partitions find: facts about a row, a row's summed scores, or a rare word (``key``) that lacks its count.
PARTS = "row long, doc_id {}, held_out boolean, n_tokens long, known long, base double, score double, key long, " \
        "direct double, rest double"


def token_hashes(text: bytes | None) -> np.ndarray:
    """63-bit hashes of a text's words, A-Z lower-cased, and of its end, as negative numbers."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return (np.append(hashes, np.uint64(END)) | np.uint64(1 << 63)).view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Consecutive rows with ``SLICE_BYTES`` of ``text`` at most, or one row with more, and each row's token hashes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64) + 1
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + SLICE_BYTES, "right")))
            rows = batch.slice(at, end - at)
            yield rows, [token_hashes(text) for text in rows.column("text").cast(pa.binary()).to_pylist()]
            at = end


def _count_words(docs: DataFrame) -> DataFrame:
    """The occurrences ``n`` of each token hash ``key``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes in _slices(batches):
            keys, n = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(n, pa.int64())], ["key", "n"])

    counts = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return materialize(counts, "word-counts")


class Vocabulary:
    """Numbers the frequent words from 1 by falling count; 0 is the start of a text."""

    def __init__(self, words: np.ndarray, probability: np.ndarray):
        order = np.argsort(words)
        self.words, self.numbers = words[order], order + 1
        self.probability = np.append(1.0, probability)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each frequent word, and the (negative) hash of each other one."""
        if not len(self.words):
            return hashes
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.numbers[at], hashes)


def _in_trie(codes: np.ndarray) -> np.ndarray:
    return (codes >= 0) & (codes <= TRIE_WORDS)


def _pack(columns: list[np.ndarray]) -> bytes:
    """Compress columns of 64-bit numbers, all first bytes before all second ones."""
    planes = np.stack(columns).astype(np.int64).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(block: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(block, n * 24, "zstd", asbytes=True), np.uint8).reshape(3, 8, n)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def _spread(before: np.ndarray, word: np.ndarray, row: np.ndarray) -> np.ndarray:
    """31-bit numbers that are equal for all tokens that must be counted together.

    Pairs in the trie stay together by text. A pair outside the trie has a word
    outside of it; no such word is too common for one partition.
    """
    key = np.where(_in_trie(before), np.where(_in_trie(word), row, word), before)
    return (key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)


def token_blocks(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, n_parts: int,
                 for_trie: bool) -> Iterator[pa.RecordBatch]:
    """Blocks of ``n`` tokens of ``(doc_id, held_out, text, row)``, each for one partition ``part``.

    A token has the code of the word before, its own, and twice its row's number,
    plus one in training texts. Blocks with ``n = 0`` hold what is known of the
    rows themselves. ``for_trie`` leaves only tokens after a word of the trie.
    """
    log_p = np.log10(vocabulary.probability)
    for batch, hashes in _slices(batches):
        lengths = np.array([len(x) for x in hashes])
        word = vocabulary.codes(np.concatenate(hashes))
        before = np.append(0, word[:-1])
        before[np.cumsum(lengths)[:-1]] = 0
        text, rows = np.repeat(np.arange(len(lengths)), lengths), batch.column("row").to_numpy()
        training = ~np.array(batch.column("held_out").fill_null(True).to_pylist(), bool)
        blocks = []
        if not for_trie:
            known = word > 0
            about = pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("held_out"), pa.array(lengths, pa.int64()),
                 pa.array(np.bincount(text[known], minlength=len(rows)), pa.int64()),
                 pa.array(np.bincount(text[known], log_p[word[known]], len(rows)), pa.float64())],
                ["row", "doc_id", "held_out", "n_tokens", "known", "base"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, about.schema) as out:
                out.write_batch(about)
            blocks.append((int(rows[0]) % n_parts, 0, sink.getvalue().to_pybytes()))
        row = (2 * rows + training)[text]
        if for_trie:
            chosen = _in_trie(before)
            before, word, row = before[chosen], word[chosen], row[chosen]
        part = _spread(before, word, row) % n_parts
        order, ends = np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=n_parts))
        blocks += [(i, len(x), _pack([before[x], word[x], row[x]]))
                   for i, x in enumerate(np.split(order, ends[:-1])) if len(x)]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
            zip(*blocks), (pa.int32(), pa.int32(), pa.binary()))], ["part", "n", "block"])


def _deal_tokens(docs: DataFrame, vocabulary: Broadcast, n_parts: int, for_trie: bool = False) -> DataFrame:
    """The ``token_blocks`` of all texts, each in the partition that sees all occurrences of its pairs."""
    numbered = docs.select("doc_id", "held_out", "text", F.monotonically_increasing_id().alias("row"))
    dealt = numbered.mapInArrow(lambda batches: token_blocks(batches, vocabulary.value, n_parts, for_trie),
                                "part int, n int, block binary")
    return dealt.repartitionById(n_parts, "part").select("n", "block")


def _read_blocks(batches: Iterator[pa.RecordBatch], n_parts: int) -> tuple[list[list[np.ndarray]], list[bytes]]:
    """A partition's tokens in ``PIECES`` lists of arrays with three rows of numbers, and its blocks about rows.

    All occurrences of a pair are in one piece.
    """
    pieces, about = [[np.empty((3, 0), np.int64)] for _ in range(PIECES)], []
    for batch in batches:
        for n, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if n:
                tokens = _unpack(block, n)
                piece = _spread(*tokens) // n_parts % PIECES
                order, ends = np.argsort(piece, kind="stable"), np.cumsum(np.bincount(piece, minlength=PIECES))
                for held, x in zip(pieces, np.split(order, ends[:-1])):
                    held.append(tokens[:, x])
            else:
                about.append(block)
    return pieces, about


def _sum_by_key(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all ``(keys, values)``, and the sum of each one's values."""
    keys, values = (np.concatenate(x) for x in zip(*found))
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, values, len(distinct))


def _distinct_pairs(before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct pair occurs first, and the number of each token's pair."""
    mixed = before.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + word.view(np.uint64) * np.uint64(0xA0761D6478BD642F)
    return np.unique(mixed, return_index=True, return_inverse=True)[1:]


def train_trie(training: DataFrame, vocabulary: Broadcast, totals: np.ndarray,
               n_parts: int) -> tuple[PairTrie, np.ndarray]:
    """The trie, and the share that each of its contexts leaves to unseen words, by absolute discounting.

    ``totals`` has each context's occurrences. At most ``(TRIE_WORDS + 1) ** 2``
    counts are gathered, whatever the size of the corpus.
    """
    width, probability = TRIE_WORDS + 1, vocabulary.value.probability

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, found = _read_blocks(batches, n_parts)[0], []
        while pieces:
            before, word, _ = np.concatenate(pieces.pop(), axis=1)
            inside = _in_trie(word)
            found.append(np.unique(before[inside] * width + word[inside], return_counts=True))
            # No word has the number 0: there stands how many different words outside the trie follow.
            before, word = before[~inside], word[~inside]
            found.append(np.unique(before[_distinct_pairs(before, word)[0]] * width, return_counts=True))
        keys, n = _sum_by_key(found)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(n.astype(np.int64))], ["key", "n"])

    counts = _deal_tokens(training, vocabulary, n_parts, for_trie=True).mapInArrow(count, "key long, n long")
    found = materialize(counts.groupBy("key").agg(F.sum("n").alias("n")), "pair-counts").toArrow()
    key, n = found.column("key").to_numpy(), found.column("n").to_numpy()
    before, word = key // width, key % width
    kinds = np.bincount(before, np.where(word > 0, 1, n), width)
    rest = np.where(kinds > 0, DISCOUNT * kinds / np.maximum(1, totals), 1.0)
    before, word, n = before[word > 0], word[word > 0], n[word > 0]
    log_p = np.log10((n - DISCOUNT) / totals[before] + rest[before] * probability[word])
    return PairTrie(width, before, word, log_p, np.log10(rest)), rest


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs (doc_id, text, held_out boolean, ...)``, learning from those not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. ``base_score`` is the log10 probability under the smoothed word
    counts alone; ``score`` also uses the word before. A null text counts as
    empty and has its end as the only token.
    """
    training, context = docs.where(~F.col("held_out")), docs.sparkSession.sparkContext
    counts = _count_words(training)
    end = int(token_hashes(b"")[0])
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words"),
                        F.coalesce(F.sum(F.when(F.col("key") == end, F.col("n"))), F.lit(0)).alias("texts")).first()
    tokens, all_words = totals.tokens, totals.tokens + SMOOTHING * (totals.words + 1)
    top = counts.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow()  # at most FREQUENT_WORDS rows
    words, seen = top.column("key").to_numpy(), top.column("n").to_numpy()
    vocabulary = context.broadcast(Vocabulary(words, (seen + SMOOTHING) / all_words))
    followed = np.zeros(TRIE_WORDS + 1)
    followed[:len(seen) + 1] = np.append(totals.texts, seen[:TRIE_WORDS])
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n_parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    model = context.broadcast((vocabulary.value.probability, followed,
                               *train_trie(training, vocabulary, followed, n_parts)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probability, followed, trie, trie_rest = model.value
        pieces, about = _read_blocks(batches, n_parts)
        for block in about:
            (batch,) = pa.ipc.open_stream(block)
            nothing = pa.nulls(batch.num_rows, pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, nothing, pa.nulls(batch.num_rows, pa.int64()), nothing, nothing], names)
        found = []
        while pieces:
            before, word, row = np.concatenate(pieces.pop(), axis=1)
            inside = _in_trie(before) & _in_trie(word)
            log_p = trie.log_p(before[inside], word[inside])
            unseen = np.log10(trie_rest[before[inside]] * probability[word[inside]])
            found.append(_sum_by_key([(row[inside] // 2, np.where(np.isnan(log_p), unseen, log_p))]))

            before, word, row = before[~inside], word[~inside], row[~inside]
            first, pair = _distinct_pairs(before, word)
            n = np.bincount(pair, row % 2, len(first))
            contexts, at = np.unique(before[first], return_inverse=True)
            total, kinds = np.bincount(at, n, len(contexts)), np.bincount(at, n > 0, len(contexts))
            rest = np.where(kinds > 0, DISCOUNT * kinds / np.maximum(1, total), 1.0)
            shared = _in_trie(contexts)  # their successors are spread over all partitions
            total[shared], rest[shared] = followed[contexts[shared]], trie_rest[contexts[shared]]
            direct = (np.maximum(0, n - DISCOUNT) / np.maximum(1, total[at]))[pair]
            rest, row, frequent = rest[at][pair], row // 2, word > 0
            log_p = np.log10(direct[frequent] + rest[frequent] * probability[word[frequent]])
            found.append(_sum_by_key([(row[frequent], log_p)]))
            yield from records(row[~frequent], key=word[~frequent], direct=direct[~frequent], rest=rest[~frequent])
        rows, log_p = _sum_by_key(found)
        yield from records(rows, score=log_p)

    def records(row: np.ndarray, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        filled = {"row": row, **columns}
        whole = pa.RecordBatch.from_arrays([pa.array(filled[f.name], f.type) if f.name in filled
                                            else pa.nulls(len(row), f.type) for f in schema], schema=schema)
        yield from (whole.slice(i, 65_536) for i in range(0, len(row), 65_536))

    spark_schema = T.StructType.fromDDL(PARTS.format(kind))
    schema, names = to_arrow_schema(spark_schema), spark_schema.names
    parts = materialize(_deal_tokens(docs, vocabulary, n_parts).mapInArrow(score, spark_schema), "token-scores")
    probability = (F.coalesce("n", F.lit(0)) + SMOOTHING) / all_words
    rare = parts.where("key is not null").select("row", "key", "direct", "rest").join(counts, "key", "left").select(
        "row", F.col("n").isNotNull().cast("long").alias("known"), F.log10(probability).alias("base"),
        F.log10(F.col("direct") + F.col("rest") * probability).alias("score"))
    summed = parts.where("key is null and n_tokens is null").select("row", "known", "base", "score").unionByName(rare)
    summed = summed.groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in ("known", "base", "score")))
    return parts.where("n_tokens is not null").select("row", "doc_id", "held_out", "n_tokens", "known", "base").join(
        summed, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), F.col("more_score").alias("score"))
