"""Byte-level BPE encoding by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can end the prefix's BPE
encoding. The table of these last tokens gives the encoding of every prefix;
more bytes extend it, and an edit changes it only from the edited place on.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How the vocabulary splits text before merging bytes: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of text whose encoding a task remembers, and pieces that it looks up at once.
REMEMBERED_PIECES, CHUNK_PIECES = 300_000, 500_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token ids by their bytes from a file of base64 token and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes bytes with a BPE vocabulary through the last token of each prefix."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._parts: dict[int, tuple[int, int] | None] = {}
        # By both tokens in one number, which takes less room and time than a pair.
        self._joins: dict[int, bool] = {}

    def _split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if token not in self._parts:
            whole = self.tokens[token]
            parts = [whole[i:i + 1] for i in range(len(whole))]
            while len(parts) > 2:
                merges = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
                i = merges.index(min(merges))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self._parts[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._parts[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves these neighbours as they are.

        Both are unmade step by step, the later merge first. If at some step
        the bytes' owners at the border would have merged earlier than the
        tokens were made, the border does not survive.
        """
        known = self._joins.get(left << 32 | right)
        if known is None:
            a, b, before = left, right, len(self.ranks) + 1
            while True:
                merged = self.ranks.get(self.tokens[a] + self.tokens[b])
                if merged is not None and merged < before:
                    known = False
                    break
                a_parts, b_parts = self._split(a), self._split(b)
                if a_parts is None and b_parts is None:
                    known = True
                    break
                # Equal merges run from the left, so the left one is unmade last.
                if b_parts is None or (a_parts is not None and a > b):
                    a, before = a_parts[1], a
                else:
                    b, before = b_parts[0], b + 1
            self._joins[left << 32 | right] = known
        return known

    def extend(self, last: list[int], data: bytes) -> list[int]:
        """Complete ``last``, the last tokens of the first prefixes of ``data``, for all its prefixes."""
        rank_of, joins = self.ranks.get, self._joins
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = rank_of(data[start:end])
                if token is None:
                    continue
                if start:
                    apart = joins.get(last[start - 1] << 32 | token)
                    if not (self.stay_apart(last[start - 1], token) if apart is None else apart):
                        continue
                last.append(token)
                break
        return last

    def edit(self, last: list[int], data: bytes, start: int) -> list[int]:
        """The table for ``data`` that differs from the table's text from byte ``start`` on."""
        return self.extend(last[:start], data)

    def ids(self, last: list[int]) -> list[int]:
        """Follow the last tokens back from the end."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.ids(self.extend([], data))

    def encode_sorted(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """Encode pieces one after the other; each goes on from the prefix that it shares with the one before."""
        before, last = b"", []
        for data in pieces:
            shared = min(len(before), len(data))
            while not data.startswith(before[:shared]):
                shared -= 1
            before, last = data, self.edit(last, data, shared)
            whole = self.ranks.get(data)
            yield [whole] if whole is not None else self.ids(last)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text of ``docs (doc_id, text, ...)`` and decode it again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of the
    decimal ids joined by spaces and of the decoded bytes. A null text counts as
    empty. The vocabulary, read where the job starts, goes to the tasks once.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))  # a fixed vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = PrefixEncoder(vocabulary.value), regex.compile(SPLIT_PATTERN).findall
        ids_of: dict[str, bytes] = {}
        decoded: dict[str, bytes] = {}

        def digests(texts: list[list[str]]) -> Iterator[tuple[int, str, str]]:
            if len(ids_of) >= REMEMBERED_PIECES:
                ids_of.clear()
                decoded.clear()
            new = sorted(set().union(*texts).difference(ids_of))
            for piece, ids in zip(new, encoder.encode_sorted(map(str.encode, new))):
                ids_of[piece], decoded[piece] = " ".join(map(str, ids)).encode(), encoder.decode(ids)
            for pieces in texts:
                ids = b" ".join(map(ids_of.__getitem__, pieces))
                data = b"".join(map(decoded.__getitem__, pieces))
                yield (ids.count(b" ") + 1 if ids else 0, hashlib.sha256(ids).hexdigest(), hashlib.sha256(data).hexdigest())

        for batch in batches:
            rows, held, n_held = [], [], 0
            for text in batch.column(1):
                held.append(split(text.as_py() or ""))
                n_held += len(held[-1])
                if n_held >= CHUNK_PIECES:
                    rows += digests(held)
                    held, n_held = [], 0
            rows += digests(held)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([row[i] for row in rows], kind)
                                    for i, kind in enumerate((pa.int64(), pa.string(), pa.string())))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                "ids_sha256 string, decoded_sha256 string")


def default_ranks_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
