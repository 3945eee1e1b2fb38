"""Removal of lines that many documents share.

Line keys are kept as levelled sorted runs: each batch of documents adds a run
of its keys and their document counts, and when a level has collected enough
runs they are merged into one run of the next level.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.texts import row_hash, row_id
from eventlens.storage import materialize


def line_key(line: bytes) -> bytes:
    """128-bit key of a line without white space at its ends and with A-Z lower-cased; empty if blank."""
    line = line.strip().lower()
    return hashlib.blake2b(line, digest_size=16).digest() if line else b""


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def line_keys(text: pa.Array) -> pa.Array:
    """The keys of all lines of a text, in order; a null text is one empty line."""
    return pa.array([[line_key(line) for line in (t or b"").split(b"\n")]
                     for t in text.cast(pa.binary()).to_pylist()], pa.list_(pa.binary()))


class LineRuns:
    """Levelled runs of ``(key, n_docs)``, each a table bucketed and sorted by key."""

    def __init__(self, spark: SparkSession, name: str, fan_in: int = 8, buckets: int = 32):
        self.spark, self.name, self.fan_in, self.buckets = spark, name, fan_in, buckets
        self.levels: dict[int, list[str]] = defaultdict(list)
        for table in spark.catalog.listTables(pattern=f"{name}_l*"):
            self.levels[int(table.name.removeprefix(f"{name}_l").split("_")[0])].append(table.name)

    def _write(self, counts: DataFrame, level: int) -> None:
        table = f"{self.name}_l{level}_{uuid.uuid4().hex[:12]}"
        (counts.repartition(self.buckets, "key").write
         .bucketBy(self.buckets, "key").sortBy("key").saveAsTable(table))
        self.levels[level].append(table)

    def counts(self, level: int | None = None) -> DataFrame:
        """Document counts by key over the runs of one level, or of all."""
        tables = [t for at, names in self.levels.items() if level in (None, at) for t in names]
        if len(tables) == 1:
            return self.spark.table(tables[0])
        merged = self.spark.table(tables[0])
        for table in tables[1:]:
            merged = merged.union(self.spark.table(table))
        # Keys are dealt anew: a union of bucketed tables does not keep equal keys together.
        return merged.repartition("key").groupBy("key").agg(F.sum("n_docs").alias("n_docs"))

    def add(self, keys: DataFrame) -> None:
        """Add a batch, given as ``keys array<binary>`` for each document, and compact full levels."""
        lines = keys.select(F.explode(F.array_distinct("keys")).alias("key")).where(F.octet_length("key") > 0)
        self._write(lines.groupBy("key").agg(F.count("*").alias("n_docs")), 0)
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            merged = self.levels[level]
            self._write(self.counts(level), level + 1)
            for table in merged:  # runs made by this index, now part of the new one
                self.spark.sql(f"DROP TABLE {table}")
            self.levels[level] = []
            level += 1


def drop_common_lines(docs: DataFrame, runs: LineRuns, min_docs: int = 10) -> DataFrame:
    """Drop the lines of ``docs (doc_id, text, ...)`` whose key occurs in ``min_docs`` documents.

    The batch is added to ``runs`` first, so documents of earlier batches count
    as well. Returns ``doc_id, n_lines, n_dropped, kept_text`` for each row;
    ``kept_text`` has the other lines joined by a line feed. Blank lines always
    stay. A row counts as one document, also where rows repeat.
    """
    names = [row_id().alias("id"), row_hash().alias("hash")]
    keyed = materialize(docs.select(*names, line_keys("text").alias("keys")), "line-keys")
    runs.add(keyed)
    common = materialize(runs.counts().where(F.col("n_docs") >= min_docs).select("key"), "common-lines")
    found = (
        keyed.select("id", "hash", F.explode(F.array_distinct("keys")).alias("key"))
        .join(common, "key").groupBy("id", "hash").agg(F.collect_set("key").alias("common")))

    @F.pandas_udf("n_lines long, n_dropped long, kept_text string")
    def rebuild(texts: pd.Series, common: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, common):
            lines = (text or "").split("\n")
            drop = set(drop) if drop is not None else ()
            kept = [x for x in lines if line_key(x.encode()) not in drop] if drop else lines
            out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
        return pd.DataFrame(out, columns=["n_lines", "n_dropped", "kept_text"])

    return (docs.select("doc_id", "text", *names).join(found, ["id", "hash"], "left").select("doc_id", rebuild("text", "common").alias("lines"))
            .select("doc_id", "lines.*"))
