"""The whole corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from eventlens.storage import materialize


def made_up_corpus() -> tuple[list[tuple], dict[int, set[int]]]:
    """Invented documents, and the groups of copies of which one should be left each."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(900)]
    originals = [rng.choices(words, k=rng.randint(60, 300)) for _ in range(40)]
    rows = [(i, " ".join(text)) for i, text in enumerate(originals)]
    groups = {i: {i} for i in range(40)}
    for i in range(10):
        rows.append((100 + i, " ".join(originals[i]).upper()))  # equal but for case
        near = [*originals[i + 10]]
        near[-1] = "changed"
        rows.append((200 + i, " ".join(near)))
        groups[i].add(100 + i)
        groups[i + 10].add(200 + i)
    rows += [(300, "too short"), (301, "the same words again and again " * 30), (302, None), (303, "")]
    return rows, groups


def test_good_documents_stay_once(spark, tmp_path):
    rows, groups = made_up_corpus()
    docs = spark.createDataFrame([(i, t, "en", "web", float(i), i % 2 == 0) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, ratio double, kept boolean")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = materialize(stage(spark, left, str(tmp_path)), "stage")
        assert left.columns == docs.columns, name
    found = {r.doc_id: r for r in left.collect()}
    assert len(found) == len(groups) and all(len(found.keys() & ids) == 1 for ids in groups.values())
    assert all(r.ratio == i and r.kept == (i % 2 == 0) for i, r in found.items())  # columns of the input, not figures
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == found.keys()
