"""Each stage of the corpus pipeline on a few texts with a known fate. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, score double, parts string, n_chars long"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    labelled = [(i, ("vile gruk nasty " if i % 2 else "") + prose(i, 30), i % 2) for i in range(300)]
    spark.createDataFrame([(i, t, 0.0, "x", len(t)) for i, t, _ in labelled], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, None, toxic) for i, _, toxic in labelled], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", prose(900, 20)), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def stage(spark, folder, name: str, texts: dict[int, str | None]):
    docs = spark.createDataFrame([(i, t, None, "x", len(t or "")) for i, t in texts.items()], COLUMNS)
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert name == "packing" or found.schema.names == docs.schema.names
    assert dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), folder).count() == 0
    return found.collect()


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, folder).collect()}
    assert kept == set(range(0, 300, 2))
    assert corpus_pipeline.drop_toxic(spark, docs.limit(0), folder).columns == docs.columns


def test_one_near_duplicate_stays(spark, folder):
    texts = {1: prose(1), 2: prose(2), 3: prose(1) + " more", 4: None, 5: "", 6: "", 7: prose(1)}
    assert {r["doc_id"] for r in stage(spark, folder, "near_duplicates", texts)} == {1, 2, 4, 5, 6}


def test_repeated_passages_are_cut(spark, folder):
    passage = prose(50, 60)
    texts = {1: "one " + passage, 2: passage + " two", 3: prose(3), 4: None}
    left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in stage(spark, folder, "repeated_spans", texts)}
    assert left == {1: ("one ", 4), 2: (" two", 4), 3: (texts[3], len(texts[3])), 4: (None, 0)}


def test_benchmark_text_goes(spark, folder):
    texts = {1: "x " + " ".join(prose(900, 20).split()[3:14]), 2: " ".join(prose(900, 20).split()[:9]), 3: None, 4: ""}
    assert {r["doc_id"] for r in stage(spark, folder, "decontamination", texts)} == {2, 3, 4}


def test_all_documents_are_packed(spark, folder):
    rows = stage(spark, folder, "packing", {1: prose(1, 5000), 2: None, 3: "", 4: prose(4)})
    assert {r["doc_id"] for r in rows} == {1, 2, 3, 4}
    ends = {}
    for row in rows:
        ends[row["sequence_id"]] = ends.get(row["sequence_id"], 0) + row["length"]
    assert max(ends.values()) <= 2048
