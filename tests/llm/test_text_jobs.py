"""Every job on training text against a brute-force version, an exact round trip or known answers.

All rows are made up for the tests, odd ones included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockade.llm import decontamination, language, near_vectors, overlap_join, packing, quality, repeated_spans, sharding, toxicity, url_filter

DOCUMENTS = "doc_id long, text string, lang string, shard int, score double"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Prose with exact copies, near copies, a shared passage, a repeated row, nulls, an empty and a very long text."""
    rng = random.Random(3)
    passage = sentence(rng, 60)
    texts = [sentence(rng, rng.randint(1, 150)) for _ in range(60)]
    texts += [texts[5]] * 4 + [sentence(rng, 5) + " " + passage + " " + sentence(rng, 9) for _ in range(12)]
    for i in range(10):
        words = texts[7].split() * 2
        words[rng.randrange(len(words))] = f"x{i}"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t", "é" * 150 + "ß" * 90, "ab" * 400, sentence(rng, 9000)]
    table = [(i, t, "en", 1, 0.5) for i, t in enumerate(texts)]
    return [*table, table[3], (None, texts[9], None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def same(found, expected):
    key = lambda row: tuple((x is None, str(x)) for x in row)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def grams(text: str | None, size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_overlap_join_equals_all_pairs(documents, rows):
    sets = [grams(r[1], 4) for r in rows]
    name = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 85 * len(one | sets[j]):
                name = [name[j] if x == name[i] else x for x in name]
    first = {n: min(r[0] for r, m in zip(rows, name) if m == n and r[0] is not None) for n in set(name)}
    found = overlap_join.similar_documents(documents).drop("class_id").collect()
    same(found, [(r[0], len(s), first[n] if s else r[0]) for r, s, n in zip(rows, sets, name)])


def test_chains_of_edited_copies_equal_all_pairs(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(4):
        words = sentence(rng, 200).split()
        for _ in range(20):
            own = list(words)
            for i in rng.sample(range(200), rng.randint(1, 7)):
                own[i] = sentence(rng, 1)
            texts.append(" ".join(own))
    sets = [grams(t, 4) for t in texts]
    name = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 85 * len(one | sets[j]):
                name = [min(name[i], name[j]) if x in (name[i], name[j]) else x for x in name]
    found = overlap_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(name)) and 4 < len(set(name)) < len(texts)


def test_ngrams_of_a_few_texts_are_known_in_a_large_table(spark):
    rng = random.Random(12)
    passage = sentence(rng, 30)
    texts = [(sentence(rng, 20) + (" " + passage if i % 50 < 2 else ""),) for i in range(600)]
    known, often = overlap_join.common_grams(spark.createDataFrame(texts, "text string").coalesce(1), 4, 60)
    shared = np.concatenate(list(overlap_join.gram_sets(pa.array([passage]), 4)))
    assert np.isin(shared, known).all() and often.min() >= 3


@pytest.mark.parametrize("size", [0, 1, 60, 5000])
def test_parities_never_tell_more_than_the_difference(size):
    rng = np.random.default_rng(size)
    one = rng.integers(0, 2**63, size, dtype=np.uint64)
    for new in (0, 1, size // 2, 3 * size):
        other = np.concatenate([one[new:], rng.integers(0, 2**63, new, dtype=np.uint64)])
        bound = overlap_join.least_difference(overlap_join.parity(one), overlap_join.parity(other))
        assert bound <= len(np.setxor1d(one, other))
        assert new < 60 or bound > len(one) // 8


def test_one_of_each_keeps_clean_and_blank_rows(documents, rows):
    kept = overlap_join.one_of_each(documents)
    assert kept.columns == documents.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids[3] == 1 and ids[5] == 1 and not any(ids[i] for i in range(60, 64))
    blank = [r[0] for r in rows if not (r[1] or "").strip()]
    assert all(ids[i] == 1 for i in blank)


@pytest.mark.parametrize("together", [32, 1])
def test_repeated_spans_equal_byte_by_byte(documents, rows, monkeypatch, together):
    monkeypatch.setattr(repeated_spans, "TOGETHER", together)
    raw = [(r[1] or "").encode() for r in rows]
    count = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    expected = []
    for row, text in zip(rows, raw):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if count[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((row[0], len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = repeated_spans.remove_repeated(documents)
    assert set(documents.columns) <= set(found.columns)
    same(found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect(), expected)


def test_packing_round_trip(spark, documents, rows):
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = packing.read_vocabulary(folder)
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = []
    for row in rows:
        ids = [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]
        for i, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at : at + 2048], "<u4")
            expected.append((row[0], i, at, len(part), zlib.crc32(part.tobytes())))
    packed = packing.pack(packing.pieces(documents, vocabulary), island_pieces=40).toPandas()
    assert Counter(packed["ids_crc32"]) == Counter(e[4] for e in expected)
    for _, group in packed.sort_values("offset").groupby("sequence_id"):
        assert group["length"].sum() <= 2048
        assert (group["length"].cumsum() - group["length"]).tolist() == group["offset"].tolist()
    least = -(-packed["length"].sum() // 2048)
    assert packed["sequence_id"].nunique() <= least + 4


def test_decontamination_equals_word_windows(spark, documents, rows):
    words = lambda t: re.findall(rb"[0-9a-z\x80-\xff]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()))
    items = [(1, rows[70][1]), (2, "  " + rows[1][1].upper() + "!"), (2, None), (3, ""), (None, rows[2][1]), (10, rows[8][1])]
    wanted = {}
    for item, text in items:
        own = words(text)
        if item is not None and own:
            for i in range(max(1, len(own) - 9)):
                wanted.setdefault(tuple(own[i : i + 10]), set()).add(str(item))
    expected = []
    for row in rows:
        own = words(row[1])
        hit, found = set(), set()
        for window, ids in wanted.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        expected.append((row[0], len(own), len(hit), tuple(sorted(found))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (1 << 20, 300):  # in one part and in several
        found = decontamination.contamination(documents, benchmark, automaton_bytes=limit).collect()
        same([(r["doc_id"], r["n_words"], r["n_hit"], tuple(sorted(r["item_ids"]))) for r in found], expected)
    assert any(r["spans"] for r in found)


def test_url_rules(spark):
    pages = [(1, "http://a.example.net/en/1"), (2, "https://EXAMPLE.com/de/x?q=/en/"), (3, "https://b.org/fr/"), (4, "http://x.net"), (5, None),
             (6, "no scheme.net/"), (7, "ftp://notexample.com/de/"), (8, "http://example.com/DE/"), (9, "http://x.net/#a"), (9, "http://x.net/#a"), (None, "://net/")]
    block, allow = (spark.createDataFrame(r, "host string, path string") for r in (url_filter.BLOCK_RULES, url_filter.ALLOW_RULES))
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), block, allow)
    same([(r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()], [
        (1, "a.example.net", "/en/1", "example.net/en/", "allow"), (2, "example.com", "/de/x", "example.com/de/", "block"), (3, "b.org", "/fr/", "org/fr/", "allow"),
        (4, "x.net", "", None, "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "notexample.com", "/de/", None, "allow"),
        (8, "example.com", "/DE/", None, "allow"), *[(9, "x.net", "/", "net/", "block")] * 2, (None, "net", "/", "net/", "block")])


def test_sharding_moves_rows_only_to_the_new_shard(documents):
    found = sharding.shard_documents(documents, dict.fromkeys(range(5), 1.0), {5: 1.0}).toPandas()
    moved = found[found["shard"] != found["grown_shard"]]
    assert set(moved["grown_shard"]) <= {5}
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_weighted_shards(spark):
    found = spark.range(20_000).select(sharding.rendezvous(F.col("id"), {0: 1.0, 1: 3.0}).alias("s")).groupBy("s").count().collect()
    assert abs(dict(map(tuple, found))[1] / 20_000 - 0.75) < 0.02


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((300, 32))
    base[100:260] = base[3] + 0.05 * rng.standard_normal((160, 32))
    base[260:280] = base[4] + 0.05 * rng.standard_normal((20, 32))
    table = [(i, [float(x) for x in v], i % 2 if i < 100 else 1) for i, v in enumerate(base)]
    table += [(900, None, 1), (901, [0.0] * 32, 1), (902, [None, *[1.0] * 31], 1), (903, [float("nan")] * 32, 1), (904, table[3][1], None), (905, [1.0], 1), (3, table[3][1], 1)]
    usable = [r for r in table if r[0] not in range(900, 905) and len(r[1]) == 32]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    found = near_vectors.similar_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int"), leaf_rows=50).toPandas()
    assert len(found) == len(table)
    truth = sorted((r[0], int(n) - 1) for r, n in zip(usable, linked.sum(axis=1)))
    got = sorted((i, n) for i, n in zip(found["vec_id"], found["n_links"]) if i not in range(900, 906))
    assert sum(n for _, n in got) >= 0.99 * sum(n for _, n in truth) and all(n <= m for (_, n), (_, m) in zip(got, truth))
    assert found[found["vec_id"].between(900, 905)]["n_links"].sum() == 0
    assert found[found["vec_id"] == 259]["component_id"].item() == 3


@pytest.mark.parametrize("job, column, least", [(toxicity.run_toxicity, "toxic", 0.9), (quality.run_quality, "quality", 0.9)])
def test_classifiers_on_held_out_labels(spark, sf001, job, column, least):
    found = job(spark, sf001).toPandas()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").toPandas()
    assert len(found) == spark.read.parquet(f"{sf001}/documents.parquet").count() and found["score"].between(0, 1).all()
    held = found[found["held_out"]].merge(labels, on="doc_id")
    assert (held["predicted"] == held[column]).mean() > least


def test_languages(spark, sf001):
    found = language.run_language(spark, sf001).toPandas().merge(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").toPandas(), on="doc_id")
    held = found[found["held_out"]]
    assert (held["lang_pred"] == held["lang"]).mean() > 0.97


def test_scores_of_odd_and_empty_tables(spark, documents):
    labels = spark.createDataFrame([(1, None, 1), (2, 0, 0), (3, 1, 0), (3, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    none = documents.limit(0)
    for module in (toxicity, quality):
        model = module.learn(documents, labels, F.lit(True))
        assert module.score_documents(documents, model, "doc_id").count() == documents.count()
        assert module.score_documents(none, module.learn(none, labels, F.lit(True)), "doc_id").count() == 0
    profiles = language.learn_profiles(documents)
    assert {r["lang_pred"] for r in language.identify(documents.filter("text is null or text = ''"), profiles, "doc_id").collect()} == {"und"}
    assert overlap_join.similar_documents(none).count() == repeated_spans.remove_repeated(none).count() == sharding.shard_documents(none, {0: 1.0}).count() == 0
    assert packing.pack(packing.pieces(none, packing.read_vocabulary(os.environ["TOKENIZER_DIR"]))).count() == 0
    assert near_vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
