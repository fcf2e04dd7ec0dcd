"""Tokens, phrases and conversation prefixes against brute force. All texts and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from stockade.llm import byte_tokens, collocations, prefix_trie
from stockade.llm.text import word_hashes

ODD_TEXTS = [None, "", " ", "  \n\n x", "a  b   c", "don't I'LL", "SERVİ. ŞİŞLİ, ı", "é   x", "123 4567,8", "日本語のテキスト。", "🙂🙂 👩‍👩‍👧", "ab" * 3000,
             "\t\t", "<|endoftext|>", "x" * 257, "\r\n \r\n", "a\u0000b", "aaaaaaa" * 40]


@pytest.fixture(scope="module")
def ranks():
    return byte_tokens.read_ranks(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def tokenizer(ranks):
    vocabulary = byte_tokens.Vocabulary(ranks)
    return vocabulary, tiktoken.Encoding("test", pat_str=byte_tokens.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})


def random_text(rng: random.Random, size: int) -> str:
    return "".join(rng.choice(["a", "e", "th", "ing", " ", " ", "É", "ß", "1", "'s", "\n", ".", "--", "漢", "🙂", "Z"]) for _ in range(size))


def test_documents_encode_like_the_library_and_decode_to_themselves(spark, ranks, tokenizer):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *(random_text(rng, rng.randint(1, 400)) for _ in range(200))]
    rows = [(i % 200, t, b"x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, decoded binary").repartition(3)
    encoded = byte_tokens.encode_documents(documents, ranks, "doc_id", "text")
    found = byte_tokens.decode_documents(encoded, ranks).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row["token_ids"] == tokenizer[1].encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    assert byte_tokens.encode_documents(documents.limit(0), ranks, "doc_id").count() == 0


def test_appends_and_edits_equal_a_fresh_start(tokenizer):
    vocabulary, rng = tokenizer[0], random.Random(6)
    for _ in range(150):
        data = "".join(rng.choices("abcdeinorst", k=rng.randint(0, 600))).encode()
        start = rng.randint(0, len(data))
        end = min(len(data), start + rng.randint(0, 9))
        new = "".join(rng.choices("abcdeinorst", k=rng.randint(0, 9))).encode()
        piece = byte_tokens.PrefixTokens(vocabulary, data[: len(data) // 2])
        piece.append(data[len(data) // 2 :])
        again = piece.replace(start, end, new)
        fresh = byte_tokens.PrefixTokens(vocabulary, data[:start] + new + data[end:])
        assert (piece.data, piece.last) == (fresh.data, fresh.last) and piece.ids() == fresh.ids()
        assert again <= len(new) + 2 * vocabulary.longest + 40 or again == len(fresh.data) - start


def mined(rows, longest, least, kept, covered=100):
    """The definition, phrase by phrase."""
    words, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            f.update((lang, tuple(own[i : i + k])) for i in range(len(own)) for k in range(1, longest + 1) if i + k <= len(own))
    frequent = {key: a for key, a in f.items() if a >= least and len(key[1]) > 1}
    inner = {(lang, p[i : i + k]) for (lang, p), a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= covered * f[lang, p[i : i + k]]}
    found = defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in inner:
            score, _, l, r = min((1000 * a * words[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
            found[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for lang, each in found.items() for i, (s, a, p, l, r) in enumerate(sorted(each)[:kept])}


@pytest.mark.parametrize("least, kept, covered", [(3, 40, 100), (12, 1000, 60), (400, 1000, 100)])
def test_phrases_equal_the_definition(spark, least, kept, covered):
    rng = random.Random(7)
    vocabulary = ["Ä", "ä", "the", "The", "of", "x-y", "naïve", "a b", "1", "w" * 90]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("fr", ""), (None, "..;"), ("en", "a b c d e f g " * 500)]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    found = [tuple(r) for r in collocations.collocations(documents, least=least, kept=kept, covered=covered).collect()]
    assert set(found) == mined(rows, 5, least, kept, covered) and len(found) == len(set(found))
    assert collocations.collocations(documents.limit(0)).count() == 0


def trie(conversations: dict[int, tuple]) -> set:
    members, leaves, saved = defaultdict(list), Counter(), Counter()
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    children = Counter(p[:-1] for p in members if p)
    for p, own in members.items():
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += p not in children
            saved[p[:depth]] += (len(own) - 1) * len(p[-1][1].encode()) if p else 0
    ends = lambda p: hashlib.sha256(",".join(str(k) for k in sorted(members[p]) if len(conversations[k]) == len(p)).encode()).hexdigest()
    return {(min(own), len(p), min(members[p[:-1]]) if p else None, len(own), children[p], leaves[p], saved[p], ends(p)) for p, own in members.items()}


@pytest.mark.parametrize("longest", [0, 1, 8, 9, 70])
def test_prefix_trie_equals_nested_loops(spark, longest, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_IN_ROW", 3)
    rng = random.Random(longest)
    conversations = {}
    for key in rng.sample(range(10_000), 50):
        size, same = rng.randint(0, longest), rng.randint(0, longest)
        conversations[key] = tuple((None if i % 4 == 3 else "user", rng.choice([None, "é", "hello"]) if i >= same else "hi") for i in range(size))
    rows = [(key, None if i == 0 else i, role, text, 0) for key, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 0)], "conv_id long, turn long, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(k,) for k in [*conversations, None]], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
    expected = trie({key: tuple((role or "", text or "") for role, text in turns) for key, turns in conversations.items()})
    assert set(found) == expected and len(found) == len(expected)
    assert prefix_trie.prefix_trie(turns.limit(0), ids.limit(0)).count() == 0


def test_different_words_have_different_hashes():
    """A regular string over two letters and its complement share any hash that is a polynomial modulo a power of two."""
    signs = [bin(i).count("1") % 2 for i in range(1024)]
    words = ["".join("ab"[s] for s in signs).encode(), "".join("ba"[s] for s in signs).encode(), b"ab", b"ab\0", b"b" * 64, b"b" * 65, b"b" * 8, b"b" * 16]
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    found = word_hashes(data, ends - [len(w) for w in words], ends)
    assert len(set(found.tolist())) == len(words)
    assert found[2] == word_hashes(np.frombuffer(b"zab", np.uint8), np.array([1]), np.array([3]))[0]
