import math
import re
from collections import Counter

import numpy as np
import pytest

from concord.llm import lexical_search
from concord.llm.lexical_search import Block, ranked_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def plain(docs, items, best):
    """Every document scored for every item."""
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, n_words = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(w for _, c in counted for w in c)
    out = []
    for item in {i for i, _ in items}:
        asked = {w for i, t in items if i == item for w in terms(t)}
        scored = []
        for doc, c in counted:
            m = 50 + 50 * sum(c.values()) * n_docs // n_words
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in asked if c[w])
            if score > 0:
                scored.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scored)[:best])]
    return sorted(out, key=str)


@pytest.mark.parametrize("pass_words", [500_000, 40])
def test_equals_scoring_every_document(spark, monkeypatch, pass_words):
    # With passes of 40 words the items are searched in several passes.
    monkeypatch.setattr(lexical_search, "PASS_WORDS", pass_words)
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(60)] + ["Été", "ÉTÉ", "x_y", "Don't", "中文"]
    text = lambda n: " ".join(rng.choice(words, n, p=np.arange(65, 0, -1) / 2145))
    docs = [(i, text(rng.integers(1, 60))) for i in range(900)]
    docs += [(2000 + i, docs[3][1]) for i in range(80)] + [docs[7]] * 3  # ties and repeated rows
    docs += [(3000, None), (3001, ""), (3002, " .!? "), (3003, text(30_000)), (None, "w1 w2")]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, "..."), (22, "unseen"), (None, "w1 w50"), (3, "w2 w40"), (4, "W7, w7!")]
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as length", "2 as item").repartition(3)
    got = ranked_documents(d, spark.createDataFrame(items, "item_id long, text string"), best=20)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain(docs, items, 20)


def test_search_of_a_block_leaves_ranges_out():
    """One document holds all words of the query: ranges without it are never scored."""
    documents, words = 4096, 8
    rng = np.random.default_rng(1)
    at = np.repeat(np.arange(documents), 2)
    word = np.column_stack([np.arange(documents) % 4, 4 + np.arange(documents) % 4]).ravel()
    at, word = np.concatenate([at, np.full(words, 99)]), np.concatenate([word, np.arange(words)])
    once = np.unique(word * documents + at)
    impact = rng.integers(90, 100, len(once))
    block = Block(once // documents, once % documents, impact, documents)
    found, scores = block.search(np.arange(words), 0, 1)
    assert found[scores.argmax()] == 99 and len(found) < 100


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_documents(docs, items).collect() == []
    assert ranked_documents(items.selectExpr("item_id as doc_id", "text"), items.where("false")).collect() == []
