"""Ranked search against scoring every document."""

import math
import random
import re

import pytest

from lendlens.llm import ranked_search
from lendlens.llm.ranked_search import best_documents


def plain_ranking(documents, queries, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = [(i, terms(t)) for i, t in documents]
    held, total = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    items = {}
    for item, text in queries:
        if item is not None:
            items.setdefault(item, set()).update(terms(text))
    out = []
    for item, words in items.items():
        ranked = []
        for i, own in docs:
            score = 0
            for word in words:
                having = sum(word in t for _, t in docs)
                weight = math.floor(1000 * math.log((2 * held + 2) / (2 * having + 1)))
                m = 100 - 90 + (90 * len(own) * held) // max(total, 1)
                times = own.count(word)
                score += weight * ((1_000_000_000 * times) // (1000 * times + 8 * m))
            if score > 0:
                ranked.append((-score, i is None, i or 0, i))
        out += [(item, rank, r[3], -r[0]) for rank, r in enumerate(sorted(ranked)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", range(3))
def test_equals_scoring_every_document(spark, monkeypatch, seed):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["Ärger", "ärger", "É", "x²"]
    text = lambda n: draw.choice([" ", "-", "\n", "\x85"]).join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    documents = [(i, text(draw.randint(1, 60))) for i in range(200)]
    documents += [(200 + i, documents[7][1]) for i in range(30)] + [(300, None), (301, ""), (302, "..!"), (None, text(5)), (303, text(5000)), (7, "w1")]
    queries = [(f"q{i}", text(draw.randint(1, 12)).upper()) for i in range(12)]
    queries += [("q1", text(3)), ("none", None), ("blank", "?!"), ("absent", "zzz"), (None, "w1"), ("q2", queries[2][1])]
    monkeypatch.setattr(ranked_search, "CELLS", 900)  # several groups of documents and of items
    monkeypatch.setattr(ranked_search, "PASS_BYTES", 100)  # several passes
    found = best_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(3).selectExpr("*", "1 as n", "2 as item_id"),
                           spark.createDataFrame(queries, "item_id string, text string"), 5)
    assert sorted((tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()), key=str) == plain_ranking(documents, queries, 5)


def test_empty_tables(spark):
    documents, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id string, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert best_documents(documents, asked).count() == 0
    assert best_documents(some, queries).count() == 0
    assert best_documents(some, asked).count() == 1
