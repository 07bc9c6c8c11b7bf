"""Ranked search against scores worked out term by term for every document."""

import math
import random
import re
from collections import Counter

from cyclelife.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, items, k):
    held = [(i, Counter(_terms(text))) for i, text in docs if _terms(text)]
    total = sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 75 + 25 * counts.total() * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m))
                for t in _terms(text)
            )
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:k])}
    return rows


def _search(spark, docs, items, k=20):
    table = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, terms string")
    return {tuple(r) for r in ranked_search.ranked(table, asked, k).collect()}


def test_equals_scores_of_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 3000)
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    draw = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]

    def text(size):
        return " ".join(draw.choices(words, weights, k=size)).replace("w1 ", "W1, ")

    docs = [(i, text(draw.choice([1, 5, 40, 200]))) for i in range(900)]
    docs += [(i, docs[3][1]) for i in range(900, 960)] + [(960, text(20_000))]
    items = [(i, text(12)) for i in range(30)] + [(30, docs[3][1]), (31, "w0 w0 w0 w1"), (32, "w299 nowhere")]
    for k in (1, 20):
        assert _search(spark, docs, items, k) == _expected(docs, items, k)
    # Queries in several parts give the same.
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 500)
    assert _search(spark, docs, items) == _expected(docs, items, 20)


def test_odd_texts_and_empty_tables(spark):
    docs = [(1, None), (2, ""), (3, " .,;\n"), (4, "Élan ÉLAN élan"), (5, "a1_b2-C3"), (6, "A1 b2"), (6, "A1 b2"), (7, "漢字 a1")]
    items = [(1, "élan"), (2, None), (3, "!"), (4, "A1 c3 漢字"), (5, "missing")]
    assert _search(spark, docs, items) == _expected(docs, items, 20)
    assert _search(spark, [], items) == set()
    assert _search(spark, docs, []) == set()
