"""Collocations against a count of all phrases."""

import random
import re
from collections import Counter

from cyclelife.llm import phrases


def _expected(docs, support, top):
    counts, totals = {}, Counter()
    for text, lang in docs:
        own = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = set()
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= support}
        scored = []
        for p, a in frequent.items():
            if any(100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in frequent.items() if len(q) > len(p)):
                continue
            score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        rows |= {(lang, n + 1, p.decode(), -a, left, right, totals[lang], -s)
                 for n, (s, a, p, left, right) in enumerate(sorted(scored)[:top])}
    return rows


def _found(spark, docs, support, top=2000):
    table = spark.createDataFrame([(t, lang, 3) for t, lang in docs], "text string, lang string, n int")
    return {tuple(r) for r in phrases.collocations(table.repartition(7), support, top).collect()}


def test_equals_a_count_of_all_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS", 700)
    draw = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["É", "漢", "x-y"]
    fixed = ["Give up the ghost", "ghost in the shell", "salt and pepper", "and pepper"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(size):
        parts = [draw.choice(fixed) if draw.random() < 0.2 else draw.choices(words, weights)[0] for _ in range(size)]
        return "".join(p + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for p in parts)

    docs = [(text(draw.choice([1, 5, 60])), draw.choice(["en", "en", "de", None])) for _ in range(500)] + [(text(5000), "en")]
    for support, top in ((30, 2000), (12, 40)):
        want = _expected(docs, support, top)
        assert want and _found(spark, docs, support, top) == want


def test_odd_texts_and_empty_tables(spark):
    docs = [(None, "en"), ("", "en"), (" . ,", None), ("One two. three", "en"), ("a b", None), ("a b", "und"), ("a b", None)]
    assert _found(spark, docs, 2) == _expected(docs, 2, 2000) == {("und", 1, "a b", 3, 3, 3, 6, 1_000_000)}
    assert _found(spark, [], 2) == set()
