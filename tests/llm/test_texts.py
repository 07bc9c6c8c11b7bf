"""Operators on documents against plain Python versions; all rows are made up for the tests."""

import hashlib
import random
import re

import pytest

from cyclelife.llm import exact_dedup, jaccard_join, licences, mixing, packing, personal_data, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, source string, size string"


def words(seed, n, vocabulary=4000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    passage, base = words(1, 70), words(2, 300)
    near = base[:150] + ["changed"] + base[151:]
    return {
        1: " ".join(base), 2: " ".join(near), 3: " ".join(base), 4: "\n".join(base).upper(),
        5: " ".join(words(3, 40) + passage + words(4, 40)), 6: " ".join(words(5, 60) + passage),
        7: None, 8: "", 9: " \n\t ", 10: "one", 11: "ONE", 12: "a b  c", 13: "a\nb c",
        14: " ".join(words(6, 20_000)), 15: " ".join(passage[:49]), 16: "é ü ☃ 漢字",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages_are_removed(docs, nothing, texts):
    found = by_id(substring_dedup.remove_repeats(docs))
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(split):
        for n in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][n : n + 50]), i)
    for i, own in split.items():
        gone = set()
        for n in range(len(own) - 49):
            if first[tuple(own[n : n + 50])] < i:
                gone |= set(range(n, n + 50))
        kept = b" ".join(w for n, w in enumerate(own) if n not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(own), len(gone))
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert substring_dedup.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("small_group", [1, 32])
def test_similar_documents_share_a_component(docs, nothing, texts, monkeypatch, small_group):
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", small_group)
    found = by_id(jaccard_join.similar_groups(docs))
    sets = {}
    for i, t in texts.items():
        own = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
        sets[i] = {tuple(own[n : n + 5]) for n in range(max(1, len(own) - 4))} if own else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    component[a] = component[b] = min(component[a], component[b])
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
        i: (len(s), component[i]) for i, s in sets.items()
    }
    assert jaccard_join.similar_groups(nothing).count() == 0


def test_exact_copies_keep_the_smallest_id(docs, nothing, texts):
    found = by_id(exact_dedup.copies(docs))
    same = {i: re.sub(r"[ \t\n\v\f\r]+", " ", t or "") for i, t in texts.items()}
    for i, t in same.items():
        group = [j for j in same if same[j] == t]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (min(group), len(group), i == min(group))
        assert found[i]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()
    assert exact_dedup.copies(nothing).count() == 0


def test_mix_meets_targets_and_repeats(spark, nothing):
    rows = [(i, " ".join(words(i, 20)), None if i % 4 == 3 else "abc"[i % 4], "") for i in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mixed_sizes(docs).collect()
    total = sum(r["size"] for r in found)
    targets = {r["target"] for r in found}
    assert sum(r["target"] * r["size"] / r["source_size"] for r in found) == pytest.approx(1.5 * total)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in found)
    for target in targets:
        own = [r for r in found if r["target"] == target]
        assert sum(r["taken"] for r in own) == pytest.approx(len(own) / 200 * target, abs=100)
    taken = {r["doc_id"]: r["taken"] // r["size"] for r in found}
    mixed = [r["doc_id"] for r in mixing.mix(docs).collect()]
    assert all(mixed.count(i) == n for i, n in taken.items())
    assert mixing.mixed_sizes(nothing).count() == 0


def test_personal_data_spans(spark, nothing):
    # All addresses and numbers are made up for the test; 4111... is a card number for tests.
    text = "Write ☃ to a.b@mail.example.org_x@y.zz, call +49 (30) 1234-567 or 10.0.0.256 10.0.0.255 pay 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text, "", ""), (2, None, None, None), (3, "1" * 5000, "", "")], SCHEMA)
    found = personal_data.find(docs)
    table = by_id(personal_data.span_table(found))
    spans = [tuple(s.split(":")) for s in table[1]["spans"].split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "a.b@mail.example.org"), ("email", "_x@y.zz"), ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-567"),
    ]
    assert table[2]["spans"] == table[3]["spans"] == ""
    clean = by_id(personal_data.sanitise(docs, found))
    assert clean[1]["text"] == "Write ☃ to [email][email], call [phone] or 10.0.0.256 [ip] pay [card]."
    assert personal_data.find(nothing).count() == 0


def test_terms_that_disclose_a_value(spark):
    # The address and the names are made up for the test.
    rows = [(i, f"{' '.join(words(i, 30))} zanzibar write to boss@corp.example now", "", "") for i in range(8)]
    rows += [(i, f"{' '.join(words(i, 30))} write to no one now", "", "") for i in range(8, 200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = by_id(personal_data.find(docs))
    assert {t["value"] for t in found[3]["terms"]} == {"zanzibar"}
    assert not found[50]["terms"]


def test_disclosing_terms_are_marked_wherever_they_stand(spark):
    # The address and the names are made up for the test.
    filler = lambda i: " ".join(words(i, 30))
    rows = [(i, f"Zanzibar {filler(i)} write to boss@corp.example now, zanzibar", "", "") for i in range(20)]
    rows += [(i, f"{filler(i)} write to no one now", "", "") for i in range(20, 400)]
    rows += [(400, f"☃ {filler(400)} zanzibar zanzibars", "", ""), (None, "ZANZIBAR zanzibar", "", "")]
    found = by_id(personal_data.find(spark.createDataFrame(rows, SCHEMA)))
    text = {r[0]: r[1] for r in rows}
    for i, n in ((3, 2), (50, 0), (400, 1), (None, 2)):
        assert [text[i][t["start"]:t["stop"]].lower() for t in found[i]["terms"]] == ["zanzibar"] * n


def test_pieces_cover_documents_and_respect_limits(spark, tmp_path, nothing):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, " ".join(words(i, i % 90)) if i else None, "some prompt" * (i % 3), "") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=200)
    found = packing.pack(docs, path, limits, prompt_column="source").toPandas()
    for _, own in found.sort_values("start").groupby("doc_id"):
        assert own["length"].sum() == own["doc_tokens"].iloc[0]
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own["length"].sum() <= 256 and len(own) <= 4
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
    assert packing.pack(nothing, path).count() == 0


def test_toxicity_learns_and_folds(spark, nothing):
    # Invented insults stand in for real ones.
    rows = [(i, f"{' '.join(words(i, 50))} {'blorgface' if i % 4 == 0 else 'fine'} end", int(i % 4 == 0)) for i in range(400)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(sample)
    new = [(1, "you BL0RGF4CE"), (2, "a trash can full of paper"), (3, None), (4, ""), (5, "you are trash"), (6, "рathetic")]
    found = by_id(toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), lexicon))
    assert [found[i]["predicted"] for i in range(1, 7)] == [1, 0, 0, 0, 1, 1]
    assert toxicity.score(nothing, lexicon).count() == 0


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/c/y.py", None),
        ("a/b/LICENSE.txt", "Licensed under the Apache License, Version 2.0."), ("z.py", "no notice"),
        ("a/b/own.py", "code\nThis work is licensed under the GNU General Public License, version 3."),
    ]
    found = {r["path"]: (r["licence"], r["from_path"]) for r in licences.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/x.py": ("MIT", "a/LICENSE"), "z.py": (None, None),
        "a/b/LICENSE.txt": ("Apache-2.0", "a/b/LICENSE.txt"), "a/b/c/y.py": ("Apache-2.0", "a/b/LICENSE.txt"),
        "a/b/own.py": ("GPL-3.0", "a/b/own.py"),
    }
    assert licences.scan(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licences_of_whole_files_headers_and_identifiers(spark):
    # The files are made up for the test; their notices have the wording that the licences ask for.
    full = licences.known_templates()
    gnu = """/* tool.c - a tool
 * Copyright (C) 2020 A. Nobody
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""
    rows = [
        ("LICENSE", "The MIT License\n\nCopyright (c) 2020 A. Nobody\n\n" + full["MIT"][-1], "MIT"),
        ("a/COPYING", full["GPL-3.0"][-1], "GPL-3.0"), ("b/COPYING", full["AGPL-3.0"][-1], "AGPL-3.0"),
        ("c/LICENSE", "Copyright (c) 2020\n" + full["BSD-2-Clause"][-1], "BSD-2-Clause"), ("tool.c", gnu, "GPL-2.0"),
        ("x.c", "// SPDX-License-Identifier: GPL-2.0-only\nint x;", "GPL-2.0"),
        ("y.html", "<!-- SPDX-License-Identifier: MIT OR Apache-2.0 -->", "MIT OR Apache-2.0"),
        ("z.txt", "Mozilla Public License Version 2.0", "MPL-2.0"), ("c/none.txt", "My driving license is new.", "BSD-2-Clause"),
    ]
    found = licences.scan(spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in found} == {path: licence for path, _, licence in rows}
