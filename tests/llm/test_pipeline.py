"""The corpus pipeline on repeated rows, repeated and missing ids, and after a stop.

All texts are made up for the tests.
"""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def _words(start, size=60):
    return " ".join(f"word{i}" for i in range(start, start + size))


def test_exact_copies_are_dropped_row_by_row(spark):
    rows = [(1, "same text"), (1, "same text"), (None, "same  text"), (2, "one id"), (2, "two texts"), (3, "two\ttexts"), (None, "alone"),
            (None, None), (9, "")]
    kept = corpus_pipeline.drop_copies(spark, _docs(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept.collect())) == [(0, "alone"), (1, "same text"), (2, "one id"), (2, "two texts"), (9, "")]


def test_one_of_each_group_of_near_copies_stays(spark):
    rows = [(5, _words(0)), (4, _words(0) + " more"), (4, _words(0) + " more"), (None, "extra " + _words(0)), (6, _words(500)), (7, None), (8, None)]
    kept = corpus_pipeline.drop_near_copies(spark, _docs(spark, rows), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [4, 6, 7, 8]


def test_a_stopped_run_goes_on_and_leaves_no_other_tables(spark, scratch_dir, monkeypatch, small_tables):
    folder = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    whole = corpus_pipeline.run(spark, small_tables)
    left = set(os.listdir(folder)) - before - {"rdd"}
    assert len(left) == 1 and whole.count() > 0

    calls, stages = [], corpus_pipeline.STAGES

    def watched(name, stage):
        def call(*args):
            calls.append(name)
            if name == "mixing sources" and calls.count(name) == 1:
                raise RuntimeError("stopped")
            return stage(*args)

        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, small_tables, f"{scratch_dir}/work")
    again = corpus_pipeline.run(spark, small_tables, f"{scratch_dir}/work")
    assert calls == [n for n, _ in stages[:4]] + [n for n, _ in stages[3:]]
    key = ["doc_id", "start", "length", "ids_crc32"]
    assert sorted(map(tuple, again.select(key).collect())) == sorted(map(tuple, whole.select(key).collect()))
