"""Hits of the toxicity lexicon; all texts are made up for the test."""

from cyclelife.llm import toxicity


def test_exceptions_spare_hits_however_often_they_occur():
    automaton = toxicity.Lexicon({"scum": 3.0}, 1.0).automaton()
    for n in (1, 49, 50, 500):
        assert toxicity.hits_by_length("some pond scum here. " * n, automaton) == 0
        assert toxicity.hits_by_length("some pond scum here. " * n + "scum", automaton) > 0


def test_short_insults_are_learned_as_whole_words(spark):
    # An invented insult of three letters stands in for real ones.
    rows = [(f"text {i % 97} of many words {'zub' if i % 4 == 0 else 'zubrowka'} end", int(i % 4 == 0)) for i in range(400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    texts = [(1, "such a ZUB!"), (2, "a zubrowka please"), (3, "zub zub")]
    found = toxicity.score(spark.createDataFrame(texts, "doc_id long, text string"), lexicon).collect()
    assert {r["doc_id"]: r["predicted"] for r in found} == {1: 1, 2: 0, 3: 1}
