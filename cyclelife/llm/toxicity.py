"""Toxicity from a weighted lexicon of word beginnings and short words.

Texts are folded first: look-alike letters, accents and digits that stand for letters become one
plain letter. An Aho-Corasick automaton then finds all entries in one pass. Hits inside an exception
phrase don't count. The sum of weights is normalised by the text's length and turned into a score.
The lexicon and the scale of the score are learned from labelled texts.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelife.llm.tables import text_or_empty

#: Digits, signs and letters of other scripts, and the letter that each stands for.
LOOKALIKES = {
    "0": "o", "1": "i", "2": "z", "3": "e", "4": "a", "5": "s", "6": "b", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "|": "i", "l": "i", "€": "e", "£": "i",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ß": "s", "ø": "o", "đ": "d", "ł": "i", "ı": "i", "æ": "a", "œ": "o",
}
#: Harmless phrases that hold a lexicon entry.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish", "idiot proof", "pond scum")
#: Insults that count from the start; all others are learned from labelled texts.
KNOWN = (
    "idiot", "moron", "stupid", "dumbass", "imbecile", "loser", "pathetic", "worthless", "disgusting",
    "scumbag", "scum", "trash", "clown", "bastard", "asshole", "bitch",
)
LENGTHS = range(4, 9)
#: Ends an entry that is a whole word; shorter words than the first length are entries only as such.
WORD_END = " "


class Folding(dict):
    """Character table for ``str.translate``, filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        plain = LOOKALIKES.get(char)
        if plain is None:
            base = unicodedata.normalize("NFKD", char)
            plain = "".join(LOOKALIKES.get(c, c) for c in base.lower() if c.isalnum())
            if not plain:
                # Accents and joiners vanish, all else separates words.
                plain = "" if unicodedata.category(char[0]) in ("Mn", "Cf") else " "
        self[code] = plain
        return plain


FOLDING = Folding()


def fold(text: str) -> str:
    return f" {text.translate(FOLDING)} "


@dataclass(frozen=True)
class Lexicon:
    """``weights`` of word beginnings, or of whole words with a space at the end; ``scale``: the hits by length that score one half."""

    weights: dict[str, float]
    scale: float
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry), weight))
        for phrase in self.exceptions:
            if self.weights:
                folded = fold(phrase)
                found.add_word(folded[:-1], (len(folded) - 2, 0.0))
        if not self.weights:
            return None
        found.make_automaton()
        return found


def hits_by_length(text: str, automaton: ahocorasick.Automaton | None) -> float:
    """Sum of weights of the hits outside exceptions, for each root of 100 characters."""
    if automaton is None or not text:
        return 0.0
    hits, spared = [], []
    for end, (size, weight) in automaton.iter(fold(text)):
        (hits if weight else spared).append((end - size + 1, end, weight))
    if spared:
        # One sweep from left to right: a hit is spared if a phrase that began before it reaches it.
        hits.sort()
        spared.sort()
        counted, reach, n = [], -1, 0
        for hit in hits:
            while n < len(spared) and spared[n][0] <= hit[0]:
                reach = max(reach, spared[n][1])
                n += 1
            if reach < hit[0]:
                counted.append(hit)
        hits = counted
    return sum(w for _, _, w in hits) / math.sqrt(1 + len(text) / 100)


def _beginnings(text: str) -> set[str]:
    words = set(fold(text).split())
    short = {w + WORD_END for w in words if len(w) < LENGTHS[0]}
    return short | {w[:n] for w in words for n in LENGTHS if len(w) >= n}


def learn_lexicon(
    labelled: DataFrame, least_texts: int = 5, least_odds: float = 20.0, least_new: int = 3
) -> Lexicon:
    """Fit a lexicon to ``labelled`` (text, toxic 0 or 1), a bounded sample of labelled texts.

    Known insults are entries unless the sample shows them in clean texts as often. Further candidates are word beginnings that are at least ``least_odds`` times likelier in toxic texts.
    They enter in the order of how many toxic texts they explain that no earlier entry does, so
    words that merely stand beside an insult stay out. Without toxic texts only known insults are
    entries.
    """
    sample = labelled.select(F.col("toxic").cast("int").alias("toxic"), text_or_empty().alias("text"),
                             F.monotonically_increasing_id().alias("n"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clean: Counter[str] = Counter()
        toxic: dict[str, list[int]] = defaultdict(list)
        for batch in batches:
            for n, label, text in zip(batch["n"], batch["toxic"], batch["text"], strict=True):
                for b in _beginnings(text):
                    if label:
                        toxic[b].append(n)
                    else:
                        clean[b] += 1
        rows = [(b, clean.pop(b, 0), ids) for b, ids in toxic.items()]
        yield pd.DataFrame(rows + [(b, n, []) for b, n in clean.items()], columns=["entry", "clean", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic:
        return Lexicon({fold(w).strip(): 3.0 for w in KNOWN}, 1.0)
    known = sorted({fold(w).strip()[:LENGTHS[-1]] for w in KNOWN})
    odds = ((F.size("toxic") + 0.1) / n_toxic) / ((F.col("clean") + 0.1) / max(1, n_clean))
    rows = (
        sample.mapInPandas(count, "entry string, clean long, toxic array<long>")
        .groupBy("entry").agg(F.sum("clean").alias("clean"), F.flatten(F.collect_list("toxic")).alias("toxic"))
        .where(F.col("entry").isin(*known) | (F.size("toxic") >= least_texts) & (odds >= least_odds))
        .select("entry", "toxic", odds.alias("odds")).collect()
    )
    left = {r["entry"]: set(r["toxic"]) for r in rows if r["odds"] >= least_odds}
    weight = {r["entry"]: math.log(r["odds"]) for r in rows if r["entry"] in left}
    common = {r["entry"] for r in rows} - set(left)
    chosen = {e: weight.get(e, 3.0) for e in known if e not in common}
    explained = set().union(*(left.pop(e, set()) for e in known))
    left = {e: rest for e, ids in left.items() if (rest := ids - explained)}
    while left:
        # Of equally useful entries the longer one is more specific, the first by name breaks ties.
        entry = min(left, key=lambda e: (-len(left[e]), -len(e), e))
        explained = left.pop(entry)
        if len(explained) < least_new:
            break
        chosen[entry] = weight[entry]
        left = {e: rest for e, ids in left.items() if (rest := ids - explained)}
    kept = {e: w for e, w in chosen.items() if not any(e[:n] in chosen for n in range(4, len(e)))}
    found = _scored(sample.select("toxic", "text"), Lexicon(kept, 1.0), "toxic").collect()
    return Lexicon(kept, _scale([(r["density"], r["toxic"]) for r in found]))


def _scale(found: list[tuple[float, int]]) -> float:
    """The scale at which a score of 0.7 makes the fewest errors on ``found`` (density, label)."""
    found = sorted(found, reverse=True)
    errors = fewest = sum(y for _, y in found)
    cut = found[0][0] * 2 or 1.0
    for i, (x, y) in enumerate(found):
        errors += 1 - 2 * y
        below = found[i + 1][0] if i + 1 < len(found) else 0.0
        if x > below and errors < fewest:
            # Nearer to the clean side: new texts hold fewer known words than the fitted ones.
            fewest, cut = errors, below + (x - below) / 4
    return cut * 3 / 7


def _density(lexicon: Lexicon) -> Column:
    def density(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.Series([hits_by_length(t, automaton) for t in batch], dtype=float)

    return F.pandas_udf(density, "double")(text_or_empty())


def _scored(docs: DataFrame, lexicon: Lexicon, *columns: str) -> DataFrame:
    return docs.select(*columns, _density(lexicon).alias("density"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, learned from the labelled texts not held out.

    Each row is judged on its own text, so repeated and missing ids do no harm.
    """
    lexicon = learn_lexicon(training_sample(docs, labels))
    x = _density(lexicon)
    return docs.where(x / (x + lexicon.scale) < threshold)


def score(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """doc_id, score from 0 to 1 and predicted 0 or 1 for each row of ``docs``.

    NULL and empty texts score 0. Repeated rows score alike; other columns are ignored.
    """
    x = F.col("density")
    scored = _scored(docs, lexicon, "doc_id")
    return scored.select("doc_id", (x / (x + lexicon.scale)).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def held_out(id_column: str = "doc_id"):
    """True for the third of ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> DataFrame:
    """Texts and labels to learn from: at most ``most`` of each class, the same in every run.

    The ids fit a broadcast by that bound, so only their texts leave the scan.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    ids = usable.where("toxic = 1").orderBy(*order).limit(most).union(
        usable.where("toxic = 0").orderBy(*order).limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic")


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled texts that are not held out, and score all of ``docs``."""
    lexicon = learn_lexicon(training_sample(docs, labels))
    return score(docs, lexicon).select("doc_id", held_out().alias("held_out"), "score", "predicted")
