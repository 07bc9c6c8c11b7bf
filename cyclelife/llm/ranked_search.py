"""Exact ranked search for texts, with posting lists cut into blocks of similar documents.

A document's score is a sum over the query's terms: a rare term weighs more, and repeats within a
document add less and less (BM25, in whole numbers). Documents are searched in shards that fit in a
task. Within a shard, each term's posting list is cut into blocks of documents like one another (as in
Bruch et al., SIGIR 2024). A block is summed up by the largest part that any of its documents gets
from each term. No document can score above the sum of these, so a block is skipped when that sum is
below the query's k-th best score.

A first look at the documents that hold a query's rarest terms gives a score that its results must
reach. With it, lists of common terms drop out as a whole: documents that hold nothing but common terms
can't get that far.
"""

from __future__ import annotations

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelife.llm.hashing import chunks
from cyclelife.llm.tables import tidy, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of query texts that are searched for at a time, as every task holds their terms.
QUERY_BYTES = 8 << 20
#: Postings in a shard, and documents in a block of a posting list.
SHARD_POSTINGS, BLOCK = 1 << 20, 32
#: A first look stops when so many documents may hold the terms taken so far, times k.
FIRST_LOOK = 8
#: Dimensions of the sketches that tell how alike two documents are.
SKETCH = 16
#: Letters A-Z become lower case; ASCII characters that are no letters or digits become spaces.
TO_TERMS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
FORWARD = "doc_id long, n long, terms array<int>, counts array<int>"


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    counts: Counter = Counter()
    for words in chunks(text.translate(TO_TERMS)):
        counts.update(words)
    return counts


@dataclass
class Search:
    """The queries that tasks work on: ids, term numbers and weights of each, and figures on all documents."""

    k: int
    ids: list[int]
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    holders: np.ndarray
    documents: int
    words: int
    least: np.ndarray


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several runs, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class Shard:
    """Some documents, with the parts that terms add to their scores by document and by term."""

    def __init__(self, docs: pd.DataFrame, search: Search):
        self.search = search
        self.ids = docs["doc_id"].to_numpy()
        self.sizes = docs["terms"].map(len).to_numpy(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms, counts = np.concatenate(docs["terms"].tolist()), np.concatenate(docs["counts"].tolist()).astype(np.int64)
        length = 75 + 25 * docs["n"].to_numpy() * search.documents // search.words
        self.parts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, self.sizes))
        order = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(len(self.ids)), self.sizes)[order]
        self.lists = np.searchsorted(self.terms[order], np.arange(len(search.holders) + 1))
        self.order = order
        self.wanted = np.zeros(len(search.holders), np.int64)

    def holding(self, term: int) -> np.ndarray:
        return self.holders[self.lists[term] : self.lists[term + 1]]

    def best(self, query: int, docs: list[np.ndarray], least: int) -> pd.DataFrame:
        """The k documents among ``docs`` that score highest, if they reach ``least``."""
        found = np.unique(np.concatenate(docs)) if docs else np.empty(0, np.int64)
        if not len(found):
            return pd.DataFrame({"query": [], "doc_id": [], "score": []}, dtype=np.int64)
        self.wanted[self.search.terms[query]] = self.search.weights[query]
        sizes = self.sizes[found]
        at = _runs(self.starts[found], sizes)
        scores = np.add.reduceat(self.wanted[self.terms[at]] * self.parts[at], np.cumsum(sizes) - sizes)
        self.wanted[self.search.terms[query]] = 0
        found, scores = found[scores >= least], scores[scores >= least]
        top = np.lexsort((self.ids[found], -scores))[: self.search.k]
        return pd.DataFrame({"query": query, "doc_id": self.ids[found[top]], "score": scores[top]})

    def first_look(self) -> Iterator[pd.DataFrame]:
        """The best documents for each query among those that hold its rarest terms."""
        for query, terms in enumerate(self.search.terms):
            terms = terms[np.argsort(self.search.holders[terms], kind="stable")]
            seen = np.cumsum(self.search.holders[terms]) - self.search.holders[terms]
            yield self.best(query, [self.holding(t) for t in terms[seen < FIRST_LOOK * self.search.k]], 1)

    def needed(self, query: int) -> np.ndarray:
        """Terms without which no document reaches the query's least score: the longest lists are left out."""
        terms, weights = self.search.terms[query], self.search.weights[query]
        sizes = self.lists[terms + 1] - self.lists[terms]
        there = np.flatnonzero(sizes)
        there = there[np.argsort(-sizes[there], kind="stable")]
        most = np.array([self.parts[self.order[self.lists[t] : self.lists[t + 1]]].max() for t in terms[there]], np.int64)
        return terms[there[np.cumsum(most * weights[there]) >= self.search.least[query]]]

    def sketches(self) -> np.ndarray:
        """Random projections of the documents' terms, of length 1."""
        signs = np.random.default_rng(0).choice(np.array([-1.0, 1.0]), (len(self.search.holders), SKETCH))
        rare = self.parts * np.log((2 * self.search.documents + 2) / (2 * self.search.holders[self.terms] + 1))
        drawn = np.stack([np.add.reduceat(rare * signs[self.terms, i], self.starts) for i in range(SKETCH)], axis=1)
        return drawn / np.maximum(np.linalg.norm(drawn, axis=1, keepdims=True), 1e-9)

    def blocks(self, docs: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """The block of each document in a posting list: that of the most similar of evenly spaced ones."""
        if len(docs) <= BLOCK:
            return np.zeros(len(docs), np.int64)
        return np.argmax(sketches[docs] @ sketches[docs[::BLOCK]].T, axis=1)

    def search_blocks(self) -> Iterator[pd.DataFrame]:
        """The k best documents of this shard for each query, as far as they reach its least score."""
        asking = defaultdict(list)
        for query in range(len(self.search.terms)):
            for term in self.needed(query):
                asking[int(term)].append(query)
        sketches, found = self.sketches(), defaultdict(list)
        for term, queries in asking.items():
            docs = self.holding(term)
            block = self.blocks(docs, sketches)
            self.wanted[np.concatenate([self.search.terms[q] for q in queries])] = 1
            at = _runs(self.starts[docs], self.sizes[docs])
            asked = self.wanted[self.terms[at]] > 0
            self.wanted[:] = 0
            at, owner = at[asked], np.repeat(block, self.sizes[docs])[asked]
            # The summary: the largest part of each term in each block.
            order = np.lexsort((self.terms[at], owner))
            at, owner = at[order], owner[order]
            new = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(self.terms[at]) != 0)])
            most, terms, owner = np.maximum.reduceat(self.parts[at], new), self.terms[at[new]], owner[new]
            first = np.flatnonzero(np.r_[True, np.diff(owner) != 0])
            for query in queries:
                self.wanted[self.search.terms[query]] = self.search.weights[query]
                bounds = np.add.reduceat(self.wanted[terms] * most, first)
                self.wanted[self.search.terms[query]] = 0
                reached = owner[first[bounds >= self.search.least[query]]]
                if len(reached):
                    found[query].append(docs[np.isin(block, reached)])
        for query, docs in found.items():
            yield self.best(query, docs, int(self.search.least[query]))


def forward_index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, its number n of terms, and number and count of each term in ``numbers``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                counts = term_counts(text)
                held = [(known[t], c) for t, c in counts.items() if t in known]
                rows.append((doc_id, counts.total(), [t for t, _ in held], [c for _, c in held]))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    texts = docs.where("doc_id is not null and text is not null")
    return texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInPandas(
        count, FORWARD
    ).where("n > 0")


def _searched(index: DataFrame, search: Search, method: str) -> DataFrame:
    """What a ``Shard`` method finds, ranked over all shards: query, doc_id, score and rank."""
    shared = index.sparkSession.sparkContext.broadcast(search)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["terms"].map(len).sum())
            if size >= SHARD_POSTINGS:
                yield from getattr(Shard(pd.concat(held), shared.value), method)()
                held, size = [], 0
        if size:
            yield from getattr(Shard(pd.concat(held), shared.value), method)()

    found = index.where("size(terms) > 0").mapInPandas(run, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.k)


def _search_part(docs: DataFrame, items: list, k: int) -> DataFrame:
    """Results for queries whose texts are few enough for every task to hold."""
    spark = docs.sparkSession
    counts = [term_counts(bytes(r["text"])) for r in items]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
    index = written(forward_index(docs, numbers), "forward-index")
    documents, words = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(numbers), np.int64)
    # One row for each term of these queries.
    for term, held in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = held
    weigh = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(held) + 1))) for held in holders]
    terms = [np.array([numbers[t] for t in c], np.int64) for c in counts]
    weights = [np.array([n * weigh[numbers[t]] for t, n in c.items()], np.int64) for c in counts]
    search = Search(k, [r["item_id"] for r in items], terms, weights, holders, documents, words, np.ones(len(items), np.int64))
    # The k-th best of the first look, for each query.
    for query, least in _searched(index, search, "first_look").where(F.col("rank") == k).select("query", "score").collect():
        search.least[query] = least
    named = spark.createDataFrame(list(enumerate(search.ids)), "query int, item_id long")
    return written(_searched(index, search, "search_blocks").join(F.broadcast(named), "query"), "found").select(
        "item_id", "rank", "doc_id", "score"
    )


@tidy
def ranked(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score: for each item the k documents that score highest for its text.

    Equal scores go by doc_id; documents that share no term with the item are left out, so there may be
    fewer than k. Texts that are NULL or without terms find nothing and don't count as documents. Rows
    without an id take no part. Each row of ``docs`` is a document of its own, repeated ids too; of items
    with the same id, the smallest text is searched for. Other columns are ignored.
    """
    asked = items.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.min(F.col("text").cast("binary")).alias("text")
    )
    total = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-total // QUERY_BYTES))
    results = []
    for part in range(parts):
        given = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id").collect()
        results.append(_search_part(docs, given, k))
    result = results[0]
    for more in results[1:]:
        result = result.unionByName(more)
    return result
