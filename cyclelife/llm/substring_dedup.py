"""Remove passages that an earlier document holds already.

A window is a fixed number of consecutive words. A word goes if it lies in a window that also starts
in a document with a smaller id. Comparing every window of a corpus would move more data than the
corpus itself, so a window is first represented by its anchor: the smallest hash among its short runs
of words. Equal windows have equal anchors, so only windows whose anchor occurs in two documents can
repeat, and only these are compared, by a 96-bit hash. Nothing is broadcast and no document meets
another one directly, so the work grows with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelife.llm.hashing import chunks, run_hashes, word_hashes
from cyclelife.llm.tables import text_or_empty, tidy, without, written

#: Words in the short runs that anchor a window.
ANCHOR = 8
SECOND_BASE = np.uint64(0xD6E8FEB86659FD93)


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of the short runs in it."""
    low = run_hashes(words, ANCHOR)
    span, length = window - ANCHOR + 1, 1
    if len(low) < span:
        return low[:0]
    while length * 2 <= span:
        low = np.minimum(low[:-length], low[length:])
        length *= 2
    rest = span - length
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def covered(starts: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts``."""
    edge = np.zeros(n_words + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + window, n_words), -1)
    return edge[:-1].cumsum() > 0


def _digest(pieces: Iterator[list[bytes]]) -> str:
    """SHA-256 of the words joined by one space."""
    digest, first = hashlib.sha256(), True
    for words in pieces:
        if words:
            digest.update(b"" if first else b" ")
            digest.update(b" ".join(words))
            first = False
    return digest.hexdigest()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_or_empty().cast("binary").alias("text"))


def repeated_windows(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Three tables: all documents as scanned, later whole copies, and (doc_id, text, starts).

    ``starts`` has where a window of the document begins that an earlier document also holds.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = word_hashes(text)
                rows.append((doc, len(words), _digest(chunks(text)), np.unique(window_anchors(words, window)).view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "sha256", "anchors"])

    scanned = written(
        _texts(docs).mapInPandas(scan, f"doc_id {kind}, n_words long, sha256 string, anchors array<long>"),
        "scanned-texts",
    )
    long_enough = scanned.where(F.col("n_words") >= window)
    firsts = long_enough.groupBy("sha256").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = written(
        long_enough.join(firsts, "sha256").where("doc_id > first_id").select("doc_id"), "whole-copies"
    )
    anchors = without(long_enough, copies).select("doc_id", F.explode("anchors").alias("anchor"))
    shared = written(
        anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high").select("anchor"),
        "shared-anchors",
    )
    suspects = written(
        anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")),
        "suspect-documents",
    )
    texts = written(_texts(docs).join(suspects, "doc_id"), "suspect-texts")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, wanted in zip(batch["doc_id"], batch["text"], batch["anchors"], strict=True):
                words = word_hashes(text)
                own = window_anchors(words, window)
                at = np.flatnonzero(np.isin(own, np.asarray(wanted, np.int64).view(np.uint64)))
                yield pd.DataFrame({
                    "doc_id": doc, "start": at.astype(np.int32),
                    "h": run_hashes(words, window)[at].view(np.int64),
                    "h2": (run_hashes(words, window, SECOND_BASE)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                })

    found = written(texts.mapInPandas(windows, f"doc_id {kind}, start int, h long, h2 int"), "windows")
    earliest = (
        found.groupBy("h", "h2").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high").drop("high")
    )
    starts = (
        found.join(earliest, ["h", "h2"]).where("doc_id > low")
        .groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    )
    return scanned, copies, texts.select("doc_id", "text").join(written(starts, "repeated-starts"), "doc_id")


def _without_repeats(text: bytes, starts: np.ndarray, window: int) -> tuple[int, Iterator[list[bytes]]]:
    """How many words go, and those that stay."""
    n = sum(map(len, chunks(text)))
    gone = covered(starts, n, window)

    def kept() -> Iterator[list[bytes]]:
        at = 0
        for words in chunks(text):
            yield [w for w, g in zip(words, gone[at : at + len(words)].tolist(), strict=True) if not g]
            at += len(words)

    return int(gone.sum()), kept()


@tidy
def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 for each document.

    A NULL or empty text has no words; a text shorter than the window keeps all. Windows are judged on
    the input, not on what is left. Rows that share an id count as one document, so they never remove
    each other. An empty table gives an empty result, and columns beyond doc_id and text are ignored.
    """
    scanned, copies, repeats = repeated_windows(docs, window)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, starts in zip(batch["doc_id"], batch["text"], batch["starts"], strict=True):
                removed, kept = _without_repeats(text, np.asarray(starts), window)
                rows.append((doc, _digest(chunks(text)), removed, _digest(kept)))
            yield pd.DataFrame(rows, columns=["doc_id", "sha256", "removed", "kept_sha256"])

    changed = repeats.mapInPandas(cut, f"doc_id {kind}, sha256 string, removed long, kept_sha256 string").unionByName(
        scanned.join(copies, "doc_id", "left_semi").select(
            "doc_id", "sha256", F.col("n_words").alias("removed"), F.sha2(F.lit(b""), 256).alias("kept_sha256")
        )
    )
    return scanned.join(written(changed.distinct(), "changed-texts"), ["doc_id", "sha256"], "left").select(
        "doc_id", "n_words", F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )
