"""Phrases of words that keep company, mined shard by shard.

A phrase that occurs often enough in all texts occurs, in at least one of N shards, at least an N-th of
that often. So each shard is mined completely with that lower support, and only what is frequent in some
shard is a candidate (the partition algorithm of Savasere, Omiecinski and Navathe, VLDB 1995). A last
pass counts all candidates in all texts exactly.

Within the shards, words come first, then pairs of candidate words, then longer phrases made of
candidate pairs. Shards are mined on hashes, and candidates are passed on to the next step as a bitmap of
fixed size. A phrase that shares a hash or a bit with a candidate is counted too, which costs time but
changes nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cyclelife.llm.hashing import chunks, mixed, run_hashes
from cyclelife.llm.tables import tidy, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Shards that the texts are dealt over, by their place in the input.
SHARDS = 10
#: Words of the longest phrases.
LONGEST = 4
#: Bits of a candidate bitmap.
SLOTS = 1 << 27
#: Words that a task holds at a time.
WORDS = 1 << 21
#: Ends a piece of text; this byte never occurs in UTF-8.
END = b"\xff"
#: Letters A-Z become lower case, and what splits texts into pieces becomes ``END``.
TO_WORDS = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in bytes(range(256)).lower())
#: A longer phrase takes the place of a part of it that occurs on its own in less than a fifth of all cases.
COVERED = 80


def _held(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(SLOTS - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def phrase_keys(words: list[bytes], lang: str, known: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: a key for each place and whether a phrase to be counted starts there.

    ``known`` are the bitmaps of candidates found so far: words, pairs, longer phrases.
    """
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    own = np.uint64(xxh3_64_intdigest(lang.encode()))
    inside = hashes != np.uint64(xxh3_64_intdigest(END))
    found, parts = [], inside
    for size in range(1, (1, 2, LONGEST, LONGEST)[len(known)] + 1):
        keys = mixed(run_hashes(hashes, size) ^ own)
        # A phrase can be a candidate only if both its parts without the first and last word can be.
        able = inside if size == 1 else parts[:-1] & parts[1:]
        able = able[: len(keys)]
        if len(known) >= min(size, 3):
            able = able & _held(known[min(size, 3) - 1], keys)
        found.append((keys, able))
        parts = able
    return found


def _by_language(batches: Iterator[pd.DataFrame], count: Callable[[str, list[bytes], int], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``count`` applied to the words of all texts, a bounded number at a time.

    Its last argument says from how many places phrases may start. Of a text that doesn't fit, the last
    words are seen again with those that follow.
    """
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            for part in chunks(text.translate(TO_WORDS).replace(END, b" \xff ")):
                own = held.setdefault(lang, [])
                own += part
                size += len(part)
                if size >= WORDS:
                    rest = own[1 - LONGEST :]
                    for other, words in held.items():
                        yield count(other, words, len(words) - (len(rest) if other == lang else 0))
                    held, size = {lang: rest}, len(rest)
            if lang in held:
                held[lang].append(END)
    for lang, words in held.items():
        yield count(lang, words, len(words))


def _local_candidates(texts: DataFrame, known: list[np.ndarray], support: int) -> np.ndarray:
    """A bitmap of all phrases of the next length that are frequent in some shard."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def local(lang: str, words: list[bytes], starts: int) -> pd.DataFrame:
        new = phrase_keys(words, lang, shared.value)[len(shared.value) :]
        # Half of each hash is enough to find candidates and halves what is shuffled.
        keys = np.concatenate([keys[:starts][able[:starts]].astype(np.uint32) for keys, able in new])
        keys, counts = np.unique(keys, return_counts=True)
        return pd.DataFrame({"key": keys.view(np.int32), "n": counts})

    counted = texts.mapInPandas(lambda batches: _by_language(batches, local), "key int, n long")
    shard = F.pmod(F.spark_partition_id(), F.lit(SHARDS)).alias("shard")
    least = -(-support // SHARDS)
    local_counts = counted.select(shard, "key", "n").groupBy("shard", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    # In every other shard a phrase occurs less than ``least`` times, which may rule it out as well.
    most = F.sum("n") + (SHARDS - F.count("n")) * (least - 1)
    frequent = local_counts.groupBy("key").agg(most.alias("most")).where(F.col("most") >= support)
    bits = frequent.groupBy(F.expr(f"(key & {SLOTS - 1}) >> 6").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, key & 63))").alias("bits")
    )
    # At most SLOTS / 64 rows.
    found = bits.toArrow()
    bitmap = np.zeros(SLOTS // 64, np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def frequent_phrases(docs: DataFrame, support: int) -> DataFrame:
    """lang, phrase, size (its words) and n of all phrases that occur ``support`` times or more.

    A row of size 0 for each language counts all its words.
    """
    texts = docs.where("text is not null").select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")
    )
    known: list[np.ndarray] = []
    for _ in range(3):
        known.append(_local_candidates(texts, known, support))
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def whole(lang: str, words: list[bytes], starts: int) -> pd.DataFrame:
        parts = [pd.DataFrame({"phrase": [b""], "size": 0, "n": starts - words[:starts].count(END)})]
        for size, (keys, able) in enumerate(phrase_keys(words, lang, shared.value), 1):
            places = np.flatnonzero(able[:starts])
            _, first, counts = np.unique(keys[places], return_index=True, return_counts=True)
            own = [b" ".join(words[i : i + size]) for i in places[first].tolist()]
            parts.append(pd.DataFrame({"phrase": own, "size": size, "n": counts}))
        return pd.concat(parts).assign(lang=lang)

    counted = texts.mapInPandas(lambda batches: _by_language(batches, whole), "phrase binary, size int, n long, lang string")
    return counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= support) | (F.col("size") == 0)
    )


@tidy
def collocations(docs: DataFrame, support: int = 30, top: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: the phrases of two to four words whose parts go together most.

    A phrase that occurs ``a`` times, cut into two parts that occur ``l`` and ``r`` times, scores 2,000,000 *
    a / (l + r), rounded down; its lowest cut counts. Phrases never cross punctuation or line ends. One is
    left out if a longer phrase holds it and occurs at least 80 % as often. ``n`` counts the language's words.

    A NULL language is ``und``. NULL and empty texts hold no words, repeated rows count each time, and an
    empty table gives no rows. Equal scores go by ``a``, then by phrase. Other columns are ignored.
    """
    found = written(frequent_phrases(docs, support), "frequent-phrases")
    phrases = found.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    parts = found.where("size between 1 and 3").select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).withColumn(
        "first", F.expr("substring_index(phrase, ' ', k)")
    ).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "times": name}), ["lang", side])
    # Products may pass 64 bits.
    cuts = cuts.withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), "
        "i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"
    )
    covered = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    kept = scored.join(covered, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {COVERED} * a")
    # The best of 64 parts of each language first, so that no task sorts a whole language.
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = kept.withColumn("part_rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(
        F.col("part_rank") <= top
    )
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = found.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
