"""Pack tokenised examples into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments and of tokens that bear loss. Of the
waiting pieces, the one goes in whose demands have the largest dot product with the room left. A gap
that no whole piece fits is filled by cutting one. Each task packs what it reads, with a bounded
number of waiting pieces, so nothing is shuffled.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelife.llm.tables import text_or_empty

#: The split pattern of the byte-level vocabulary.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Limits:
    """The room of one sequence. ``waiting``: pieces that a task holds while it packs, or more if they are
    too short to fill a few sequences. By default only tokens limit the segments."""

    tokens: int = 1024
    segments: int = 1024
    loss_tokens: int = 1024
    waiting: int = 256


def with_added_tokens(encode: Callable[[str], list[int]], added: dict[str, int]) -> Callable[[str], list[int]]:
    """``encode`` for the text between added tokens, and their own ids for these; the longest one counts."""
    if not added:
        return encode
    mark = re.compile("(" + "|".join(re.escape(t) for t in sorted(added, key=len, reverse=True)) + ")")

    def encode_all(text: str) -> list[int]:
        parts = mark.split(text)
        if len(parts) == 1:
            return encode(text)
        return [i for n, part in enumerate(parts) for i in ([added[part]] if n % 2 else encode(part))]

    return encode_all


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], list[int]]:
    """Text to ids for a byte-level BPE vocabulary in the ``tokenizers`` format.

    Added tokens in a text, such as an end mark, get their own ids, as ``tokenizers`` does by default. If
    the vocabulary's ids are in merge order, as is usual, a faster library gives the same ids.
    """
    with open(path, encoding="utf-8") as f:
        contents = json.load(f)
    model, added = contents["model"], contents.get("added_tokens") or []
    plain = not contents.get("normalizer") and not any(t.get(k) for t in added for k in ("single_word", "lstrip", "rstrip"))
    vocabulary = model["vocab"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    as_byte = {chr(b): b for b in printable}
    as_byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    ids = [vocabulary[m.replace(" ", "")] for m in merges]
    if plain and ids == sorted(ids) and all(vocabulary.get(c, 1 << 30) < ids[0] for c in as_byte):
        import tiktoken

        ranks = {bytes(as_byte[c] for c in w): i for w, i in vocabulary.items() if i <= ids[-1]}
        encode = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return with_added_tokens(encode, {t["content"]: t["id"] for t in added})
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


class Packer:
    """Places pieces (doc, ids, start, prompt, total) and hands out finished sequences."""

    def __init__(self, limits: Limits, first_id: int):
        self.limits, self.next_id = limits, first_id
        self.pieces: list[tuple] = []
        self.held = 0
        self.demand = np.empty((0, 3))
        self.rows: list[tuple] = []

    def _loss(self, piece: tuple) -> int:
        _, ids, start, prompt, _ = piece
        return max(0, start + len(ids) - max(start, prompt))

    def add(self, doc, ids: np.ndarray, prompt: int = 0) -> None:
        """Cut whole sequences off a document; its rest waits for a place."""
        room, at = min(self.limits.tokens, self.limits.loss_tokens), 0
        while len(ids) - at >= self.limits.tokens:
            size = self.limits.tokens if self._loss((doc, ids[at:at + self.limits.tokens], at, prompt, 0)) <= self.limits.loss_tokens else room
            self._emit([(doc, ids[at:at + size], at, prompt, len(ids))])
            at += size
        if at < len(ids):
            self.pieces.append((doc, ids[at:], at, prompt, len(ids)))
            self.held += len(ids) - at
        if len(self.pieces) >= self.limits.waiting and self.held >= 4 * self.limits.tokens:
            self._pack(len(self.pieces) // 2)

    def _emit(self, placed: list[tuple]) -> None:
        offset = 0
        for doc, ids, start, _, total in placed:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def _pack(self, leave: int) -> None:
        """Fill sequences until at most ``leave`` pieces wait."""
        most = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        pieces = self.pieces
        need = np.array([(len(p[1]), 1, self._loss(p)) for p in pieces], float).reshape(-1, 3)
        live = np.ones(len(pieces), bool)
        n_live = len(pieces)
        while n_live > leave:
            room, placed = most.copy(), []
            while n_live and room.min() >= 1:
                fits = live & (need <= room).all(axis=1)
                if room[1] > 1 and fits.any():
                    i = int(np.argmax(np.where(fits, need @ (room / most**2), -1)))
                    placed.append(pieces[i])
                    room -= need[i]
                    live[i] = False
                    n_live -= 1
                    continue
                # The last segment, or a gap too small for any: the longest piece fills it.
                i = int(np.argmax(np.where(live, need[:, 0], -1)))
                doc, ids, start, prompt, total = pieces[i]
                size = min(len(ids), int(room[0]), int(max(0, prompt - start) + room[2]))
                head = (doc, ids[:size], start, prompt, total)
                placed.append(head)
                room -= (size, 1, self._loss(head))
                if size == len(ids):
                    live[i] = False
                    n_live -= 1
                else:
                    pieces[i] = (doc, ids[size:], start + size, prompt, total)
                    need[i] = (len(ids) - size, 1, self._loss(pieces[i]))
            if room[0]:
                self._emit_by_powers(placed)
            else:
                self._emit(placed)
        self.pieces = [p for p, alive in zip(pieces, live, strict=True) if alive]
        self.held = sum(len(p[1]) for p in self.pieces)

    def _emit_by_powers(self, placed: list[tuple]) -> None:
        """A sequence that is not full: cut it at powers of two, which need no padding."""
        left = sum(len(p[1]) for p in placed)
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            part = []
            while size:
                doc, ids, start, prompt, total = placed.pop(0)
                part.append((doc, ids[:size], start, prompt, total))
                if len(ids) > size:
                    placed.insert(0, (doc, ids[size:], start + size, prompt, total))
                size -= len(part[-1][1])
            self._emit(part)

    def finish(self) -> None:
        self._pack(0)


def pack(
    docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), prompt_column: str | None = None
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    A document is its ids and a closing id 0. ``prompt_column`` names text that stands before the
    document and bears no loss. A NULL text is empty, so it packs as its closing id alone. Repeated
    rows are packed each on its own. An empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    prompt = text_or_empty(prompt_column) if prompt_column else F.lit("")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path)
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc, before, text in zip(batch["doc_id"], batch["before"], batch["text"], strict=True):
                head = encode(before) if before else []
                packer.add(doc, np.array([*head, *encode(text), 0] if head else encode(text) + [0], "<u4"), len(head))
                if len(packer.rows) >= 20_000:
                    yield frame(packer)
        packer.finish()
        yield frame(packer)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def frame(packer: Packer) -> pd.DataFrame:
        rows, packer.rows = packer.rows, []
        return pd.DataFrame(rows, columns=names)

    return docs.select("doc_id", prompt.alias("before"), text_or_empty().alias("text")).mapInPandas(
        packed, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:])
    )
