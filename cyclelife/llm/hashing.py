"""64-bit hashes of the words of a text, and of runs of its words.

A run's hash is a polynomial over its words' hashes, modulo 2^64, so all runs of a text are hashed
together.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

BASE = np.uint64(0x9E3779B97F4A7C15)
#: White space between words; ``bytes.split`` cuts at the same bytes.
SPACE = b" \t\n\v\f\r"
#: Texts are split in chunks of about this many bytes, to bound memory.
CHUNK = 1 << 22


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash over all 64."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(text: bytes):
    """The words of ``text`` in lists of bounded size."""
    at = 0
    while at < len(text):
        end = at + CHUNK
        while end < len(text) and text[end] not in SPACE:
            end += 1
        yield (text if at == 0 and end >= len(text) else text[at:end]).split()
        at = end


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word of a UTF-8 text."""
    parts = [np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)) for words in chunks(text)]
    return np.concatenate([np.empty(0, np.uint64), *parts]) if len(parts) != 1 else parts[0]


def run_hashes(words: np.ndarray, n: int, base: np.uint64 = BASE) -> np.ndarray:
    """One hash for each run of ``n`` consecutive words, by joining runs of doubled length."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    total, size, power = None, 0, np.array([base])
    run, length = words, 1
    while True:
        if n & length:
            # A longer part follows what is joined already.
            total = run if total is None else _joined(run, total, length, power)
            size += length
        length *= 2
        if length > n:
            return mixed(total[: len(words) - n + 1])
        run, power = _joined(run, run, length // 2, power), power * power


def _joined(left: np.ndarray, right: np.ndarray, shift: int, power: np.ndarray) -> np.ndarray:
    size = min(len(left), len(right) - shift)
    return left[:size] * power + right[shift : shift + size]
