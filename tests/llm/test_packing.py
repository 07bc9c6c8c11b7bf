"""Token ids against the tokenizers library; the texts are made up for the test."""

import json
import os
import zlib

import pytest
from tokenizers import Tokenizer

from cyclelife.llm import packing

TEXTS = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "end  <|endoftext|>\n\n next", "<|endoftext", "no mark, it's 12 é ☃", ""]


@pytest.mark.parametrize("stripped", [False, True])
def test_added_tokens_get_their_own_ids(tmp_path, stripped):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    if stripped:  # such a vocabulary is read by the slower library
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)
        vocabulary["added_tokens"][0]["lstrip"] = True
        path = str(tmp_path / "vocabulary.json")
        with open(path, "w", encoding="utf-8") as f:
            json.dump(vocabulary, f)
    encode, library = packing.encoder(path), Tokenizer.from_file(path)
    for text in TEXTS:
        assert encode(text) == library.encode(text, add_special_tokens=False).ids
    assert encode(TEXTS[1]) == [50256, 50256]


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(segments=8)])
def test_short_texts_are_packed_whole_and_without_padding(spark, limits):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {i: " ".join(["go"] * (i % 20)) for i in range(6000)} | {6000: "long text " * 3000, 6001: None}
    rows = packing.pack(spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(2), path, limits).collect()
    library = Tokenizer.from_file(path)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    pieces, sequences = {}, {}
    for r in rows:
        own = ids[r["doc_id"]]
        cut = own[r["start"] : r["start"] + r["length"]]
        assert len(cut) == r["length"] and r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in cut))
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, own in ids.items():
        at = 0
        for start, length in sorted(pieces[i]):
            assert start == at
            at += length
        assert at == len(own)
    padding = 0
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024 and len(held) <= limits.segments
        padding += 0 if at & (at - 1) == 0 else 1024 - at
    assert padding == 0
