import os
import zlib

import numpy as np
import pytest

from plinth.llm import packing

SCHEMA = "doc_id long, text string, lang string, window int, `group` string"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected_ids(path, text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1]


def test_every_token_is_packed_once(spark, tokenizer_path):
    # Made-up texts: null, empty, repeated rows, odd white space, other scripts and a very long one.
    texts = [None, "", "Hello, world.", "Hello, world.", "   x\ty\r\n it's 12,5% 'Re-used' \x00 ok...",
             "日本語 текст Éa 🙂🙂 <|endoftext|> á", "one two, three. " * 3000, "A.B,c I'M ß İstanbul Σς"]
    docs = spark.createDataFrame([(i, t, "en", 1, "g") for i, t in enumerate(texts)], SCHEMA)
    docs = docs.union(docs.where("doc_id = 2"))
    rows = packing.pack_documents(docs, tokenizer_path, window=256).collect()
    pieces = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
    for doc_id, text in enumerate(texts):
        ids = np.array(expected_ids(tokenizer_path, text), "<u4")
        assert {r.doc_tokens for r in pieces[doc_id]} == {len(ids)}
        copies = 2 if doc_id == 2 else 1
        assert sum(r.length for r in pieces[doc_id]) == copies * len(ids)
        for r in pieces[doc_id]:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_best_fit_matches_a_plain_search():
    lengths = np.random.default_rng(3).integers(1, 101, 800)
    where, offset = packing.best_fit_decreasing(lengths, 100)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 100) - lengths[i])
    used = np.bincount(where, lengths)
    assert used.max() <= 100 and len(used) == len(room)
    assert sorted(100 - used) == sorted(room)


def test_empty_table(spark, tokenizer_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty, tokenizer_path).count() == 0
