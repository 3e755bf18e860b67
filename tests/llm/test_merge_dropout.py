import os

import numpy as np
import pyarrow as pa
import pytest

from plinth.llm import merge_dropout, textbatch

SCHEMA = "doc_id long, text string, restored string, ids int"
# Made-up texts, with odd white space, other scripts, and the character that stands for a space.
TEXTS = ["Hello world, these are ordinary sentences about tokenization.", "", None, " ", "  two  spaces ", "line\nbreak\r\n\ttab\n",
         "a▁b ▁", "naïve Übergröße 日本語 🙂 \x00 ", "internationalization " * 20_000]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_round_trip_under_several_keys(spark, model):
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate([*TEXTS, TEXTS[0]])], SCHEMA)
    seen = set()
    for key in range(6):
        encoded = merge_dropout.encode(docs.drop("restored", "ids"), model, key, 0.3).cache()
        assert encoded.count() == len(TEXTS) + 1 and encoded.where("NOT restored").count() == 0
        back = {r.doc_id: r.text for r in merge_dropout.decode(encoded.drop("restored"), model).collect()}
        assert [back[i] for i in range(len(TEXTS))] == [t or "" for t in TEXTS]
        ids = {r.doc_id: tuple(r.ids) for r in encoded.collect()}
        assert ids[0] == ids[len(TEXTS)]
        seen.add(ids[0])
    assert len(seen) > 3
    assert merge_dropout.encode(docs.limit(0), model).count() == 0


def test_occurrences_of_a_word_are_cut_on_their_own(spark, model):
    docs = spark.createDataFrame([(1, " ".join(["a"] * 20_000)), (2, " ".join(["international"] * 20_000))], "doc_id long, text string")
    one, other = (r.ids for r in merge_dropout.encode(docs, model, 3, 0.1).orderBy("doc_id").collect())
    raw = merge_dropout.Segmenter(model, 0, 0).raw
    # One merge makes the first word, so a tenth of its occurrences stay in two pieces.
    assert abs(one.count(raw.index(b" a")) / 20_000 - 0.9) < 0.01
    cuts = b"".join(b"/" + raw[i] for i in other).split(b"/ ")
    assert len(set(cuts)) > 50


def plain_cut(word, scores, skips):
    """Merge neighbours in order of their scores, from left to right; each two have one turn."""
    parts, seen, turn = [(c, i) for i, c in enumerate(word)], set(), 0
    while True:
        pairs = [(-scores[a + b], i) for i, ((a, _), (b, _)) in enumerate(zip(parts, parts[1:]))
                 if a + b in scores and (parts[i], parts[i + 1]) not in seen]
        if not pairs:
            return [p for p, _ in parts]
        i, turn = min(pairs)[1], turn + 1
        seen.add((parts[i], parts[i + 1]))
        if not skips(turn):
            parts[i:i + 2] = [(parts[i][0] + parts[i + 1][0], parts[i][1])]


@pytest.mark.parametrize("widths", [[*range(2, 17), 64], [4], [2, 3]])
def test_matches_a_plain_agenda(model, monkeypatch, widths):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(merge_dropout, "WIDTHS", widths)
    processor = SentencePieceProcessor(model_file=model)
    scores = {processor.id_to_piece(i).replace("▁", " "): processor.get_score(i) for i in range(processor.vocab_size())
              if not processor.is_byte(i)}
    segmenter = merge_dropout.Segmenter(model, 3, 0.3)
    # The place of a word in its text decides what is skipped, so drawn skips are replaced by stated ones.
    for skipped in ({1}, {2, 3}, {1, 4, 5, 9}, set()):
        monkeypatch.setattr(segmenter, "_skips", lambda keys, turn: np.full(len(keys), turn in skipped))
        for word in ["international", "tokenization", "banana", "aaaaaaaa", "Übergröße", "of"]:
            ids, _ = segmenter.encode(next(textbatch.slices(pa.array([" " + word]))))
            assert [segmenter.raw[i].decode() for i in ids] == plain_cut(" " + word, scores, skipped.__contains__)


def test_without_dropout_equals_the_model(model):
    from sentencepiece import SentencePieceProcessor

    segmenter, processor = merge_dropout.Segmenter(model, 0, 0), SentencePieceProcessor(model_file=model)
    texts = [*(t for t in TEXTS[0].split()), "antidisestablishmentarianism", "Übergröße", "aaaaaaa", "12345", "日本語", "🙂", TEXTS[0], "ab" * 90]
    for text in texts:
        ids, _ = segmenter.encode(next(textbatch.slices(pa.array([" " + text]))))
        assert ids.tolist() == processor.encode(text)
