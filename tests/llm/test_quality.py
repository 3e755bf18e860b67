import numpy as np
import pytest

from plinth.llm import quality

SCHEMA = "doc_id long, text string, quality string, accepted int"


def made_up_texts(rng, n):
    """Made-up prose, and the same words shouted, dressed with symbols, listed or repeated."""
    words = ["river", "stone", "walks", "under", "the", "light", "of", "many", "old", "towns", "and", "sings"]
    for i in range(n):
        text = [str(w) for w in rng.choice(words, 60)]
        prose = " ".join(" ".join(text[k:k + 10]).capitalize() + "." for k in range(0, 60, 10))
        kind = i % 10
        junk = {0: " ".join(w.upper() + "!!" for w in text), 1: " ".join(w + "$$$" for w in text),
                2: " | ".join(text), 3: " ".join([text[0]] * 60)}
        yield junk.get(kind, prose), kind >= 4


def test_separates_junk_from_prose(spark):
    rng = np.random.default_rng(1)
    train, held = list(made_up_texts(rng, 600)), list(made_up_texts(rng, 200))
    weights = quality.train_scorer(spark.createDataFrame([(i, t, "", 0) for i, (t, _) in enumerate(train)], SCHEMA))
    docs = spark.createDataFrame([(i, t, "", 0) for i, (t, _) in enumerate(held)], SCHEMA)
    found = {r.doc_id: r.accepted for r in quality.score(docs, weights).collect()}
    assert np.mean([found[i] == good for i, (_, good) in enumerate(held)]) > 0.97


def test_odd_rows(spark):
    rows = [(1, None, "", 0), (2, "", "", 0), (3, " \n", "", 0), (4, "Fine words here.", "", 0),
            (4, "Fine words here.", "", 0), (None, "A long text. " * 50_000, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = quality.score(docs, quality.train_scorer(docs))
    assert found.columns == ["doc_id", "text", "quality", "accepted"] and found.count() == 6
    assert {r.doc_id for r in found.where("quality = 0").collect()} == {1, 2, 3}
    empty = docs.limit(0)
    assert quality.score(empty, quality.train_scorer(empty)).count() == 0


def test_reconcile_learns_who_errs():
    rng = np.random.default_rng(2)
    junk = rng.random(20_000) < 0.2
    right = np.array([0.95, 0.9, 0.6])
    votes = np.where(rng.random((20_000, 3)) < right, 1 + junk[:, None], 2 - junk[:, None])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    found = dict(zip(map(tuple, patterns), quality.reconcile(patterns, counts)))
    assert found[(2, 2, 1)] > 0.8 and found[(1, 1, 2)] < 0.2
