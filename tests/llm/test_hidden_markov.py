import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.llm import hidden_markov

SCHEMA = "doc_id long, text string, n int, word string, `key` string"


def test_forward_sums_over_all_paths():
    model = hidden_markov.Model(np.array([3, 5, 9], np.uint64), np.array([4, 2, 1]), 2, 3, states=3)
    rng = np.random.default_rng(9)
    model.update(rng.random(3), rng.random((3, 3)), rng.random((5, 3)))
    symbols, bounds = np.array([0, 2, 4, 1, 3, 3, 4, 4]), np.array([0, 3, 7, 8])
    for found, a, b in zip(model.log_likelihood(symbols, bounds), bounds, bounds[1:]):
        total = 0
        for path in itertools.product(range(3), repeat=b - a):
            p = model.first[path[0]]
            for i, s in enumerate(path):
                p *= model.emissions[symbols[a + i], s] * (model.moves[path[i - 1], s] if i else 1)
            total += p
        assert math.isclose(found, math.log(total), rel_tol=1e-9)
    before = model.log_likelihood(symbols, bounds).sum()
    first, moves, emissions = model.expect(symbols, bounds)
    assert math.isclose(emissions.sum(), 8) and math.isclose(moves.sum(), 5) and math.isclose(first.sum(), 3)
    for _ in range(5):
        model.update(*model.expect(symbols, bounds))
    assert model.log_likelihood(symbols, bounds).sum() > before


@pytest.mark.parametrize("frequent", [5, 2**16])
def test_counts_and_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(hidden_markov, "FREQUENT", frequent)
    # Made-up texts in two invented languages, which states can tell apart, and odd rows.
    rng = np.random.default_rng(10)
    texts = [" ".join(f"{'ab'[i % 2]}{k}" for k in rng.zipf(1.5, 60) % 40) for i in range(200)]
    texts += ["", None, "A1 \x0b a1\ta1 unseen-word", " ", "b2 " * 30_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "a1")]
    docs = spark.createDataFrame([(i, t, 0, "", "") for i, t in rows], SCHEMA)
    found = hidden_markov.score(docs, F.col("doc_id") % 10 != 0).collect()
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for _, t in rows]
    counts = Counter(w for (i, _), ws in zip(rows, tokens) if i is not None and i % 10 for w in ws)
    n, v = sum(counts.values()), len(counts)
    expected = sorted((-1 if i is None else i, len(ws), sum(counts[w] > 0 for w in ws), n,
                       round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws), 4)) for (i, _), ws in zip(rows, tokens))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected
    held = [r for r in found if r.doc_id is not None and r.doc_id % 10 == 0 and r.doc_id < 200]
    assert all(r.score < 0 for r in found)
    if frequent > 5:
        assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0, "", "")], SCHEMA)
    assert hidden_markov.score(docs.limit(0), F.lit(True)).count() == 0
    untrained = hidden_markov.score(docs, F.lit(False)).first()
    assert (untrained.n_tokens, untrained.n_known, untrained.train_tokens) == (3, 0, 0)
