import itertools
import re

import numpy as np
import pytest

from plinth.llm import shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, component_id int, key string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(rows, size, percent):
    """Components and link counts of all pairs of rows."""
    sets = []
    for _, text in rows:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label, links = [i for i, _ in rows], [0] * len(rows)
    pairs = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return sorted((i, len(s), c, n) for (i, _), s, c, n in zip(rows, sets, label, links))


@pytest.mark.parametrize("size,percent,block", [(3, 90, 1000), (3, 90, 7), (5, 80, 1000)])
def test_matches_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rng = np.random.default_rng(size + percent)
    texts = ["", None, " \n\t", "one", "One", "one two", "ONE\ttwo", "a b c", "a b c d", " ", "Éa b c", "éa b c"]
    for _ in range(12):
        base = [f"w{i}" for i in rng.integers(0, 3000, int(rng.integers(4, 400)))]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.integers(0, 1 + len(base) // 25)):
                copy[rng.integers(0, len(copy))] = f"x{rng.integers(0, 50)}"
            texts.append(" ".join(copy[:len(copy) - rng.integers(0, 1 + len(base) // 15)]))
    texts += [texts[30]] * 40
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 0, "k") for i, t in rows], SCHEMA).repartition(4)
    found = sorted(tuple(r) for r in shingle_join.similar_documents(docs, size, percent).collect())
    expected = brute_force(rows, size, percent)
    assert found == expected
    if block == 7:
        monkeypatch.setattr(shingle_join, "MOST_SKETCHES", 40)
        monkeypatch.setattr(shingle_join, "MOST_SHINGLES", 900)
    groups = sorted(tuple(r) for r in shingle_join.similar_groups(docs, size, percent).collect())
    assert groups == [(i, c) for i, _, c, _ in expected]


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60_000))
    docs = spark.createDataFrame([(5, long, 0, ""), (3, long + " end", 0, ""), (3, long + " end", 0, ""),
                                  (None, long, 0, ""), (None, None, 0, "")], SCHEMA)
    found = shingle_join.similar_documents(docs).collect()
    assert sorted(str((r.doc_id, r.component_id, r.n_links)) for r in found) == [
        "(3, 3, 3)", "(3, 3, 3)", "(5, 3, 3)", "(None, 3, 3)", "(None, None, 0)"]
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0
