import itertools
import re

import numpy as np
import pytest

from plinth.llm import list_merging, minhash_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key int, hash string, n_shingles string"


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = [i for i, _ in rows]
    pairs = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))


def made_up_texts():
    """Invented texts: families of ever more edited copies, a passage that many share, and odd ones."""
    rng = np.random.default_rng(4)
    texts = ["", None, " \n\t", "one", "One", "one two", "ONE\ttwo", "a b c d", "a b c d e", " ", "Éa b c", "éa b c"]
    passage = " ".join(f"p{i}" for i in range(60))
    for _ in range(12):
        base = [f"w{i}" for i in rng.integers(0, 3000, int(rng.integers(4, 300)))]
        for _ in range(16):
            copy = list(base)
            for _ in range(rng.integers(0, 1 + len(base) // 20)):
                copy[rng.integers(0, len(copy))] = f"x{rng.integers(0, 50)}"
            texts.append(" ".join(copy[:len(copy) - rng.integers(0, 1 + len(base) // 10)]))
    texts += [passage + " " + " ".join(f"v{i}" for i in rng.integers(0, 9000, int(rng.integers(5, 90)))) for _ in range(60)]
    return texts + [texts[30]] * 40


@pytest.mark.parametrize("size,percent,signatures,shingles", [(4, 80, 20_000, 500_000), (4, 80, 40, 900), (5, 90, 100, 3000)])
def test_matches_all_pairs(spark, monkeypatch, size, percent, signatures, shingles):
    monkeypatch.setattr(minhash_join, "MOST_SIGNATURES", signatures)
    monkeypatch.setattr(minhash_join, "MOST_SHINGLES", shingles)
    monkeypatch.setattr(list_merging, "HUBS", 4)
    rows = [(1000 - i, t) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame([(i, t, 0, "k", "") for i, t in rows], SCHEMA).repartition(4)
    found = sorted(tuple(r) for r in minhash_join.near_duplicates(docs, size, percent).collect())
    assert found == brute_force(rows, size, percent)


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    agreed = []
    for _ in range(200):
        values = rng.integers(0, 2**48, 110).astype(np.uint64)
        first, second = np.sort(values[:100]), np.sort(values[10:])
        found = minhash_join.minhashes(np.concatenate([first, second]), np.array([100, 100]))
        agreed.append((found[0] == found[1]).mean())
    assert abs(np.mean(agreed) - 90 / 110) < 0.01
    assert min(agreed) >= minhash_join.least_matches(80) / minhash_join.COORDINATES


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60_000))
    docs = spark.createDataFrame([(5, long, 0, "", ""), (3, long + " end", 0, "", ""), (3, "another text", 0, "", ""),
                                  (3, long + " end", 0, "", ""), (None, long, 0, "", ""), (None, None, 0, "", "")], SCHEMA)
    found = minhash_join.near_duplicates(docs).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found) == [
        "(3, 1, 3)", "(3, 59997, 3)", "(3, 59997, 3)", "(5, 59996, 3)", "(None, 0, None)", "(None, 59996, 3)"]
    assert minhash_join.near_duplicates(docs.limit(0)).count() == 0
