from collections import Counter

import numpy as np
import pyarrow as pa

from plinth.llm import fingerprints


def weighted_jaccard(one, other):
    def terms(text):
        words = text.lower().split()
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    a, b = terms(one), terms(other)
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_follows_generalised_jaccard():
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(500)]
    errors = []
    for share in np.linspace(0.05, 1, 60):
        text = list(rng.choice(words, 400)) * 2
        other = list(text)
        other[int(len(text) * share):] = rng.choice(words, len(text) - int(len(text) * share))
        pair = " ".join(text), " ".join(other)
        samples = fingerprints.signatures(pa.array(pair))
        errors.append(fingerprints.likeness(samples[:1], samples[1:])[0] - weighted_jaccard(*pair))
    assert abs(np.mean(errors)) < 0.03
    assert np.sqrt(np.mean(np.square(errors))) < 0.08


def test_long_unrelated_texts_are_unlike():
    rng = np.random.default_rng(6)
    pair = [" ".join(f"{side}{k}" for k in rng.integers(0, 50_000, 100_000)) for side in "ab"]
    samples = fingerprints.signatures(pa.array(pair))
    assert fingerprints.likeness(samples[:1], samples[1:])[0] < 0.05


def test_odd_rows(spark):
    long = "many words here " * 50_000
    rows = [(1, None, "x"), (2, "", "y"), (3, "one", None), (3, "one", "z"), (4, " ONE\n", "q"), (5, long, ""), (None, "t", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint_of string")
    made = fingerprints.fingerprint(docs, compared={"same": ("text", "text")}).collect()
    assert len(made) == len(rows) and all(r.same == 1 for r in made)
    by_id = {r.doc_id: r.fingerprint for r in made}
    assert by_id[1] == by_id[2] != by_id[3]
    assert by_id[3] == by_id[4]
    assert fingerprints.fingerprint(docs.limit(0)).count() == 0
