import numpy as np

from plinth.llm import toxicity

DOCS = "doc_id long, text string, toxic int, score string, lang string"


def made_up_rows(rng, n, start=0):
    """Made-up texts; every fifth holds one of three invented insults."""
    for i in range(n):
        words = [f"w{k}" for k in rng.zipf(1.3, 80) % 5000]
        if i % 5 == 0:
            words[int(rng.integers(0, 80))] = str(rng.choice(["grumblehead", "Nitfizz", "mudwit."]))
        yield start + i, " ".join(words), int(i % 5 == 0)


def test_finds_held_out_toxic_texts(spark):
    rng = np.random.default_rng(4)
    train, held = list(made_up_rows(rng, 800)), list(made_up_rows(rng, 300, 10_000))
    docs = spark.createDataFrame([(i, t, 0, "", None) for i, t, _ in train + held], DOCS)
    network = toxicity.train_network(docs, spark.createDataFrame([(i, y) for i, _, y in train], "doc_id long, toxic int"))
    found = {r.doc_id: r.score for r in toxicity.score(docs, network).collect()}
    assert np.mean([(found[i] >= 0.5) == y for i, _, y in held]) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0, "", None), (2, "", 0, "", None), (3, "a", 0, "", None), (3, "a", 0, "", None),
                                  (None, "b " * 100_000, 0, "", None)], DOCS)
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (3, 1), (None, 1)], "doc_id long, toxic int")
    for network in (None, toxicity.train_network(docs, labels)):
        found = toxicity.score(docs, network).collect()
        assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
        assert all(r.score == 0 for r in found if r.doc_id in (1, 2))
    assert toxicity.train_network(docs, labels.limit(0)) is None
    assert toxicity.score(docs.limit(0), None).count() == 0


def test_learns_from_every_labelled_text(spark):
    """Made-up insults of six texts each: a part of the texts would hold most of them too rarely."""
    rng = np.random.default_rng(6)
    words = [" ".join(f"w{k}" for k in rng.integers(0, 300, 6)) for _ in range(18_000)]
    rows = [(i, f"{text} insult{i % 1500}" if i < 9000 else text, int(i < 9000)) for i, text in enumerate(words)]
    new = [(20_000 + i, f"w{i % 300} w7 insult{i}") for i in range(1500)] + [(30_000 + i, f"w{i % 300} w7 w{i % 299}") for i in range(1500)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + new, "doc_id long, text string")
    network = toxicity.train_network(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.score(docs, network).collect()}
    assert np.mean([found[i] == (i < 30_000) for i, _ in new]) > 0.9
