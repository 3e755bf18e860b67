from plinth.llm import language_id

SCHEMA = "doc_id long, text string, lang string, lang_pred int, `__text` int"
# Made-up sentences.
WORDS = {"en": "the quick brown fox jumps over that lazy dog with nothing else there",
         "de": "der schnelle braune fuchs springt über den faulen hund und schläft nicht",
         "ru": "быстрая лиса прыгает через ленивую собаку потом спит"}


def rows(start, repeat):
    return [(start + i, " ".join(text.split()[i % 3:]) * repeat, lang, 0, 0)
            for lang, text in WORDS.items() for i in range(4)]


def test_predicts_the_nearest_profile(spark):
    profiles = language_id.train_profiles(spark.createDataFrame(rows(0, 3), SCHEMA))
    assert set(profiles) == set(WORDS)
    docs = spark.createDataFrame(rows(100, 1), SCHEMA)
    for r in language_id.identify(docs, profiles, keep=["doc_id", "lang"]).collect():
        assert r.lang_pred == r.lang and 0 < r.lang_score <= 1


def test_odd_rows(spark):
    odd = [(1, None, None, 0, 0), (2, "", "en", 0, 0), (3, "12 !? \n 🙂", None, 0, 0), (4, "x", "en", 0, 0),
           (4, "x", "en", 0, 0), (None, "the dog " * 60_000, "en", 0, 0)]
    docs = spark.createDataFrame(odd, SCHEMA)
    profiles = language_id.train_profiles(docs)
    found = language_id.identify(docs, profiles).collect()
    assert len(found) == 6
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "und", 4: "en", None: "en"}
    assert all(r.lang_score == 0 for r in found if r.lang_pred == "und")
    assert language_id.identify(docs.limit(0), profiles).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}


def test_counts_match_a_plain_count():
    import numpy as np
    import pyarrow as pa

    from plinth.llm import textbatch

    part = next(textbatch.slices(pa.array(["ab a", "", "b"])))
    keys, letters = language_id.ngram_keys(part)
    assert letters.tolist() == [3, 0, 1]
    # ab a: 3 letters, pairs _a ab b_ _a, triples _ab ab_ b_a; b: 1 letter, pair _b.
    assert np.bincount((keys >> np.uint64(30)).astype(int)).tolist() == [10, 0, 2]
