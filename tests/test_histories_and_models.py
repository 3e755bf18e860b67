"""Price histories, the survival model, plain text arrays and shared-user counts."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.operators import logistic, recommend
from plinth.plans import passengers as P
from plinth.sources import text_arrays


def _slope(rows, weights):
    """How steeply the penalised loss rises with each weight; zero at its minimum."""
    slope = dict(weights)
    for row in rows:
        names = [(None, None), *((c, str(row[c])) for c in P.SURVIVAL_COLUMNS)]
        chance = 1 / (1 + math.exp(-sum(weights[n] for n in names)))
        for name in names:
            slope[name] += chance - row["Survived"]
    return slope


def test_values_without_a_weight_count_as_missing(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 0), (None, 1)], "kind string, won int")
    chance = logistic.probability(logistic.fit_weights(rows, "won", ["kind"]))
    scored = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "kind string").select("kind", chance.alias("p"))
    p = {r["kind"]: r["p"] for r in scored.collect()}
    assert p["a"] > p["c"] == p[None] > p["b"]
    with pytest.raises(ValueError, match="combinations"):
        logistic.MOST_CELLS, most = 2, logistic.MOST_CELLS
        try:
            logistic.fit_weights(rows, "won", ["kind"])
        finally:
            logistic.MOST_CELLS = most


def _write(folder, files):
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_text(text)
    return str(folder)


def test_long_text_arrays_are_numbered_across_tasks(spark, tmp_path):
    rng = np.random.default_rng(1)
    big = rng.normal(size=(5000, 4))
    lines = [",".join(map(repr, row)) for row in big.tolist()]
    for at in range(4500, 0, -300):
        lines[at:at] = ["", "# a comment", "   "]
    files = {"1.csv": "\n".join(lines), "2.TXT": " 1  nan\t-2e3 # note\r\n\r\n.5 6. inf\n", "3.txt": "# nothing\n"}
    folder = _write(tmp_path / "arrays", files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = text_arrays.import_text_arrays(spark, folder)
        assert rows.rdd.getNumPartitions() > 1
        found = {}
        for r in rows.collect():
            found.setdefault(r["name"], {})[r["i"]] = r["vals"]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [found["1"][i] for i in range(5000)] == big.tolist() and len(found["1"]) == 5000
    assert str(found["2"]) == "{0: [1.0, nan, -2000.0], 1: [0.5, 6.0, inf]}" and set(found) == {"1", "2"}


@pytest.mark.parametrize("name,text", [("7.csv", "1,2\n3\n"), ("8.txt", "1 2\n3 x\n"), ("9.csv", "1,,2\n"), ("10.dat", "1 2\n"),
                                       ("11.txt", "1d 2\n")])
def test_bad_text_arrays_are_named(spark, tmp_path, name, text):
    folder = _write(tmp_path / "arrays", {"1.csv": "1,2\n", name: text})
    with pytest.raises(text_arrays.BadArrayFile, match=name):
        text_arrays.import_text_arrays(spark, folder)


def test_no_user_is_left_out_when_items_are_split(spark):
    rng = np.random.default_rng(6)
    uses = {(int(u), int(i)) for u, i in zip(rng.integers(0, 12, 300) // 3, rng.integers(0, 25, 300))}
    rows = spark.createDataFrame([*uses, *list(uses)[:9], (None, 1), (1, None)], "who long, what long")
    users = {}
    for who, what in uses:
        users.setdefault(what, set()).add(who)
    expected = []
    for item in users:
        near = sorted((-len(users[item] & users[o]) / len(users[item] | users[o]), -len(users[item] & users[o]), o)
                      for o in users if o != item and users[item] & users[o])
        expected += [(item, rank, o, -common, -score) for rank, (score, common, o) in enumerate(near[:4], 1)]
    for chunk in (500, 3, 1):
        found = recommend.most_shared(rows, "what", "who", 4, chunk)
        assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
