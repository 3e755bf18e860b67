"""Comparable prices against a comparison of every listing with every other."""

import os

import numpy as np
import pytest

from plinth.operators import nearest
from plinth.plans import listings as L
from plinth.sources.tables import read_table


def _expected(rows, n):
    placed = {r[0]: r for r in rows if r[2] is not None and r[3] is not None and abs(r[2]) <= 90 and abs(r[3]) <= 180}
    items = [r for r in placed.values() if r[4] is not None and r[4] > 0]
    ids, kinds = np.array([r[0] for r in items]), np.array([r[1] for r in items])
    lat, lon = (np.radians([r[c] for r in items]) for c in (2, 3))
    price, found = np.array([r[4] for r in items]), {}
    for key, kind, y, x, own in placed.values():
        y, x = np.radians([y, x])
        a = np.sin((lat - y) / 2) ** 2 + np.cos(y) * np.cos(lat) * np.sin((lon - x) / 2) ** 2
        cm = np.round(2 * 637_100_000 * np.arcsin(np.sqrt(np.minimum(a, 1))))
        other = np.flatnonzero((kinds == kind) & (ids != key))
        best = other[np.lexsort((ids[other], cm[other]))][:n]
        found[key] = (own, len(best), float(np.median(price[best])) if len(best) else None, cm[best[-1]] / 100 if len(best) else None)
    return found


def _check(table, found, n):
    expected = _expected([tuple(r) for r in table.select("id", "room_type", "latitude", "longitude", "price").collect()], n)
    rows = {r["id"]: tuple(r)[1:] for r in found.collect()}
    assert len(rows) == found.count() and set(rows) == set(expected)
    for key, want in expected.items():
        assert rows[key][:3] == want[:3], key
        assert rows[key][3] == (want[3] if want[3] is None else pytest.approx(want[3], abs=0.011))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_listings(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _check(read_table(spark, data_dir, "listing_rows"), L.listing_comparable_prices(spark, data_dir), 10)


def test_crowded_remote_and_polar_places(spark):
    nan = float("nan")
    rows = [(i, "a", 40.5, -73.5, 10 + i) for i in range(50)] + [(100 + i, "a", 40.5 + i / 1e4, -73.5, 5 * i) for i in range(20)]
    rows += [(200, "a", -33.0, 151.0, 9), (201, "a", 10.0, 180.0, 8), (202, "a", 10.0, -179.9999, 7), (203, "a", 90.0, 12.0, 6), (204, "a", 89.9999, -100.0, None),
             (300, "b", 0.0, 0.0, 4), (301, "b", 0.0, 180.0, 3), (302, "c", 1.0, 1.0, 2), (303, "d", 1.0, 1.0, -2), (304, "a", nan, 1.0, 5), (305, "a", 91.0, 1.0, 5), (306, "a", None, 1.0, 5)]
    table = spark.createDataFrame([*rows, *rows[:5]], "id long, room_type string, latitude double, longitude double, price long")
    _check(table.filter("NOT isnan(latitude) OR latitude IS NULL"), nearest.comparable_prices(table, 3), 3)
    assert nearest.comparable_prices(table.limit(0), 3).count() == 0


def test_dense_town_that_tasks_share(spark, monkeypatch):
    """Made-up listings, all within a few hundred metres, and two far away that meet the whole town."""
    monkeypatch.setattr(nearest, "MOST_ITEMS", 700)
    rng = np.random.default_rng(5)
    town = zip(*(rng.normal(at, 0.001, 3000).round(5).tolist() for at in (40.6, -74.0)))
    rows = [(i, "ab"[i % 2], lat, lon, i % 90) for i, (lat, lon) in enumerate(town)] + [(5000, "a", 42.0, -71.0, 8), (5001, "b", -42.0, 100.0, 7)]
    table = spark.createDataFrame(rows, "id long, room_type string, latitude double, longitude double, price long")
    _check(table, nearest.comparable_prices(table, 10), 10)
