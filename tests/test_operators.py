"""Operators checked against brute force, models or stated error bounds, on rows built here
and on the data folders."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plinth.operators import aggregates, ordered, updates
from plinth.plans import listings as L
from plinth.plans import passengers as P
from plinth.plans import shop as S
from plinth.sources.tables import read_table


def _reprice_model(prices, sales, threshold=5, factor=Decimal("1.10"), most=Decimal("99999999.99")):
    """Insert sales statement by statement and fire the price rule once per inserted row."""
    price = dict(prices)
    totals, bumps, old = defaultdict(int), Counter(), dict(prices)
    statements = defaultdict(list)
    for statement, book, qty in sales:
        statements[statement].append((book, qty))
    for statement in sorted(statements):
        rows = statements[statement]
        for book, qty in rows:
            totals[book] += qty
        for book, _ in rows:
            if book in price and price[book] is not None and totals[book] >= threshold:
                if price[book] <= most:
                    price[book] = (price[book] * factor).quantize(Decimal("0.01"), ROUND_HALF_UP)
                bumps[book] += 1
    return {b: (bumps[b], old[b], price[b] if price[b] <= most else None) for b in price if bumps[b]}


def test_demand_repricing_matches_a_row_by_row_model(spark):
    # Made-up books and sales: peers in one statement, an unknown book, a NULL and a zero price.
    prices = {1: Decimal("10.05"), 2: None, 3: Decimal("0.00"), 4: Decimal("99.99")}
    sales = [(1, 1, 3), (1, 1, 1), (2, 1, 1), (2, 9, 10), (3, 1, 0), (3, 1, 2), (4, 2, 6),
             (5, 3, 5), (6, 4, 2), (6, 4, 3)]
    books = spark.createDataFrame([(b, p) for b, p in prices.items()],
                                  "book_id bigint, price decimal(10,2)")
    sales_df = spark.createDataFrame([(i, s, b, q) for i, (s, b, q) in enumerate(sales)],
                                     "sale_id bigint, statement_id bigint, book_id bigint, quantity int")
    got = {r["book_id"]: (r["bumps"], r["old_price"], r["new_price"])
           for r in updates.demand_repricing(books, sales_df).collect()}
    expected = _reprice_model(prices, sales)
    assert got == expected
    assert got[1] == (3, Decimal("10.05"), Decimal("13.39"))
    assert got[3] == (1, Decimal("0.00"), Decimal("0.00"))
    small = updates.demand_repricing(books, sales_df, price_type="decimal(4,2)").filter("book_id = 4").first()
    assert (small["bumps"], small["new_price"]) == (2, None)


def test_genre_reprice_reports_matched_books(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    books = read_table(spark, data_dir, "books")
    updated, observation = updates.reprice_genre(books, 3, -12.5)
    updated.collect()
    expected = books.filter("genre_id = 3").count()
    assert observation.get["matched"] == expected > 0


def test_approximate_answers_stay_within_their_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    exact = S.unique_users(spark, data_dir).first()["unique_users"]
    approx = S.unique_users_approx(spark, data_dir).first()["unique_users"]
    assert abs(approx - exact) <= 0.05 * exact
    assert S.unique_users_approx(spark, data_dir).first()["unique_users"] == approx
    clean = L.cleaned(spark, data_dir).filter("price IS NOT NULL AND neighbourhood_group IS NOT NULL")
    prices = clean.groupBy("neighbourhood_group").agg(F.sort_array(F.collect_list("price")).alias("p"))
    sorted_prices = {r[0]: r[1] for r in prices.collect()}
    for r in L.borough_price_quartiles_approx(spark, data_dir).collect():
        values = sorted_prices[r["neighbourhood_group"]]
        n = len(values)
        assert r["n"] == n
        for p, got in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert got in values
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_price_maths_and_comparators_refuse_bad_input(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    with pytest.raises(ValueError):
        S.increased_prices(spark, data_dir, fraction=1.5)
    with pytest.raises(TypeError):
        S.truncated_prices(spark, data_dir, column="quantity")
    with pytest.raises(TypeError):
        S.revenue_period_compare(spark, data_dir, comparator=lambda a, b: a + b)
    row = S.revenue_period_compare(spark, data_dir, comparator="greater").first()
    assert row["result"] == (row["revenue_one"] > row["revenue_two"])
    got = {r["transaction_id"]: r["new_price"] for r in
           S.increased_prices(spark, data_dir, 0.05).collect()}
    assert all(v is None or not math.isnan(v) for v in got.values())


def test_ordered_operators_on_a_hot_group_match_pandas(spark):
    rng = np.random.default_rng(3)
    # Made-up rows: one group holds most rows, with many ties in the order column.
    groups = np.where(rng.random(5000) < 0.7, "hot", rng.choice(["a", "b", "c"], 5000))
    pdf = pd.DataFrame({"g": groups, "o": rng.integers(0, 50, 5000), "id": np.arange(5000),
                        "v": rng.integers(-5, 20, 5000).astype(float)})
    pdf.loc[::97, "v"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    order = [F.col("o").asc(), F.col("id").asc()]
    ref = pdf.sort_values(["g", "o", "id"]).copy()
    ref["idx"] = ref.groupby("g").cumcount()
    ref["run"] = ref.groupby("g")["v"].cumsum()
    ref["roll"] = ref.groupby("g")["v"].transform(lambda s: s.rolling(30, min_periods=1).mean())
    got = ordered.ordered_index(df, ["g"], order, "idx", num_slices=6).toPandas()
    merged = ref.merge(got[["id", "idx"]], on="id", suffixes=("", "_got"))
    assert (merged["idx"] == merged["idx_got"]).all()
    got = ordered.running_sum(df, ["g"], order, F.coalesce(F.col("v"), F.lit(0.0)), "run",
                              num_slices=6).toPandas()
    ref_run = ref.assign(run=ref.groupby("g")["v"].transform(lambda s: s.fillna(0).cumsum()))
    merged = ref_run.merge(got[["id", "run"]], on="id", suffixes=("", "_got"))
    assert np.allclose(merged["run"], merged["run_got"])
    got = ordered.rolling_mean(df, ["g"], order, "v", 30, "roll", chunk_rows=256,
                               num_slices=6).toPandas()
    merged = ref.merge(got[["id", "roll"]], on="id", suffixes=("", "_got"))
    both_nan = merged["roll"].isna() & merged["roll_got"].isna()
    assert (both_nan | np.isclose(merged["roll"], merged["roll_got"])).all()


def test_passenger_report_covers_every_group(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    out = P.passenger_survival_report(spark, data_dir).collect()
    ages = {r["group_label"] for r in out if r["dimension"] == "age_group"}
    assert ages == {r["AgeGroup"] for r in P.survival_by_age_group(spark, data_dir).collect()}
    assert sum(r["passengers"] for r in out if r["dimension"] == "class_sex") == \
        P.passenger_prepare(spark, data_dir).count()


def test_month_calendar_has_no_gaps(spark):
    days = [dt.date(2019, 1, 31), dt.date(2019, 4, 2), dt.date(2020, 2, 29)]
    df = spark.createDataFrame([(d, 1) for d in days], "d date, x int")
    months = [r["d"] for r in aggregates.grouped_means(df, ["d"], {"m": "x"}).collect()]
    assert len(months) == 3
    from plinth.operators import reshape
    series = reshape.monthly_series(df, "d", {"n": F.count("x")}, {"n": 0}).orderBy("d").collect()
    assert len(series) == 14 and series[0]["d"] == dt.date(2019, 1, 31)
    assert series[-1]["d"] == dt.date(2020, 2, 29) and sum(r["n"] for r in series) == 3


def test_sample_does_not_depend_on_how_the_scan_is_split(spark, data_root):
    from plinth.plans import listings

    data_dir, drawn = os.path.join(data_root, "sf0.1"), []
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("128m", "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        drawn.append(sorted(r["id"] for r in listings.listing_sample(spark, data_dir).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert drawn[0] == drawn[1]


def test_numbers_and_dates_are_parsed_whole(spark):
    from plinth.functions import parsing

    df = spark.createDataFrame([(" 12 ", "2019-01-05"), ("12\n", " 2019-01-05 "), ("1.5", "2019-01-05\n")], "n string, d string")
    rows = df.select(parsing.parse_integer(F.col("n")), parsing.parse_date(F.col("d")).isNotNull()).collect()
    assert [tuple(r) for r in rows] == [(12, True), (None, False), (None, False)]


def test_mean_price_rounds_once(spark):
    from plinth.functions.sql import MEAN_PRICE

    # Means of exactly 10.005 and of just under it, and a group without prices.
    df = spark.sql("SELECT 1 AS g, CAST(IF(id = 0, 10.00, 10.01) AS DECIMAL(10,2)) AS price FROM range(2) UNION ALL "
                   "SELECT 2, CAST(IF(id < 1000001, 10.00, 10.01) AS DECIMAL(10,2)) FROM range(2000001) UNION ALL SELECT 3, NULL")
    assert {r["g"]: str(r["m"]) for r in df.groupBy("g").agg(F.expr(MEAN_PRICE).alias("m")).collect()} == {
        1: "10.01", 2: "10.00", 3: "None"}


@pytest.mark.parametrize("factor", ["1.00", "0.90"])
def test_repricing_refuses_factors_that_raise_nothing(spark, factor):
    books = spark.createDataFrame([(1, 5)], "book_id long, price int")
    with pytest.raises(ValueError, match="above 1"):
        updates.demand_repricing(books, books, factor=factor)
