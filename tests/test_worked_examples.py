"""Small worked examples with known answers, one or a few per operator, including band edges."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.functions import bands, scalars
from plinth.operators import aggregates, cleaning
from plinth.operators import updates

# Ten example shop transactions.
TRANSACTIONS = [
    (1, 1, 1, 10, 100.1, "2024-08-06 12:00:00"), (2, 1, 2, 15, 10.5, "2024-08-06 09:15:00"),
    (3, 1, 2, 10, 10.1, "2024-08-07 00:00:00"), (4, 1, 3, 5, 1.0, "2024-08-06 10:19:23"),
    (5, 2, 3, 1, 1.0, "2024-08-03 11:00:00"), (6, 2, 3, 20, 1.0, "2024-08-02 16:00:00"),
    (7, 3, 3, 1, 1.0, "2024-08-06 20:00:19"), (8, 4, 3, 1, 1.0, "2024-08-05 00:00:00"),
    (9, 5, 1, 0, 100.1, "2024-08-06 00:00:00"), (10, 6, 1, 10, 100.1, "2024-08-01 00:00:00"),
]


@pytest.fixture(scope="module")
def shop(spark):
    df = spark.createDataFrame(
        TRANSACTIONS, "transaction_id long, user_id long, product_id long, quantity long, "
                      "price double, ts string")
    return df.withColumn("timestamp", F.col("ts").cast("timestamp_ntz")).drop("ts")


def test_transaction_examples(spark, shop):
    assert aggregates.total_revenue(shop).first()[0] == pytest.approx(2288.5)
    assert aggregates.unique_count(shop, "user_id", "n").first()[0] == 6
    per_user = {r[0]: r[1] for r in aggregates.count_per_key(shop, "user_id", "n").collect()}
    assert per_user == {1: 4, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1}
    assert cleaning.filter_above(shop, "quantity", 0).count() == 9
    assert cleaning.filter_above(shop, "quantity", 1).count() == 6
    raised = {r[0]: r[1] for r in shop.select(
        "price", scalars.increase_price(F.col("price"), 0.05)).distinct().collect()}
    assert raised == pytest.approx({100.1: 105.105, 10.5: 11.025, 10.1: 10.605, 1.0: 1.05})
    ids = [r[0] for r in cleaning.filter_equal(shop, "user_id", 1, ["transaction_id"]).collect()]
    assert sorted(ids) == [1, 2, 3, 4]
    ids = [r[0] for r in cleaning.filter_period(shop, "timestamp", "2024-08-01", "2024-08-03")
           .collect()]
    assert sorted(ids) == [6, 10]
    compared = aggregates.compare_periods(shop, "timestamp", ("2024-08-01", "2024-08-03"),
                                          ("2024-08-04", "2024-08-07"),
                                          aggregates.COMPARATORS["less or equal"]).first()
    assert (compared[0], compared[1], compared[2]) == (pytest.approx(1021.0),
                                                       pytest.approx(1266.5), True)
    with pytest.raises(TypeError):
        aggregates.compare_periods(shop, "timestamp", ("2024-08-01", "2024-08-03"),
                                   ("2024-08-04", "2024-08-07"), lambda a, b: a + b)


def _rows(df):
    return [list(r["vals"]) for r in df.orderBy("i").collect()]


def test_banding_examples_and_edges(spark):
    def labels(fn, values, kind="double"):
        typed = [v if v is None or kind != "double" else float(v) for v in values]
        df = spark.createDataFrame(list(enumerate(typed)), f"i int, v {kind}")
        return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]

    assert labels(bands.stay_category, [3, 10, 15, 4, 13, 14, None]) == [
        "short-term", "medium-term", "long-term", "medium-term", "medium-term", "long-term",
        "long-term"]
    assert labels(bands.price_category, [99, 100, 299, 300, None]) == [
        "Low", "Middle", "Middle", "High", None]
    assert labels(bands.price_range, [100, 101, 300, 301]) == [
        "budget", "midrange", "midrange", "luxury"]
    assert labels(bands.availability_status, [49, 50, 200, 201, None]) == [
        "Rarely Available", "Occasionally Available", "Occasionally Available",
        "Highly Available", "Occasionally Available"]
    assert labels(bands.age_group, [17.9, 18, 35, 60]) == [
        "Child", "Young Adult", "Adult", "Senior"]
    assert labels(scalars.contains_word, ["The End", "x-THE", "Other", "the_x"], "string") == [
        True, True, False, False]


def test_table_update_examples(spark):
    customers = spark.createDataFrame(
        [(1, None), (2, dt.date(2024, 2, 1)), (3, dt.date(2024, 4, 1))],
        "customer_id long, join_date date")
    sales = spark.createDataFrame([(c, dt.date(2024, 3, 1)) for c in (1, 2, 3)],
                                  "customer_id long, sale_date date")
    synced = {r[0]: r[1] for r in updates.sync_join_dates(customers, sales).collect()}
    assert synced == {1: dt.date(2024, 3, 1), 2: dt.date(2024, 3, 1), 3: dt.date(2024, 4, 1)}

    people = spark.createDataFrame([(1, "A", "B", None), (2, "C", "D", None)],
                                   "customer_id long, first_name string, last_name string, email string")
    changes = spark.createDataFrame(
        [(10, 1, "A", "B", "a", dt.datetime(2024, 1, 1), "clerk"),
         (11, 2, "C", "D", None, dt.datetime(2024, 1, 1), "clerk")],
        "update_id long, customer_id long, first_name string, last_name string, email string, "
        "updated_at timestamp_ntz, changed_by string")
    log = [tuple(r) for r in updates.audit_changes(people, changes).collect()]
    assert log == [(10, 1, "email", None, "a", "clerk")]

    books = spark.createDataFrame([(1, Decimal("10.05"))], "book_id long, price decimal(10,2)")
    apart = spark.createDataFrame([(1, 1, 1, 2), (2, 2, 1, 3), (3, 3, 1, 1)],
                                  "sale_id long, statement_id long, book_id long, quantity int")
    together = apart.withColumn("statement_id", F.lit(1).cast("long"))
    assert updates.demand_repricing(books, apart).first()["new_price"] == Decimal("12.17")
    assert updates.demand_repricing(books, together).first()["new_price"] == Decimal("13.39")

    cut = dt.date(2021, 1, 1)
    store = spark.createDataFrame(
        [(1, 1, 1, 1, dt.date(2020, 12, 31)), (2, 1, 1, 1, cut), (3, 1, 1, 1, None),
         (4, 9, 1, None, dt.date(2019, 1, 1))],
        "sale_id long, book_id long, customer_id long, quantity int, sale_date date")
    book_rows = spark.createDataFrame([(1,)], "book_id long")
    customer_rows = spark.createDataFrame([(1,)], "customer_id long")
    marked = updates.mark_archive(store, book_rows, customer_rows, "2021-01-01")
    assert {r["sale_id"]: (r["archived"], r["broken_rules"]) for r in marked.collect()} == {
        1: (True, []), 2: (False, []), 3: (False, []), 4: (False, ["missing_book", "null_quantity"])}


def test_facet_filters_switch_off_at_all(spark):
    rates = spark.createDataFrame([(c, s, 1.0) for c in (1, 2, 3) for s in ("male", "female")],
                                  "Pclass int, Sex string, SurvivalRate double")
    pick = lambda p, s: sorted((r[0], r[1]) for r in
                               cleaning.filter_facets(rates, {"Pclass": p, "Sex": s}).collect())
    assert len(pick("All", "All")) == 6
    assert pick("1", "All") == [(1, "female"), (1, "male")]
    assert pick("All", "female") == [(1, "female"), (2, "female"), (3, "female")]
    assert pick("3", "male") == [(3, "male")]
