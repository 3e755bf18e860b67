"""Orders of the shop and the forecast of the bookstore's demand."""

import datetime as dt
import os

import duckdb
import pytest

from plinth.operators import forecast, orders
from plinth.plans import shop as S
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orders_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(S.shop_orders(spark, data_dir), data_dir, S.SHOP_ORDERS_SQL)


def test_orders_run_past_midnight_and_break_after_the_gap(spark):
    at = dt.datetime(2024, 3, 1, 23, 10)
    # Minutes after 23:10: the third purchase follows by exactly the gap, the fourth by a second more.
    times = [dt.timedelta(minutes=m) for m in (0, 20, 50)] + [dt.timedelta(minutes=80, seconds=1), dt.timedelta(hours=9)]
    rows = [(n, 1, n % 2, 2, [1.5, None, float("nan"), 3.0, None][n], at + t) for n, t in enumerate(times)]
    rows += [rows[0], (9, 1, 5, 0, 1.0, at + dt.timedelta(hours=5)), (10, 2, 5, 1, 1.0, at)]
    table = spark.createDataFrame(rows, "transaction_id long, user_id long, product_id long, quantity long, price double, timestamp timestamp_ntz")
    found = sorted(tuple(r) for r in orders.group_orders(table, dt.timedelta(minutes=30)).collect())
    assert found == [(1, 1, at, at + times[2], 3, 2, 6, 3.0), (1, 2, at + times[3], at + times[3], 1, 1, 2, 6.0),
                     (1, 3, at + times[4], at + times[4], 1, 1, 2, 0.0), (2, 1, at, at, 1, 1, 1, 1.0)]
    assert orders.group_orders(table.limit(0), dt.timedelta(0)).count() == 0


def _expected(units):
    """Smoothing, month by month, with each share in turn."""
    fits = []
    for share in (n / 10 for n in range(1, 11)):
        level, squares = units[0], 0.0
        for now in units[1:]:
            error = now - level
            level, squares = level + share * error, squares + error * error
        fits.append((share, level, squares))
    least = min(f[2] for f in fits)
    return next(f[:2] for f in fits if f[2] <= least * (1 + 1e-9))


def test_steady_sales_are_forecast_exactly(spark):
    rows = [(1, dt.date(2024, m, 3), 7) for m in range(1, 13)] + [(2, dt.date(2024, 12, 31), 0), (3, None, 4), (4, dt.date(2025, 1, 1), 4)]
    sales = spark.createDataFrame(rows, "book long, day date, sold int")
    found = forecast.monthly_demand(sales, "book", "day", "sold", dt.date(2025, 1, 1))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 12, 0.1, 7.0), (2, 1, 0.1, 0.0)]
    with pytest.raises(ValueError, match="first day"):
        forecast.monthly_demand(sales, "book", "day", "sold", dt.date(2025, 1, 2))
