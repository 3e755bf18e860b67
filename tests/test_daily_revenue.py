"""The daily revenue stream: redelivered, late and repeated transactions, restarts and idle runs."""

import datetime as dt
import os
import random

import pytest

from plinth.plans import shop as S
from plinth.streaming import revenue
from tests.oracle import assert_same_rows

SCHEMA = "transaction_id bigint, user_id bigint, product_id bigint, quantity bigint, price double, timestamp timestamp_ntz"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(S.daily_revenue_stream(spark, data_dir), data_dir, S.DAILY_REVENUE_SQL)
    assert_same_rows(S.purchase_cohorts(spark, data_dir), data_dir, S.PURCHASE_COHORTS_SQL)


def _made_up_transactions():
    rng = random.Random(3)
    rows = [(i, rng.randrange(9), 1, rng.choice([-1, 0, 1, 2, 5]), rng.choice([None, float("nan"), 0.1, 0.2, 19.99, 1e9]),
             dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 40))) for i in range(300)]
    return rows, rng


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_any_order_and_cut_gives_the_same_totals(spark, tmp_path):
    rows, rng = _made_up_transactions()
    schema = spark.createDataFrame([], SCHEMA).schema
    results = []
    for turn in range(2):
        landing, state = str(tmp_path / f"landing{turn}"), str(tmp_path / f"state{turn}")
        rng.shuffle(rows)
        # Later files redeliver transactions of earlier ones, and one run takes several files.
        for start in range(0, 300, 100):
            _land(spark, rows[start:start + 100] + rows[:20], landing)
            _land(spark, rows[max(0, start - 60):start + 5], landing)
            found = revenue.update_daily_revenue(spark, landing, state, schema, max_files_per_trigger=turn + 1)
        results.append(sorted(tuple(r) for r in found.collect()))
    assert results[0] == results[1]
    assert sum(r[1] for r in results[0]) == 300
    plain = {}
    for _, _, _, quantity, price, when in rows:
        units, amount = plain.get(when.date(), (0, 0.0))
        plain[when.date()] = units + quantity, amount + (quantity * price if price and price == price else 0)
    assert {r[0]: r[2] for r in results[0]} == {d: u for d, (u, _) in plain.items()}
    assert {r[0]: r[3] for r in results[0]} == pytest.approx({d: a for d, (_, a) in plain.items()})
