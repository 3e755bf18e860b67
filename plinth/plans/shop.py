"""Shop transaction jobs over ``transactions``: revenue, users, products and price maths."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.scalars import increase_price, nan_to_null, truncate_to_long
from plinth.operators import aggregates, cleaning, cohorts, orders, topk
from plinth.session import scratch_path
from plinth.sources.tables import read_table
from plinth.streaming import revenue


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's transactions as stored."""
    return read_table(spark, data_dir, "transactions")


TOTAL_REVENUE_SQL = """
SELECT coalesce(sum(quantity * price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)), 0.0) AS total_revenue
FROM transactions"""


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of quantity * price over transactions with a known price."""
    return aggregates.total_revenue(transactions(spark, data_dir))


UNIQUE_USERS_SQL = "SELECT count(DISTINCT user_id) AS unique_users FROM transactions"


def unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct users."""
    return aggregates.unique_count(transactions(spark, data_dir), "user_id", "unique_users")


def unique_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users (1% relative standard error)."""
    return aggregates.approx_unique_count(transactions(spark, data_dir), "user_id",
                                          "unique_users", rsd)


TRANSACTIONS_PER_USER_SQL = """
SELECT user_id, count(*) AS transaction_count FROM transactions GROUP BY user_id"""


def transactions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per user, every row counted."""
    return aggregates.count_per_key(transactions(spark, data_dir), "user_id", "transaction_count")


REVENUE_PERIOD_COMPARE_SQL = """
SELECT r1 AS revenue_one, r2 AS revenue_two, r1 <= r2 AS result FROM (SELECT
 coalesce(sum(quantity * price) FILTER (WHERE timestamp BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-03-31'
   AND price IS NOT NULL AND NOT isnan(price)), 0.0) AS r1,
 coalesce(sum(quantity * price) FILTER (WHERE timestamp BETWEEN TIMESTAMP '2024-04-01' AND TIMESTAMP '2024-06-30'
   AND price IS NOT NULL AND NOT isnan(price)), 0.0) AS r2 FROM transactions)"""


def revenue_period_compare(spark: SparkSession, data_dir: str,
                           period_one: tuple[str, str] = ("2024-01-01", "2024-03-31"),
                           period_two: tuple[str, str] = ("2024-04-01", "2024-06-30"),
                           comparator: str | Callable[[Column, Column], Column] = "less or equal"
                           ) -> DataFrame:
    """Revenue of two periods and the comparator's verdict, from one scan."""
    fn = aggregates.COMPARATORS[comparator] if isinstance(comparator, str) else comparator
    return aggregates.compare_periods(transactions(spark, data_dir), "timestamp", period_one,
                                      period_two, fn)


MOST_PURCHASED_PRODUCT_SQL = """
SELECT product_id, sum(quantity)::BIGINT AS total_quantity FROM transactions GROUP BY product_id
ORDER BY total_quantity DESC, min(transaction_id) LIMIT 1"""


def most_purchased_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product with the largest total quantity; ties go to the earliest transaction."""
    per_product = (transactions(spark, data_dir).groupBy("product_id")
                   .agg(F.sum("quantity").cast(T.LongType()).alias("total_quantity"),
                        F.min("transaction_id").alias("__first")))
    best = topk.top_rows(per_product, [F.col("total_quantity").desc(), F.col("__first").asc()], 1)
    return best.select("product_id", "total_quantity")


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INTEGER AS rank, product_id, revenue FROM (
 SELECT product_id, coalesce(sum(quantity * price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)), 0.0) AS revenue
 FROM transactions GROUP BY product_id) ORDER BY rank LIMIT 3"""


def top_products_by_revenue(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n products with the highest revenue, ranked."""
    revenue = F.coalesce(F.sum(F.col("quantity") * nan_to_null(F.col("price"))), F.lit(0.0))
    per_product = transactions(spark, data_dir).groupBy("product_id").agg(revenue.alias("revenue"))
    ranked = topk.top_ranked(per_product, [F.col("revenue").desc(), F.col("product_id").asc()], n)
    return ranked.select("rank", "product_id", "revenue")


USER_TRANSACTIONS_SQL = "SELECT transaction_id FROM transactions WHERE user_id = 990001"


def user_transactions(spark: SparkSession, data_dir: str, user_id: int = 990001) -> DataFrame:
    """Transaction ids of one user."""
    return cleaning.filter_equal(transactions(spark, data_dir), "user_id", user_id,
                                 ["transaction_id"])


TRANSACTIONS_IN_PERIOD_SQL = """
SELECT transaction_id, timestamp FROM transactions
WHERE timestamp >= TIMESTAMP '2024-08-01' AND timestamp <= TIMESTAMP '2024-08-03'"""


def transactions_in_period(spark: SparkSession, data_dir: str, lo: str = "2024-08-01",
                           hi: str = "2024-08-03") -> DataFrame:
    """Transaction ids with lo <= timestamp <= hi (date bounds mean midnight)."""
    return cleaning.filter_period(transactions(spark, data_dir), "timestamp", lo, hi).select(
        "transaction_id", "timestamp")


POSITIVE_QUANTITY_TRANSACTIONS_SQL = "SELECT * FROM transactions WHERE quantity > 0"


def positive_quantity_transactions(spark: SparkSession, data_dir: str, k: int = 0) -> DataFrame:
    """Transactions with quantity above k; the others are removed, not masked."""
    return cleaning.filter_above(transactions(spark, data_dir), "quantity", k)


INCREASED_PRICES_SQL = """
SELECT transaction_id, price, CASE WHEN isnan(price) THEN NULL ELSE price + price * 0.05 END AS new_price
FROM transactions"""


def increased_prices(spark: SparkSession, data_dir: str, fraction: float = 0.05) -> DataFrame:
    """Every price raised by a fraction in [0, 1]."""
    return transactions(spark, data_dir).select(
        "transaction_id", "price", increase_price(F.col("price"), fraction).alias("new_price"))


TRUNCATED_PRICES_SQL = """
SELECT transaction_id, CASE WHEN isnan(price) THEN NULL ELSE trunc(price)::BIGINT END AS price_int
FROM transactions"""


def truncated_prices(spark: SparkSession, data_dir: str, column: str = "price") -> DataFrame:
    """Prices truncated toward zero to 64-bit integers; the column must be floating point."""
    df = transactions(spark, data_dir)
    if not isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        raise TypeError(f"{column} must be a floating-point column")
    return df.select("transaction_id", truncate_to_long(F.col(column)).alias("price_int"))


DAILY_REVENUE_SQL = """
SELECT timestamp::DATE AS day, count(*) AS transactions, sum(quantity)::BIGINT AS units,
  coalesce(sum(quantity * price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)), 0.0) AS revenue
FROM (SELECT DISTINCT ON (transaction_id) * FROM transactions) GROUP BY 1"""


def daily_revenue_stream(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Transactions, units and revenue per day, kept up to date by reading transactions as a stream.

    With the ``state_path`` of an earlier run, only transactions landed since are read.
    """
    # As a pattern, the path may name a single file; a stream takes a plain path for a folder.
    return revenue.update_daily_revenue(spark, f"{data_dir.rstrip('/')}/transactions.parque[t]",
                                        state_path or scratch_path(spark, "daily_revenue"),
                                        transactions(spark, data_dir).schema)


PURCHASE_COHORTS_SQL = """
WITH p AS (SELECT DISTINCT ON (transaction_id) * FROM transactions WHERE quantity > 0),
m AS (SELECT user_id, date_trunc('month', timestamp)::DATE AS month,
        coalesce(sum(quantity * price) FILTER (WHERE NOT isnan(price)), 0.0) AS revenue FROM p GROUP BY ALL),
c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort FROM m),
grid AS (SELECT cohort, users, unnest(range(0, 1 + datediff('month', cohort, (SELECT max(month) FROM m)))) AS month_number
         FROM (SELECT cohort, count(DISTINCT user_id) AS users FROM c GROUP BY cohort))
SELECT g.cohort, g.month_number::INTEGER AS month_number, g.users, count(c.user_id) AS active_users,
  count(c.user_id) / g.users AS retention, coalesce(sum(c.revenue), 0.0) AS revenue
FROM grid g LEFT JOIN c ON c.cohort = g.cohort AND datediff('month', c.cohort, c.month) = g.month_number
GROUP BY g.cohort, g.month_number, g.users"""


def purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users who first bought in a month buy again in each later one, and for how much."""
    return cohorts.monthly_cohorts(transactions(spark, data_dir))


SHOP_ORDERS_SQL = """
WITH p AS (SELECT DISTINCT ON (transaction_id) * FROM transactions WHERE quantity > 0),
s AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) > INTERVAL 30 MINUTE, true) AS opens FROM p),
o AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY timestamp)::BIGINT AS order_number FROM s)
SELECT user_id, order_number, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS purchases,
  count(DISTINCT product_id) AS products, sum(quantity)::BIGINT AS units,
  coalesce(sum(quantity * price) FILTER (WHERE NOT isnan(price)), 0.0) AS revenue
FROM o GROUP BY user_id, order_number"""


def shop_orders(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each user's orders: purchases that follow one another by ``gap`` or less."""
    return orders.group_orders(transactions(spark, data_dir), gap)
