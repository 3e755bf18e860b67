"""Retention of customers by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.functions.scalars import nan_to_null


def monthly_cohorts(transactions: DataFrame) -> DataFrame:
    """One row per cohort and month since its first, idle months included.

    A purchase is a transaction with a positive quantity, each ``transaction_id`` once. Purchases
    shrink to one row per user and month before a user's months meet, so even a user with a
    large share of all purchases is a handful of rows by then; cohorts by month are a small
    table. Missing and NaN prices add no revenue.
    """
    amount = nan_to_null(F.col("quantity") * F.col("price"))
    purchases = transactions.filter("quantity > 0").dropDuplicates(["transaction_id"])
    months = (purchases.groupBy("user_id", F.trunc(F.to_date("timestamp"), "month").alias("month"))
              .agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue")))
    since = F.months_between("month", "cohort").cast("int")
    active = (months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
              .groupBy("cohort", since.alias("month_number"))
              .agg(F.count(F.lit(1)).alias("active_users"), F.sum("revenue").alias("revenue"),
                   F.max("month").alias("month")))
    # Every user is active in the cohort's own month. The last month is that of any cohort.
    sized = (active.withColumn("last", F.max("month").over(Window.partitionBy(F.lit(1))))
             .filter("month_number = 0"))
    grid = sized.select("cohort", F.col("active_users").alias("users"), F.explode(F.sequence(
        F.lit(0), F.months_between("last", "cohort").cast("int"))).alias("month_number"))
    found = F.coalesce("active_users", F.lit(0))
    return (grid.join(active.drop("month"), ["cohort", "month_number"], "left")
            .select("cohort", "month_number", "users", found.alias("active_users"),
                    (found / F.col("users")).alias("retention"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))
