"""Orders: a user's purchases grouped by the pauses between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.functions.scalars import nan_to_null


def group_orders(transactions: DataFrame, gap: dt.timedelta) -> DataFrame:
    """One row per order: purchases of a user, each ``gap`` or less after the one before it.

    A purchase is a transaction with a positive quantity, each ``transaction_id`` once. Missing
    and NaN prices add no revenue.

    Pauses are first found inside each user's hours. An hour then shrinks to one row, and only
    those meet by user to find the pauses between hours, so the heaviest buyer's purchases are
    spread over as many tasks as there are hours with any.
    """
    if gap < dt.timedelta(0):
        raise ValueError("gap must not be negative")
    hour = ["user_id", "day", "hour"]
    bought = (transactions.filter("quantity > 0").dropDuplicates(["transaction_id"])
              .select("user_id", F.to_date("timestamp").alias("day"), F.hour("timestamp").alias("hour"), "timestamp",
                      "product_id", "quantity", nan_to_null(F.col("quantity") * F.col("price")).alias("amount")))
    inside = Window.partitionBy(*hour).orderBy("timestamp")
    paused = F.col("timestamp") - F.lag("timestamp").over(inside) > F.lit(gap)
    # The sum runs over equal timestamps together, so they always share an order.
    placed = (bought.withColumn("pause", F.coalesce(paused.cast("long"), F.lit(0)))
              .withColumn("pauses", F.sum("pause").over(inside)))
    hours = placed.groupBy(*hour).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                                      F.max("pauses").alias("inner"))
    by_user = Window.partitionBy("user_id").orderBy("day", "hour")
    follows = F.col("first") - F.lag("last").over(by_user) <= F.lit(gap)
    opened = (hours.withColumn("opens", F.when(follows, 0).otherwise(1))
              .select(*hour, (F.sum(F.col("opens") + F.col("inner")).over(by_user) - F.col("inner")).alias("number")))
    return (placed.join(opened, hour)
            .groupBy("user_id", (F.col("number") + F.col("pauses")).alias("order_number"))
            .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
                 F.count(F.lit(1)).alias("purchases"), F.count_distinct("product_id").alias("products"),
                 F.sum("quantity").alias("units"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")))
