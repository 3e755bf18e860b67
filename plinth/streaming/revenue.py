"""Daily revenue kept up to date from a stream of shop transactions.

Transactions may be delivered more than once and arrive on any later day. The stream drops every
``transaction_id`` it has seen before, however long ago, and keeps a running total per calendar
day; both live in its state store (RocksDB, so the ids may outgrow memory), spread over the
executors by id and by day. Each micro-batch hands on the new totals of the days it touched, and
these replace the same days in the table.

The table is versioned by micro-batch: a micro-batch that a crash repeats writes the same version
from the same earlier one, so a restart neither loses nor repeats a transaction. A run that finds no
new transactions publishes nothing.

Amounts are added up as decimals, because sums of floating-point numbers depend on their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.scalars import nan_to_null
from plinth.sources import versioned

DAILY_REVENUE_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])
_STORED = "day date, transactions bigint, units bigint, amount decimal(38,8)"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Totals per calendar day, each ``transaction_id`` once; works on tables and on streams.

    Rows without an id or a timestamp are left out. A missing or NaN price adds nothing to the
    amount.
    """
    amount = nan_to_null(F.col("quantity") * F.col("price")).try_cast("decimal(38,8)")
    known = transactions.filter("transaction_id IS NOT NULL AND timestamp IS NOT NULL")
    return (known.dropDuplicates(["transaction_id"])
            .groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,8)").alias("amount")))


def _replace_days(days: DataFrame, batch_id: int, table_path: str) -> None:
    """Publish the table with these days' new totals, as the version of this micro-batch."""
    spark = days.sparkSession
    days = days.persist()
    try:
        if days.isEmpty():
            return
        # One row per day, so the whole table is small and one file holds it.
        before = versioned.read_latest(spark, table_path, T.StructType.fromDDL(_STORED), before=batch_id + 1)
        if before is not None:
            days = before.join(days.select("day"), "day", "left_anti").unionByName(days)
        versioned.publish(days.coalesce(1), table_path, batch_id + 1)
    finally:
        days.unpersist()


def update_daily_revenue(spark: SparkSession, source_path: str, state_path: str, schema: T.StructType,
                         max_files_per_trigger: int = 64, fmt: str = "parquet") -> DataFrame:
    """Take in every file of transactions not yet read, then return the table of all days.

    ``state_path`` holds the stream's checkpoint and the table; reuse it to go on from an earlier
    run. The number of shuffle partitions at the first run fixes how the state is spread.
    """
    # A session of its own, so that the choice of state store touches no other stream.
    own = spark.newSession()
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        own.conf.set(name, spark.conf.get(name))
    table_path = f"{state_path.rstrip('/')}/daily_revenue"
    stream = (own.readStream.format(fmt).schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger).load(source_path))
    query = (daily_totals(stream).writeStream.outputMode("update")
             .foreachBatch(lambda days, batch_id: _replace_days(days, batch_id, table_path))
             .option("checkpointLocation", f"{state_path.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return daily_revenue(spark, state_path)


def daily_revenue(spark: SparkSession, state_path: str) -> DataFrame:
    """The table of all days as last published; empty before the first run."""
    stored = versioned.read_latest(spark, f"{state_path.rstrip('/')}/daily_revenue", T.StructType.fromDDL(_STORED))
    if stored is None:
        return spark.createDataFrame([], DAILY_REVENUE_SCHEMA)
    return stored.select("day", "transactions", "units", F.col("amount").cast("double").alias("revenue"))
