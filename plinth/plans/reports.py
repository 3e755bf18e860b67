"""Report jobs that compute several listings datasets in one run and write them out.

Each dataset is a lazy plan over the same cleaned listings; the jobs write every dataset to
its own folder under the output path and return a small result read back from what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.concurrency import run_together
from plinth.plans import listings as L
from plinth.session import scratch_path
from plinth.sources import csv as csv_io

# The datasets behind the seven listings charts, by chart.
CHARTS = {
    "listings_per_borough": L.listing_borough_counts,
    "price_box_stats": L.borough_price_box_stats,
    "price_outliers": L.borough_price_outliers,
    "availability_by_room_type": L.borough_room_availability_pivot,
    "reviews_vs_price_fit": L.room_type_review_regression,
    "reviews_vs_price_trend": L.room_type_trend_line,
    "rolling_reviews": L.borough_rolling_reviews,
    "price_availability_grid": L.borough_price_availability_grid,
    "reviews_by_room_type": L.borough_room_reviews_pivot,
    "review_stack_offsets": L.borough_review_stack_offsets,
}


def listing_chart_statistics(spark: SparkSession, data_dir: str,
                             output_path: str | None = None) -> DataFrame:
    """The chart job: every dataset behind the listings charts, written in one run.

    The counts per borough come from all listings rows; the others start from the cleaned
    listings. Returns one row per dataset: chart name, where it was written and its rows.
    """
    out = output_path or scratch_path(spark, "listing_charts")
    paths = {chart: f"{out}/{chart}" for chart in CHARTS}
    run_together([(lambda job=job, path=paths[chart]:
                   job(spark, data_dir).write.mode("overwrite").parquet(path))
                  for chart, job in CHARTS.items()])
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(chart).alias("chart"), F.lit(path).alias("path"), "row_count")
              for chart, path in paths.items()]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


MONTHLY_SCHEMA = T.StructType([T.StructField("last_review", T.DateType()),
                               T.StructField("number_of_reviews", T.LongType()),
                               T.StructField("price", T.DoubleType())])


def listing_trend_report(spark: SparkSession, data_dir: str,
                         output_path: str | None = None) -> DataFrame:
    """The trend job over the cleaned listings.

    Writes the mean price grid (borough by room type), the long price and minimum-nights
    rows, the availability labels and the column statistics as Parquet, and the monthly review
    series (date column first) as CSV with a header. Returns the monthly series as written.
    """
    out = output_path or scratch_path(spark, "listing_trend")
    outputs = {
        "price_grid": L.borough_room_price_pivot, "metrics_long": L.listing_metrics_melt,
        "availability_status": L.listing_availability_status,
        "column_stats": L.listing_column_stats,
    }
    monthly = L.monthly_review_totals(spark, data_dir).select(*MONTHLY_SCHEMA.fieldNames())
    actions = [(lambda job=job, name=name:
                job(spark, data_dir).write.mode("overwrite").parquet(f"{out}/{name}"))
               for name, job in outputs.items()]
    actions.append(lambda: csv_io.write_csv(monthly.orderBy("last_review"),
                                            f"{out}/monthly_reviews"))
    run_together(actions)
    return csv_io.read_csv(spark, f"{out}/monthly_reviews", MONTHLY_SCHEMA)
