"""Listings jobs over one listings export (table ``listing_rows``).

Most reports start from the cleaned file (:func:`cleaned`): missing names filled, prices and
stays banded, and prices <= 0 removed while NULL prices stay. Each job's reference SQL (for
DuckDB, over the same tables as views) sits next to it and states what the job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.bands import availability_status
from plinth.operators import aggregates, cleaning, nearest, quality, reshape, stats, topk, windows
from plinth.operators.joins import ordered_pairs
from plinth.session import scratch_path
from plinth.sources import csv as csv_io
from plinth.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA, read_table

BOROUGH = "neighbourhood_group"

CLEAN_SQL = """
WITH clean AS (
  SELECT * REPLACE (coalesce(name, 'Unknown') AS name, coalesce(host_name, 'Unknown') AS host_name),
    CASE WHEN price IS NULL THEN NULL WHEN price < 100 THEN 'Low' WHEN price < 300 THEN 'Middle'
         ELSE 'High' END AS price_category,
    CASE WHEN minimum_nights <= 3 THEN 'short-term' WHEN minimum_nights < 14 THEN 'medium-term'
         ELSE 'long-term' END AS length_of_stay_category
  FROM listing_rows WHERE price IS NULL OR price > 0)
"""


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings export (table ``listing_rows``) as stored."""
    return read_table(spark, data_dir, "listing_rows")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned listings that most reports start from (names filled, bands, prices > 0)."""
    return cleaning.clean_listings(listings(spark, data_dir))


# --- the cleaning job -------------------------------------------------------------------

LISTING_CLEAN_SQL = CLEAN_SQL + "SELECT * FROM clean"


def listing_clean(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Clean the listings file, validate it and write it as CSV; returns the cleaned rows.

    One aggregation pass over the input yields the profiles (type and non-missing count of
    every column) and missing-value counts before and after cleaning, and the checks; they are
    written beside the CSV (``<output>/profile``, ``<output>/missing``). The job fails if a
    name or host name is still NULL or a price <= 0 remains; otherwise a second pass writes
    the cleaned rows as a CSV folder with a header (``<output>/cleaned``).
    """
    out = output_path or scratch_path(spark, "listing_clean")
    raw = listings(spark, data_dir)
    exprs, keep = cleaning.clean_listings_parts(raw)
    stages = {"before": ({c: F.col(c) for c in raw.columns}, F.lit(True)),
              "after": (exprs, keep)}
    checks = {"null_name": keep & exprs["name"].isNull(),
              "null_host_name": keep & exprs["host_name"].isNull(),
              "price_not_positive": keep & (exprs["price"] <= 0)}
    rows = quality.profile_stages(raw, stages, checks).collect()
    profile = [r for r in rows if r["stage"] != "checks"]
    schema = "stage string, position int, column_name string, data_type string, " \
             "non_null_count bigint, row_count bigint"
    spark.createDataFrame(profile, schema).write.mode("overwrite").parquet(f"{out}/profile")
    missing = [(r["stage"], r["column_name"], r["row_count"] - r["non_null_count"])
               for r in profile if r["row_count"] > r["non_null_count"]]
    (spark.createDataFrame(missing, "stage string, column_name string, missing_count bigint")
     .write.mode("overwrite").parquet(f"{out}/missing"))
    failed = [r for r in rows if r["stage"] == "checks" and r["non_null_count"] > 0]
    if failed:
        listed = ", ".join(f"{r['column_name']}: {r['non_null_count']} rows" for r in failed)
        raise quality.QualityGateError(f"cleaned listings fail their checks ({listed})", failed)
    clean = raw.filter(keep).select(*[e.alias(c) for c, e in exprs.items()])
    csv_io.write_csv(clean, f"{out}/cleaned")
    return clean


# --- selections ---------------------------------------------------------------------------

LISTING_POPULAR_SQL = "SELECT * FROM listing_rows WHERE price > 100 AND number_of_reviews > 10"


def listing_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings priced above 100 with more than ten reviews."""
    return cleaning.popular_listings(listings(spark, data_dir))


LISTING_INVALID_PRICES_SQL = "SELECT id, price FROM listing_rows WHERE price <= 0"


def listing_invalid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose price is present but zero or negative."""
    return cleaning.invalid_prices(listings(spark, data_dir))


LISTING_AVAILABILITY_STATUS_SQL = CLEAN_SQL + """
SELECT id, availability_365,
  CASE WHEN availability_365 < 50 THEN 'Rarely Available'
       WHEN availability_365 > 200 THEN 'Highly Available'
       ELSE 'Occasionally Available' END AS availability_status
FROM clean"""


def listing_availability_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned listing labelled by how often it is available."""
    return cleaned(spark, data_dir).select(
        "id", "availability_365",
        availability_status(F.col("availability_365")).alias("availability_status"))


# --- aggregates ---------------------------------------------------------------------------

LISTING_BOROUGH_COUNTS_SQL = """
SELECT neighbourhood_group, count(*) AS num_listings FROM listing_rows
GROUP BY neighbourhood_group ORDER BY num_listings DESC, neighbourhood_group"""


def listing_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per borough, largest first."""
    return aggregates.value_counts(listings(spark, data_dir), BOROUGH, "num_listings")


LISTING_AVG_PRICE_BY_BOROUGH_ROOM_SQL = """
SELECT neighbourhood_group, room_type, avg(price) AS avg_price FROM listing_rows
GROUP BY neighbourhood_group, room_type"""


def listing_avg_price_by_borough_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per borough and room type over all rows."""
    return aggregates.grouped_means(listings(spark, data_dir), [BOROUGH, "room_type"],
                                    {"avg_price": "price"})


BOROUGH_RANKING_SQL = """
SELECT neighbourhood_group, count(*) AS total_listings, avg(price) AS average_price
FROM listing_rows WHERE neighbourhood_group IS NOT NULL GROUP BY neighbourhood_group
ORDER BY total_listings DESC, average_price ASC NULLS LAST, neighbourhood_group"""


def borough_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boroughs by listing count, then by mean price ascending."""
    return aggregates.rank_groups(listings(spark, data_dir), BOROUGH, "price")


POPULAR_BOROUGH_RANKING_SQL = CLEAN_SQL + """
SELECT neighbourhood_group, count(*) AS total_listings, avg(price) AS average_price
FROM clean WHERE price > 100 AND number_of_reviews > 10 GROUP BY neighbourhood_group
ORDER BY total_listings DESC, average_price ASC NULLS LAST, neighbourhood_group NULLS FIRST"""


def popular_borough_ranking(spark: SparkSession, data_dir: str,
                            output_path: str | None = None) -> DataFrame:
    """Rank boroughs by popular cleaned listings and their mean price; writes the ranking."""
    popular = cleaning.popular_listings(cleaned(spark, data_dir))
    ranking = aggregates.rank_groups(popular, BOROUGH, "price", drop_null_keys=False)
    csv_io.write_csv(ranking, output_path or scratch_path(spark, "popular_borough_ranking"))
    return ranking


BOROUGH_CATEGORY_MEANS_SQL = CLEAN_SQL + """
SELECT neighbourhood_group, price_category, avg(price) AS avg_price,
  avg(minimum_nights) AS avg_minimum_nights, avg(number_of_reviews) AS avg_number_of_reviews,
  avg(availability_365) AS avg_availability_365
FROM clean WHERE price > 100 AND number_of_reviews > 10
  AND neighbourhood_group IS NOT NULL AND price_category IS NOT NULL
GROUP BY neighbourhood_group, price_category"""


def borough_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of popular cleaned listings per borough and price category."""
    popular = cleaning.popular_listings(cleaned(spark, data_dir))
    return aggregates.grouped_means(
        popular, [BOROUGH, "price_category"],
        {"avg_price": "price", "avg_minimum_nights": "minimum_nights",
         "avg_number_of_reviews": "number_of_reviews", "avg_availability_365": "availability_365"},
        drop_null_keys=True)


LISTING_COLUMN_STATS_SQL = CLEAN_SQL + """
SELECT 'price' AS column_name, avg(price) AS mean, median(price::DOUBLE) AS median, stddev_samp(price) AS stddev FROM clean
UNION ALL SELECT 'minimum_nights', avg(minimum_nights), median(minimum_nights::DOUBLE), stddev_samp(minimum_nights) FROM clean
UNION ALL SELECT 'number_of_reviews', avg(number_of_reviews), median(number_of_reviews::DOUBLE), stddev_samp(number_of_reviews) FROM clean"""


def listing_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and sample deviation of price, minimum nights and review count."""
    return stats.column_stats(cleaned(spark, data_dir),
                              ["price", "minimum_nights", "number_of_reviews"])


# --- order, pages, samples ----------------------------------------------------------------

LISTING_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY price DESC NULLS LAST, number_of_reviews ASC NULLS LAST, id)
  AS position, * FROM listing_rows"""


def listing_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listings with their position by price descending, then reviews ascending."""
    order = [F.col("price").desc_nulls_last(), F.col("number_of_reviews").asc_nulls_last(),
             F.col("id").asc()]
    return topk.with_position(listings(spark, data_dir), order)


LISTING_PAGE_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY id) - 1 AS position, id, name, host_id, price,
  neighbourhood_group, room_type, number_of_reviews FROM listing_rows) WHERE position BETWEEN 0 AND 4"""


def listing_page(spark: SparkSession, data_dir: str, offset: int = 0, count: int = 5) -> DataFrame:
    """Listings at 0-based positions offset .. offset + count - 1 in id order."""
    cols = ["id", "name", "host_id", "price", BOROUGH, "room_type", "number_of_reviews"]
    page = topk.rows_at(listings(spark, data_dir).select(*cols), [F.col("id").asc()], offset, count)
    return page.select("position", *cols)


def listing_sample(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly n listings drawn at random without replacement (reproducible for a seed)."""
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return topk.sample_rows(listings(spark, data_dir), n, seed, position=place)


LISTING_TOP_PRICED_SQL = "SELECT * FROM listing_rows ORDER BY price DESC NULLS LAST, id LIMIT 10"


def listing_top_priced(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten most expensive listings with all columns."""
    return topk.top_rows(listings(spark, data_dir),
                         [F.col("price").desc_nulls_last(), F.col("id").asc()], n)


# --- profiling and keys -------------------------------------------------------------------

LISTING_KEY_VIOLATIONS_SQL = """
SELECT id, count(*) AS occurrences FROM listing_rows GROUP BY id HAVING count(*) > 1 OR id IS NULL"""


def listing_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids that are NULL or occur more than once, with their counts."""
    return quality.key_violations(listings(spark, data_dir), "id", "occurrences")


def _profile_sql(expr: str, where: str = "") -> str:
    parts = []
    for pos, field in enumerate(LISTING_SCHEMA.fields, start=1):
        missing = f"{field.name} IS NULL"
        if isinstance(field.dataType, T.DoubleType):
            missing += f" OR isnan({field.name})"
        parts.append(expr.format(pos=pos, name=field.name, type=field.dataType.simpleString(),
                                 missing=missing))
    return "SELECT * FROM (" + "\nUNION ALL ".join(parts) + ")" + where


LISTING_PROFILE_SQL = _profile_sql(
    "SELECT {pos}::INTEGER AS position, '{name}' AS column_name, '{type}' AS data_type, "
    "count(*) FILTER (WHERE NOT ({missing})) AS non_null_count, count(*) AS row_count "
    "FROM listing_rows")


def listing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's position, type name and non-missing count, with the row count."""
    return quality.profile_columns(listings(spark, data_dir))


LISTING_MISSING_COUNTS_SQL = _profile_sql(
    "SELECT '{name}' AS column_name, count(*) FILTER (WHERE {missing}) AS missing_count "
    "FROM listing_rows", " WHERE missing_count > 0")


def listing_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (NULL or NaN) values per column, for columns that have some."""
    return quality.missing_counts(listings(spark, data_dir))


# --- enrich, stage and their checks --------------------------------------------------------

ENRICH_SQL = """
WITH kept AS (SELECT * REPLACE (CASE WHEN regexp_full_match(trim(last_review, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(trim(last_review, ' '), '%Y-%m-%d')::DATE END AS last_review)
              FROM listing_rows WHERE price > 0),
filled AS (SELECT * REPLACE (coalesce(last_review, (SELECT min(last_review) FROM kept), DATE '1970-01-01') AS last_review,
                             coalesce(reviews_per_month, 0.0) AS reviews_per_month) FROM kept),
enriched AS (SELECT *, CASE WHEN price <= 100 THEN 'budget' WHEN price <= 300 THEN 'midrange' ELSE 'luxury' END AS price_range,
       CASE WHEN reviews_per_month > 0 THEN price / reviews_per_month ELSE 0.0 END AS price_per_review
     FROM filled WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
"""

LISTING_ENRICH_SQL = ENRICH_SQL + "SELECT * FROM enriched"


def listing_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """One file cleaned as the incremental job does, with price band and price per review."""
    return cleaning.enrich_listings(listings(spark, data_dir))


LISTING_BATCH_QUALITY_REPORT_SQL = ENRICH_SQL + """
SELECT check_name, expected, actual, actual = expected AS passed FROM (
  SELECT 'row_count' AS check_name, 48874::BIGINT AS expected, count(*)::BIGINT AS actual FROM enriched
  UNION ALL SELECT 'null_price', 0, count(*) FILTER (WHERE price IS NULL) FROM enriched
  UNION ALL SELECT 'null_minimum_nights', 0, count(*) FILTER (WHERE minimum_nights IS NULL) FROM enriched
  UNION ALL SELECT 'null_availability_365', 0, count(*) FILTER (WHERE availability_365 IS NULL) FROM enriched)"""


def listing_batch_quality_report(spark: SparkSession, data_dir: str,
                                 expected_count: int = 48874) -> DataFrame:
    """Row-count and NULL checks of an enriched batch; reports, never stops."""
    report = quality.quality_report(listing_enrich(spark, data_dir), expected_count)
    return report.select("check_name", "expected", "actual", "passed")


STAGE_SQL = """
WITH kept AS (SELECT * REPLACE (CASE WHEN regexp_full_match(trim(last_review, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(trim(last_review, ' '), '%Y-%m-%d')::DATE END AS last_review)
              FROM listing_rows WHERE price > 0),
staged AS (SELECT * REPLACE (coalesce(last_review, (SELECT min(last_review) FROM kept), DATE '1970-01-01') AS last_review,
                             round_even(coalesce(reviews_per_month, 0.0) * 100, 0) / 100 AS reviews_per_month)
           FROM kept WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
"""

LISTING_STAGE_TRANSFORM_SQL = STAGE_SQL + "SELECT * FROM staged"


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings staged for the daily load (see :func:`listing_stage_transform`)."""
    return cleaning.stage_listings(listings(spark, data_dir))


def listing_stage_transform(spark: SparkSession, data_dir: str,
                            output_path: str | None = None) -> DataFrame:
    """Stage the file for the daily load and write the staged rows as a CSV folder."""
    rows = staged(spark, data_dir)
    csv_io.write_csv(rows, output_path or scratch_path(spark, "listing_stage"))
    return rows


LISTING_QUALITY_GATE_SQL = STAGE_SQL + """
, checks AS (
  SELECT 1 AS step, 'row_count' AS check_name, count(*)::BIGINT AS expected, count(*)::BIGINT AS actual FROM staged
  UNION ALL SELECT 2, 'null_price', 0, count(*) FILTER (WHERE price IS NULL) FROM staged
  UNION ALL SELECT 3, 'null_minimum_nights', 0, count(*) FILTER (WHERE minimum_nights IS NULL) FROM staged
  UNION ALL SELECT 4, 'null_availability_365', 0, count(*) FILTER (WHERE availability_365 IS NULL) FROM staged)
SELECT step, check_name, expected, actual, actual = expected AS passed FROM checks
WHERE step <= coalesce((SELECT min(step) FROM checks WHERE actual <> expected), 4)"""


def listing_quality_gate(spark: SparkSession, data_dir: str,
                         expected_count: int | None = None,
                         raise_on_failure: bool = False) -> DataFrame:
    """Checks of a staged load, in order, up to and including the first failure.

    The rows are the report. With ``raise_on_failure`` a failed check then raises
    :class:`plinth.operators.quality.QualityGateError` (carrying the rows), as the full-refresh
    job does before it would publish.
    """
    report = quality.quality_report(staged(spark, data_dir), expected_count)
    rows = quality.stop_at_first_failure(report).select(
        F.col("step").cast(T.IntegerType()).alias("step"), "check_name", "expected", "actual",
        "passed")
    if raise_on_failure:
        quality.enforce(rows)
    return rows


# --- CSV round trip -----------------------------------------------------------------------

LISTING_CSV_EXPORT_SQL = "SELECT * FROM listing_rows"


def listing_csv_export(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the listings as a CSV folder (replacing any earlier one) and read it back."""
    path = output_path or scratch_path(spark, "listing_csv")
    csv_io.write_csv(listings(spark, data_dir).select(*LISTING_COLUMNS), path)
    return csv_io.read_csv(spark, path, LISTING_SCHEMA)


# --- grids and long format ----------------------------------------------------------------

def _grid_sql(cell: str, name_fmt: str, cols: list[str]) -> str:
    rooms = {"entire_home_apt": "Entire home/apt", "private_room": "Private room",
             "shared_room": "Shared room"}
    parts = []
    for col in cols:
        for label, room in rooms.items():
            parts.append(cell.format(room=room, col=col) + " AS " + name_fmt.format(label=label, col=col))
    return (CLEAN_SQL + "SELECT neighbourhood_group, " + ", ".join(parts)
            + " FROM clean WHERE neighbourhood_group IS NOT NULL GROUP BY neighbourhood_group")


BOROUGH_ROOM_PRICE_PIVOT_SQL = _grid_sql(
    "coalesce(avg(price) FILTER (WHERE room_type = '{room}'), 0.0)", "{label}", ["price"])


def borough_room_price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per borough by room type; empty cells are 0."""
    return reshape.pivot_grid(cleaned(spark, data_dir), BOROUGH, "room_type",
                              {"": F.avg("price")}, {"": 0.0}, reshape.STANDARD_ROOM_TYPES)


BOROUGH_ROOM_REVIEWS_PIVOT_SQL = _grid_sql(
    "coalesce(sum(number_of_reviews) FILTER (WHERE room_type = '{room}'), 0)::BIGINT", "{label}",
    ["number_of_reviews"])


def borough_room_reviews_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total reviews per borough by room type; empty cells are 0."""
    return reshape.pivot_grid(cleaned(spark, data_dir), BOROUGH, "room_type",
                              {"": F.sum("number_of_reviews").cast(T.LongType())}, {"": 0},
                              reshape.STANDARD_ROOM_TYPES)


BOROUGH_ROOM_AVAILABILITY_PIVOT_SQL = (
    CLEAN_SQL + "SELECT neighbourhood_group, " + ", ".join(
        f"avg(availability_365) FILTER (WHERE room_type = '{room}') AS {label}_mean, "
        f"stddev_samp(availability_365) FILTER (WHERE room_type = '{room}') AS {label}_std"
        for label, room in [("entire_home_apt", "Entire home/apt"), ("private_room", "Private room"),
                            ("shared_room", "Shared room")])
    + " FROM clean WHERE neighbourhood_group IS NOT NULL GROUP BY neighbourhood_group")


def borough_room_availability_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of availability per borough by room type; empty cells NULL."""
    avail = F.col("availability_365").cast(T.DoubleType())
    return reshape.pivot_grid(cleaned(spark, data_dir), BOROUGH, "room_type",
                              {"_mean": F.avg(avail), "_std": F.stddev_samp(avail)}, None,
                              reshape.STANDARD_ROOM_TYPES)


LISTING_METRICS_MELT_SQL = CLEAN_SQL + """
SELECT neighbourhood_group, room_type, 'price' AS metrics, price AS value FROM clean
UNION ALL SELECT neighbourhood_group, room_type, 'minimum_nights', minimum_nights FROM clean"""


def listing_metrics_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and minimum nights as long (metrics, value) rows keyed by borough and room type."""
    return reshape.melt(cleaned(spark, data_dir), [BOROUGH, "room_type"],
                        ["price", "minimum_nights"], "metrics", "value")


# --- monthly series -----------------------------------------------------------------------

_MONTHLY_SQL = CLEAN_SQL + """
, dated AS (SELECT *, last_day(CASE WHEN regexp_full_match(trim(last_review, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
               THEN try_strptime(trim(last_review, ' '), '%Y-%m-%d')::DATE END) AS month_end FROM clean),
dated_bounds AS (SELECT date_trunc('month', min(month_end)) AS lo, date_trunc('month', max(month_end)) AS hi
                 FROM dated WHERE month_end IS NOT NULL),
months AS (SELECT last_day(m::DATE) AS last_review FROM dated_bounds,
           generate_series(lo, hi, INTERVAL 1 MONTH) AS t(m))
SELECT m.last_review, {cols} FROM months m LEFT JOIN dated d ON d.month_end = m.last_review
GROUP BY m.last_review"""

MONTHLY_REVIEW_TOTALS_SQL = _MONTHLY_SQL.format(
    cols="coalesce(sum(d.number_of_reviews), 0)::BIGINT AS number_of_reviews, avg(d.price) AS price")
MONTHLY_REVIEW_MEANS_SQL = _MONTHLY_SQL.format(
    cols="avg(d.number_of_reviews) AS number_of_reviews, avg(d.price) AS price")


def _dated_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.to_date_column(cleaned(spark, data_dir), "last_review")


def monthly_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month (labelled by its last day): total reviews and mean price; empty months 0/NULL."""
    return reshape.monthly_series(
        _dated_clean(spark, data_dir), "last_review",
        {"number_of_reviews": F.sum("number_of_reviews").cast(T.LongType()),
         "price": F.avg("price")}, {"number_of_reviews": 0})


def monthly_review_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: mean reviews and mean price; empty months NULL. Years are not pooled."""
    return reshape.monthly_series(
        _dated_clean(spark, data_dir), "last_review",
        {"number_of_reviews": F.avg("number_of_reviews"), "price": F.avg("price")})


# --- chart statistics ---------------------------------------------------------------------

BOROUGH_ROLLING_REVIEWS_SQL = CLEAN_SQL + """
, dated AS (SELECT neighbourhood_group, id, CASE WHEN regexp_full_match(trim(last_review, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN try_strptime(trim(last_review, ' '), '%Y-%m-%d')::DATE END AS last_review, number_of_reviews FROM clean)
SELECT neighbourhood_group, id, last_review, number_of_reviews,
  avg(number_of_reviews) OVER (PARTITION BY neighbourhood_group ORDER BY last_review, id
                               ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM dated WHERE last_review IS NOT NULL AND number_of_reviews IS NOT NULL"""


def borough_rolling_reviews(spark: SparkSession, data_dir: str, window_rows: int = 30) -> DataFrame:
    """Per borough in review-date order, the mean review count over the last 30 listings."""
    dated = (_dated_clean(spark, data_dir)
             .filter(F.col("last_review").isNotNull() & F.col("number_of_reviews").isNotNull())
             .select(BOROUGH, "id", "last_review", "number_of_reviews"))
    return windows.group_rolling_mean(dated, [BOROUGH],
                                      [F.col("last_review").asc(), F.col("id").asc()],
                                      "number_of_reviews", window_rows, "rolling_avg")


BOROUGH_REVIEW_STACK_OFFSETS_SQL = CLEAN_SQL + """
, pairs AS (SELECT b.neighbourhood_group, r.room_type FROM
   (SELECT DISTINCT neighbourhood_group FROM clean WHERE neighbourhood_group IS NOT NULL) b,
   (SELECT DISTINCT room_type FROM clean WHERE room_type IS NOT NULL) r),
totals AS (SELECT p.neighbourhood_group, p.room_type, coalesce(sum(c.number_of_reviews), 0)::BIGINT AS reviews
   FROM pairs p LEFT JOIN clean c ON c.neighbourhood_group = p.neighbourhood_group AND c.room_type = p.room_type
   GROUP BY p.neighbourhood_group, p.room_type)
SELECT neighbourhood_group, room_type, reviews,
  coalesce(sum(reviews) OVER (PARTITION BY neighbourhood_group ORDER BY room_type COLLATE "C"
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS stack_offset FROM totals"""


def borough_review_stack_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and room type: review total and the totals of earlier room types."""
    clean = cleaned(spark, data_dir)
    rows = clean.filter(F.col(BOROUGH).isNotNull() & F.col("room_type").isNotNull())
    totals = rows.groupBy(BOROUGH, "room_type").agg(
        F.sum("number_of_reviews").cast(T.LongType()).alias("__sum"))
    rooms = (clean.filter(F.col("room_type").isNotNull()).select("room_type").distinct()
             .agg(F.collect_list("room_type")).scalar())
    grid = (clean.filter(F.col(BOROUGH).isNotNull()).select(BOROUGH).distinct()
            .select(BOROUGH, F.explode(rooms).alias("room_type")))
    filled = (grid.join(totals, [BOROUGH, "room_type"], "left")
              .select(BOROUGH, "room_type",
                      F.coalesce(F.col("__sum"), F.lit(0)).cast(T.LongType()).alias("reviews")))
    return windows.stack_offsets(filled, BOROUGH, "room_type", "reviews")


BOROUGH_PRICE_BOX_STATS_SQL = CLEAN_SQL + """
, q AS (SELECT neighbourhood_group, count(*) AS n, quantile_cont(price::DOUBLE, 0.25) AS q1,
          quantile_cont(price::DOUBLE, 0.5) AS median, quantile_cont(price::DOUBLE, 0.75) AS q3
        FROM clean WHERE price IS NOT NULL AND neighbourhood_group IS NOT NULL GROUP BY 1)
SELECT q.neighbourhood_group, n, q1, median, q3,
  least(min(c.price) FILTER (WHERE c.price >= q1 - 1.5 * (q3 - q1)), q1)::DOUBLE AS whisker_low,
  greatest(max(c.price) FILTER (WHERE c.price <= q3 + 1.5 * (q3 - q1)), q3)::DOUBLE AS whisker_high
FROM q JOIN clean c ON c.neighbourhood_group = q.neighbourhood_group AND c.price IS NOT NULL
GROUP BY q.neighbourhood_group, n, q1, median, q3"""


def borough_price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of price per borough."""
    return stats.box_stats(cleaned(spark, data_dir), BOROUGH, "price")


BOROUGH_PRICE_OUTLIERS_SQL = BOROUGH_PRICE_BOX_STATS_SQL.replace(
    "SELECT q.neighbourhood_group, n, q1", ", box AS (SELECT q.neighbourhood_group, n, q1", 1) + """)
SELECT c.neighbourhood_group, c.id, c.price FROM clean c JOIN box b ON b.neighbourhood_group = c.neighbourhood_group
WHERE c.price < b.whisker_low OR c.price > b.whisker_high"""


def borough_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings priced beyond their borough's box-plot whiskers."""
    return stats.box_outliers(cleaned(spark, data_dir), BOROUGH, "price", [BOROUGH, "id", "price"])


def borough_price_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per borough, with bounded memory per group."""
    return stats.approx_quartiles(cleaned(spark, data_dir), BOROUGH, "price")


ROOM_TYPE_REVIEW_REGRESSION_SQL = CLEAN_SQL + """
SELECT room_type, count(*) AS n,
  CASE WHEN min(price) = max(price) THEN 0.0 ELSE regr_slope(number_of_reviews, price) END AS slope,
  CASE WHEN min(price) = max(price) THEN avg(number_of_reviews) ELSE regr_intercept(number_of_reviews, price) END AS intercept
FROM clean WHERE price IS NOT NULL AND number_of_reviews IS NOT NULL GROUP BY room_type HAVING count(*) >= 2"""


def _fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.grouped_regression(cleaned(spark, data_dir), "room_type", "price",
                                    "number_of_reviews")


def room_type_review_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room type, least squares of review count on price."""
    return _fit(spark, data_dir).select("room_type", "n", "slope", "intercept")


ROOM_TYPE_TREND_LINE_SQL = CLEAN_SQL + """
, fit AS (SELECT room_type, min(price)::DOUBLE AS lo, max(price)::DOUBLE AS hi,
  CASE WHEN min(price) = max(price) THEN 0.0 ELSE regr_slope(number_of_reviews, price) END AS slope,
  CASE WHEN min(price) = max(price) THEN avg(number_of_reviews) ELSE regr_intercept(number_of_reviews, price) END AS intercept
  FROM clean WHERE price IS NOT NULL AND number_of_reviews IS NOT NULL GROUP BY room_type HAVING count(*) >= 2)
SELECT room_type, k::INTEGER AS k, lo + k * (hi - lo) / 99 AS price, intercept + slope * (lo + k * (hi - lo) / 99) AS predicted_reviews
FROM fit, range(100) AS t(k)"""


def room_type_trend_line(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Per room type, the fitted review count at 100 evenly spaced prices."""
    return stats.trend_line(_fit(spark, data_dir), "room_type", points)


BOROUGH_PRICE_AVAILABILITY_GRID_SQL = CLEAN_SQL + """
, m AS (SELECT neighbourhood_group, avg(price) AS p, avg(availability_365) AS a FROM clean
        WHERE neighbourhood_group IS NOT NULL GROUP BY 1)
SELECT x.neighbourhood_group AS price_group, y.neighbourhood_group AS availability_group, x.p * y.a AS intensity
FROM m x, m y"""


def borough_price_availability_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered borough pair: mean price of one times mean availability of the other."""
    means = (cleaned(spark, data_dir).filter(F.col(BOROUGH).isNotNull()).groupBy(BOROUGH)
             .agg(F.avg("price").alias("p"), F.avg("availability_365").alias("a")))
    pairs = ordered_pairs(means, "x", "y")
    return pairs.select(F.col(f"x.{BOROUGH}").alias("price_group"),
                        F.col(f"y.{BOROUGH}").alias("availability_group"),
                        (F.col("x.p") * F.col("y.a")).alias("intensity"))


def listing_comparable_prices(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Price guide for hosts: the median price of the ``n`` nearest listings of the same room type."""
    return nearest.comparable_prices(read_table(spark, data_dir, "listing_rows"), n)
