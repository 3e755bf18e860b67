"""The gated full refresh on small exports built here, and the multi-dataset report jobs."""

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from plinth.plans import listings as L
from plinth.plans import reports as RP
from plinth.sources.tables import LISTING_SCHEMA
from tests.oracle import assert_same_rows


def _export(spark, rows):
    # Made-up listings rows; a name with a comma, quotes and a line break on purpose.
    base = dict(name="Flat, \"quiet\"\nnear park", host_id=7, host_name="Ann",
                neighbourhood_group="Eastbrook", neighbourhood="Oak", latitude=40.123456,
                longitude=-73.987654, room_type="Private room", price=120, minimum_nights=2,
                number_of_reviews=4, last_review="2019-05-01", reviews_per_month=0.125,
                calculated_host_listings_count=1, availability_365=30)
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in LISTING_SCHEMA.fields) for r in full],
                                 LISTING_SCHEMA)


def _published_by_model(data_dir):
    """The staged rows of the latest export that passes every rule, computed day by day in DuckDB."""
    exports = "read_parquet('" + os.path.join(data_dir, "listing_exports.parquet") + "')"
    days = [r[0] for r in duckdb.sql(f"SELECT DISTINCT export_date FROM {exports} ORDER BY 1").fetchall()]
    published = []
    for day in days:
        con = duckdb.connect()
        con.execute(f"CREATE VIEW listing_rows AS SELECT * EXCLUDE (export_date) FROM {exports} WHERE export_date = '{day}'")
        rows = con.execute(L.LISTING_STAGE_TRANSFORM_SQL).fetchall()
        names = [d[0] for d in con.description]
        ids = [r[names.index("id")] for r in rows]
        gated = [names.index(c) for c in ("price", "minimum_nights", "availability_365")]
        if (con.execute("SELECT count(*) FROM listing_rows").fetchone()[0] > 1 and len(ids) == len(set(ids))
                and all(r[i] is not None for r in rows for i in gated)):
            published = sorted((r[names.index("id")], r[names.index("name")], r[names.index("price")]) for r in rows)
    return published


def test_trend_report_returns_the_written_monthly_series(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same_rows(RP.listing_trend_report(spark, data_dir), data_dir,
                     L.MONTHLY_REVIEW_TOTALS_SQL)


def test_chart_statistics_writes_every_chart_dataset(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="charts-")
    result = {r["chart"]: r["row_count"]
              for r in RP.listing_chart_statistics(spark, data_dir, out).collect()}
    assert set(result) == set(RP.CHARTS)
    assert result["reviews_vs_price_trend"] == 100 * result["reviews_vs_price_fit"]
    assert result["price_availability_grid"] == result["availability_by_room_type"] ** 2
    assert all(v > 0 for v in result.values())
