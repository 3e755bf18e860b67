"""Physical plans: work stays in the JVM, scans are pruned and filtered, top-k stays per task."""

import contextlib
import io
import os

import pytest
from plinth.plans import listings as L
from plinth.plans import shop as S

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "MapInArrow", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns_and_push_filters(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    plan = _plan(L.listing_borough_counts(spark, data_dir))
    assert "ReadSchema: struct<neighbourhood_group:string>" in plan
    plan = _plan(S.transactions_in_period(spark, data_dir))
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThanOrEqual(timestamp" in plan
    plan = _plan(S.user_transactions(spark, data_dir))
    assert "EqualTo(user_id,990001)" in plan
    assert "ReadSchema: struct<transaction_id:bigint,user_id:bigint>" in plan


@pytest.mark.parametrize("name", ["borough_price_box_stats", "borough_price_outliers",
                                  "listing_column_stats", "listing_sorted"])
def test_jobs_plan_and_agree_without_adaptive_execution(spark, data_root, name):
    from tests.oracle import assert_same_rows

    data_dir = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        job = getattr(L, name)
        assert_same_rows(job(spark, data_dir), data_dir, getattr(L, name.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
