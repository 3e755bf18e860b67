"""Listings jobs against their reference SQL on the small and the odd data folders."""

import os

import pytest

from plinth.plans import listings as L
from tests.oracle import assert_same_rows

CASES = {
    "listing_popular": (L.listing_popular, L.LISTING_POPULAR_SQL),
    "listing_invalid_prices": (L.listing_invalid_prices, L.LISTING_INVALID_PRICES_SQL),
    "listing_availability_status": (L.listing_availability_status, L.LISTING_AVAILABILITY_STATUS_SQL),
    "listing_borough_counts": (L.listing_borough_counts, L.LISTING_BOROUGH_COUNTS_SQL),
    "listing_avg_price_by_borough_room": (L.listing_avg_price_by_borough_room,
                                          L.LISTING_AVG_PRICE_BY_BOROUGH_ROOM_SQL),
    "borough_ranking": (L.borough_ranking, L.BOROUGH_RANKING_SQL),
    "popular_borough_ranking": (L.popular_borough_ranking, L.POPULAR_BOROUGH_RANKING_SQL),
    "borough_category_means": (L.borough_category_means, L.BOROUGH_CATEGORY_MEANS_SQL),
    "listing_column_stats": (L.listing_column_stats, L.LISTING_COLUMN_STATS_SQL),
    "listing_sorted": (L.listing_sorted, L.LISTING_SORTED_SQL),
    "listing_page": (L.listing_page, L.LISTING_PAGE_SQL),
    "listing_top_priced": (L.listing_top_priced, L.LISTING_TOP_PRICED_SQL),
    "listing_key_violations": (L.listing_key_violations, L.LISTING_KEY_VIOLATIONS_SQL),
    "listing_profile": (L.listing_profile, L.LISTING_PROFILE_SQL),
    "listing_missing_counts": (L.listing_missing_counts, L.LISTING_MISSING_COUNTS_SQL),
    "listing_enrich": (L.listing_enrich, L.LISTING_ENRICH_SQL),
    "listing_batch_quality_report": (L.listing_batch_quality_report,
                                     L.LISTING_BATCH_QUALITY_REPORT_SQL),
    "listing_stage_transform": (L.listing_stage_transform, L.LISTING_STAGE_TRANSFORM_SQL),
    "listing_quality_gate": (L.listing_quality_gate, L.LISTING_QUALITY_GATE_SQL),
    "listing_csv_export": (L.listing_csv_export, L.LISTING_CSV_EXPORT_SQL),
    "listing_clean": (L.listing_clean, L.LISTING_CLEAN_SQL),
    "borough_room_price_pivot": (L.borough_room_price_pivot, L.BOROUGH_ROOM_PRICE_PIVOT_SQL),
    "borough_room_reviews_pivot": (L.borough_room_reviews_pivot, L.BOROUGH_ROOM_REVIEWS_PIVOT_SQL),
    "borough_room_availability_pivot": (L.borough_room_availability_pivot,
                                        L.BOROUGH_ROOM_AVAILABILITY_PIVOT_SQL),
    "listing_metrics_melt": (L.listing_metrics_melt, L.LISTING_METRICS_MELT_SQL),
    "monthly_review_totals": (L.monthly_review_totals, L.MONTHLY_REVIEW_TOTALS_SQL),
    "monthly_review_means": (L.monthly_review_means, L.MONTHLY_REVIEW_MEANS_SQL),
    "borough_rolling_reviews": (L.borough_rolling_reviews, L.BOROUGH_ROLLING_REVIEWS_SQL),
    "borough_review_stack_offsets": (L.borough_review_stack_offsets,
                                     L.BOROUGH_REVIEW_STACK_OFFSETS_SQL),
    "borough_price_box_stats": (L.borough_price_box_stats, L.BOROUGH_PRICE_BOX_STATS_SQL),
    "borough_price_outliers": (L.borough_price_outliers, L.BOROUGH_PRICE_OUTLIERS_SQL),
    "room_type_review_regression": (L.room_type_review_regression,
                                    L.ROOM_TYPE_REVIEW_REGRESSION_SQL),
    "room_type_trend_line": (L.room_type_trend_line, L.ROOM_TYPE_TREND_LINE_SQL),
    "borough_price_availability_grid": (L.borough_price_availability_grid,
                                        L.BOROUGH_PRICE_AVAILABILITY_GRID_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    fn, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(fn(spark, data_dir), data_dir, sql)
