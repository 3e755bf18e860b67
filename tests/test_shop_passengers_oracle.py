"""Transaction and passenger jobs against their reference SQL."""

import os

import pytest

from plinth.plans import passengers as P
from plinth.plans import shop as S
from tests.oracle import assert_same_rows

CASES = {
    "total_revenue": (S.total_revenue, S.TOTAL_REVENUE_SQL),
    "unique_users": (S.unique_users, S.UNIQUE_USERS_SQL),
    "transactions_per_user": (S.transactions_per_user, S.TRANSACTIONS_PER_USER_SQL),
    "revenue_period_compare": (S.revenue_period_compare, S.REVENUE_PERIOD_COMPARE_SQL),
    "most_purchased_product": (S.most_purchased_product, S.MOST_PURCHASED_PRODUCT_SQL),
    "top_products_by_revenue": (S.top_products_by_revenue, S.TOP_PRODUCTS_BY_REVENUE_SQL),
    "user_transactions": (S.user_transactions, S.USER_TRANSACTIONS_SQL),
    "transactions_in_period": (S.transactions_in_period, S.TRANSACTIONS_IN_PERIOD_SQL),
    "positive_quantity_transactions": (S.positive_quantity_transactions,
                                       S.POSITIVE_QUANTITY_TRANSACTIONS_SQL),
    "increased_prices": (S.increased_prices, S.INCREASED_PRICES_SQL),
    "truncated_prices": (S.truncated_prices, S.TRUNCATED_PRICES_SQL),
    "passenger_prepare": (P.passenger_prepare, P.PASSENGER_PREPARE_SQL),
    "survival_by_age_group": (P.survival_by_age_group, P.SURVIVAL_BY_AGE_GROUP_SQL),
    "survival_by_class_sex": (P.survival_by_class_sex, P.SURVIVAL_BY_CLASS_SEX_SQL),
    "fare_vs_survival": (P.fare_vs_survival, P.FARE_VS_SURVIVAL_SQL),
    "passenger_facet_filter": (P.passenger_facet_filter, P.PASSENGER_FACET_FILTER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    fn, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(fn(spark, data_dir), data_dir, sql)
