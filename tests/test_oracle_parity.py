"""Every query with expected-result SQL returns the same rows as DuckDB over the same tables."""

import pytest

from conveyance import queries as q
from conveyance.operators import analytics, marts, staging
from tests.helpers import assert_matches_sql

# (query, expected-result SQL, whether row order is part of the answer)
CASES = {
    "stage_sales": (q.stage_sales, staging.STAGE_SALES_SQL, False),
    "stage_rates": (q.stage_rates, staging.STAGE_RATES_SQL, False),
    "decode_codes": (q.decode_codes, staging.DECODE_CODES_SQL, False),
    "clean_text": (q.clean_text, staging.CLEAN_TEXT_SQL, False),
    "coerce_numeric": (q.coerce_numeric, staging.COERCE_NUMERIC_SQL, False),
    "surrogate_keys": (q.surrogate_keys, staging.SURROGATE_KEYS_SQL, False),
    "property_key": (q.property_key, staging.PROPERTY_KEY_SQL, False),
    "drop_incomplete": (q.drop_incomplete, staging.DROP_INCOMPLETE_SQL, False),
    "filter_not_null": (q.filter_not_null, analytics.FILTER_NOT_NULL_SQL, False),
    "filter_ilike": (q.filter_ilike, analytics.FILTER_ILIKE_SQL, False),
    "filter_year": (q.filter_year, analytics.FILTER_YEAR_SQL, False),
    "filter_optional_equals": (q.filter_optional_equals, analytics.FILTER_OPTIONAL_EQUALS_SQL, False),
    "build_dim_location": (q.build_dim_location, marts.BUILD_DIM_LOCATION_SQL, False),
    "location_per_postcode": (q.location_per_postcode, marts.LOCATION_PER_POSTCODE_SQL, False),
    "latest_per_property": (q.latest_per_property, marts.LATEST_PER_PROPERTY_SQL, False),
    "build_fct_transactions": (q.build_fct_transactions, marts.BUILD_FCT_TRANSACTIONS_SQL, False),
    "asof_rate": (q.asof_rate, marts.ASOF_RATE_SQL, False),
    "join_location": (q.join_location, marts.JOIN_LOCATION_SQL, False),
    "join_property": (q.join_property, marts.JOIN_PROPERTY_SQL, False),
    "date_dimension": (q.date_dimension, marts.DATE_DIMENSION_SQL, False),
    "market_slice": (q.market_slice, marts.MARKET_SLICE_SQL, False),
    "market_kpis": (q.market_kpis, analytics.MARKET_KPIS_SQL, False),
    "monthly_median": (q.monthly_median, analytics.MONTHLY_MEDIAN_SQL, True),
    "type_distribution": (q.type_distribution, analytics.TYPE_DISTRIBUTION_SQL, True),
    "town_performance": (q.town_performance, analytics.TOWN_PERFORMANCE_SQL, False),
    "top_towns": (q.top_towns, analytics.TOP_TOWNS_SQL, True),
    "preview_rows": (q.preview_rows, analytics.PREVIEW_ROWS_SQL, True),
    "county_list": (q.county_list, analytics.COUNTY_LIST_SQL, True),
    "median_price_query": (q.median_price_query, analytics.MEDIAN_PRICE_QUERY_SQL, False),
    "county_year_medians": (q.county_year_medians, analytics.COUNTY_YEAR_MEDIANS_SQL, False),
    "sales_by_rate_regime": (q.sales_by_rate_regime, analytics.SALES_BY_RATE_REGIME_SQL, False),
    "monthly_median_with_index": (q.monthly_median_with_index,
                                  analytics.MONTHLY_MEDIAN_WITH_INDEX_SQL, True),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, data_root, folder, name):
    fn, sql, ordered = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(fn(spark, data_dir), data_dir, sql, ordered)
