"""Every job that has reference SQL returns the same rows as the SQL, on the small extract
and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from martkit.plans import (baskets, clean, compare, erasure, extract, feed, reports, sales,
                           star, sync)
from martkit.streaming import jobs as stream_jobs
from martkit.streaming import live_totals

from .conftest import assert_same_rows, duck_for, sf_dir

CASES = {
    "clean_and_split": (sales.clean_and_split, clean.CLEANED_SPLIT_SQL),
    "profile_shape": (sales.profile_shape, sales.PROFILE_SHAPE_SQL),
    "build_lookup_dims": (sales.build_lookup_dims, sales.LOOKUP_DIMS_SQL),
    "build_customer_dim": (sales.build_customer_dim, sales.CUSTOMER_DIM_SQL),
    "build_location_dim": (sales.build_location_dim, sales.LOCATION_DIM_SQL),
    "build_product_dim": (sales.build_product_dim, sales.PRODUCT_DIM_SQL),
    "build_order_facts": (sales.build_order_facts, sales.ORDER_FACTS_SQL),
    "load_snowflake": (sales.load_snowflake, sales.LOAD_COUNTS_SQL),
    "rebuild_wide_table": (sales.rebuild_wide_table, sales.WIDE_REBUILT_SQL),
    "sales_by_market_month": (sales.sales_by_market_month, sales.SALES_BY_MARKET_MONTH_SQL),
    "top_products_by_profit": (sales.top_products_by_profit, sales.TOP_PRODUCTS_BY_PROFIT_SQL),
    "profile_missing": (extract.profile_missing, extract.MISSING_COUNTS_SQL),
    "missing_token_report": (extract.missing_token_report, extract.TOKEN_COUNTS_SQL),
    "profile_distinct": (extract.profile_distinct, extract.DISTINCT_COUNTS_SQL),
    "first_row_per_key": (extract.first_row_per_key, extract.FIRST_ROW_PER_CUSTOMER_SQL),
    "distinct_values": (extract.distinct_values, extract.LOCATION_TUPLES_SQL),
    "surrogate_keys": (extract.surrogate_keys, extract.ORDER_NUMBER_IDS_SQL),
    "sample_exact": (extract.sample_exact, extract.EXACT_SAMPLE_SQL),
    "sample_complement": (extract.sample_complement, extract.SAMPLE_COMPLEMENT_SQL),
    "truncation_collisions": (extract.truncation_collisions, extract.TRUNCATION_COLLISIONS_SQL),
    "check_unique": (extract.check_unique, extract.DUPLICATE_LINE_KEYS_SQL),
    "check_not_null": (extract.check_not_null, extract.NOT_NULL_VIOLATIONS_SQL),
    "check_max_length": (extract.check_max_length, extract.LENGTH_VIOLATIONS_SQL),
    "check_schema": (extract.check_schema, extract.SOURCE_COLUMNS_CHECK_SQL),
    "check_foreign_keys": (extract.check_foreign_keys, extract.ORPHAN_CHANGES_SQL),
    "head_rows": (extract.head_rows, extract.HEAD_ROWS_SQL),
    "filter_equals": (extract.filter_equals, extract.HOT_CUSTOMER_US_SQL),
    "drop_missing": (extract.drop_missing, extract.NAMED_LINES_SQL),
    "cast_measures": (extract.cast_measures, extract.STORED_MEASURES_SQL),
    "truncate_text": (extract.truncate_text_job, extract.CUT_NAMES_SQL),
    "timestamp_to_date": (extract.timestamp_to_date_job, extract.RAW_DATES_SQL),
    "standardize_values": (extract.standardize_values, extract.COUNTRY_STANDARDS_SQL),
    "repeated_lines": (extract.repeated_lines, extract.REPEATED_LINES_SQL),
    "customer_market_conflicts": (reports.customer_market_conflicts,
                                  reports.CUSTOMER_CONFLICTS_SQL),
    "product_subcategory_conflicts": (reports.product_subcategory_conflicts,
                                      reports.PRODUCT_CONFLICTS_SQL),
    "ship_before_order_lines": (reports.ship_before_order_lines, reports.SHIPPED_EARLY_SQL),
    "split_balance_report": (reports.split_balance_report, reports.SPLIT_BALANCE_SQL),
    "sort_rows": (reports.sort_rows, reports.SORTED_POSITIONS_SQL),
    "first_row_wins_losses": (reports.first_row_wins_losses, reports.FIRST_ROW_LOSSES_SQL),
    "quarantine_bad_rows": (reports.quarantine_bad_rows, reports.QUARANTINED_ROWS_SQL),
    "holdout_coverage": (reports.holdout_coverage, reports.HOLDOUT_COVERAGE_SQL),
    "feed_late_lines": (feed.feed_late_lines, feed.FEED_LATE_LINES_SQL),
    "feed_merge_extract": (feed.feed_merge_extract, feed.MERGED_EXTRACT_SQL),
    "feed_stream_upsert": (stream_jobs.feed_stream_upsert, feed.MERGED_EXTRACT_SQL),
    "derive_changes": (compare.derive_changes, compare.DERIVED_CHANGES_SQL),
    "reconcile_ranges": (compare.reconcile_ranges, compare.CHANGED_RANGES_SQL),
    "erase_customer": (erasure.erase_customer, erasure.ERASED_ROWS_SQL),
    "products_bought_together": (baskets.products_bought_together, baskets.PRODUCT_PAIRS_SQL),
    "load_star": (star.load_star, star.STAR_LINES_SQL),
    "fill_missing": (compare.fill_missing, compare.FILLED_VALUES_SQL),
    "sync_model": (sync.sync_model, sync.SYNCED_FACTS_SQL),
    "live_sales_totals": (stream_jobs.live_sales_totals, live_totals.LIVE_TOTALS_SQL),
    "feed_dedupe_changes": (stream_jobs.feed_dedupe_changes, feed.DISTINCT_CHANGES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    src = sf_dir(folder)
    got = job(spark, src)
    expected = duck_for(src).sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in expected.columns]
    assert_same_rows(got.collect(), expected.fetchall())
