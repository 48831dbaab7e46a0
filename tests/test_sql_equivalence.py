"""Every query that plain SQL can state returns the same rows as its SQL.

Each query runs on Spark; its SQL runs in DuckDB over the same Parquet
tables. Rows are compared as multisets (sorted output is checked separately
for order), on the regular scale folder and on the folder of odd rows.
"""

from __future__ import annotations

import pytest

from helpers import as_bag, duckdb_rows
from martwright import jobs
from martwright.operators import cleaning, columns
from martwright.plans import combined_trips, customers, fleet, pipelines, shop, shop_planning, trip_lookups, trip_marts, trip_quality, zone_planning
from martwright.sources import trip_files

HOST = "mailhub.test"

CASES = {
    "trips_in_progress": (jobs.trips_in_progress, {}, fleet.TRIPS_IN_PROGRESS_SQL),
    "allocate_stock": (jobs.allocate_stock, {}, shop_planning.ALLOCATE_STOCK_SQL),
    "customer_retention": (jobs.customer_retention, {}, shop_planning.CUSTOMER_RETENTION_SQL),
    "complaint_words": (jobs.complaint_words, {}, shop_planning.COMPLAINT_WORDS_SQL),
    "order_count": (jobs.order_count, {}, shop.ORDER_COUNT_SQL),
    "total_sales": (jobs.total_sales, {}, shop.TOTAL_SALES_SQL),
    "top_discounted_products": (jobs.top_discounted_products, {}, shop.TOP_DISCOUNTED_PRODUCTS_SQL),
    "category_sales": (jobs.category_sales, {}, shop.CATEGORY_SALES_SQL),
    "top_rated_product_orders": (jobs.top_rated_product_orders, {}, shop.TOP_RATED_PRODUCT_ORDERS_SQL),
    "low_rated_reviews": (jobs.low_rated_reviews, {}, shop.LOW_RATED_REVIEWS_SQL),
    "low_rated_reviews_no_fan_out": (jobs.low_rated_reviews_no_fan_out, {}, shop.LOW_RATED_REVIEWS_NO_FAN_OUT_SQL),
    "distinct_user_sources": (jobs.distinct_user_sources, {}, shop.DISTINCT_USER_SOURCES_SQL),
    "users_by_email_match": (jobs.users_by_email_match, {"needle": HOST}, shop.USERS_BY_EMAIL_MATCH_SQL.format(needle=HOST)),
    "users_by_email_domain": (jobs.users_by_email_domain, {"domain": HOST}, shop.USERS_BY_EMAIL_DOMAIN_SQL.format(domain=HOST)),
    "products_in_price_range": (jobs.products_in_price_range, {}, shop.PRODUCTS_IN_PRICE_RANGE_SQL),
    "users_born_after": (jobs.users_born_after, {}, shop.USERS_BORN_AFTER_SQL),
    "duplicate_titles": (jobs.duplicate_titles, {}, shop.DUPLICATE_TITLES_SQL),
    "product_sales": (jobs.product_sales, {}, shop.PRODUCT_SALES_SQL),
    "top_products_by_revenue": (jobs.top_products_by_revenue, {}, shop.TOP_PRODUCTS_BY_REVENUE_SQL),
    "reviews_per_product": (jobs.reviews_per_product, {}, shop.REVIEWS_PER_PRODUCT_SQL),
    "orders_without_product": (jobs.orders_without_product, {}, shop.ORDERS_WITHOUT_PRODUCT_SQL),
    "vendor_tip_stats": (jobs.vendor_tip_stats, {}, trip_marts.VENDOR_TIP_STATS_SQL),
    "vendor_top_payment_type": (jobs.vendor_top_payment_type, {}, trip_marts.VENDOR_TOP_PAYMENT_TYPE_SQL),
    "vendor_payment_type_counts": (jobs.vendor_payment_type_counts, {}, trip_marts.VENDOR_PAYMENT_TYPE_COUNTS_SQL),
    "weekday_quietest_hour": (jobs.weekday_quietest_hour, {}, trip_marts.WEEKDAY_QUIETEST_HOUR_SQL),
    "weekday_peak_hour": (jobs.weekday_peak_hour, {}, trip_marts.WEEKDAY_PEAK_HOUR_SQL),
    "weekday_hour_trip_counts": (jobs.weekday_hour_trip_counts, {}, trip_marts.WEEKDAY_HOUR_TRIP_COUNTS_SQL),
    "run_vendor_tip_stats": (jobs.run_vendor_tip_stats, {}, trip_marts.RUN_VENDOR_TIP_STATS_SQL),
    "export_csv": (jobs.export_csv, {}, trip_marts.VENDOR_TIP_STATS_SQL),
    "replace_view": (jobs.replace_view, {}, shop.USERS_BORN_AFTER_SQL),
    "build_marts": (jobs.build_marts, {}, pipelines.BUILD_MARTS_SQL),
    "trips_by_pickup_window": (jobs.trips_by_pickup_window, {}, trip_lookups.TRIPS_BY_PICKUP_WINDOW_SQL),
    "trips_by_pickup_location": (jobs.trips_by_pickup_location, {}, trip_lookups.TRIPS_BY_PICKUP_LOCATION_SQL),
    "trips_by_payment_type": (jobs.trips_by_payment_type, {}, trip_lookups.TRIPS_BY_PAYMENT_TYPE_SQL),
    "trips_in_run": (jobs.trips_in_run, {}, trip_lookups.TRIPS_IN_RUN_SQL),
    "write_partitioned": (jobs.write_partitioned, {}, trip_lookups.RUN_ROWS_SQL),
    "cluster_for_lookup": (jobs.cluster_for_lookup, {}, trip_lookups.RUN_PICKUP_RANGE_SQL),
    "coerce_timestamp": (jobs.coerce_timestamp, {}, trip_quality.COERCE_TIMESTAMP_SQL),
    "count_invalid_timestamps": (jobs.count_invalid_timestamps, {}, trip_quality.COUNT_INVALID_TIMESTAMPS_SQL),
    "run_row_counts": (jobs.run_row_counts, {}, trip_quality.RUN_ROW_COUNTS_SQL),
    "trips_outside_month": (jobs.trips_outside_month, {}, trip_quality.TRIPS_OUTSIDE_MONTH_SQL),
    "unparseable_pickups": (jobs.unparseable_pickups, {}, trip_quality.UNPARSEABLE_PICKUPS_SQL),
    "drop_invalid_timestamps": (jobs.drop_invalid_timestamps, {}, trip_quality.DROP_INVALID_TIMESTAMPS_SQL),
    "repeated_trip_rows": (jobs.repeated_trip_rows, {}, trip_quality.REPEATED_TRIP_ROWS_SQL),
    "filter_by_weekday": (jobs.filter_by_weekday, {}, cleaning.FILTER_BY_WEEKDAY_SQL),
    "assign_weekday_runs": (jobs.assign_weekday_runs, {}, cleaning.ASSIGN_WEEKDAY_RUNS_SQL),
    "lowercase_columns": (jobs.lowercase_columns, {}, columns.LOWERCASE_YELLOW_COLUMNS_SQL),
    "scan_trip_files": (jobs.scan_trip_files, {}, trip_files.SCAN_YELLOW_TRIP_FILE_SQL),
    "dropoff_before_pickup": (jobs.dropoff_before_pickup, {}, trip_quality.DROPOFF_BEFORE_PICKUP_SQL),
    "combine_trip_sources": (jobs.combine_trip_sources, {}, combined_trips.COMBINE_TRIP_SOURCES_SQL),
    "shop_sales_report": (jobs.shop_sales_report, {}, customers.SHOP_SALES_REPORT_SQL),
    "customer_profiles": (jobs.customer_profiles, {}, customers.CUSTOMER_PROFILES_SQL),
    "products_bought_together": (jobs.products_bought_together, {}, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "zone_pair_travel_times": (jobs.zone_pair_travel_times, {}, zone_planning.ZONE_PAIR_TRAVEL_TIMES_SQL),
    "zone_hour_trip_counts": (jobs.zone_hour_trip_counts, {}, trip_marts.ZONE_HOUR_TRIP_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_query_equals_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, kwargs, sql = CASES[name]
    result = job(spark, data_dir, **kwargs)
    columns, expected = duckdb_rows(data_dir, sql)
    assert result.columns == columns
    assert as_bag(result.collect()) == as_bag(expected)


ORDERED = {
    "category_sales": ["total_sales"],
    "top_discounted_products": ["discount_count"],
    "products_in_price_range": ["created_at"],
    "low_rated_reviews": ["created_at"],
    "vendor_tip_stats": ["sum_of_tips"],
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_sorted_queries_keep_their_order(spark, odd_dir, name):
    job, kwargs, _ = CASES[name]
    rows = job(spark, odd_dir, **kwargs).collect()
    key = ORDERED[name][0]
    values = [r[key] for r in rows]
    descending = name != "products_in_price_range"
    nulls = [v is None for v in values]
    if descending:
        assert nulls == sorted(nulls, reverse=True)
        present = [v for v in values if v is not None]
        assert present == sorted(present, reverse=True)
    else:
        assert nulls == sorted(nulls)
        present = [v for v in values if v is not None]
        assert present == sorted(present)
