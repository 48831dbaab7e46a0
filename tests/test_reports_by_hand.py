"""Reports over a few written-out rows, each with the result worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from helpers import as_bag
from martwright.plans import customers, shop, trip_lookups, trip_marts, trip_quality, zone_planning

TIMES = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def at(hour: int, minute: int = 0, day: int = 1) -> datetime:
    return datetime(2025, 1, day, hour, minute)


@pytest.fixture(scope="module")
def products(spark):
    rows = [(1, "Gadget"), (2, "Widget"), (3, None), (4, "Gadget")]
    return spark.createDataFrame(rows, "id long, category string")


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([(10, "Web"), (11, None), (12, "Web")], "id long, source string")


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (10, 1, at(1), 5.0),
        (10, 2, at(2), 7.0),
        (10, 2, datetime(2025, 2, 1), None),
        (11, 2, at(3), 1.0),
        (11, 1, at(4), 2.0),
        (99, 3, None, 4.0),
        (None, 77, at(5), 8.0),
    ]
    return spark.createDataFrame(rows, "user_id long, product_id long, created_at timestamp_ntz, total double")


def test_reviews_count_for_products_of_the_catalogue(spark, products):
    rows = [(1, 5), (1, 3), (1, None), (2, None), (77, 1), (None, 2)]
    reviews = spark.createDataFrame(rows, "product_id long, rating int")
    assert as_bag(shop.reviews_per_product(products, reviews).collect()) == [(1, 3, 1, 3, 5), (2, 1, 0, None, None)]


def test_sales_report_has_every_subtotal(orders, products, users):
    got = customers.shop_sales_report(orders, products, users).collect()
    assert as_bag(got) == as_bag(
        [
            (0, None, None, None, 7, 27.0),
            (1, "2025-01", None, None, 5, 23.0),
            (1, "2025-02", None, None, 1, None),
            (1, None, None, None, 1, 4.0),
            (2, "2025-01", "Gadget", None, 2, 7.0),
            (2, "2025-01", "Widget", None, 2, 8.0),
            (2, "2025-01", None, None, 1, 8.0),
            (2, "2025-02", "Widget", None, 1, None),
            (2, None, None, None, 1, 4.0),
            (3, "2025-01", "Gadget", "Web", 1, 5.0),
            (3, "2025-01", "Gadget", None, 1, 2.0),
            (3, "2025-01", "Widget", "Web", 1, 7.0),
            (3, "2025-01", "Widget", None, 1, 1.0),
            (3, "2025-01", None, None, 1, 8.0),
            (3, "2025-02", "Widget", "Web", 1, None),
            (3, None, None, None, 1, 4.0),
        ]
    )


def test_profiles_of_customers_with_and_without_orders(orders, products, users):
    got = customers.customer_profiles(users, orders, products).collect()
    assert as_bag(got) == as_bag(
        [
            (10, 3, 12.0, at(1), datetime(2025, 2, 1), "Widget"),
            (11, 2, 3.0, at(3), at(4), "Gadget"),
            (12, 0, None, None, None, None),
        ]
    )


def test_copies_are_equal_in_every_column(spark):
    trips = spark.createDataFrame([(1, None), (1, None), (1, 2.0), (2, 2.0), (2, 2.0), (2, 2.0)], "VendorID int, tip double")
    assert as_bag(trip_quality.repeated_trip_rows(trips).collect()) == as_bag([(1, None, 2), (2, 2.0, 3)])


def test_dropoffs_before_pickups(spark):
    rows = [(1, at(5), at(4)), (1, at(5), at(4, 59)), (1, at(5), at(5)), (2, at(5), at(6)), (2, None, at(1)), (2, at(5), None), (None, at(5), at(3))]
    trips = spark.createDataFrame(rows, f"VendorID int, {TIMES}")
    assert as_bag(trip_quality.dropoff_before_pickup(trips).collect()) == as_bag([(1, 2, 3600), (None, 1, 7200)])


def test_trips_and_tips_per_zone_and_hour(spark):
    rows = [(7, at(5), 1.0), (7, at(5, 59, day=2), 2.0), (7, at(5), -9.0), (7, at(6), -1.0), (8, at(5), None), (None, at(5), 4.0)]
    trips = spark.createDataFrame(rows, "pulocationid int, tpep_pickup_datetime timestamp_ntz, tip_amount double")
    expected = [(7, 5, 3, 3.0), (7, 6, 1, None), (8, 5, 1, None), (None, 5, 1, 4.0)]
    assert as_bag(trip_marts.zone_hour_trip_counts(trips).collect()) == as_bag(expected)


def test_lookups_leave_out_when_rows_were_loaded(spark):
    rows = [(161, 4, -2.0, at(1), at(2)), (161, 1, 3.0, at(1), at(2)), (7, 4, 5.0, at(1), at(2)), (None, None, 6.0, at(1), at(2))]
    schema = "pulocationid int, payment_type int, fare_amount double, extraction_time timestamp_ntz, load_time timestamp_ntz"
    trips = spark.createDataFrame(rows, schema)
    assert as_bag(trip_lookups.trips_by_pickup_location(trips, 161).collect()) == as_bag([(161, 4, -2.0), (161, 1, 3.0)])
    assert as_bag(trip_lookups.trips_by_payment_type(trips, 4).collect()) == as_bag([(161, 4, -2.0), (7, 4, 5.0)])


def test_typical_trip_between_two_zones(spark):
    trips = [(1, 2, at(5), at(5, m), p) for m, p in [(10, 4.0), (20, 8.0), (30, None), (50, 9.0)]]
    trips += [(2, 1, at(5), at(5), 1.0), (1, 2, at(5), at(4), 99.0), (1, 2, None, at(5), 99.0), (1, None, at(5), at(6), 99.0)]
    df = spark.createDataFrame(trips, f"PULocationID int, DOLocationID int, {TIMES}, total_amount double")
    assert as_bag(zone_planning.zone_pair_travel_times(df).collect()) == as_bag([(1, 2, 4, 25.0, 8.0), (2, 1, 1, 0.0, 1.0)])
