"""Shop queries on hand-written rows: NULLs, ties, unknown keys, sort order and bad input."""

from __future__ import annotations

from datetime import datetime

import pytest

from martwright.plans import shop

PRODUCTS = "id long, created_at timestamp_ntz, category string, ean string, price double, quantity int, rating double, title string, vendor string"
ORDERS = "id long, created_at timestamp_ntz, user_id long, product_id long, discount double, quantity int, subtotal double, tax double, total double"
USERS = "id long, name string, email string, address string, birth_date string, source string"
REVIEWS = "id long, created_at timestamp_ntz, reviewer string, product_id long, rating int, body string"


def _products(spark):
    rows = [
        (1, datetime(2020, 1, 1), "Doohickey", None, 30.0, 1, 4.0, "Same", "v"),
        (2, datetime(2019, 1, 1), "Gadget", None, 50.0, 1, 3.9, "Same", "v"),
        (3, None, None, None, 40.0, 1, 5.0, "Same", "v"),
        (4, datetime(2021, 1, 1), "Doohickey", None, 29.99, 1, None, None, "v"),
        (5, datetime(2022, 1, 1), "Widget", None, None, 1, 4.5, None, "v"),
        (6, datetime(2023, 1, 1), "Widget", None, 45.0, 1, 4.2, "Unique", "v"),
    ]
    return spark.createDataFrame(rows, PRODUCTS)


def _orders(spark):
    rows = [
        (10, None, 1, 1, None, 1, 1.0, 0.0, 10.0),
        (11, None, 1, 1, 0.0, 1, 1.0, 0.0, 20.0),
        (12, None, 1, 1, 0.5, 1, 1.0, 0.0, None),
        (13, None, 1, 2, 0.1, 1, 1.0, 0.0, 5.0),
        (14, None, 1, 3, 0.1, 1, 1.0, 0.0, None),
        (15, None, 1, None, 0.1, 1, 1.0, 0.0, 7.0),
        (16, None, 1, 99, 0.1, 1, 1.0, 0.0, 8.0),
        (17, None, 1, 4, None, 1, 1.0, 0.0, 1.0),
    ]
    return spark.createDataFrame(rows, ORDERS)


def test_counts_and_sums_with_no_orders(spark):
    empty = spark.createDataFrame([], ORDERS)
    assert shop.order_count(empty).first()[0] == 0
    assert shop.total_sales(empty).first()[0] is None


def test_top_discounted_counts_zero_and_breaks_ties_by_id(spark):
    got = [tuple(r) for r in shop.top_discounted_products(_products(spark), _orders(spark), k=3).collect()]
    assert got == [(1, "Same", 2), (2, "Same", 1), (3, "Same", 1)]


def test_category_sales_null_category_first_when_descending(spark):
    got = [tuple(r) for r in shop.category_sales(_products(spark), _orders(spark)).collect()]
    assert got[0] == (None, None, 1)
    assert got[1:] == [("Doohickey", 31.0, 4), ("Gadget", 5.0, 1)]


def test_top_rated_includes_four_and_excludes_unordered(spark):
    got = sorted(r.id for r in shop.top_rated_product_orders(_products(spark), _orders(spark)).collect())
    assert got == [1, 3]


def test_low_rated_reviews_fan_out(spark):
    reviews = spark.createDataFrame(
        [
            (100, datetime(2024, 1, 1), "r", 1, 2, "meh"),
            (101, datetime(2024, 2, 1), "r", 4, 1, "bad"),
            (102, None, "r", 1, 3, "null time"),
            (103, datetime(2024, 3, 1), "r", 1, None, "no rating"),
            (104, datetime(2024, 3, 1), "r", 6, 1, "widget"),
        ],
        REVIEWS,
    )
    fan = shop.low_rated_reviews(reviews, _orders(spark), _products(spark))
    assert [r.body for r in fan.collect()] == ["null time"] * 3 + ["bad"] + ["meh"] * 3
    once = shop.low_rated_reviews(reviews, _orders(spark), _products(spark), fan_out=False)
    assert [r.body for r in once.collect()] == ["null time", "bad", "meh"]


def _users(spark):
    rows = [
        (1, "a", "a@mailhub.test", "s", "1997-12-31", "search"),
        (2, "b", "b@mailhub.test.example", "s", "1998-01-01", "Search"),
        (3, "c", "c@MAILHUB.TEST", "s", None, " search"),
        (4, "d", None, "s", "2001-02-03", None),
        (5, "e", "no-at-sign", "s", "1960-06-06", "search"),
    ]
    return spark.createDataFrame(rows, USERS)


def test_user_queries(spark):
    users = _users(spark)
    assert shop.distinct_user_sources(users).first()[0] == 3
    assert shop.approx_distinct_user_sources(users).first()[0] == 3
    assert shop.users_by_email_match(users, "mailhub.test").first()[0] == 2
    assert shop.users_by_email_domain(users, "mailhub.test").first()[0] == 2
    got = sorted((r.name, r.birth_date.isoformat()) for r in shop.users_born_after(users).collect())
    assert got == [("b", "1998-01-01"), ("d", "2001-02-03")]


def test_birth_date_cast_is_strict(spark):
    junk = spark.createDataFrame([(1, "x", "x@y", "s", "1999-02-30", "s")], USERS)
    with pytest.raises(Exception, match="invalid birth_date"):
        shop.users_born_after(junk).collect()


def test_price_range_inclusive_and_nulls_last(spark):
    got = [r.id for r in shop.products_in_price_range(_products(spark)).collect()]
    assert got == [2, 1, 6, 3]


def test_duplicate_titles_null_titles_form_one_group(spark):
    got = sorted(tuple(r[i] for i in (0, 2, 5, 6)) for r in shop.duplicate_titles(_products(spark)).collect())
    assert got == [(1, "Same", 1, 3), (2, "Same", 2, 3), (3, "Same", 3, 3), (4, None, 1, 2), (5, None, 2, 2)]


def test_orders_without_product_and_joined_orders_cover_all(spark):
    missing = {r.id for r in shop.orders_without_product(_orders(spark), _products(spark)).collect()}
    assert missing == {15, 16}
    joined = shop.product_sales(_products(spark), _orders(spark)).groupBy().sum("order_count").first()[0]
    assert joined + len(missing) == _orders(spark).count()


def test_top_products_by_revenue_skips_all_null_totals(spark):
    got = [tuple(r) for r in shop.top_products_by_revenue(_products(spark), _orders(spark)).collect()]
    assert got == [(1, "Same", 30.0), (2, "Same", 5.0), (4, None, 1.0)]


def test_exact_sums_add_cents_exactly(spark):
    from martwright.plans import trip_marts

    orders = spark.createDataFrame([(i, None, 1, 1, None, 1, 0.1, 0.0, 0.1) for i in range(10)], ORDERS)
    assert shop.total_sales(orders, exact_sums=True).first()[0] == 1.0
    assert shop.category_sales(_products(spark), orders, exact_sums=True).first().total_sales == 1.0
    trips = spark.createDataFrame([(1, 0.1)] * 10 + [(1, -1.0)], "vendorid int, tip_amount double")
    assert trip_marts.vendor_tip_stats(trips, exact_sums=True).first().sum_of_tips == 1.0
