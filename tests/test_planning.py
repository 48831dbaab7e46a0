"""Recommendations and trip durations against the plain forecasts that they should beat or equal."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from helpers import duckdb_over
from martwright import jobs
from martwright.plans import fleet, shop_planning

EARLY = "user_id IS NOT NULL AND product_id IS NOT NULL AND created_at < TIMESTAMP '2020-01-01'"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_recommended_products_are_new_and_as_good_as_the_most_popular(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    orders = duckdb_over(data_dir).execute("SELECT user_id, product_id, created_at FROM shop_orders WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL").fetchall()
    owned, later, popular = defaultdict(set), defaultdict(set), Counter()
    for user, product, at in orders:
        (owned if at < datetime(2020, 1, 1) else later)[user].add(product)
        popular[product] += at < datetime(2020, 1, 1)
    ranked = [p for p, n in sorted(popular.items(), key=lambda item: (-item[1], item[0])) if n]
    got = defaultdict(dict)
    for row in jobs.recommend_products(spark, data_dir).collect():
        assert row.rank not in got[row.user_id]
        got[row.user_id][row.rank] = row.product_id
    assert got.keys() == owned.keys()
    hits = plain = 0
    for user, products in got.items():
        assert sorted(products) == list(range(1, min(10, len(ranked) - len(owned[user])) + 1))
        assert len(set(products.values())) == len(products) and not owned[user] & set(products.values())
        hits += len(later[user] & set(products.values()))
        plain += len(later[user] & set([p for p in ranked if p not in owned[user]][:10]))
    print("hits", hits, "plain", plain)
    assert hits >= 0.9 * plain - 5


def test_customers_get_products_of_their_own_group(spark, rng):
    rows = []
    for user in range(120):
        group = user % 3
        rows += [(user, group * 100 + int(25 * rng.random() ** (1 + group)), datetime(2019, 1, 1)) for _ in range(8)]
    rows += [(500, 7, datetime(2021, 1, 1)), (None, 7, datetime(2019, 1, 1)), (501, 7, None)]
    found = shop_planning.recommend_products(spark.createDataFrame(rows, "user_id long, product_id long, created_at timestamp_ntz")).collect()
    own = sum(row.product_id // 100 == row.user_id % 3 for row in found)
    assert len(found) == 1200 and own >= 0.8 * len(found)


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_predicted_durations_are_no_worse_than_medians_per_mile(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duckdb_over(data_dir)
    con.execute("""CREATE TABLE t AS SELECT tpep_pickup_datetime AS at_time, floor(trip_distance) AS miles,
        date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 AS seconds FROM yellow_trips
        WHERE tpep_pickup_datetime >= '2025-01-01' AND tpep_pickup_datetime < '2025-02-01' AND tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance IS NOT NULL""")
    n, plain = con.execute("""WITH early AS (SELECT * FROM t WHERE at_time < '2025-01-25'), m AS (SELECT miles, median(seconds) AS s FROM early GROUP BY 1)
        SELECT count(*), avg(abs(t.seconds - coalesce(m.s, (SELECT median(seconds) FROM early)))) FROM t LEFT JOIN m USING (miles) WHERE at_time >= '2025-01-25'""").fetchone()
    got = jobs.predict_trip_duration(spark, data_dir).collect()
    assert len(got) == n and all(row.predicted_seconds >= 0 for row in got)
    assert sum(abs(row.predicted_seconds - row.actual_seconds) for row in got) / n <= plain * (1 + 1e-9)


def test_durations_without_earlier_trips(spark):
    trips = spark.createDataFrame(
        [(datetime(2025, 1, 26), datetime(2025, 1, 26, 1), 1.5, None, 2, None)],
        f"{fleet.PICKUP} timestamp_ntz, {fleet.DROPOFF} timestamp_ntz, trip_distance double, PULocationID int, DOLocationID int, RatecodeID bigint",
    )
    (row,) = fleet.predict_trip_duration(trips).collect()
    assert (row.actual_seconds, row.predicted_seconds) == (3600.0, 0.0)


def test_offers_reach_a_customer_in_one_shuffle_of_whole_lists(spark, monkeypatch):
    monkeypatch.setattr(shop_planning, "POPULAR_BLOCK", 4)
    early = datetime(2019, 5, 1)
    orders = [(u, p, early) for u in range(12) for p in range(30) if (u * p) % 5 < 2] + [(99, p, early) for p in range(25)]
    got = shop_planning.recommend_products(spark.createDataFrame(orders, "user_id long, product_id long, created_at timestamp_ntz"))
    assert not re.search(r"hashpartitioning\(user_id#\d+L?, product_id", got._jdf.queryExecution().executedPlan().toString())
    rows, owned = got.collect(), {(u, p) for u, p, _ in orders}
    assert not owned & {(r.user_id, r.product_id) for r in rows}
    assert {r.product_id for r in rows if r.user_id == 99} == {25, 26, 27, 28, 29}
    assert sorted(r["rank"] for r in rows if r.user_id == 3) == list(range(1, 11))
