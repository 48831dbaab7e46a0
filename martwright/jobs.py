"""Runnable jobs: each takes a Spark session and a data folder.

A data folder keeps one Parquet table per name, as ``<name>.parquet``:
``shop_products``, ``shop_users``, ``shop_orders``, ``shop_reviews``,
``dump_lines``, ``index_pages``, ``yellow_trips`` and ``green_trips``. Every
job reads what it needs from there, runs on the cluster and returns a
DataFrame; jobs that store tables or files write them to a fresh folder
below the shared scratch folder (``spark.checkpoint.dir``) and return what
they read back.

Run one from the command line with ``python -m martwright JOB DATA_DIR``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import schemas
from martwright.operators import cleaning, columns
from martwright.plans import combined_trips, customers, fleet, pipelines, shop, shop_database, shop_planning, trip_loads, trip_lookups, trip_marts, trip_quality, zone_planning
from martwright.sinks import csv, tables, views
from martwright.sources import dumps, links, trip_files
from martwright.workspace import fresh_location, read_table

YELLOW, GREEN = "yellow", "green"
DEFAULT_MONTH = "2025-01"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- shop


def order_count(spark, data_dir):
    """Number of orders with an id."""
    return shop.order_count(_t(spark, data_dir, "shop_orders"))


def total_sales(spark, data_dir):
    """Sum of non-NULL order totals; NULL when there is none."""
    return shop.total_sales(_t(spark, data_dir, "shop_orders"))


def top_discounted_products(spark, data_dir):
    """Ten products whose orders most often carry a discount, ties to the lower id."""
    return shop.top_discounted_products(_t(spark, data_dir, "shop_products"), _t(spark, data_dir, "shop_orders"))


def category_sales(spark, data_dir):
    """Revenue and order count per category, highest revenue first."""
    return shop.category_sales(_t(spark, data_dir, "shop_products"), _t(spark, data_dir, "shop_orders"))


def top_rated_product_orders(spark, data_dir):
    """Order count of each ordered product rated 4 or more, best rated first."""
    return shop.top_rated_product_orders(_t(spark, data_dir, "shop_products"), _t(spark, data_dir, "shop_orders"))


def low_rated_reviews(spark, data_dir, category="Doohickey", fan_out=True):
    """Low-rated reviews of one category, newest first, once per order of the product."""
    return shop.low_rated_reviews(
        _t(spark, data_dir, "shop_reviews"),
        _t(spark, data_dir, "shop_orders"),
        _t(spark, data_dir, "shop_products"),
        category=category,
        fan_out=fan_out,
    )


def low_rated_reviews_no_fan_out(spark, data_dir, category="Doohickey"):
    """Low-rated reviews of one category, newest first, once each for ordered products."""
    return low_rated_reviews(spark, data_dir, category=category, fan_out=False)


def distinct_user_sources(spark, data_dir):
    """Exact number of distinct user sources."""
    return shop.distinct_user_sources(_t(spark, data_dir, "shop_users"))


def approx_distinct_user_sources(spark, data_dir):
    """HyperLogLog estimate of the number of distinct user sources."""
    return shop.approx_distinct_user_sources(_t(spark, data_dir, "shop_users"))


def users_by_email_match(spark, data_dir, needle="gmail.com"):
    """Users whose email contains ``needle`` anywhere, case-sensitively."""
    return shop.users_by_email_match(_t(spark, data_dir, "shop_users"), needle)


def users_by_email_domain(spark, data_dir, domain="gmail.com"):
    """Users whose email domain equals ``domain``, ignoring case."""
    return shop.users_by_email_domain(_t(spark, data_dir, "shop_users"), domain)


def products_in_price_range(spark, data_dir, low=30, high=50):
    """Products priced from ``low`` to ``high``, oldest first."""
    return shop.products_in_price_range(_t(spark, data_dir, "shop_products"), low, high)


def users_born_after(spark, data_dir, year=1997):
    """Users born after ``year``, with the birth date cast strictly to DATE."""
    return shop.users_born_after(_t(spark, data_dir, "shop_users"), year)


def duplicate_titles(spark, data_dir):
    """Products sharing an exact title, numbered by id within it, with the group size."""
    return shop.duplicate_titles(_t(spark, data_dir, "shop_products"))


def product_sales(spark, data_dir):
    """Order count and revenue of every ordered product."""
    return shop.product_sales(_t(spark, data_dir, "shop_products"), _t(spark, data_dir, "shop_orders"))


def top_products_by_revenue(spark, data_dir):
    """The ten products with the highest revenue, ties to the lower id."""
    return shop.top_products_by_revenue(_t(spark, data_dir, "shop_products"), _t(spark, data_dir, "shop_orders"))


def reviews_per_product(spark, data_dir):
    """Review counts and rating range per reviewed catalogue product."""
    return shop.reviews_per_product(_t(spark, data_dir, "shop_products"), _t(spark, data_dir, "shop_reviews"))


def orders_without_product(spark, data_dir):
    """Orders whose product id is NULL or not in the catalogue."""
    return shop.orders_without_product(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_products"))


def shop_sales_report(spark, data_dir):
    """Orders and revenue per month, product category and customer source, with subtotals."""
    return customers.shop_sales_report(
        _t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_products"), _t(spark, data_dir, "shop_users")
    )


def customer_profiles(spark, data_dir):
    """Orders, revenue, first and latest order and favourite category of every customer."""
    return customers.customer_profiles(
        _t(spark, data_dir, "shop_users"), _t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_products")
    )


def products_bought_together(spark, data_dir):
    """Every pair of products ordered by one customer, with the number of such customers."""
    return customers.products_bought_together(_t(spark, data_dir, "shop_orders"))


def replace_view(spark, data_dir, name="users_born_after_1997", year=1997):
    """Publish the users born after ``year`` as view ``name`` in place of any earlier one."""
    users = shop.parquet_relation(f"{data_dir.rstrip('/')}/shop_users.parquet")
    return views.replace_view(spark, name, shop.users_born_after_sql(users, year))


def allocate_stock(spark, data_dir):
    """Units of stock that each order gets, first come first served, and those it lacks."""
    return shop_planning.allocate_stock(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_products"))


def customer_retention(spark, data_dir):
    """Customers of each first month who order again in later months, and for how much."""
    return shop_planning.customer_retention(_t(spark, data_dir, "shop_orders"))


def complaint_words(spark, data_dir):
    """Words that set the low-rated reviews of each product category apart."""
    return shop_planning.complaint_words(_t(spark, data_dir, "shop_reviews"), _t(spark, data_dir, "shop_products"))


def recommend_products(spark, data_dir):
    """Ten new products for every customer, from what all customers ordered before 2020."""
    return shop_planning.recommend_products(_t(spark, data_dir, "shop_orders"))


# ---------------------------------------------------------------- dumps


def load_product_dump(spark, data_dir):
    """Products loaded from the dump lines; quarantined lines and rejected ids are stored beside them."""
    return dumps.store_dump(_t(spark, data_dir, "dump_lines"), schemas.PRODUCTS, fresh_location(spark, "product-dump")).rows


def load_review_dump(spark, data_dir):
    """Reviews loaded from the dump lines; quarantined lines and rejected ids are stored beside them."""
    return dumps.store_dump(_t(spark, data_dir, "dump_lines"), schemas.REVIEWS, fresh_location(spark, "review-dump")).rows


def check_primary_key(spark, data_dir):
    """Ids given in two or more good dump statements, or NULL, per table."""
    return dumps.check_dump_keys(_t(spark, data_dir, "dump_lines"), [schemas.PRODUCTS, schemas.REVIEWS])


def dump_quarantine(spark, data_dir):
    """Every products or reviews dump line that was not loaded, with the reason."""
    lines = _t(spark, data_dir, "dump_lines")
    parts = [dumps.load_dump(lines, t).quarantine.withColumn("table_name", F.lit(t.name)) for t in (schemas.PRODUCTS, schemas.REVIEWS)]
    return parts[0].unionByName(parts[1]).select("table_name", "line_id", "dump_file", "line_no", "reason")


def rejected_dump_ids(spark, data_dir):
    """Good dump statements whose id was already loaded from an earlier line."""
    lines = _t(spark, data_dir, "dump_lines")
    parts = [dumps.load_dump(lines, t).rejected_ids.withColumn("table_name", F.lit(t.name)) for t in (schemas.PRODUCTS, schemas.REVIEWS)]
    return parts[0].unionByName(parts[1]).select("table_name", "line_id", "line_no", "id", "kept_line_no")


def bad_dump_lines(spark, data_dir):
    """Dump lines that are not one well-formed single-row INSERT."""
    return dumps.bad_dump_lines(_t(spark, data_dir, "dump_lines"))


def build_shop_database(spark, data_dir):
    """Name the shop's four tables, dumped rows included, and the view of young users; rows of each, read by name."""
    shop_database.build_shop_database(
        spark,
        {name: _t(spark, data_dir, f"shop_{name}") for name in shop_database.TABLES},
        _t(spark, data_dir, "dump_lines"),
        fresh_location(spark, "shop-database"),
    )
    return shop_database.row_counts(spark.newSession())


# ---------------------------------------------------------------- links


def extract_links(spark, data_dir):
    """Every anchor href of every stored page, in document order."""
    return links.extract_links(_t(spark, data_dir, "index_pages"))


def select_dataset_links(spark, data_dir, kind=YELLOW, month=DEFAULT_MONTH):
    """Page links naming the ``kind`` file of ``month`` in Parquet."""
    return links.select_dataset_links(extract_links(spark, data_dir), kind, month)


def classify_source(spark, data_dir, kinds=(YELLOW, GREEN), month=DEFAULT_MONTH):
    """Selected yellow and green links with their source type."""
    return links.classify_source(links.select_dataset_links(extract_links(spark, data_dir), kinds, month))


def discover_trip_files(spark, data_dir, kinds=(YELLOW, GREEN), month=DEFAULT_MONTH):
    """Distinct trip files offered for ``month``, with how often each is linked."""
    return links.discover_trip_files(_t(spark, data_dir, "index_pages"), month, kinds)


# ---------------------------------------------------------------- raw trips


def _sources(spark, data_dir):
    return {YELLOW: _t(spark, data_dir, "yellow_trips"), GREEN: _t(spark, data_dir, "green_trips")}


def scan_trip_files(spark, data_dir, source_type=YELLOW):
    """A trip file as stored, with its source type."""
    return trip_files.scan_trip_files(spark, [f"{data_dir.rstrip('/')}/{source_type}_trips.parquet"], source_type)


def resolve_pickup_column(spark, data_dir):
    """The pickup column of each trip source that has one."""
    return cleaning.resolve_pickup_columns(spark, _sources(spark, data_dir))


def coerce_timestamp(spark, data_dir):
    """Every green pickup text with its parsed value, NULL when invalid."""
    return trip_quality.coerce_pickup_text(_t(spark, data_dir, "green_trips"))


def count_invalid_timestamps(spark, data_dir):
    """Rows and invalid pickups per trip source."""
    return trip_quality.count_invalid_timestamps(_sources(spark, data_dir))


def drop_invalid_timestamps(spark, data_dir):
    """Green trips with a valid pickup, the pickup parsed."""
    green = _t(spark, data_dir, "green_trips")
    pickup = cleaning.pickup_column_for(GREEN)
    return cleaning.drop_invalid_timestamps(cleaning.coerce_timestamp(green, pickup), pickup)


def _valid_yellow(spark, data_dir):
    yellow = _t(spark, data_dir, "yellow_trips")
    return cleaning.drop_invalid_timestamps(yellow, cleaning.pickup_column_for(YELLOW))


def filter_by_weekday(spark, data_dir, weekday=0):
    """Yellow trips picked up on ``weekday`` (0 = Monday)."""
    return cleaning.filter_by_weekday(_t(spark, data_dir, "yellow_trips"), cleaning.pickup_column_for(YELLOW), weekday)


def assign_weekday_runs(spark, data_dir):
    """Yellow trips with a pickup, with run id and day name."""
    return cleaning.assign_weekday_runs(_valid_yellow(spark, data_dir), cleaning.pickup_column_for(YELLOW), with_day_name=True)


def add_run_metadata(spark, data_dir, run=1, extraction_time=None):
    """Yellow trips of run ``run`` with run id and one extraction time."""
    pickup = cleaning.pickup_column_for(YELLOW)
    in_run = cleaning.filter_by_weekday(_valid_yellow(spark, data_dir), pickup, run - 1)
    return cleaning.add_run_metadata(in_run, run, extraction_time or datetime.now())


def lowercase_columns(spark, data_dir):
    """The yellow trips with lower-cased column names."""
    return columns.lowercase_columns(_t(spark, data_dir, "yellow_trips"))


def stamp_load_time(spark, data_dir, load_time=None):
    """Yellow trips with a pickup, stamped with one load time."""
    return cleaning.stamp_load_time(_valid_yellow(spark, data_dir), load_time or datetime.now())


def run_row_counts(spark, data_dir):
    """Valid trip rows per source and run, warning on empty runs."""
    sources = _sources(spark, data_dir)
    counts = trip_quality.run_row_counts(sources).cache()
    trip_quality.warn_missing_runs(counts, list(sources))
    return counts


def map_storage_types(spark, data_dir):
    """The stored type of every extracted trip column."""
    sources = {
        "yellow_trips": (YELLOW, _t(spark, data_dir, "yellow_trips")),
        "green_trips": (GREEN, _t(spark, data_dir, "green_trips")),
    }
    return trip_quality.map_storage_types(spark, sources)


def dropoff_before_pickup(spark, data_dir):
    """Per vendor, valid trips whose dropoff precedes the pickup, with the largest gap."""
    return trip_quality.dropoff_before_pickup(_t(spark, data_dir, "yellow_trips"))


def zone_hour_trip_counts(spark, data_dir):
    """Trips and non-negative tips per pickup zone and hour."""
    return _mart_over_tagged(spark, data_dir, trip_marts.zone_hour_trip_counts)


def zone_pair_travel_times(spark, data_dir):
    """Trips, median minutes and median price from each taxi zone to each other."""
    return zone_planning.zone_pair_travel_times(_t(spark, data_dir, "yellow_trips"))


def forecast_zone_demand(spark, data_dir):
    """Expected and actual pickups per zone and hour of the week from 25 January 2025."""
    return zone_planning.forecast_zone_demand(_t(spark, data_dir, "yellow_trips"))


def trips_in_progress(spark, data_dir):
    """Most, fewest and mean yellow taxis under way in every hour of January 2025."""
    return fleet.trips_in_progress(_t(spark, data_dir, "yellow_trips"))


def predict_trip_duration(spark, data_dir):
    """Predicted and actual seconds of the yellow trips from 25 January 2025 on."""
    return fleet.predict_trip_duration(_t(spark, data_dir, "yellow_trips"))


def repeated_trip_rows(spark, data_dir):
    """Yellow trip records that occur more than once, with their copies."""
    return trip_quality.repeated_trip_rows(_t(spark, data_dir, "yellow_trips"))


def trips_outside_month(spark, data_dir, month=DEFAULT_MONTH):
    """Valid pickups outside ``month`` per source and pickup month."""
    return trip_quality.trips_outside_month(_sources(spark, data_dir), month)


def unparseable_pickups(spark, data_dir):
    """Each invalid green pickup text with its number of rows."""
    return trip_quality.unparseable_pickups(_t(spark, data_dir, "green_trips"))


def approx_distinct_pickup_locations(spark, data_dir):
    """Estimated distinct pickup zones per vendor."""
    return trip_marts.approx_distinct_pickup_locations(columns.lowercase_columns(_valid_yellow(spark, data_dir)))


# ---------------------------------------------------------------- stored trips


def tagged_trips(spark, data_dir, source_type=YELLOW, extraction_time=None):
    """A source's valid trips, lower-cased and typed as stored, with lineage columns."""
    trips = _t(spark, data_dir, f"{source_type}_trips")
    extraction = pipelines.extract_trips(trips, source_type, extraction_time or datetime.now(), observe=False)
    if extraction is None:
        raise ValueError(f"{source_type} trips have no pickup column")
    return columns.to_storage_types(cleaning.stamp_load_time(extraction.runs, datetime.now()))


#: Where this process keeps the tables of the trips in a session's data folders.
_STORED_TRIPS: dict[tuple[str, str, str], str] = {}


def stored_trip_path(spark, data_dir, source_type=YELLOW):
    """The stored table of a data folder's trips, shared by the session's jobs.

    It is stored on first use. Later uses load what is new or changed in the folder.
    """
    key = (spark.sparkContext.applicationId, data_dir, source_type)
    path = _STORED_TRIPS.setdefault(key, fresh_location(spark, f"{source_type}-trips"))
    trip_loads.load_new_trip_files(spark, f"{data_dir.rstrip('/')}/{source_type}_trips.parquet", path, source_type)
    return path


def stored_trips(spark, data_dir, source_type=YELLOW):
    """A data folder's stored trips."""
    return tables.read_trip_table(spark, stored_trip_path(spark, data_dir, source_type))


def combine_trip_sources(spark, data_dir, month=DEFAULT_MONTH):
    """The month's yellow and green trips in one stored table with their common columns, without rejected rows."""
    clean, _ = combined_trips.combine_trip_sources(_sources(spark, data_dir), fresh_location(spark, "combined-trips"), month)
    return clean


def publish_trip_tables(spark, data_dir, month=DEFAULT_MONTH):
    """Name the month's stored trip tables for SQL; trips and amounts per table and payment type, read by name."""
    session, totals = spark.newSession(), None
    for source_type in (YELLOW, GREEN):
        name = pipelines.month_table_name(source_type, month)
        tables.publish_trips(spark, name, stored_trip_path(spark, data_dir, source_type))
        rows = session.table(name).groupBy("payment_type").agg(
            F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_amount")
        )
        rows = rows.select(F.lit(name).alias("table_name"), F.col("payment_type").cast("int"), "trip_count", "total_amount")
        totals = totals.unionByName(rows) if totals is not None else rows
    return totals


def green_vendor_tip_stats(spark, data_dir):
    """Tip statistics per vendor over the stored green trips, largest tip sum first."""
    return trip_marts.vendor_tip_stats(stored_trips(spark, data_dir, GREEN))


def write_partitioned(spark, data_dir):
    """Tagged yellow trips written to a new run-partitioned table; rows per run read back."""
    path = fresh_location(spark, "yellow-partitioned")
    batch = tagged_trips(spark, data_dir).drop("load_time")
    tables.write_partitioned(cleaning.stamp_load_time(batch, datetime.now()), path, mode="error", layout=False)
    return tables.partition_row_counts(spark, path)


def cluster_for_lookup(spark, data_dir):
    """Tagged yellow trips stored with the lookup layout; rows and pickup range per run."""
    path = fresh_location(spark, "yellow-clustered")
    batch = tagged_trips(spark, data_dir)
    tables.write_partitioned(batch, path, mode="error", layout=True)
    stored = tables.read_trip_table(spark, path)
    pickup = F.col(cleaning.pickup_column_for(YELLOW))
    return stored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("trip_rows"), F.min(pickup).alias("min_pickup"), F.max(pickup).alias("max_pickup")
    )


def export_csv(spark, data_dir, path=None):
    """The vendor tip statistics exported as CSV to ``path``, replacing an earlier export, and read back."""
    mart = trip_marts.vendor_tip_stats(tagged_trips(spark, data_dir))
    return csv.export_csv(mart, path or fresh_location(spark, "vendor-tip-stats-csv"))


def _mart_over_tagged(spark, data_dir, mart):
    """A mart over the folder's trips exactly as ingest stores them, computed without storing."""
    return mart(tagged_trips(spark, data_dir))


def vendor_tip_stats(spark, data_dir):
    """Tip statistics per vendor, largest tip sum first."""
    return _mart_over_tagged(spark, data_dir, trip_marts.vendor_tip_stats)


def vendor_top_payment_type(spark, data_dir):
    """Most used payment type per vendor, ties kept."""
    return _mart_over_tagged(spark, data_dir, trip_marts.vendor_top_payment_type)


def vendor_payment_type_counts(spark, data_dir):
    """Trips per vendor and payment type, dense-ranked within the vendor."""
    return _mart_over_tagged(spark, data_dir, trip_marts.vendor_payment_type_counts)


def weekday_quietest_hour(spark, data_dir):
    """Per weekday, the pickup hour with the fewest trips."""
    return _mart_over_tagged(spark, data_dir, trip_marts.weekday_quietest_hour)


def weekday_peak_hour(spark, data_dir):
    """Per weekday, the pickup hour with the most trips."""
    return _mart_over_tagged(spark, data_dir, trip_marts.weekday_peak_hour)


def weekday_hour_trip_counts(spark, data_dir):
    """Trips per weekday and pickup hour."""
    return _mart_over_tagged(spark, data_dir, trip_marts.weekday_hour_trip_counts)


def run_vendor_tip_stats(spark, data_dir):
    """Tip statistics per run and vendor, read from a stored run-partitioned table."""
    return trip_marts.run_vendor_tip_stats(stored_trips(spark, data_dir))


def build_marts(spark, data_dir):
    """The three exported trip marts, written as CSV, with the data rows of each file."""
    out_dir = fresh_location(spark, "marts")
    return pipelines.build_marts(spark, stored_trips(spark, data_dir), out_dir)


def trips_by_pickup_window(spark, data_dir, start=datetime(2025, 1, 6, 8), end=datetime(2025, 1, 6, 9)):
    """Stored yellow trips picked up in ``[start, end)``."""
    return trip_lookups.trips_by_pickup_window(stored_trips(spark, data_dir), start, end)


def trips_by_pickup_location(spark, data_dir, zone=161):
    """Stored yellow trips that started in pickup zone ``zone``."""
    return trip_lookups.trips_by_pickup_location(stored_trips(spark, data_dir), zone)


def trips_by_payment_type(spark, data_dir, payment_type=4):
    """Stored yellow trips paid with ``payment_type``."""
    return trip_lookups.trips_by_payment_type(stored_trips(spark, data_dir), payment_type)


def trips_in_run(spark, data_dir, run=7):
    """Stored yellow trips of run ``run``."""
    return trip_lookups.trips_in_run(stored_trips(spark, data_dir), run)


JOBS = {
    name: obj
    for name, obj in dict(globals()).items()
    if callable(obj) and not name.startswith("_") and getattr(obj, "__module__", None) == __name__
    and name not in ("tagged_trips", "stored_trips", "stored_trip_path")
}

__all__ = sorted(JOBS)
