"""What customers buy: sales by origin, profiles per customer, products bought together.

Orders are aggregated per key before every join, so that a product or customer
with a large share of all orders meets the next table as few rows. Text values
compare exactly; NULL and unknown ids keep their orders in the sales report.

The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.timestamps import year_month_text
from martwright.workspace import stored

#: Products of one customer that are paired in one go; larger baskets are cut into blocks of about this size.
BASKET_BLOCK = 1000

SHOP_SALES_REPORT_SQL = """
SELECT CAST(3 - (GROUPING(order_month) + GROUPING(category) + GROUPING(source)) AS INTEGER) AS level,
       order_month, category, source, COUNT(*) AS order_count, SUM(total) AS total_sales
FROM (SELECT strftime(o.created_at, '%Y-%m') AS order_month, p.category, u.source, o.total
      FROM shop_orders o LEFT JOIN shop_products p ON p.id = o.product_id LEFT JOIN shop_users u ON u.id = o.user_id)
GROUP BY ROLLUP (order_month, category, source)
"""


def _sums() -> list[Column]:
    return [F.sum("order_count").alias("order_count"), F.sum("total_sales").alias("total_sales")]


def shop_sales_report(orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Orders and revenue per month, product category and customer source, with subtotals.

    ``level`` 3 is the finest group, 2 sums over sources, 1 over categories
    too, and 0 is all orders; columns that a level sums over are NULL. Orders
    without a date, product or customer count under NULL. Without orders there
    are no rows.
    """
    categories = products.select(F.col("id").alias("product_id"), "category")
    sources = users.select(F.col("id").alias("user_id"), "source")
    month = F.when(F.col("created_at").isNotNull(), year_month_text("created_at"))
    per_user = (
        orders.join(categories, "product_id", "left")
        .groupBy(month.alias("order_month"), "category", "user_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("total_sales"))
    )
    groups = per_user.join(sources, "user_id", "left").groupBy("order_month", "category", "source").agg(*_sums())
    report = groups.rollup("order_month", "category", "source").agg(F.grouping_id().alias("summed_over"), *_sums())
    level = (3 - F.bit_count("summed_over")).cast("int").alias("level")
    return report.select(level, "order_month", "category", "source", "order_count", "total_sales")


CUSTOMER_PROFILES_SQL = """
WITH categories AS (
  SELECT o.user_id, p.category, ROW_NUMBER() OVER (PARTITION BY o.user_id ORDER BY COUNT(*) DESC, p.category) AS place
  FROM shop_orders o JOIN shop_products p ON p.id = o.product_id
  WHERE p.category IS NOT NULL GROUP BY o.user_id, p.category)
SELECT u.id AS user_id, COUNT(o.user_id) AS order_count, SUM(o.total) AS total_sales,
       MIN(o.created_at) AS first_order_at, MAX(o.created_at) AS last_order_at, ANY_VALUE(c.category) AS top_category
FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.id LEFT JOIN categories c ON c.user_id = u.id AND c.place = 1
GROUP BY u.id
"""


def customer_profiles(users: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, revenue, first and latest order and most ordered category of every customer.

    Customers without orders have an ``order_count`` of 0 and NULL elsewhere.
    Of categories ordered equally often, the first in code-point order counts.
    """
    totals = [F.sum("total_sales").alias("total_sales"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]
    per_product = orders.where("user_id IS NOT NULL").groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total").alias("total_sales"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    categories = products.select(F.col("id").alias("product_id"), "category")
    per_category = per_product.join(categories, "product_id", "left").groupBy("user_id", "category").agg(F.sum("n").alias("n"), *totals)
    favourite = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("n")).alias("rank"), "category")))
    profiles = per_category.groupBy("user_id").agg(F.sum("n").alias("n"), *totals, favourite.alias("favourite"))
    return users.select(F.col("id").alias("user_id")).join(profiles, "user_id", "left").select(
        "user_id",
        F.coalesce("n", F.lit(0)).alias("order_count"),
        "total_sales",
        F.col("first_at").alias("first_order_at"),
        F.col("last_at").alias("last_order_at"),
        F.col("favourite.category").alias("top_category"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT user_id, product_id FROM shop_orders WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
customers AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS customers_both,
       ANY_VALUE(ca.n) AS customers_a, ANY_VALUE(cb.n) AS customers_b
FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.product_id < b.product_id
JOIN customers ca ON ca.product_id = a.product_id JOIN customers cb ON cb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""


def products_bought_together(orders: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every pair of products that some customer ordered both of, with the customers of both and of each.

    Repeated orders of a product count once per customer. The products of a
    customer are cut into blocks of about ``block``, and every two blocks meet
    in a join key of their own: a customer who ordered the whole catalogue is
    paired by many tasks. Pairs are counted in each task before the shuffle.
    """
    known = orders.where("user_id IS NOT NULL AND product_id IS NOT NULL")
    baskets = stored(known.select("user_id", "product_id").distinct(), "baskets")
    # Aggregates are stored before rows meet them in a join: Spark splits the rows of a hot key only then.
    blocks = stored(baskets.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")), "basket-blocks")
    cut = baskets.join(blocks, "user_id").withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    lower = cut.select(
        "user_id", F.col("own").alias("i"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"), F.col("product_id").alias("a")
    )
    upper = cut.select(
        "user_id", F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"), F.col("product_id").alias("b")
    )
    once = (F.col("i") < F.col("j")) | (F.col("a") < F.col("b"))
    pairs = (
        lower.join(upper, ["user_id", "i", "j"]).where(once)
        .groupBy(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("customers_both"))
    )
    pairs = stored(pairs, "product-pairs")
    customers = stored(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), "product-customers")
    return pairs.join(customers.toDF("product_a", "customers_a"), "product_a").join(
        customers.toDF("product_b", "customers_b"), "product_b"
    ).select("product_a", "product_b", "customers_both", "customers_a", "customers_b")
