"""Shop analytics over products, users, orders and reviews.

Each query is a pure function of DataFrames. Where orders meet products, the
orders are first aggregated per ``product_id`` and only then joined to the
catalogue: partial aggregation collapses a product with millions of orders
inside each task, and the join sees one row per product. Sorts state their
NULL placement: NULL last ascending, first descending.

The ``*_SQL`` constants state the same results in plain SQL over tables
named ``shop_orders``, ``shop_products``, ``shop_users`` and
``shop_reviews``; the tests compare each query with its SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import money_sum
from martwright.operators.skew import number_within_groups, replicate_rows
from martwright.workspace import stored


def _per_product_orders(orders: DataFrame, exact_sums: bool = False) -> DataFrame:
    """One row per ordered product id: order count, discount count and revenue."""
    total = F.col("total").cast("decimal(18,2)") if exact_sums else F.col("total")
    return orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("discount").alias("discount_count"),
        F.sum(total).alias("total_sales"),
    )


def _joined_product_orders(products: DataFrame, orders: DataFrame, exact_sums: bool = False) -> DataFrame:
    """Per-product order aggregates joined to the catalogue; unknown and NULL ids drop out.

    With ``exact_sums`` revenue stays a decimal here, to be summed further
    exactly and turned into DOUBLE by the caller.
    """
    per_product = _per_product_orders(orders, exact_sums)
    catalogue = products.select(F.col("id").alias("product_id"), "title", "category", "rating")
    return per_product.join(catalogue, "product_id", "inner")


ORDER_COUNT_SQL = "SELECT COUNT(id) AS order_count FROM shop_orders"


def order_count(orders: DataFrame) -> DataFrame:
    """Number of orders with a non-NULL id (0 when there are none)."""
    return orders.agg(F.count("id").alias("order_count"))


TOTAL_SALES_SQL = "SELECT SUM(total) AS total_sales FROM shop_orders"


def total_sales(orders: DataFrame, exact_sums: bool = False) -> DataFrame:
    """Sum of non-NULL order totals; NULL when there is none.

    ``exact_sums`` adds cents exactly (see :func:`money_sum`).
    """
    return orders.agg(money_sum("total", exact_sums).alias("total_sales"))


TOP_DISCOUNTED_PRODUCTS_SQL = """
SELECT o.product_id, p.title, COUNT(o.discount) AS discount_count
FROM shop_products p JOIN shop_orders o ON p.id = o.product_id
GROUP BY o.product_id, p.title
ORDER BY discount_count DESC, o.product_id
LIMIT 10
"""


def top_discounted_products(products: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products whose orders most often carry a discount (0 counts).

    Ties are broken by the lower product id.
    """
    joined = _joined_product_orders(products, orders)
    return (
        joined.select("product_id", "title", "discount_count")
        .orderBy(F.col("discount_count").desc(), F.col("product_id").asc())
        .limit(k)
    )


CATEGORY_SALES_SQL = """
SELECT p.category, SUM(o.total) AS total_sales, COUNT(*) AS order_count
FROM shop_products p JOIN shop_orders o ON p.id = o.product_id
GROUP BY p.category
ORDER BY total_sales DESC NULLS FIRST
"""


def category_sales(products: DataFrame, orders: DataFrame, exact_sums: bool = False) -> DataFrame:
    """Revenue and order count per exact category value, highest revenue first."""
    joined = _joined_product_orders(products, orders, exact_sums)
    return (
        joined.groupBy("category")
        .agg(
            F.sum("total_sales").cast("double").alias("total_sales"),
            F.sum("order_count").cast("long").alias("order_count"),
        )
        .orderBy(F.col("total_sales").desc_nulls_first())
    )


TOP_RATED_PRODUCT_ORDERS_SQL = """
SELECT p.id, p.title, COUNT(o.id) AS order_count, p.rating
FROM shop_products p JOIN shop_orders o ON p.id = o.product_id
WHERE p.rating >= 4
GROUP BY p.id, p.title, p.rating
ORDER BY p.rating DESC
"""


def top_rated_product_orders(products: DataFrame, orders: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Order count of every ordered product rated ``min_rating`` or higher, best rated first."""
    rated = products.filter(F.col("rating") >= min_rating)
    joined = _joined_product_orders(rated, orders)
    return joined.select(
        F.col("product_id").alias("id"), "title", "order_count", "rating"
    ).orderBy(F.col("rating").desc_nulls_first(), "id")


LOW_RATED_REVIEWS_SQL = """
SELECT r.created_at, r.body, r.rating, p.category AS product_category
FROM shop_reviews r
JOIN shop_orders o ON r.product_id = o.product_id
JOIN shop_products p ON p.id = o.product_id
WHERE p.category = 'Doohickey' AND r.rating <= 3
ORDER BY r.created_at DESC NULLS FIRST
"""

LOW_RATED_REVIEWS_NO_FAN_OUT_SQL = """
SELECT r.created_at, r.body, r.rating, p.category AS product_category
FROM shop_reviews r
JOIN shop_products p ON p.id = r.product_id
WHERE p.category = 'Doohickey' AND r.rating <= 3
  AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.product_id = r.product_id)
ORDER BY r.created_at DESC NULLS FIRST
"""


#: Copies of a review that a task makes in one go; a review with more may be shared by tasks.
COPIES_AT_ONCE = 1 << 10


def low_rated_reviews(
    reviews: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    category: str = "Doohickey",
    max_rating: int = 3,
    fan_out: bool = True,
) -> DataFrame:
    """Reviews rated ``max_rating`` or less of products in ``category``, newest first.

    With ``fan_out`` (the default) a review appears once per order of its
    product, as joining reviews to orders on the product gives; a product
    without orders contributes nothing. Instead of joining reviews to raw
    orders, which would put every (review, order) pair of a popular product
    in one task, orders are counted per product and each review is
    replicated that many times by :func:`replicate_rows`, which sorts the
    reviews before it repeats them: pairs are never shuffled. With
    ``fan_out=False`` each review appears once if its product has an order.
    """
    in_category = products.filter(F.col("category") == category).select(
        F.col("id").alias("product_id"), F.col("category").alias("product_category")
    )
    ordered = orders.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("__orders")
    )
    low = reviews.filter(F.col("rating") <= max_rating).select("id", "product_id", "created_at", "body", "rating")
    # Stored, so that the reviews meet a plain table: Spark splits the reviews of a popular product only then.
    wanted = stored(in_category.join(ordered, "product_id", "inner"), "ordered-products")
    matched = low.join(wanted, "product_id", "inner")
    newest_first = [F.col("created_at").desc_nulls_first(), F.col("id")]
    ordered_rows = replicate_rows(matched, "__orders", chunk=COPIES_AT_ONCE, order=newest_first) if fan_out else matched.orderBy(*newest_first)
    return ordered_rows.select("created_at", "body", "rating", "product_category")


DISTINCT_USER_SOURCES_SQL = "SELECT COUNT(DISTINCT source) AS distinct_source FROM shop_users"


def distinct_user_sources(users: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL sources; case and white space matter."""
    return users.agg(F.count_distinct("source").alias("distinct_source"))


def approx_distinct_user_sources(users: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of :func:`distinct_user_sources`.

    Sketches merge across tasks, so the memory per task is fixed whatever
    the table size; ``relative_sd`` 0.01 keeps the error far inside 5 %.
    """
    return users.agg(F.approx_count_distinct("source", rsd=relative_sd).cast("long").alias("distinct_source"))


# Template: fill in ``needle``.
USERS_BY_EMAIL_MATCH_SQL = """
SELECT COUNT(id) AS total_user_gmail FROM shop_users WHERE strpos(email, '{needle}') > 0
"""


def users_by_email_match(users: DataFrame, needle: str = "gmail.com") -> DataFrame:
    """Users whose email contains ``needle`` anywhere, case-sensitively."""
    return users.filter(F.col("email").contains(needle)).agg(F.count("id").alias("total_user_gmail"))


# Template: fill in ``domain``.
USERS_BY_EMAIL_DOMAIN_SQL = """
SELECT COUNT(id) AS total_user_gmail FROM shop_users
WHERE strpos(email, '@') > 0
  AND lower(regexp_extract(email, '@([^@]*)$', 1)) = lower('{domain}')
"""


def email_domain(email: Column) -> Column:
    """Text after the last '@' of an email; NULL when it has no '@'."""
    return F.when(email.contains("@"), F.substring_index(email, "@", -1))


def users_by_email_domain(users: DataFrame, domain: str = "gmail.com") -> DataFrame:
    """Users whose email domain equals ``domain``, ignoring letter case."""
    matches = F.lower(email_domain(F.col("email"))) == domain.lower()
    return users.filter(matches).agg(F.count("id").alias("total_user_gmail"))


PRODUCTS_IN_PRICE_RANGE_SQL = """
SELECT id, title, price, created_at FROM shop_products
WHERE price BETWEEN 30 AND 50
ORDER BY created_at ASC NULLS LAST
"""


def products_in_price_range(products: DataFrame, low: float = 30, high: float = 50) -> DataFrame:
    """Products priced from ``low`` to ``high`` inclusive, oldest first."""
    return (
        products.filter(F.col("price").between(low, high))
        .select("id", "title", "price", "created_at")
        .orderBy(F.col("created_at").asc_nulls_last(), "id")
    )


USERS_BORN_AFTER_SQL = """
SELECT name, email, address, CAST(birth_date AS DATE) AS birth_date
FROM shop_users
WHERE EXTRACT(YEAR FROM CAST(birth_date AS DATE)) > 1997
"""


def strict_date(text: Column, label: str = "date") -> Column:
    """Text ``YYYY-MM-DD`` as a DATE; any other non-NULL text fails the query."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    message = F.concat(F.lit(f"invalid {label}: "), text)
    return F.when(text.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(message).cast("date")
    )


def parquet_relation(path: str) -> str:
    """The Parquet table at ``path`` as a relation in SQL text."""
    return "parquet.`" + path.replace("`", "``") + "`"


def users_born_after_sql(users: str, year: int = 1997) -> str:
    """The query of :func:`users_born_after` over the table named or written as ``users``, as text for a view."""
    born = "CASE WHEN birth_date IS NULL OR try_to_timestamp(birth_date, 'yyyy-MM-dd') IS NOT NULL THEN CAST(birth_date AS DATE) "
    born += "ELSE CAST(raise_error(concat('invalid birth_date: ', birth_date)) AS DATE) END"
    return (
        f"SELECT name, email, address, birth_date FROM (SELECT name, email, address, {born} AS birth_date "
        f"FROM {users}) WHERE birth_date >= make_date({int(year) + 1}, 1, 1)"
    )


def users_born_after(users: DataFrame, year: int = 1997) -> DataFrame:
    """Users born after ``year`` (from January 1 of the next year), birth date as DATE.

    The cast is strict: a non-NULL birth date that is not a valid
    ``YYYY-MM-DD`` date fails the query rather than being skipped.
    """
    born = strict_date(F.col("birth_date"), "birth_date")
    return users.select("name", "email", "address", born.alias("birth_date")).filter(
        F.year("birth_date") > year
    )


DUPLICATE_TITLES_SQL = """
SELECT id, created_at, title, category, vendor, row_num, title_count FROM (
  SELECT id, created_at, title, category, vendor,
         ROW_NUMBER() OVER (PARTITION BY title ORDER BY id) AS row_num,
         COUNT(*) OVER (PARTITION BY title) AS title_count
  FROM shop_products)
WHERE title_count > 1
"""


def duplicate_titles(products: DataFrame) -> DataFrame:
    """Every product whose exact title is shared, numbered by id within its title.

    NULL titles form one group. Numbering uses
    :func:`number_within_groups`, so a title shared by a third of the
    catalogue is still numbered in parallel.
    """
    base = products.select("id", "created_at", "title", "category", "vendor")
    numbered = number_within_groups(base, ["title"], "id", "row_num", "title_count", min_group_size=2)
    return numbered.select("id", "created_at", "title", "category", "vendor", "row_num", "title_count")


PRODUCT_SALES_SQL = """
SELECT o.product_id, p.title, p.category, COUNT(*) AS order_count, SUM(o.total) AS total_sales
FROM shop_products p JOIN shop_orders o ON p.id = o.product_id
GROUP BY o.product_id, p.title, p.category
"""


def product_sales(products: DataFrame, orders: DataFrame, exact_sums: bool = False) -> DataFrame:
    """Order count and revenue of every product that has orders."""
    joined = _joined_product_orders(products, orders, exact_sums)
    return joined.select(
        "product_id", "title", "category", "order_count", F.col("total_sales").cast("double").alias("total_sales")
    )


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT o.product_id, p.title, SUM(o.total) AS total_sales
FROM shop_products p JOIN shop_orders o ON p.id = o.product_id
GROUP BY o.product_id, p.title
HAVING SUM(o.total) IS NOT NULL
ORDER BY total_sales DESC, o.product_id
LIMIT 10
"""


def top_products_by_revenue(products: DataFrame, orders: DataFrame, k: int = 10, exact_sums: bool = False) -> DataFrame:
    """The ``k`` products with the highest revenue; ties go to the lower id."""
    joined = _joined_product_orders(products, orders, exact_sums).filter(F.col("total_sales").isNotNull())
    return (
        joined.select("product_id", "title", F.col("total_sales").cast("double").alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col("product_id").asc())
        .limit(k)
    )


REVIEWS_PER_PRODUCT_SQL = """
SELECT r.product_id, COUNT(*) AS review_count,
       COUNT(*) FILTER (WHERE r.rating <= 3) AS low_review_count,
       MIN(r.rating) AS min_rating, MAX(r.rating) AS max_rating
FROM shop_reviews r JOIN shop_products p ON p.id = r.product_id
GROUP BY r.product_id
"""


def reviews_per_product(products: DataFrame, reviews: DataFrame, max_low_rating: int = 3) -> DataFrame:
    """Review counts and rating range of every catalogue product with reviews.

    Reviews are aggregated per product before the catalogue filter, so a
    heavily reviewed product costs one row per task.
    """
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("rating") <= max_low_rating).alias("low_review_count"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    catalogue = products.select(F.col("id").alias("product_id"))
    return per_product.join(catalogue, "product_id", "left_semi")


ORDERS_WITHOUT_PRODUCT_SQL = """
SELECT o.id, o.product_id, o.total FROM shop_orders o
WHERE o.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = o.product_id)
"""


def orders_without_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders the product joins drop: NULL product id or one not in the catalogue."""
    catalogue = products.select(F.col("id").alias("__pid"))
    missing = orders.join(catalogue, orders["product_id"] == catalogue["__pid"], "left_anti")
    return missing.select("id", "product_id", "total")
