"""Decisions of the shop: stock for orders, loyal customers, complaints and personal offers.

The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.timestamps import lit_wallclock, year_month_text
from martwright.operators.skew import running_totals
from martwright.plans.customers import products_bought_together
from martwright.workspace import stored

ALLOCATE_STOCK_SQL = """
WITH asked AS (
  SELECT o.id AS order_id, o.product_id, o.created_at, GREATEST(COALESCE(o.quantity, 0), 0) AS units,
         GREATEST(COALESCE(p.quantity, 0), 0) AS stock
  FROM shop_orders o LEFT JOIN shop_products p ON p.id = o.product_id),
taken AS (SELECT *, SUM(units) OVER (PARTITION BY product_id ORDER BY created_at NULLS LAST, order_id) - units AS earlier FROM asked)
SELECT order_id, product_id, CAST(LEAST(units, GREATEST(stock - earlier, 0)) AS BIGINT) AS filled_units,
       CAST(units - LEAST(units, GREATEST(stock - earlier, 0)) AS BIGINT) AS missing_units
FROM taken
"""


def allocate_stock(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units that each order gets from its product's stock, first come first served, and those it lacks.

    Orders without a date come last; of orders at the same time the smaller id
    comes first. An unknown product, and a NULL or negative stock, has nothing
    to give; a NULL or negative quantity asks for nothing. A product's orders
    are shared out over tasks, however many there are.
    """
    units = lambda name: F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0)).cast("long")
    asked = orders.select(F.col("id").alias("order_id"), "product_id", "created_at", units("quantity").alias("units"))
    stock = products.select(F.col("id").alias("product_id"), units("quantity").alias("stock"))
    order = [F.col("created_at").asc_nulls_last(), F.col("order_id")]
    taken = running_totals(asked.join(stock, "product_id", "left").fillna(0, ["stock"]), ["product_id"], order, {"up_to": F.col("units")})
    filled = F.least(F.col("units"), F.greatest(F.col("stock") - F.col("up_to") + F.col("units"), F.lit(0)))
    return taken.select("order_id", "product_id", filled.alias("filled_units"), (F.col("units") - filled).alias("missing_units"))


CUSTOMER_RETENTION_SQL = """
WITH months AS (
  SELECT user_id, date_trunc('month', created_at) AS month, SUM(total) AS total_sales
  FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2),
cohorts AS (SELECT *, MIN(month) OVER (PARTITION BY user_id) AS first_month FROM months)
SELECT strftime(first_month, '%Y-%m') AS cohort_month, CAST(date_diff('month', first_month, month) AS INTEGER) AS months_since,
       FIRST_VALUE(COUNT(*)) OVER (PARTITION BY first_month ORDER BY month) AS cohort_size,
       COUNT(*) AS active_customers, SUM(total_sales) AS total_sales
FROM cohorts GROUP BY first_month, month
"""


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers who first ordered in a month order in each later month, and for how much.

    ``months_since`` counts calendar months from the first one, 0. Months in
    which nobody of a cohort ordered are absent, and so are orders without a
    customer or date.
    """
    number = (F.year("created_at") * 12 + F.month("created_at")).alias("month")
    months = orders.where("user_id IS NOT NULL AND created_at IS NOT NULL").groupBy("user_id", number, year_month_text("created_at").alias("name"))
    months = months.agg(F.sum("total").alias("total_sales"))
    first = F.min(F.struct("month", "name")).over(Window.partitionBy("user_id"))
    since = months.withColumn("first", first).withColumn("months_since", (F.col("month") - F.col("first.month")).cast("int"))
    active = since.groupBy(F.col("first.name").alias("cohort_month"), "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("total_sales").alias("total_sales")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", "total_sales")


# A run of letters, marks and digits; an apostrophe between two of them belongs to it.
WORD = r"[\p{L}\p{M}\p{Nd}]+(?:'[\p{L}\p{M}\p{Nd}]+)*"

COMPLAINT_WORDS_SQL = rf"""
WITH reviews AS (
  SELECT p.category, r.rating <= 3 AS low, list_distinct(regexp_extract_all(lower(r.body), '{WORD.replace("'", "''")}')) AS words
  FROM shop_reviews r JOIN shop_products p ON p.id = r.product_id
  WHERE r.rating IS NOT NULL AND r.body IS NOT NULL AND p.category IS NOT NULL),
totals AS (SELECT category, COUNT(*) FILTER (WHERE low) AS low_total, COUNT(*) AS total FROM reviews GROUP BY category),
words AS (
  SELECT category, word, COUNT(*) FILTER (WHERE low) AS low_reviews, COUNT(*) AS all_reviews
  FROM (SELECT category, low, UNNEST(words) AS word FROM reviews) GROUP BY category, word)
SELECT category, word, low_reviews, all_reviews, (low_reviews / low_total) / (all_reviews / total) AS lift
FROM words JOIN totals USING (category) WHERE low_reviews > 0
"""


def complaint_words(reviews: DataFrame, products: DataFrame, max_low_rating: int = 3) -> DataFrame:
    """Words of low-rated reviews per product category, with how much more often than usual they occur there.

    ``lift`` is the share of the category's low-rated reviews with the word,
    divided by the share of all its reviews with it. A word counts once per
    review, in lower case. Categories compare exactly.
    """
    category = products.where("category IS NOT NULL").select(F.col("id").alias("product_id"), "category")
    words = F.array_distinct(F.regexp_extract_all(F.lower("body"), F.lit(WORD.replace("]+", "]++").replace(")*", ")*+")), F.lit(0)))
    rated = reviews.where("rating IS NOT NULL AND body IS NOT NULL").join(category, "product_id")
    # An entry without a word stands for the review itself.
    entries = F.explode(F.concat(words, F.array(F.lit(None).cast("string"))))
    counts = rated.select("category", (F.col("rating") <= max_low_rating).alias("low"), entries.alias("word")).groupBy("category", "word").agg(
        F.count_if("low").alias("low_reviews"), F.count(F.lit(1)).alias("all_reviews")
    )
    counts = stored(counts, "review-words")
    totals = counts.where("word IS NULL").select("category", F.col("low_reviews").alias("low_total"), F.col("all_reviews").alias("total"))
    lift = (F.col("low_reviews") / F.col("low_total")) / (F.col("all_reviews") / F.col("total"))
    return counts.where("word IS NOT NULL AND low_reviews > 0").join(totals, "category").select(
        "category", "word", "low_reviews", "all_reviews", lift.alias("lift")
    )


#: Neighbours that a product keeps, and how many expected customers weigh as much as what was observed.
NEIGHBOURS, PRIOR_CUSTOMERS = 50, 5
#: Popular products that travel to a customer in one row.
POPULAR_BLOCK = 32
#: Products of customers that one task finds offers for, so that their votes fit in its memory.
BASKET_ROWS_PER_TASK = 1 << 15


def recommend_products(orders: DataFrame, learn_before: datetime = datetime(2020, 1, 1), top: int = 10) -> DataFrame:
    """``top`` products that are new to each customer, from what customers with similar orders buy.

    Only orders before ``learn_before`` with a customer and a product count.
    Each product keeps the neighbours that its buyers order most, where a small
    number of shared customers is drawn towards what chance would give. A
    customer's products vote for their neighbours. Where these don't suffice,
    the products with the most customers follow. Ties go to the smaller id.
    """
    early = orders.where("user_id IS NOT NULL AND product_id IS NOT NULL").where(F.col("created_at") < lit_wallclock(learn_before))
    baskets = stored(early.select("user_id", "product_id").distinct(), "early-baskets")
    pairs = stored(products_bought_together(early.select("user_id", "product_id")), "early-pairs")
    customers = baskets.agg(F.countDistinct("user_id").alias("all_customers"))
    both = F.array(F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("other"), F.col("customers_b").alias("n")),
                   F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("other"), F.col("customers_a").alias("n")))
    chance = F.col("customers_a") * F.col("customers_b") / F.col("all_customers")
    drawn = (F.col("customers_both") + PRIOR_CUSTOMERS) / (chance + PRIOR_CUSTOMERS)
    votes = pairs.join(F.broadcast(customers)).select(F.inline(both), drawn.alias("drawn")).withColumn("vote", F.col("n") * F.col("drawn"))
    nearest = Window.partitionBy("product_id").orderBy(F.desc("vote"), "other")
    neighbours = votes.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= NEIGHBOURS)
    # All neighbours of a product travel in one row, and a product that the customer has with a NULL vote.
    offered = neighbours.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("other", "vote"))).alias("offered"))
    offered = stored(offered.select("product_id", F.col("offered.other").alias("offers"), F.col("offered.vote").alias("votes")), "neighbours")
    voted = baskets.join(offered, "product_id").select("user_id", "offers", "votes")
    owned = baskets.select("user_id", F.array("product_id").alias("offers"), F.array(F.lit(None).cast("double")).alias("votes"))

    sizes = baskets.groupBy("user_id").agg(F.count(F.lit(1)).alias("owned"))
    popular = running_totals(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), [], [F.desc("n"), F.col("product_id")], {"place": F.lit(1)})
    popular = stored(popular.select(F.col("place").cast("long").alias("place"), "product_id", F.col("n").alias("buyers")), "popular-products")
    block = F.floor((F.col("place") - 1) / POPULAR_BLOCK).alias("block")
    blocks = popular.groupBy(block).agg(F.sort_array(F.collect_list(F.struct("place", "product_id", (F.col("buyers") * 1e-9).alias("vote")))).alias("popular"))
    blocks = stored(blocks.select("block", F.col("popular.product_id").alias("offers"), F.col("popular.vote").alias("votes")), "popular-blocks")
    # A customer with k products has enough new ones among the first k + top.
    wanted = sizes.withColumn("wanted", F.col("owned") + top)
    wanted = wanted.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("wanted") - 1) / POPULAR_BLOCK))))
    first = lambda name: F.slice(name, F.lit(1), F.least(F.lit(POPULAR_BLOCK), F.col("wanted") - F.col("block") * POPULAR_BLOCK).cast("int")).alias(name)
    filling = wanted.join(blocks, "block").select("user_id", first("offers"), first("votes"))

    tasks = 1 + baskets.count() // BASKET_ROWS_PER_TASK
    everything = voted.unionByName(filling).unionByName(owned).repartition(tasks, "user_id")
    offers = everything.select("user_id", F.inline(F.arrays_zip("offers", "votes")).alias("product_id", "vote"))
    scored = offers.groupBy("user_id", "product_id").agg(F.sum("vote").alias("vote"), F.count_if(F.col("vote").isNull()).alias("owned"))
    best = Window.partitionBy("user_id").orderBy(F.round("vote", 9).desc(), "product_id")
    ranked = scored.where("owned = 0").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select("user_id", "rank", "product_id")
