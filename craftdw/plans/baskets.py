"""Products that the same customers order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from craftdw.sources.tables import Star

BASKET_PART = 500  # products of one customer that are paired in one piece


def customer_products(star: Star) -> DataFrame:
    """Distinct (customer_id, product_id) of all orders that have their three dimension rows.

    Product rows with the same name and description are one product at different
    prices, known by the smallest of their ids.
    """
    same = Window.partitionBy("product_name", "product_description")
    products = star.d_product.select("product_id", F.min("product_id").over(same).alias("_product"))
    orders = (
        star.f_order.select("customer_id", "craftsman_id", "product_id")
        .join(star.d_craftsman.select("craftsman_id"), "craftsman_id", "left_semi")
        .join(star.d_customer.select("customer_id"), "customer_id", "left_semi")
        .join(products, "product_id")
    )
    return orders.select("customer_id", F.col("_product").alias("product_id")).distinct()


def bought_together(baskets: DataFrame, places: int = 5, part: int = BASKET_PART) -> DataFrame:
    """For each product, the others that most of its customers also ordered, ties by smaller id.

    ``baskets`` holds distinct (customer_id, product_id).  Every pair of a customer's
    products counts, so the work grows with the square of a basket.  A basket of more than
    ``part`` products is cut into parts by a hash of the product, and each pair of parts is
    matched on its own: no task pairs more than about ``part`` squared products of one
    customer.  Pairs are counted where they arise before they are shuffled, and in one
    direction only.
    """
    sizes = baskets.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    cut = baskets.join(sizes.where("parts > 1"), "customer_id", "left").select(
        "customer_id", "product_id", F.coalesce("parts", F.lit(1)).alias("parts")
    )
    own = F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = cut.select("customer_id", own.alias("a"), every.alias("b"), F.col("product_id").alias("low"))
    right = cut.select("customer_id", every.alias("a"), own.alias("b"), F.col("product_id").alias("high"))
    pairs = left.join(right, ["customer_id", "a", "b"]).where("low < high")
    counted = pairs.groupBy("low", "high").agg(F.count(F.lit(1)).alias("common_customers"))
    both = F.explode(F.array(F.struct(F.col("low").alias("p"), F.col("high").alias("q")), F.struct(F.col("high").alias("p"), F.col("low").alias("q"))))
    directed = counted.select(both.alias("pair"), "common_customers").select(
        F.col("pair.p").alias("product_id"), F.col("pair.q").alias("other_product_id"), "common_customers"
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("common_customers"), "other_product_id")
    return directed.withColumn("place", F.row_number().over(best)).where(F.col("place") <= places)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH product AS (
  SELECT product_id, min(product_id) OVER (PARTITION BY product_name, product_description) AS product FROM d_product
), basket AS (
  SELECT DISTINCT f.customer_id, p.product
  FROM f_order f JOIN product p USING (product_id)
  JOIN d_customer c ON c.customer_id = f.customer_id JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
), pairs AS (
  SELECT a.product AS product_id, b.product AS other_product_id, count(*) AS common_customers
  FROM basket a JOIN basket b ON a.customer_id = b.customer_id AND a.product <> b.product GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY common_customers DESC, other_product_id) AS INTEGER) AS place
FROM pairs QUALIFY place <= 5"""
