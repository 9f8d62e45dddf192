"""Recommend popular products from the categories a customer buys from.

Category preference is modelled from the customer's purchase history, smoothed towards the global distribution.
Product choice within a category follows global popularity. The resulting score for a product is

    buyers * (the customer's purchases in its category / all purchases in its category + smoothing / all purchases).

Products are ranked once per group (``shelf``): one group per category and one for all products. A customer's best
recommendations must be among the top unpurchased products of the groups they bought from, so only those are scored.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright import scratch
from martwright.operators.joins import skew_join
from martwright.plans.logistics import parse_order_timestamps
from martwright.plans.models import join_buyer_columns
from martwright.plans.products import get_product_categories

_CUSTOMER_KEY = "customer_unique_id"
_ALL_PRODUCTS_GROUP = "everything"
_TIE_BUCKETS = 256


def get_past_purchases(
    orders: DataFrame, customers: DataFrame, items: DataFrame, before: date
) -> DataFrame:
    """Return distinct customer-product pairs from orders of any status purchased before the given date."""
    past_orders = (
        parse_order_timestamps(orders, "purchased_at")
        .where(F.to_date("purchased_at") < F.lit(before))
        .drop("purchased_at")
    )
    buyers = join_buyer_columns(
        past_orders,
        customers.dropna(subset=[_CUSTOMER_KEY]),
        _CUSTOMER_KEY,
        source=orders,
    ).distinct()
    return (
        skew_join(items.select("order_id", "product_id").dropna(), buyers, "order_id")
        .drop("order_id")
        .distinct()
    )


def _rank_products_by_popularity(
    purchases: DataFrame, products: DataFrame, block_size: int
) -> DataFrame:
    """Rank purchased products by descending buyer count per group, as a ``block`` and an offset in it (``place``).

    A group can be as large as the catalogue, so rows are numbered within hash buckets of equal popularity, and only
    the bucket sizes go through a cumulative sum.
    """
    groups = F.array_compact(
        F.array(
            F.lit(_ALL_PRODUCTS_GROUP),
            F.concat(F.lit("category "), "product_category_name"),
        )
    )
    tie_bucket = F.pmod(F.hash("product_id"), F.lit(_TIE_BUCKETS))
    popularity = scratch.save(
        purchases.groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
        .join(get_product_categories(products), "product_id", "left")
        .select(
            "product_id",
            "buyers",
            tie_bucket.alias("tie"),
            F.explode(groups).alias("shelf"),
        )
    )
    group_window = Window.partitionBy("shelf")
    bucket_key = ["shelf", "buyers", "tie"]
    buckets = (
        popularity.groupBy(bucket_key)
        .count()
        .select(
            *bucket_key,
            (
                F.sum("count").over(group_window.orderBy(F.desc("buyers"), "tie"))
                - F.col("count")
            ).alias("ahead"),
            (
                F.col("buyers")
                / F.sum(F.col("buyers") * F.col("count")).over(group_window)
            ).alias("share"),
        )
    )
    position = (
        F.col("ahead")
        + F.row_number().over(Window.partitionBy(bucket_key).orderBy("product_id"))
        - 1
    )
    return (
        popularity.join(buckets, bucket_key)
        .withColumn("position", position)
        .select(
            "shelf",
            F.floor(F.col("position") / block_size).alias("block"),
            (F.col("position") % block_size).cast("int").alias("place"),
            "product_id",
            "buyers",
            "share",
        )
    )


def _get_top_unpurchased_products(
    purchases: DataFrame, ranked_products: DataFrame, top_k: int, block_size: int
) -> DataFrame:
    """Return the purchase count (``owned``) and top unpurchased products per customer and group they bought from.

    For a customer with n purchases, the candidates are within the first n + ``top_k`` ranks. That is a single block
    for most customers. A heavy buyer gets one row per block, so no collected array exceeds the block size.
    """
    purchases_by_block = (
        skew_join(
            purchases,
            ranked_products.select("product_id", "shelf", "block", "place"),
            "product_id",
        )
        .groupBy(_CUSTOMER_KEY, "shelf", "block")
        .agg(F.collect_list("place").alias("taken"))
    )
    last_block = F.floor((F.col("owned") + top_k - 1) / block_size)
    purchased_offsets = F.coalesce("taken", F.array())
    candidate_offsets = F.slice(
        F.array_except(
            F.sequence(F.lit(0), F.size(purchased_offsets) + top_k - 1),
            purchased_offsets,
        ),
        1,
        top_k,
    )
    lookups = scratch.save(
        purchases_by_block.groupBy(_CUSTOMER_KEY, "shelf")
        .agg(F.sum(F.size("taken")).alias("owned"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
        .join(purchases_by_block, [_CUSTOMER_KEY, "shelf", "block"], "left")
        .select(
            _CUSTOMER_KEY,
            "shelf",
            "block",
            "owned",
            candidate_offsets.alias("free_places"),
        )
    )
    candidate_products = ranked_products.join(
        lookups.select("shelf", "block").distinct(), ["shelf", "block"]
    )
    blocks = candidate_products.groupBy("shelf", "block").agg(
        F.sort_array(
            F.collect_list(F.struct("place", "product_id", "buyers", "share"))
        ).alias("stock")
    )
    return (
        skew_join(lookups, blocks, ["shelf", "block"])
        .withColumn("free_place", F.explode("free_places"))
        .select(
            _CUSTOMER_KEY, "shelf", "owned", F.get("stock", "free_place").alias("offer")
        )
        .where(F.isnotnull("offer"))
    )


def recommend(
    purchases: DataFrame,
    products: DataFrame,
    top_k: int = 5,
    smoothing: float = 2.0,
    block_size: int = 128,
) -> DataFrame:
    """Return each customer's ``top_k`` products by ``product_rank``, among those bought only by other customers."""
    purchases = scratch.save(purchases)
    ranked_products = scratch.save(
        _rank_products_by_popularity(purchases, products, block_size)
    )
    category_affinity = F.when(
        F.col("shelf") != _ALL_PRODUCTS_GROUP, F.col("owned") * F.col("offer.share")
    ).otherwise(0.0)
    score = category_affinity + F.col("offer.buyers") * (
        smoothing / max(purchases.count(), 1)
    )
    rank = F.row_number().over(
        Window.partitionBy(_CUSTOMER_KEY).orderBy(F.desc("score"), "product_id")
    )
    # A product can be a candidate in two groups, so keep 2 * top_k rows until they are deduplicated.
    return (
        _get_top_unpurchased_products(purchases, ranked_products, top_k, block_size)
        .select(_CUSTOMER_KEY, "offer.product_id", score.alias("score"))
        .withColumn("offer_rank", rank)
        .where(F.col("offer_rank") <= 2 * top_k)
        .groupBy(_CUSTOMER_KEY, "product_id")
        .agg(F.max("score").alias("score"))
        .select(_CUSTOMER_KEY, rank.alias("product_rank"), "product_id")
        .where(F.col("product_rank") <= top_k)
    )
