"""Products bought by the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ranking import rank_within
from salesmart.plans.customers import NON_PERSON_IDS
from salesmart.sources.staging import tagged_union

UNKNOWN_PRODUCT = 0


def also_bought(sources: dict[int, DataFrame], per_product: int = 5) -> DataFrame:
    """For each product, the products that most of its buyers also bought (ties: smaller id).

    Purchases are made distinct first, so repeat buys cost nothing in the join on
    the customer. The join meets each pair of products once, smaller id first;
    every task sums its pairs before they are shuffled, and only the sums are
    mirrored. The best products are picked within hash buckets of a product's
    partners before its survivors meet in one task.
    """
    bought = (tagged_union(sources, ["sale_customer_id", "sale_product_id"])
              .where(~F.col("sale_customer_id").isin(NON_PERSON_IDS) & (F.col("sale_product_id") != UNKNOWN_PRODUCT))
              .select("source", F.col("sale_customer_id").alias("customer"), F.col("sale_product_id").alias("product"))
              .distinct())
    other = bought.withColumnRenamed("product", "other")
    shared = (bought.join(other, ["source", "customer"]).where(F.col("product") < F.col("other"))
              .groupBy("source", "product", "other").agg(F.count(F.lit(1)).alias("customers")))
    both_ways = F.explode(F.array(F.struct(F.col("product").alias("product_id"), F.col("other").alias("also_product_id")),
                                  F.struct(F.col("other").alias("product_id"), F.col("product").alias("also_product_id"))))
    partners = shared.select("source", "customers", both_ways.alias("p")).select("source", "customers", "p.*")
    order = F.struct(-F.col("customers"), F.col("also_product_id"))
    best = rank_within(partners, ["source", "product_id"], order, per_product, bucket_key=["also_product_id"])
    buyers = bought.groupBy("source", F.col("product").alias("product_id")).agg(F.count(F.lit(1)).alias("_buyers"))
    return best.join(buyers, ["source", "product_id"]).select(
        "product_id", "source", "rank", "also_product_id", "customers",
        (F.col("customers") / F.col("_buyers")).alias("share"))
