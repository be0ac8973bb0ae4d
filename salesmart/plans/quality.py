"""Data-quality reports over staging and the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.cleaning import is_blank, strip_ws
from salesmart.functions.money import money_sum
from salesmart.plans.star import UNKNOWN_STORE
from salesmart.schema import DATE_FIELDS, DECIMAL_FIELDS, FIELDS, INT_FIELDS
from salesmart.sources.staging import UNKNOWN_DATE, sales, tagged_union

CUSTOMER_ATTRIBUTES = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email", "customer_country",
    "customer_postal_code", "customer_pet_type", "customer_pet_name", "customer_pet_breed",
]


def customer_id_conflicts(customers: DataFrame) -> DataFrame:
    """Customer keys whose dimension rows disagree on the customer's attributes.

    A struct of all attributes is never NULL itself, so a distinct count over
    it treats NULL attributes as equal values.
    """
    return (customers.groupBy("customer_id", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*CUSTOMER_ATTRIBUTES)).alias("variants"),
        F.count_distinct("customer_email").alias("emails"))
        .where(F.col("variants") > 1).orderBy(F.col("rows").desc(), "customer_id", "source"))


def customer_id_conflicts_by_source_pair(customers: DataFrame) -> DataFrame:
    """Customer ids known to both sources whose attributes differ between them.

    Counts the variants of each source, those in both, and the emails in both.
    The sources' ways to store a missing value count as equal: NULL and blank
    text as '', no age as 0.
    """
    def in_both(values: DataFrame, *by: str) -> DataFrame:
        return values.groupBy("customer_id", *by).agg(
            F.max((F.col("source") == 1).cast("int")).alias("in1"), F.max((F.col("source") == 2).cast("int")).alias("in2"))

    missing = {c: F.lit("0" if c == "customer_age" else "") for c in CUSTOMER_ATTRIBUTES}
    alike = customers.withColumns({c: F.when(is_blank(F.col(c).cast("string")), missing[c]).otherwise(F.col(c).cast("string"))
                                   for c in CUSTOMER_ATTRIBUTES})
    variants = in_both(alike, *CUSTOMER_ATTRIBUTES).groupBy("customer_id").agg(
        F.sum("in1").alias("source1_variants"), F.sum("in2").alias("source2_variants"),
        F.sum(F.col("in1") * F.col("in2")).alias("shared_variants"))
    email = F.lower(strip_ws(F.col("customer_email")))
    emails = (in_both(alike.select("customer_id", "source", email.alias("email")).where("email != ''"), "email")
              .groupBy("customer_id").agg(F.sum(F.col("in1") * F.col("in2")).alias("shared_emails")))
    known = (F.col("source1_variants") > 0) & (F.col("source2_variants") > 0)
    differ = F.greatest("source1_variants", "source2_variants") > F.col("shared_variants")
    return (variants.where(known & differ).join(emails, "customer_id", "left")
            .withColumn("shared_emails", F.coalesce("shared_emails", F.lit(0).cast("long"))))


def store_lookup_ambiguity(sources: dict[int, DataFrame], stores: DataFrame) -> DataFrame:
    """(store name, city) pairs with several store rows, and the extra facts the lookup adds."""
    pairs = (stores.where(F.col("store_name").isNotNull() & F.col("store_city").isNotNull())
             .groupBy("store_name", "store_city").agg(F.count(F.lit(1)).alias("store_count"))
             .where(F.col("store_count") > 1))
    u = tagged_union(sources, ["sale_customer_id", "store_name", "store_city"])
    staged = (u.where(F.col("sale_customer_id").isNotNull())
              .groupBy("store_name", "store_city").agg(F.count(F.lit(1)).alias("staging_rows")))
    j = pairs.join(staged, ["store_name", "store_city"], "left")
    rows = F.coalesce(F.col("staging_rows"), F.lit(0)).cast("long")
    return (j.select("store_name", "store_city", "store_count", rows.alias("staging_rows"),
                     (rows * (F.col("store_count") - 1)).alias("extra_fact_rows"))
            .orderBy(F.col("extra_fact_rows").desc(), "store_name", "store_city"))


def duplicate_staging_rows(sources: dict[int, DataFrame]) -> DataFrame:
    """Per source: rows, distinct rows over all 50 columns, repeats and the most copies of one row."""
    parts = []
    for tag, df in sorted(sources.items()):
        copies = df.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(copies.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_count"),
            F.coalesce(F.max("_copies"), F.lit(0)).cast("long").alias("max_copies"))
            .select(F.lit(tag).cast("int").alias("source"), "row_count", "distinct_count",
                    (F.col("row_count") - F.col("distinct_count")).alias("repeated_rows"), "max_copies"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _blank_flag(field: str) -> F.Column:
    c = F.col(field)
    if field in INT_FIELDS or field in DECIMAL_FIELDS:
        return c == 0
    if field in DATE_FIELDS:
        return c == F.lit(UNKNOWN_DATE).cast("date")
    return c.isNotNull() & is_blank(c)


def _compared(field: str) -> F.Column:
    """A value as bytes for exact comparison; texts longer than a SHA-256 digest are replaced by theirs."""
    text = F.col(field).cast("string")
    return F.when(F.octet_length(text) > 32, F.unhex(F.sha2(text, 256))).otherwise(F.encode(text, "UTF-8"))


def staging_column_profile(sources: dict[int, DataFrame]) -> DataFrame:
    """Per source and column: rows, NULLs, blanks (empty or white-space text, zero, 1970-01-01), distinct values.

    Rows, NULLs and blanks come from one plain aggregate per source. Only the
    distinct counts need a row per value; they shuffle at most 32 bytes of it.
    """
    parts = []
    for tag, df in sorted(sources.items()):
        totals = df.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count(f).alias(f"known_{f}") for f in FIELDS],
                        *[F.count_if(_blank_flag(f)).alias(f"blank_{f}") for f in FIELDS])
        per_column = totals.select("rows", F.posexplode(F.array(*[
            F.struct(F.lit(f).alias("column_name"), (F.col("rows") - F.col(f"known_{f}")).alias("nulls"),
                     F.col(f"blank_{f}").alias("blanks")) for f in FIELDS])).alias("pos", "c")).select("pos", "rows", "c.*")
        values = df.select(F.posexplode(F.array(*[_compared(f) for f in FIELDS])).alias("pos", "value"))
        distinct = (values.where(F.col("value").isNotNull()).distinct()
                    .groupBy("pos").agg(F.count(F.lit(1)).alias("distinct_values")))
        parts.append(per_column.join(distinct, "pos", "left").select(
            F.lit(tag).alias("source"), "column_name", "rows", "nulls", "blanks",
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"), "pos"))
    return reduce(lambda a, b: a.unionByName(b), parts).orderBy("source", "pos").drop("pos")


def price_consistency(sources: dict[int, DataFrame]) -> DataFrame:
    """Per source and category: sales whose total differs from unit price times quantity."""
    u = tagged_union(sources, ["product_category", "product_price", "sale_quantity", "sale_total_price"])
    u = u.where(F.col("product_price").isNotNull() & F.col("sale_quantity").isNotNull()
                & F.col("sale_total_price").isNotNull())
    expected = F.col("product_price") * F.col("sale_quantity")
    off = expected != F.col("sale_total_price")
    return (u.groupBy("source", "product_category").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(off, F.lit(1))).alias("mismatched"),
        F.sum(F.when(off, expected - F.col("sale_total_price"))).cast("decimal(22,2)").alias("difference"))
        .orderBy("source", "product_category"))


def expired_product_sales(sources: dict[int, DataFrame]) -> DataFrame:
    """Products sold after their expiry date or before their release date, per (product, source)."""
    s = sales(sources, ["sale_product_id", "sale_date", "product_expiry_date", "product_release_date"]).where(
        F.col("sale_product_id").isNotNull() & F.col("sale_date").isNotNull())
    expired = F.col("product_expiry_date").isNotNull() & (F.col("sale_date") > F.col("product_expiry_date"))
    early = F.col("product_release_date").isNotNull() & (F.col("sale_date") < F.col("product_release_date"))
    return (s.groupBy(F.col("sale_product_id").alias("product_id"), "source").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(expired, F.lit(1))).alias("expired_sales"),
        F.count(F.when(early, F.lit(1))).alias("early_sales"))
        .where((F.col("expired_sales") + F.col("early_sales")) > 0)
        .orderBy("product_id", "source"))


def revenue_reconciliation(sources: dict[int, DataFrame], fact: DataFrame) -> DataFrame:
    """Per source: staging rows and revenue with a customer against the fact rows built from them."""
    u = tagged_union(sources, ["sale_customer_id", "sale_total_price"]).where(F.col("sale_customer_id").isNotNull())
    staged = u.groupBy("source").agg(F.count(F.lit(1)).alias("staging_rows"),
                                     money_sum(F.sum("sale_total_price")).alias("staging_revenue"))
    facts = fact.groupBy(F.col("customer_source").alias("source")).agg(
        F.count(F.lit(1)).alias("fact_rows"), money_sum(F.sum("sale_total_price")).alias("fact_revenue"),
        F.count(F.when(F.col("store_id") == UNKNOWN_STORE, F.lit(1))).alias("unmatched_store_rows"))
    tags = fact.sparkSession.createDataFrame([(t,) for t in sorted(sources)], "source int")
    out = tags.join(staged, "source", "left").join(facts, "source", "left")
    return out.select(
        "source", F.coalesce(F.col("staging_rows"), F.lit(0)).cast("long").alias("staging_rows"),
        F.col("staging_revenue"),
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.col("fact_revenue"),
        F.coalesce(F.col("unmatched_store_rows"), F.lit(0)).cast("long").alias("unmatched_store_rows"),
    ).orderBy("source")
