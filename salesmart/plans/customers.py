"""Customer-level analytics: identity resolution across sources, behavioural segments and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.functions.cleaning import strip_ws
from salesmart.operators.dedup import first_per_key
from salesmart.operators.graph import connected_components
from salesmart.plans.analytics import customer_rfm
from salesmart.plans.quality import CUSTOMER_ATTRIBUTES
from salesmart.sources.staging import sales

# Customer ids that do not identify a person: 0 is unknown, 1 the guest checkout.
NON_PERSON_IDS = [0, 1]


def customer_identity_resolution(sources: dict[int, DataFrame]) -> DataFrame:
    """Link customers (id, source) that share a normalised email into persons.

    Emails are trimmed and lower-cased; '' is no email. Persons are the
    connected components of the customer-email graph; the person id names the
    member with the smallest source, then id.
    """
    s = sales(sources, ["sale_customer_id", "customer_email"]).where(
        F.col("sale_customer_id").isNotNull() & ~F.col("sale_customer_id").isin(NON_PERSON_IDS))
    email = F.lower(F.regexp_replace(F.col("customer_email"), r"(?U)^\s+|\s+$", ""))
    links = s.select(
        F.struct(F.col("source"), F.col("sale_customer_id").alias("id")).alias("node"),
        F.when(email != "", email).alias("email"),
    ).distinct().checkpoint()
    # One link per customer and email, to the smallest customer with that email, connects the same persons.
    smallest = links.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("node").alias("first"))
    linked = connected_components(links.join(smallest, "email"), "node", "first")
    comps = (links.select("node").distinct().join(linked, "node", "left")
             .select("node", F.coalesce("component", "node").alias("component")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    out = comps.join(sizes, "component")
    person = F.concat(F.col("component.source").cast("string"), F.lit(":"), F.col("component.id").cast("string"))
    return out.select(F.col("node.id").alias("customer_id"), F.col("node.source").alias("source"),
                      person.alias("person_id"), "members")


SEGMENTS = 4


def customer_segments_kmeans(sources: dict[int, DataFrame], k: int = SEGMENTS, seed: int = 7) -> DataFrame:
    """Cluster customers into ``k`` segments on recency, frequency and spend (log-scaled, standardised).

    Uses Spark ML's distributed k-means (k-means|| initialisation); the
    features are the per-customer RFM aggregates. Segments are numbered by
    ascending mean spend so that their labels are stable across runs.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rfm = customer_rfm(sources).where(F.col("recency_days").isNotNull())
    feats = rfm.select(
        "customer_id", "source", "recency_days", "frequency", "monetary",
        F.col("recency_days").cast("double").alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("_m"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="_cluster", k=k, seed=seed),
    ])
    scored = pipeline.fit(feats).transform(feats)
    order = scored.groupBy("_cluster").agg(F.avg("_m").alias("_spend"))
    from pyspark.sql import Window
    order = order.withColumn("segment", (F.row_number().over(Window.orderBy("_spend", "_cluster")) - 1).cast("int"))
    return (scored.join(F.broadcast(order.select("_cluster", "segment")), "_cluster")
            .select("customer_id", "source", "recency_days", "frequency", "monetary", "segment"))


def _by_date() -> WindowSpec:
    return Window.partitionBy("customer_id", "source").orderBy("valid_from")


def _customer_days(sources: dict[int, DataFrame]) -> DataFrame:
    """One row per customer and sale date, with the customer's state and whether it differs from the date before.

    Sales are reduced to one state per customer and day before the window, so
    even the shared guest account brings no more rows than there are days.
    """
    s = sales(sources, ["sale_customer_id", "sale_date", *CUSTOMER_ATTRIBUTES]).where(
        F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull())
    text = s.select(F.col("sale_customer_id").cast("string").alias("customer_id"), "source",
                    F.col("sale_date").alias("valid_from"),
                    *[F.col(c).cast("string").alias(c) for c in CUSTOMER_ATTRIBUTES])
    states = first_per_key(text, ["customer_id", "source", "valid_from"], CUSTOMER_ATTRIBUTES)
    compared = F.struct(*[F.lower(strip_ws(F.col(c))).alias(c) for c in CUSTOMER_ATTRIBUTES])
    return (states.withColumn("_state", compared)
            .withColumn("_changed", ~F.col("_state").eqNullSafe(F.lag("_state").over(_by_date()))).drop("_state"))


def customer_history(sources: dict[int, DataFrame]) -> DataFrame:
    """Customer attributes over time: one row per period in which they stayed the same.

    A customer's state on a day is the first of that day's attribute tuples in
    ascending order. A new period starts when the state differs from that of the
    previous sale date by more than case and surrounding white space. The last
    period is open (``valid_to`` NULL), so a dated sale falls in exactly one.
    """
    starts = _customer_days(sources).where("_changed")
    return starts.select("customer_id", "source", "valid_from",
                         F.date_sub(F.lead("valid_from").over(_by_date()), 1).alias("valid_to"), *CUSTOMER_ATTRIBUTES)


def sales_as_of(sources: dict[int, DataFrame]) -> DataFrame:
    """Every sale with its customer's attributes in the period that holds its date.

    Periods start on sale dates, so each customer's sale dates are given their
    period first. Sales then find it by an equal date, instead of meeting all the
    periods of their customer. Sales without a date have no attributes.
    """
    period = F.struct("valid_from", *CUSTOMER_ATTRIBUTES)
    days = (_customer_days(sources)
            .withColumn("_period", F.last(F.when(F.col("_changed"), period), ignorenulls=True).over(_by_date()))
            .select("customer_id", "source", F.col("valid_from").alias("sale_date"), "_period"))
    sold = sales(sources, ["sale_customer_id", "sale_product_id", "sale_date", "sale_quantity", "sale_total_price"])
    return (sold.where(F.col("sale_customer_id").isNotNull())
            .select(F.col("sale_customer_id").cast("string").alias("customer_id"), "source",
                    F.col("sale_product_id").cast("string").alias("product_id"), "sale_date", "sale_quantity", "sale_total_price")
            .join(days, ["customer_id", "source", "sale_date"], "left")
            .select("customer_id", "source", "product_id", "sale_date", "sale_quantity", "sale_total_price", "_period.*"))
