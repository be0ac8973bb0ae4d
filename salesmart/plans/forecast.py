"""Straight-line revenue trend and a six-month forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_index
from salesmart.sources.staging import sales

# Month 0 of the trend (t = 0).
TREND_ORIGIN_YEAR = 2019
HORIZON_MONTHS = 6


def revenue_trend_forecast(sources: dict[int, DataFrame], horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Least-squares line through monthly revenue, forecast for the months after the last one.

    Monthly revenue is one aggregate; the fit needs only five sums over the
    months, computed in one more aggregate; the forecast months are generated
    from the last month with ``sequence``. Nothing is collected to the driver.
    """
    s = sales(sources, ["sale_date", "sale_total_price"]).where(
        F.col("sale_date").isNotNull() & F.col("sale_total_price").isNotNull())
    origin = TREND_ORIGIN_YEAR * 12
    monthly = s.groupBy((month_index(F.col("sale_date")) - origin).alias("t")).agg(
        F.sum("sale_total_price").cast("double").alias("y"))
    t, y = F.col("t").cast("double"), F.col("y")
    fit = monthly.agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(t).alias("st"), F.sum(y).alias("sy"),
                      F.sum(t * t).alias("stt"), F.sum(t * y).alias("sty"), F.max("t").alias("last"))
    slope = (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / (F.col("n") * F.col("stt") - F.col("st") ** 2)
    fit = fit.where(F.col("n") >= 2).withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    future = fit.select("a", "b", F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)).alias("t"))
    m = F.col("t") + origin
    return (future.select((F.floor(m / 12)).cast("int").alias("year"), (m % 12 + 1).cast("int").alias("month"),
                          (F.col("a") + F.col("b") * F.col("t")).alias("forecast"), F.col("b").alias("slope"))
            .orderBy("year", "month"))
