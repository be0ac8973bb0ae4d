"""Store names and cities that look like misspellings of a more common one.

Two spellings are close when one character is added, left out or replaced. Close
texts are found through keys instead of comparing all pairs: texts that differ in
one place are equal once that place is cut out, and a text with one character more
is equal to the other once that character is gone. Each key keeps only its most
common spelling, so a popular key costs one row per spelling and not one per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.cleaning import strip_ws
from salesmart.sources.staging import tagged_union

# Stands between name and city; white space inside them is a single blank.
_BETWEEN = "\n"


def _plain(text: Column) -> Column:
    """Text as it is compared: trimmed, single blanks, lower case."""
    return F.lower(F.regexp_replace(strip_ws(text), r"(?U)[\s\x{1c}-\x{1f}]+", " "))


def _keys(text: Column) -> Column:
    """(key, side) of a text: two texts at distance 1 meet under one key, on sides that look for each other."""
    places = F.filter(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)) != _BETWEEN)

    def without(i: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))

    replaced = F.transform(places, lambda i: F.struct(F.concat(i.cast("string"), F.lit(_BETWEEN), without(i)).alias("key"), F.lit("same").alias("side")))
    longer = F.transform(places, lambda i: F.struct(without(i).alias("key"), F.lit("longer").alias("side")))
    return F.array_distinct(F.concat(replaced, longer, F.array(F.struct(text.alias("key"), F.lit("shorter").alias("side")))))


def store_spelling_fixes(sources: dict[int, DataFrame]) -> DataFrame:
    """Each spelling of a store's name and city that has a more common one at distance 0 or 1, with that one.

    Spellings are compared without regard to case and white space. Among several
    the one with the most rows counts, then the smaller name and city.
    """
    rows = tagged_union(sources, ["store_name", "store_city"]).groupBy("store_name", "store_city").agg(F.count(F.lit(1)).alias("row_count"))
    name, city = _plain(F.col("store_name")), _plain(F.col("store_city"))
    spellings = rows.where((name != "") & (city != "")).withColumn("plain", F.concat(name, F.lit(_BETWEEN), city)).checkpoint()
    # The smallest of these is the most common spelling.
    rank = F.struct((-F.col("row_count")).alias("fewer"), "store_name", "store_city")
    texts = spellings.groupBy("plain").agg(F.min(rank).alias("own"))
    keyed = texts.select("plain", "own", F.inline(_keys(F.col("plain")))).checkpoint()
    best = keyed.groupBy("key", "side").agg(F.min("own").alias("found"))
    wanted = F.when(F.col("side") == "longer", "shorter").when(F.col("side") == "shorter", "longer").otherwise("same")
    near = (keyed.withColumn("side", wanted).join(best, ["key", "side"]).groupBy("plain").agg(F.min("found").alias("found")))
    chosen = texts.join(near, "plain", "left").select(
        "plain", F.least("own", "found").alias("best"), F.when(F.col("found") < F.col("own"), 1).otherwise(0).alias("distance"))
    return (spellings.join(chosen, "plain")
            .where((F.col("store_name") != F.col("best.store_name")) | (F.col("store_city") != F.col("best.store_city")))
            .select("store_name", "store_city", "row_count", F.col("best.store_name").alias("suggested_name"),
                    F.col("best.store_city").alias("suggested_city"), (-F.col("best.fewer")).alias("suggested_count"), "distance"))
