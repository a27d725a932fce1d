"""Daily figures that add up: reports over any span of dates without reading reviews again.

A day is stored as sums and, for distinct products, as a HyperLogLog sketch.  Sums add up and
sketches merge, so that a product reviewed on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake.functions.bands import price_tier
from vinlake.operators.star import WINE_NATURAL, normalised, wine_key

GROUP = ["price_band", "country"]
SUMS = ["review_count", "points_sum", "points_count", "price_sum", "price_count"]
# 2^14 registers: a standard error below 1 %, at most 16 KB for a group and day.
SKETCH_BITS = 14


def daily_figures(raw: DataFrame) -> DataFrame:
    """Figures per loading day, price band and country; every raw row counts."""
    rows = normalised(raw, [*WINE_NATURAL, "country"])
    return rows.groupBy(F.to_date("loaded_at").alias("day"), price_tier("price").alias("price_band"), "country").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("points").alias("points_sum"), F.count("points").alias("points_count"),
        F.sum("price").alias("price_sum"), F.count("price").alias("price_count"),
        F.hll_sketch_agg(wine_key(), SKETCH_BITS).alias("wines"))


def merged_figures(daily: DataFrame, *by: str) -> DataFrame:
    """The report over all rows of ``daily``, one for each value of ``by``."""
    sums = daily.groupBy(*by, *GROUP).agg(*[F.sum(c).alias(c) for c in SUMS], F.hll_union_agg("wines").alias("wines"))
    return sums.select(
        *by, *GROUP, "review_count",
        F.try_divide("points_sum", "points_count").alias("avg_points"),
        F.try_divide("price_sum", "price_count").alias("avg_price"),
        F.hll_sketch_estimate("wines").cast("double").alias("approx_distinct_wines"))


def trailing_figures(daily: DataFrame, days: int) -> DataFrame:
    """For every day from the first to the last: the report over the ``days`` days that end with it."""
    last = daily.agg(F.max("day").alias("last")).first()["last"]
    counts_until = F.least(F.date_add("day", days - 1), F.lit(last).cast("date"))
    return merged_figures(daily.withColumn("day", F.explode(F.sequence("day", counts_until))), "day")
