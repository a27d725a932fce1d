"""Reporting tables: supplier leaderboard, price-band metrics and top-product lists.

Each report takes report facts (see :func:`vinlake.operators.star.report_facts`):
one row per fact with product and geography attributes.  The initial build keeps facts
without geography (``geo_join="left"``) and uses named price tiers; the refresh drops
them (``geo_join="inner"``) and uses numeric price ranges.

Plans: one hash aggregation per report (partial aggregation before the shuffle, so a
supplier holding a large share of the rows costs no more than any other); the
distinct-product count adds one shuffle on (group, wine_key).  The top-k lists use a
``row_number`` filter that Spark plans as a map-side ``WindowGroupLimit``, so at most
k rows per bucket and task reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinlake.functions.bands import price_band

WINERY_METRICS_COLUMNS = [
    "winery", "country", "province", "review_count", "distinct_wines", "avg_points",
    "avg_price", "min_points", "max_points", "rank_in_country_by_points",
]
TOP_WINES_COLUMNS = [
    "review_key", "wine_key", "review_title", "description", "winery", "variety",
    "designation", "country", "province", "price", "points", "price_band",
    "rank_within_bucket",
]


def winery_metrics(facts: DataFrame) -> DataFrame:
    """Per (winery, country, province): volume, distinct products, score and price.

    Ranked within country by average points then review count, both descending,
    nulls last; ties share a rank and the next rank skips.
    """
    agg = facts.groupBy("winery", "country", "province").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("wine_key").alias("distinct_wines"),
        F.avg("points").alias("avg_points"),
        F.avg("price").alias("avg_price"),
        F.min("points").alias("min_points"),
        F.max("points").alias("max_points"),
    )
    w = Window.partitionBy("country").orderBy(
        F.col("avg_points").desc_nulls_last(), F.col("review_count").desc_nulls_last()
    )
    return agg.withColumn("rank_in_country_by_points", F.rank().over(w)).select(
        *WINERY_METRICS_COLUMNS
    )


def price_band_metrics(facts: DataFrame, bands: str = "tiers") -> DataFrame:
    """Per (price band, country): volume, distinct products, average score and price."""
    agg = (
        facts.withColumn("price_band", price_band("price", bands))
        .groupBy("price_band", "country")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count_distinct("wine_key").alias("distinct_wines"),
            F.avg("points").alias("avg_points"),
            F.avg("price").alias("avg_price"),
        )
    )
    if bands == "ranges":
        return agg.select(
            "country", "price_band", "avg_points", "avg_price", "distinct_wines", "review_count"
        )
    return agg.select(
        "price_band", "country", "review_count", "distinct_wines", "avg_points", "avg_price"
    )


def top_wines(facts: DataFrame, bands: str = "tiers", min_points: int = 90, k: int = 10) -> DataFrame:
    """Best k reviews per (country, variety, price band), among priced reviews >= min_points.

    Order: points descending, price ascending, review_key ascending.  The filter runs
    before ranking, and the rank is a row number, so a bucket holds at most k rows.
    """
    candidates = facts.where(F.col("price").isNotNull() & (F.col("points") >= min_points))
    candidates = candidates.withColumn("price_band", price_band("price", bands))
    w = Window.partitionBy("country", "variety", "price_band").orderBy(
        F.col("points").desc_nulls_last(),
        F.col("price").asc_nulls_last(),
        F.col("review_key").asc_nulls_last(),
    )
    ranked = candidates.withColumn("rank_within_bucket", F.row_number().over(w))
    return ranked.where(F.col("rank_within_bucket") <= k).select(*TOP_WINES_COLUMNS)


def shortlist(top: DataFrame, country: str, variety_contains: str) -> DataFrame:
    """Top-list rows of one country whose variety contains a text, any letter case."""
    pattern = "%" + variety_contains.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") + "%"
    return top.where(
        (F.col("country") == F.lit(country)) & F.col("variety").ilike(pattern)
    ).orderBy(F.col("price_band").asc_nulls_last(), F.col("rank_within_bucket").asc_nulls_last())


def slice_report(report: DataFrame, country: str | None = None, price_band: str | None = None,
                 variety: str | None = None, min_reviews: int | None = None) -> DataFrame:
    """Dashboard filters applied to a stored report; stored ranks are kept as they are."""
    cond = F.lit(True)
    if country is not None:
        cond = cond & (F.col("country") == F.lit(country))
    if price_band is not None:
        cond = cond & (F.col("price_band") == F.lit(price_band))
    if variety is not None:
        cond = cond & (F.col("variety") == F.lit(variety))
    if min_reviews is not None:
        cond = cond & (F.col("review_count") >= F.lit(min_reviews))
    return report.where(cond)
