"""Monthly editions of the supplier leaderboard, and how ranks moved between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinlake.operators import star
from vinlake.plans.warehouse import Warehouse
from vinlake.sources.tables import raw_reviews
from vinlake.streaming.report_state import ReportState

LEADERBOARD = "winery_leaderboard"
SUPPLIER = ["winery", "country", "province"]


def publish_editions(wh: Warehouse, raw: DataFrame) -> None:
    """Publish an edition for every month with loads that has none yet.

    An edition covers all rows loaded before the midnight that ends its month.  Months are added
    to a running state one after the other, so each row is aggregated once.
    """
    month_end = F.to_timestamp_ntz(F.add_months(F.date_trunc("month", "loaded_at"), 1).cast("string"), F.lit("yyyy-MM-dd"))
    months = [r[0] for r in raw.select(month_end).distinct().orderBy(month_end).collect()]
    published = set()
    if wh.exists("gold", LEADERBOARD):
        published = {r[0] for r in wh.editions(LEADERBOARD).select("published_at").distinct().collect()}
    state = ReportState(Warehouse(wh.spark, f"{wh.root}/leaderboard_state"))
    for published_at in months:
        if published_at in published:
            continue
        month = published_at.year * 12 + published_at.month
        state.update(star.report_facts(raw.where(month_end == F.lit(published_at)), "inner"), month)
        board = state.reports(month)["winery_metrics"].withColumn("published_at", F.lit(published_at))
        wh.publish(board, "gold", LEADERBOARD, "Supplier leaderboard, one edition per month.")


def leaderboard_editions(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every edition's leaderboard with each supplier's rank and score in the edition before."""
    wh = Warehouse(spark, warehouse)
    publish_editions(wh, raw_reviews(spark, source_dir))
    if not wh.exists("gold", LEADERBOARD):
        return spark.createDataFrame([], EDITION_SCHEMA)
    before = Window.partitionBy(*SUPPLIER).orderBy("published_at")
    rank = F.col("rank_in_country_by_points")
    # Editions only grow, so a supplier's last edition is always the one before.
    return wh.editions(LEADERBOARD).select(
        "published_at", *SUPPLIER, "review_count", "avg_points", "avg_price", rank,
        F.lag(rank).over(before).alias("previous_rank"), F.lag("avg_points").over(before).alias("previous_avg_points"),
        (F.lag(rank).over(before) - rank).alias("rank_change"))


EDITION_SCHEMA = """published_at timestamp_ntz, winery string, country string, province string, review_count long,
 avg_points double, avg_price double, rank_in_country_by_points int, previous_rank int, previous_avg_points double,
 rank_change int"""

# Each edition is the refresh leaderboard over the rows loaded before it (DuckDB dialect).
LEADERBOARD_EDITIONS_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', loaded_at) + INTERVAL 1 MONTH AS TIMESTAMP) AS published_at
                FROM wine_reviews),
g AS (SELECT published_at, NULLIF(winery, '') AS winery, NULLIF(country, '') AS country, NULLIF(province, '') AS province,
             count(*) AS review_count, avg(points) AS avg_points, avg(CAST(price AS DOUBLE)) AS avg_price
      FROM months JOIN wine_reviews ON loaded_at < published_at WHERE NULLIF(country, '') IS NOT NULL GROUP BY 1, 2, 3, 4),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY published_at, country ORDER BY avg_points DESC NULLS LAST, review_count DESC)
                     AS INTEGER) AS rank_in_country_by_points FROM g)
SELECT n.*, p.rank_in_country_by_points AS previous_rank, p.avg_points AS previous_avg_points,
       p.rank_in_country_by_points - n.rank_in_country_by_points AS rank_change
FROM r n LEFT JOIN r p ON p.winery IS NOT DISTINCT FROM n.winery AND p.country = n.country
  AND p.province IS NOT DISTINCT FROM n.province
  AND p.published_at = (SELECT max(published_at) FROM months m WHERE m.published_at < n.published_at)
"""
