"""Price-band report over the last 30 days, kept for every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.functions.bands import TIER_SQL
from vinlake.operators import daily
from vinlake.plans.warehouse import Warehouse
from vinlake.sources.tables import raw_reviews

TABLE = "daily_figures"
DAYS = 30


def add_days(wh: Warehouse, raw: DataFrame) -> None:
    """Store the figures of new days.

    Rows loaded before the last stored day are not read.  That day itself is replaced, as more
    rows may have been loaded since, so a repeated run changes nothing.
    """
    if wh.exists("silver", TABLE):
        last = wh.read("silver", TABLE).agg(F.max("day")).first()[0]
        raw = raw.where(F.col("loaded_at") >= F.lit(last).cast("timestamp_ntz"))
    wh.replace_partitions(daily.daily_figures(raw), "silver", TABLE, ["day"])


def price_band_last_30_days(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """For every day, volume, score, price and distinct products per price band and country over 30 days."""
    wh = Warehouse(spark, warehouse)
    raw = raw_reviews(spark, source_dir)
    add_days(wh, raw)
    stored = wh.read("silver", TABLE) if wh.exists("silver", TABLE) else daily.daily_figures(raw)
    return daily.trailing_figures(stored, DAYS)


# The exact report, with products counted exactly (DuckDB dialect).
PRICE_BAND_LAST_30_DAYS_SQL = f"""
WITH r AS (SELECT CAST(loaded_at AS DATE) AS loaded_on, {TIER_SQL.format(p="price")} AS price_band,
                  NULLIF(country, '') AS country, points, price,
                  (NULLIF(variety, ''), NULLIF(winery, ''), NULLIF(designation, '')) AS wine FROM wine_reviews),
d AS (SELECT CAST(unnest(generate_series(min(loaded_on), max(loaded_on), INTERVAL 1 DAY)) AS DATE) AS day FROM r)
SELECT day, price_band, country, count(*) AS review_count, avg(points) AS avg_points, avg(price) AS avg_price,
       count(DISTINCT wine) AS distinct_wines
FROM d JOIN r ON loaded_on BETWEEN day - 29 AND day GROUP BY ALL
"""
