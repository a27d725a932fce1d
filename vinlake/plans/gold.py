"""Gold jobs: publish the reporting tables and the slices read from them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vinlake.operators import reports, star
from vinlake.plans.silver import ensure_star, table_sizes
from vinlake.plans.warehouse import Warehouse
from vinlake.session import side_by_side
from vinlake.sources.tables import raw_reviews

GOLD_TABLES = ["winery_metrics", "price_band_metrics", "top_wines"]

DESCRIPTIONS = {
    "winery_metrics": "Supplier leaderboard: volume, distinct products, score and price per "
                      "winery, country and province, ranked within country by average score.",
    "price_band_metrics": "Price-tier performance: volume, distinct products, average score "
                          "and price per price band and country.",
    "top_wines": "Top ten reviews scoring 90 or more per country, variety and price band.",
}


def build_reports(facts: DataFrame, refresh: bool) -> dict[str, DataFrame]:
    """The three reports: initial definitions (tiers) or refresh definitions (ranges)."""
    bands = "ranges" if refresh else "tiers"
    return {
        "winery_metrics": reports.winery_metrics(facts),
        "price_band_metrics": reports.price_band_metrics(facts, bands),
        "top_wines": reports.top_wines(facts, bands),
    }


def stored_report_facts(wh: Warehouse) -> DataFrame:
    """Report facts read from the stored star schema (refresh definition: with geography)."""
    return star.join_star(wh.read("silver", "fact_wine_review"), wh.read("silver", "dim_wine"),
                          wh.read("silver", "dim_region"), wh.read("silver", "dim_country"), "inner")


def publish_all(wh: Warehouse, reports: dict[str, DataFrame]) -> None:
    """Publish reports that do not read each other."""
    side_by_side(wh.spark, *[partial(wh.publish, df, "gold", name, DESCRIPTIONS[name]) for name, df in reports.items()])


def publish_reports(wh: Warehouse, facts: DataFrame, refresh: bool) -> DataFrame:
    publish_all(wh, build_reports(facts, refresh))
    return table_sizes(wh, "gold", GOLD_TABLES)


def _report(spark, source_dir, warehouse, name, geo_join, refresh):
    wh = Warehouse(spark, warehouse)
    facts = star.report_facts(raw_reviews(spark, source_dir), geo_join)
    df = build_reports(facts, refresh)[name]
    return wh.publish(df, "gold", name, DESCRIPTIONS[name])


def winery_metrics(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Supplier leaderboard, initial build (facts without geography kept)."""
    return _report(spark, source_dir, warehouse, "winery_metrics", "left", False)


def price_band_metrics(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Price-tier metrics, initial build (named tiers, facts without geography kept)."""
    return _report(spark, source_dir, warehouse, "price_band_metrics", "left", False)


def top_wines(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Top-ten lists, initial build (named tiers, facts without geography kept)."""
    return _report(spark, source_dir, warehouse, "top_wines", "left", False)


def winery_metrics_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Supplier leaderboard, refresh definition (only facts with a region and country)."""
    return _report(spark, source_dir, warehouse, "winery_metrics", "inner", True)


def price_range_metrics(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Price-band metrics, refresh definition (numeric ranges, only facts with geography)."""
    return _report(spark, source_dir, warehouse, "price_band_metrics", "inner", True)


def top_wines_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Top-ten lists, refresh definition (numeric ranges, only facts with geography)."""
    return _report(spark, source_dir, warehouse, "top_wines", "inner", True)


def top_wines_shortlist(spark: SparkSession, source_dir: str, country: str = "France",
                        variety_contains: str = "pinot noir") -> DataFrame:
    """One country's top-list rows whose variety contains a text, by band and stored rank."""
    facts = star.report_facts(raw_reviews(spark, source_dir), "left")
    return reports.shortlist(reports.top_wines(facts, "tiers"), country, variety_contains)


def report_slice(spark: SparkSession, source_dir: str, country: str = "Italy",
                 min_reviews: int = 5) -> DataFrame:
    """Leaderboard rows of one country with enough reviews; ranks as stored before filtering."""
    facts = star.report_facts(raw_reviews(spark, source_dir), "left")
    return reports.slice_report(reports.winery_metrics(facts), country=country,
                                min_reviews=min_reviews)


def gold_full_build(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the three reports with their initial definitions; report their sizes."""
    wh = Warehouse(spark, warehouse)
    return publish_reports(wh, star.report_facts(raw_reviews(spark, source_dir), "left"), False)


def gold_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the three reports with their refresh definitions from the current star schema.

    Reads the facts and dimensions stored in the warehouse, rows that streams merged
    included; a warehouse without a star schema gets one by a full load first.
    """
    wh = Warehouse(spark, warehouse)
    ensure_star(wh, raw_reviews(spark, source_dir))
    return publish_reports(wh, stored_report_facts(wh), True)


# Reference SQL for the reports, over the raw table ``wine_reviews`` (portable to DuckDB).
# REPORT_FACTS_SQL is the fact rows with product and geography attributes.
REPORT_FACTS_SQL = """
SELECT id AS review_key,
       NULLIF(variety, '') AS variety, NULLIF(winery, '') AS winery,
       NULLIF(designation, '') AS designation,
       NULLIF(country, '') AS country,
       CASE WHEN NULLIF(country, '') IS NOT NULL THEN NULLIF(province, '') END AS province,
       CAST(price AS DOUBLE) AS price, points, description, title AS review_title
FROM wine_reviews
"""

WINERY_METRICS_SQL = """
WITH f AS ({facts}),
g AS (
  SELECT winery, country, province, count(*) AS review_count,
         count(DISTINCT {{'v': variety, 'w': winery, 'd': designation}}) AS distinct_wines,
         avg(points) AS avg_points, avg(price) AS avg_price,
         min(points) AS min_points, max(points) AS max_points
  FROM f {where} GROUP BY winery, country, province)
SELECT *, CAST(rank() OVER (PARTITION BY country
                             ORDER BY avg_points DESC NULLS LAST, review_count DESC) AS INTEGER)
          AS rank_in_country_by_points
FROM g
"""

PRICE_BAND_METRICS_SQL = """
WITH f AS ({facts})
SELECT {band} AS price_band, country, count(*) AS review_count,
       count(DISTINCT {{'v': variety, 'w': winery, 'd': designation}}) AS distinct_wines,
       avg(points) AS avg_points, avg(price) AS avg_price
FROM f {where} GROUP BY 1, 2
"""

TOP_WINES_SQL = """
WITH f AS ({facts}),
c AS (SELECT *, {band} AS price_band FROM f
      WHERE price IS NOT NULL AND points >= 90 {and_where}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country, variety, price_band
                    ORDER BY points DESC, price ASC, review_key ASC) AS INTEGER) AS rank_within_bucket
      FROM c)
SELECT review_key, review_title, description, winery, variety, designation, country,
       province, price, points, price_band, rank_within_bucket
FROM r WHERE rank_within_bucket <= 10
"""


def _sql(template: str, refresh: bool) -> str:
    from vinlake.functions.bands import RANGE_SQL, TIER_SQL

    band = (RANGE_SQL if refresh else TIER_SQL).format(p="price")
    where = "WHERE country IS NOT NULL" if refresh else ""
    and_where = "AND country IS NOT NULL" if refresh else ""
    return template.format(facts=REPORT_FACTS_SQL, band=band, where=where, and_where=and_where)


WINERY_METRICS_INITIAL_SQL = _sql(WINERY_METRICS_SQL, False)
WINERY_METRICS_REFRESH_SQL = _sql(WINERY_METRICS_SQL, True)
PRICE_BAND_METRICS_INITIAL_SQL = _sql(PRICE_BAND_METRICS_SQL, False)
PRICE_RANGE_METRICS_SQL = _sql(PRICE_BAND_METRICS_SQL, True)
TOP_WINES_INITIAL_SQL = _sql(TOP_WINES_SQL, False)
TOP_WINES_REFRESH_SQL = _sql(TOP_WINES_SQL, True)
TOP_WINES_SHORTLIST_SQL = (
    "SELECT * FROM (" + TOP_WINES_INITIAL_SQL + ") t "
    "WHERE country = 'France' AND lower(variety) LIKE '%pinot noir%'"
)
REPORT_SLICE_SQL = (
    "SELECT * FROM (" + WINERY_METRICS_INITIAL_SQL + ") t "
    "WHERE country = 'Italy' AND review_count >= 5"
)
