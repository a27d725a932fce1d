"""Analysis jobs: named-metric queries and the questions asked of the review data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.operators import analysis, star
from vinlake.operators.raw import latest_version
from vinlake.plans.metrics import review_model, with_position
from vinlake.plans.silver import ensure_star
from vinlake.plans.warehouse import Warehouse
from vinlake.sources.tables import raw_reviews


def _model(spark: SparkSession, source_dir: str, warehouse: str | None):
    """The metrics model over a warehouse's star schema, or over one derived from the raw rows."""
    raw = raw_reviews(spark, source_dir)
    if warehouse is not None:
        wh = Warehouse(spark, warehouse)
        ensure_star(wh, raw)
        return review_model(*[wh.read("silver", name) for name in (
            "fact_wine_review", "dim_wine", "dim_region", "dim_country", "dim_taster")])
    return review_model(
        star.fact_reviews(raw, with_natural=False), star.dim_wine(raw), star.dim_region(raw),
        star.dim_country(raw), star.dim_taster(raw),
    )


def metric_query_by_name(spark: SparkSession, source_dir: str,
                         dimensions: tuple[str, ...] = ("country_name", "variety"),
                         metrics: tuple[str, ...] = ("avg_points", "avg_price", "review_count"),
                         warehouse: str | None = None) -> DataFrame:
    """Answer a metrics request by name (default: score, price and volume by country and variety)."""
    return _model(spark, source_dir, warehouse).query(list(dimensions), list(metrics))


def supplier_leaderboard_min_reviews(spark: SparkSession, source_dir: str, country: str = "Italy",
                                     min_reviews: int = 30, limit: int = 10, warehouse: str | None = None) -> DataFrame:
    """In one country, the best-scoring suppliers among those with enough reviews."""
    order = [F.col("avg_points").desc_nulls_last(), F.col("review_count").desc(), F.col("winery").asc()]
    top = _model(spark, source_dir, warehouse).query(
        ["winery"], ["review_count", "avg_points"],
        where=(F.col("country_name") == F.lit(country)) & F.col("winery").isNotNull(),
        where_dimensions=["country_name"],
        having=F.col("review_count") >= min_reviews,
        order_by=order, limit=limit,
    )
    return with_position(top, order).select("position", "winery", "review_count", "avg_points")


def _facts(spark, source_dir):
    return star.report_facts(raw_reviews(spark, source_dir), "left")


def price_band_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each country's reviews in each price tier."""
    return analysis.price_band_share(_facts(spark, source_dir))


def value_substitutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budget and Mid products scoring at least the Premium tier's average."""
    return analysis.value_substitutes(_facts(spark, source_dir))


def overpriced_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium-priced suppliers scoring below the Mid tier's average."""
    return analysis.overpriced_suppliers(_facts(spark, source_dir))


def price_points_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country: correlation of price and points and the fitted line."""
    return analysis.price_points_correlation(_facts(spark, source_dir))


def taster_leniency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per assessor: how far their average score sits from the overall average."""
    return analysis.taster_leniency(raw_reviews(spark, source_dir))


def missing_price_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier: reviews without a price."""
    return analysis.missing_price_by_supplier(raw_reviews(spark, source_dir))


def approx_distinct_wines_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country: review count and a sketch-based count of distinct products."""
    return analysis.approx_distinct_wines_by_country(raw_reviews(spark, source_dir))


def price_percentiles_by_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and tier: approximate median and 90th-percentile price."""
    return analysis.price_percentiles_by_band(raw_reviews(spark, source_dir))


def supplier_score_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier and arrival month: volume, average score and month-on-month change."""
    return analysis.supplier_score_trend(raw_reviews(spark, source_dir))


def price_outliers_by_variety(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews priced far outside their variety's usual range, as candidates for correction."""
    return analysis.price_outliers(raw_reviews(spark, source_dir))


def vintage_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vintages of each province and variety with their average score and the usual one."""
    return analysis.vintage_scores(latest_version(raw_reviews(spark, source_dir), count_as=None))


def taster_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products scored by two or more assessors, with how far apart their scores are."""
    return analysis.taster_disagreement(raw_reviews(spark, source_dir))


# Reference SQL over ``wine_reviews`` (portable to DuckDB).
_FACTS = """(SELECT id AS review_key, NULLIF(variety, '') AS variety, NULLIF(winery, '') AS winery,
  NULLIF(designation, '') AS designation, NULLIF(country, '') AS country,
  CASE WHEN NULLIF(country, '') IS NOT NULL THEN NULLIF(province, '') END AS province,
  CAST(price AS DOUBLE) AS price, points FROM wine_reviews)"""
_TIER = """CASE WHEN price IS NULL THEN 'Unknown' WHEN price < 15 THEN 'Budget (<15)'
  WHEN price < 30 THEN 'Mid (15-30)' WHEN price < 75 THEN 'Premium (30-75)' ELSE 'Luxury (>75)' END"""

METRIC_QUERY_BY_NAME_SQL = f"""
SELECT country AS country_name, variety, avg(points) AS avg_points, avg(price) AS avg_price,
       count(*) AS review_count
FROM {_FACTS} f GROUP BY 1, 2
"""

SUPPLIER_LEADERBOARD_MIN_REVIEWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_points DESC NULLS LAST, review_count DESC, winery) AS INTEGER)
         AS position, winery, review_count, avg_points
FROM (SELECT winery, count(*) AS review_count, avg(points) AS avg_points
      FROM {_FACTS} f WHERE country = 'Italy' AND winery IS NOT NULL GROUP BY winery
      HAVING count(*) >= 30) g
ORDER BY position LIMIT 10
"""

PRICE_BAND_SHARE_SQL = f"""
SELECT country, price_band, review_count,
       review_count / sum(review_count) OVER (PARTITION BY country) AS share
FROM (SELECT country, {_TIER} AS price_band, count(*) AS review_count FROM {_FACTS} f GROUP BY 1, 2) g
"""

VALUE_SUBSTITUTES_SQL = f"""
WITH f AS (SELECT *, {_TIER} AS price_band FROM {_FACTS} x),
p AS (SELECT avg(points) AS premium_avg_points FROM f WHERE price_band = 'Premium (30-75)')
SELECT variety, winery, designation, price_band, count(*) AS review_count,
       avg(points) AS avg_points, (SELECT premium_avg_points FROM p) AS premium_avg_points
FROM f WHERE price_band IN ('Budget (<15)', 'Mid (15-30)')
GROUP BY 1, 2, 3, 4
HAVING avg(points) >= (SELECT premium_avg_points FROM p)
"""

OVERPRICED_SUPPLIERS_SQL = f"""
WITH f AS (SELECT *, {_TIER} AS price_band FROM {_FACTS} x),
m AS (SELECT avg(points) AS mid_avg_points FROM f WHERE price_band = 'Mid (15-30)')
SELECT winery, count(*) AS review_count, avg(price) AS avg_price, avg(points) AS avg_points,
       (SELECT mid_avg_points FROM m) AS mid_avg_points
FROM f WHERE winery IS NOT NULL GROUP BY winery
HAVING avg(price) >= 30 AND avg(price) < 75 AND avg(points) < (SELECT mid_avg_points FROM m)
"""

PRICE_POINTS_CORRELATION_SQL = f"""
SELECT country, n,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cov / sqrt(vx * vy) END AS pearson_r,
  CASE WHEN n >= 2 AND vx > 0 THEN cov / vx END AS slope,
  CASE WHEN n >= 2 AND vx > 0 THEN my - (cov / vx) * mx END AS intercept
FROM (SELECT country, count(x) AS n, covar_samp(x, y) AS cov, var_samp(x) AS vx, var_samp(y) AS vy,
             avg(x) AS mx, avg(y) AS my
      FROM (SELECT country, CASE WHEN price IS NOT NULL AND points IS NOT NULL THEN price END AS x,
                   CASE WHEN price IS NOT NULL AND points IS NOT NULL THEN CAST(points AS DOUBLE) END AS y
            FROM {_FACTS} f) p
      GROUP BY country) g
"""

TASTER_LENIENCY_SQL = """
SELECT taster_name, count(*) AS review_count, avg(points) AS avg_points,
       avg(points) - (SELECT avg(points) FROM wine_reviews) AS leniency
FROM wine_reviews WHERE taster_name IS NOT NULL GROUP BY taster_name HAVING count(points) > 0
"""

MISSING_PRICE_BY_SUPPLIER_SQL = """
SELECT winery, count(*) AS review_count, count(*) FILTER (WHERE price IS NULL) AS null_price,
       (count(*) FILTER (WHERE price IS NULL)) / count(*) AS null_price_rate
FROM wine_reviews GROUP BY winery
"""

_CURRENT = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id
    ORDER BY loaded_at DESC, source_file DESC) AS rn, min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at
    FROM wine_reviews) x WHERE rn = 1)"""

SUPPLIER_SCORE_TREND_SQL = f"""
SELECT winery, month, review_count, avg_points,
       avg_points - lag(avg_points) OVER (PARTITION BY winery ORDER BY month) AS change_from_previous
FROM (SELECT winery, date_trunc('month', first_loaded_at) AS month, count(*) AS review_count,
             avg(points) AS avg_points
      FROM {_CURRENT} c WHERE winery IS NOT NULL GROUP BY 1, 2) g
"""

TASTER_DISAGREEMENT_SQL = f"""
SELECT NULLIF(variety, '') AS variety, NULLIF(winery, '') AS winery, NULLIF(designation, '') AS designation,
       count(*) AS review_count, count(DISTINCT taster_name) AS tasters, min(points) AS min_points,
       max(points) AS max_points, stddev_samp(points) AS stddev_points, max(points) - min(points) AS spread
FROM {_CURRENT} c WHERE taster_name IS NOT NULL AND points BETWEEN 80 AND 100
GROUP BY 1, 2, 3 HAVING count(DISTINCT taster_name) >= 2
"""

PRICE_OUTLIERS_BY_VARIETY_SQL = """
WITH c AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY loaded_at DESC, source_file DESC) AS age
                          FROM (SELECT DISTINCT * FROM wine_reviews) d) r
           WHERE age = 1 AND price IS NOT NULL AND variety IS NOT NULL),
s AS (SELECT variety, price, row_number() OVER (PARTITION BY variety ORDER BY price) AS k,
             count(*) OVER (PARTITION BY variety) AS n FROM c WHERE price > 0),
q AS (SELECT variety, CAST(max(price) FILTER (WHERE k = ceil(n / 4.0)) AS DOUBLE) AS q1,
             CAST(max(price) FILTER (WHERE k = ceil(3 * n / 4.0)) AS DOUBLE) AS q3 FROM s GROUP BY variety),
u AS (SELECT variety, q1 * pow(q1 / q3, 1.5) AS usual_low, q3 * pow(q3 / q1, 1.5) AS usual_high FROM q)
SELECT id, title, variety, winery, source_file, price, usual_low, usual_high
FROM c LEFT JOIN u USING (variety)
WHERE price <= 0 OR price < round(usual_low, 6) OR price > round(usual_high, 6)
"""

VINTAGE_CHART_SQL = """
WITH c AS (SELECT * FROM wine_reviews QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, source_file DESC,
  country DESC NULLS LAST, description DESC NULLS LAST, designation DESC NULLS LAST, points DESC NULLS LAST,
  price DESC NULLS LAST, province DESC NULLS LAST, region_1 DESC NULLS LAST, region_2 DESC NULLS LAST,
  taster_name DESC NULLS LAST, taster_twitter_handle DESC NULLS LAST, title DESC NULLS LAST, variety DESC NULLS LAST,
  winery DESC NULLS LAST) = 1),
t AS (SELECT *, CASE WHEN starts_with(title, trim(winery)) THEN substr(title, length(trim(winery)) + 1) ELSE title END AS rest
      FROM c WHERE points BETWEEN 80 AND 100),
v AS (SELECT *, TRY_CAST(regexp_extract(rest, '(^|[^0-9])((19|20)[0-9][0-9])([^0-9]|$)', 2) AS INTEGER) AS vintage FROM t)
SELECT DISTINCT country, province, variety, vintage,
       count(*) OVER (PARTITION BY country, province, variety, vintage) AS review_count,
       avg(points) OVER (PARTITION BY country, province, variety, vintage) AS avg_points,
       avg(points) OVER (PARTITION BY country, province, variety) AS usual_points
FROM v WHERE vintage IS NOT NULL
"""
