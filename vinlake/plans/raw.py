"""Raw-layer jobs: current versions, change feed, profile and masked serving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vinlake.operators import masking, raw as raw_ops, star
from vinlake.sources.tables import RAW_COLUMNS, raw_reviews

FEED_OFFSET = dt.datetime(2026, 12, 1)
FEED_UPTO = dt.datetime(2026, 12, 20)
READER_ROLE = "ANALYST"
OWNER_ROLES = ("OWNER",)
NAME_FIELDS = [*star.REGION_NATURAL, *star.WINE_NATURAL]


def review_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per review id (latest load, then latest file) with its version count."""
    return raw_ops.latest_version(raw_reviews(spark, source_dir))


def review_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value that a re-sent review changed, with the file and time that changed it."""
    return raw_ops.corrections(raw_reviews(spark, source_dir))


def dimension_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers, products and places stored under several spellings, which split their figures."""
    return raw_ops.name_variants(raw_reviews(spark, source_dir), NAME_FIELDS)


def raw_layer_change_feed(spark: SparkSession, source_dir: str, offset: dt.datetime = FEED_OFFSET,
                          upto: dt.datetime = FEED_UPTO) -> DataFrame:
    """Raw rows loaded after a consumer's offset, up to a pinned upper bound."""
    return raw_ops.change_feed(raw_reviews(spark, source_dir), offset, upto)


def raw_layer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls, empty strings and distinct values of every raw-layer column."""
    return raw_ops.profile(raw_reviews(spark, source_dir))


def masked_taster_dimension(spark: SparkSession, source_dir: str, role: str = READER_ROLE) -> DataFrame:
    """The assessor dimension with personal columns masked unless the role owns them."""
    dim = star.dim_taster(raw_reviews(spark, source_dir))
    return masking.serve_masked(dim, "dim_taster_masked", ["taster_name", "taster_twitter"], role, OWNER_ROLES)


def masked_raw_reviews(spark: SparkSession, source_dir: str, role: str = READER_ROLE) -> DataFrame:
    """The raw layer with assessor name and handle masked unless the role owns them."""
    return masking.serve_masked(raw_reviews(spark, source_dir), "wine_reviews_masked",
                                ["taster_name", "taster_twitter_handle"], role, OWNER_ROLES)


# Reference SQL (portable to DuckDB).
REVIEW_LATEST_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, source_file DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS versions
  FROM wine_reviews) t WHERE rn = 1
"""
RAW_LAYER_CHANGE_FEED_SQL = """
SELECT * FROM wine_reviews
WHERE loaded_at > TIMESTAMP '2026-12-01 00:00:00' AND loaded_at <= TIMESTAMP '2026-12-20 00:00:00'
"""
MASKED_RAW_REVIEWS_SQL = """
SELECT * REPLACE ('***RESTRICTED***' AS taster_name, '***RESTRICTED***' AS taster_twitter_handle)
FROM wine_reviews
"""

_VALUES = [c for c in RAW_COLUMNS if c != "id"]
REVIEW_CORRECTIONS_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, source_file,
                                        {", ".join(f"{c} NULLS FIRST" for c in _VALUES)}) AS k
           FROM (SELECT DISTINCT * FROM wine_reviews) d)
""" + " UNION ALL ".join(f"""
SELECT b.id, '{c}' AS column_name, CAST(a.{c} AS VARCHAR) AS old_value, CAST(b.{c} AS VARCHAR) AS new_value,
       b.source_file, b.loaded_at
FROM v a JOIN v b ON a.id = b.id AND b.k = a.k + 1 WHERE a.{c} IS DISTINCT FROM b.{c}""" for c in _VALUES)

DIMENSION_NAME_VARIANTS_SQL = r"""
WITH v AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS field, {c} AS spelling FROM wine_reviews" for c in NAME_FIELDS) + r"""),
n AS (SELECT field, spelling, count(*) AS row_count,
             lower(trim(regexp_replace(nfc_normalize(spelling), '[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+', ' ', 'g'))) AS name
      FROM v WHERE spelling IS NOT NULL GROUP BY field, spelling)
SELECT field, spelling, row_count,
       first_value(spelling) OVER (PARTITION BY field, name ORDER BY row_count DESC, spelling) AS proposed_name
FROM n WHERE name <> '' QUALIFY count(*) OVER (PARTITION BY field, name) > 1
"""
