"""Silver jobs: build the star schema from the raw review layer."""

from __future__ import annotations

import datetime as dt
import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.operators import star
from vinlake.plans.warehouse import Warehouse
from vinlake.session import ensure_checkpoint_dir, side_by_side
from vinlake.sources.tables import raw_reviews

log = logging.getLogger(__name__)

DIMENSIONS = {
    "dim_country": star.dim_country,
    "dim_region": star.dim_region,
    "dim_taster": star.dim_taster,
    "dim_wine": star.dim_wine,
}
STAR_TABLES = list(DIMENSIONS) + ["fact_wine_review"]

# Default split between an existing star schema and a change batch.
BATCH_START = dt.datetime(2026, 12, 1)


def table_sizes(wh: Warehouse, layer: str, names: list[str]) -> DataFrame:
    """One row per table with its row count, read from the written tables."""
    parts = [
        wh.read(layer, n).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def write_star(wh: Warehouse, raw: DataFrame) -> None:
    """Full load: replace the four dimensions and the fact (batch 0), none of which needs another."""
    side_by_side(wh.spark, *[partial(wh.replace, build(raw), "silver", name) for name, build in DIMENSIONS.items()],
                 partial(write_facts, wh, raw))


def write_facts(wh: Warehouse, raw: DataFrame) -> None:
    """Replace the fact table by the facts of ``raw``, as batch 0."""
    fact = star.fact_reviews(raw, with_natural=False).withColumn("batch_id", F.lit(0).cast("long"))
    wh.replace(fact, "silver", "fact_wine_review", partition_by=["batch_id"])


def ensure_star(wh: Warehouse, raw: DataFrame, names: list[str] = STAR_TABLES) -> None:
    """Build those of the named star tables that the warehouse does not hold yet."""
    for name in names:
        if wh.exists("silver", name):
            continue
        if name in DIMENSIONS:
            wh.replace(DIMENSIONS[name](raw), "silver", name)
        else:
            write_facts(wh, raw)


def _build_dimension(spark: SparkSession, source_dir: str, name: str, warehouse: str | None):
    wh = Warehouse(spark, warehouse)
    return wh.replace(DIMENSIONS[name](raw_reviews(spark, source_dir)), "silver", name)


def dim_country_build(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the country dimension and return it."""
    return _build_dimension(spark, source_dir, "dim_country", warehouse)


def dim_region_build(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the region dimension and return it."""
    return _build_dimension(spark, source_dir, "dim_region", warehouse)


def dim_taster_build(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the assessor dimension and return it."""
    return _build_dimension(spark, source_dir, "dim_taster", warehouse)


def dim_wine_build(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the product dimension and return it."""
    return _build_dimension(spark, source_dir, "dim_wine", warehouse)


def fact_review_build(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the fact table (eight stored columns, batch 0) and return the facts with the
    natural values their keys stand for, for checking."""
    wh = Warehouse(spark, warehouse)
    raw = raw_reviews(spark, source_dir)
    write_facts(wh, raw)
    return star.fact_reviews(raw, with_natural=True)


def star_schema_full_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild all four dimensions and the fact from the whole raw layer; report sizes."""
    wh = Warehouse(spark, warehouse)
    write_star(wh, raw_reviews(spark, source_dir))
    return table_sizes(wh, "silver", STAR_TABLES)


def sequence_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product members numbered 1..n (the dense-key alternative to hashed keys)."""
    ensure_checkpoint_dir(spark)
    members = star.normalised(
        raw_reviews(spark, source_dir).select(*star.WINE_NATURAL), star.WINE_NATURAL
    ).distinct()
    # Materialise so that counting and numbering see identical partitions.
    members = members.checkpoint(eager=True)
    return star.sequence_keys(members, "wine_key").select("wine_key", *star.WINE_NATURAL)


def dimension_merge_insert(spark: SparkSession, source_dir: str, batch_start: dt.datetime = BATCH_START,
                           warehouse: str | None = None) -> DataFrame:
    """Merge a batch's product members into an existing product dimension; return the additions.

    The existing dimension is built from rows loaded before ``batch_start``; the batch is
    the rows loaded at or after it.  New members are appended; existing ones are untouched.
    """
    wh = Warehouse(spark, warehouse)
    raw = raw_reviews(spark, source_dir)
    existing = wh.replace(star.dim_wine(raw.where(F.col("loaded_at") < F.lit(batch_start))),
                          "silver", "dim_wine")
    batch = star.dim_wine(raw.where(F.col("loaded_at") >= F.lit(batch_start)))
    added = star.new_members(batch, existing, "wine_key")
    added_path = wh.path("state", "dim_wine_added")
    added.write.mode("overwrite").parquet(added_path)
    added = spark.read.parquet(added_path)
    wh.append(added, "silver", "dim_wine")
    return added.select(*star.WINE_NATURAL)


def fact_append_batch(spark: SparkSession, source_dir: str, batch_start: dt.datetime = BATCH_START,
                      warehouse: str | None = None) -> DataFrame:
    """Append the facts of the rows loaded at or after ``batch_start`` as their own batch.

    Keys are computed from each row, so no dimension or earlier fact is read.  The batch is
    known by its start time: running the job again rewrites it.
    """
    from vinlake.streaming.batches import batch_for_epoch

    wh = Warehouse(spark, warehouse)
    raw = raw_reviews(spark, source_dir).where(F.col("loaded_at") >= F.lit(batch_start))
    batch_id = batch_for_epoch(wh, "fact_append", int(batch_start.timestamp()), [("silver", "fact_wine_review")])
    facts = star.fact_reviews(raw, with_natural=True).withColumn("batch_id", F.lit(batch_id).cast("long"))
    wh.replace_partitions(facts.select(*star.FACT_COLUMNS, "batch_id"), "silver", "fact_wine_review", ["batch_id"])
    appended = wh.read("silver", "fact_wine_review").where(F.col("batch_id") == batch_id)
    log.info("fact_append_batch: %d rows appended", appended.count())
    return facts.drop("batch_id")


# Reference SQL (DuckDB) for the star schema over ``wine_reviews``; keys use the same
# length-prefixed MD5 encoding as the Spark build.
def _reference_sql():
    from vinlake.functions.keys import hash_key_sql

    n = {c: f"NULLIF({c}, '')" for c in
         ["country", "province", "region_1", "region_2", "taster_name", "taster_twitter_handle",
          "variety", "winery", "designation"]}
    wine = hash_key_sql(n["variety"], n["winery"], n["designation"])
    region = hash_key_sql(n["country"], n["province"], n["region_1"], n["region_2"])
    country = hash_key_sql(n["country"])
    taster = hash_key_sql(n["taster_name"], n["taster_twitter_handle"])
    return {
        "dim_country": f"""SELECT DISTINCT {country} AS country_key, {n['country']} AS country_name
            FROM wine_reviews WHERE {n['country']} IS NOT NULL""",
        "dim_region": f"""SELECT DISTINCT {region} AS region_key,
            CASE WHEN {n['country']} IS NOT NULL THEN {country} END AS country_key,
            {n['country']} AS country_name, {n['province']} AS province, {n['region_1']} AS region_1,
            {n['region_2']} AS region_2 FROM wine_reviews""",
        "dim_taster": f"""SELECT DISTINCT {taster} AS taster_key, {n['taster_name']} AS taster_name,
            {n['taster_twitter_handle']} AS taster_twitter FROM wine_reviews
            WHERE {n['taster_name']} IS NOT NULL OR {n['taster_twitter_handle']} IS NOT NULL""",
        "dim_wine": f"""SELECT DISTINCT {wine} AS wine_key, {n['variety']} AS variety, {n['winery']} AS winery,
            {n['designation']} AS designation FROM wine_reviews""",
        "fact": f"""SELECT id AS review_key, {wine} AS wine_key,
            CASE WHEN {n['taster_name']} IS NOT NULL OR {n['taster_twitter_handle']} IS NOT NULL THEN {taster} END
              AS taster_key,
            CASE WHEN {n['country']} IS NOT NULL THEN {region} END AS region_key,
            CAST(price AS DOUBLE) AS price, points, description, title AS review_title,
            {n['variety']} AS variety, {n['winery']} AS winery, {n['designation']} AS designation,
            {n['taster_name']} AS taster_name, {n['taster_twitter_handle']} AS taster_twitter,
            {n['country']} AS country_name, {n['province']} AS province, {n['region_1']} AS region_1,
            {n['region_2']} AS region_2 FROM wine_reviews""",
    }


_REF = _reference_sql()
DIM_COUNTRY_SQL = _REF["dim_country"]
DIM_REGION_SQL = _REF["dim_region"]
DIM_TASTER_SQL = _REF["dim_taster"]
DIM_WINE_SQL = _REF["dim_wine"]
FACT_REVIEW_SQL = _REF["fact"]
DIMENSION_MERGE_INSERT_SQL = """
SELECT DISTINCT NULLIF(variety, '') AS variety, NULLIF(winery, '') AS winery, NULLIF(designation, '') AS designation
FROM wine_reviews WHERE loaded_at >= TIMESTAMP '2026-12-01 00:00:00'
EXCEPT
SELECT DISTINCT NULLIF(variety, ''), NULLIF(winery, ''), NULLIF(designation, '')
FROM wine_reviews WHERE loaded_at < TIMESTAMP '2026-12-01 00:00:00'
"""
FACT_APPEND_BATCH_SQL = FACT_REVIEW_SQL + " WHERE loaded_at >= TIMESTAMP '2026-12-01 00:00:00'"
STAR_SCHEMA_FULL_LOAD_SQL = f"""
SELECT 'dim_country' AS table_name, count(*) AS row_count FROM ({DIM_COUNTRY_SQL}) a
UNION ALL SELECT 'dim_region', count(*) FROM ({DIM_REGION_SQL}) b
UNION ALL SELECT 'dim_taster', count(*) FROM ({DIM_TASTER_SQL}) c
UNION ALL SELECT 'dim_wine', count(*) FROM ({DIM_WINE_SQL}) d
UNION ALL SELECT 'fact_wine_review', count(*) FROM wine_reviews
"""
