"""Supplier jobs: repair of misspelt names, digests of reviews and a learnt sentiment lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.operators import models, reports, star, suppliers
from vinlake.operators.raw import latest_version, plain_name
from vinlake.plans.warehouse import Warehouse
from vinlake.sources.tables import raw_reviews, sentiment_words

HELD_OUT = 5


def named_reviews(raw: DataFrame) -> DataFrame:
    """Raw rows with ``winery_name``: the supplier without differences of case, spaces and Unicode form."""
    return raw.withColumn("winery_name", plain_name("winery"))


def repair_supplier_names(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Write the mapping from supplier names to those they most likely mean, and the leaderboard under it.

    ``rows`` are raw rows with a ``winery_name``; null and empty names are left out of the mapping.
    """
    names = rows.where("winery_name <> ''").groupBy("winery_name").agg(F.count(F.lit(1)).alias("row_count"))
    mapping = wh.replace(suppliers.likely_names(wh.replace(names, "state", "supplier_names")), "silver", "supplier_name_map")
    meant = rows.join(mapping.select("winery_name", "proposed_name"), "winery_name", "left").withColumn(
        "winery", F.coalesce("proposed_name", "winery_name"))
    wh.publish(reports.winery_metrics(star.report_facts(meant, "inner")), "gold", "winery_metrics_repaired",
               "Supplier leaderboard with misspelt names counted under the supplier they most likely mean.")
    return mapping


def supplier_digest(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Up to three sentences per supplier that together cover what its reviewers mention most."""
    wh = Warehouse(spark, warehouse)
    latest = latest_version(raw_reviews(spark, source_dir), count_as=None)
    reviews = latest.where("winery IS NOT NULL AND description IS NOT NULL").select("id", "winery", "description")
    return suppliers.supplier_digests(reviews, lambda df, name: wh.replace(df, "state", f"digest_{name}"))


def learned_sentiment_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sentiment lexicon learnt from scores, in the form of the given one, whose negators it keeps.

    Reviews whose id is divisible by five are held out for comparing the two.
    """
    given = sentiment_words(spark, source_dir).where("kind = 'negator'").select("word", "weight", "kind")
    latest = latest_version(raw_reviews(spark, source_dir), count_as=None)
    reviews = latest.where((F.col("id") % HELD_OUT != 0) & F.col("description").isNotNull() & F.col("points").between(80, 100))
    return models.learned_lexicon(reviews, [r["word"] for r in given.collect()]).unionByName(given)
