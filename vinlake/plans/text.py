"""Text jobs: sentiment, summaries, the enrichment backfill and sentiment questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.functions.bands import price_tier
from vinlake.operators import text
from vinlake.operators.analysis import linear_fit
from vinlake.plans.warehouse import Warehouse
from vinlake.sources.tables import raw_reviews, sentiment_words


def description_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lexicon sentiment of every review description."""
    df = text.with_sentiment(raw_reviews(spark, source_dir), sentiment_words(spark, source_dir))
    return df.select("id", "source_file", "loaded_at", "description_sentiment")


def description_summary(spark: SparkSession, source_dir: str, max_sentences: int = 1) -> DataFrame:
    """Extractive summary of every review description, by default one sentence."""
    df = text.with_summary(raw_reviews(spark, source_dir), max_sentences=max_sentences)
    return df.select("id", "source_file", "loaded_at", "description_summary")


def text_enrichment_backfill(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write a new version of the raw layer with summary and sentiment columns filled.

    The enriched layer goes to a new table (``raw_reviews_enriched``) rather than being
    rewritten in place, so readers of the current version are never disturbed; rows
    loaded later are enriched by the ingestion job as they arrive.
    """
    wh = Warehouse(spark, warehouse)
    enriched = text.enrich(raw_reviews(spark, source_dir), sentiment_words(spark, source_dir))
    return wh.replace(enriched, "bronze", "raw_reviews_enriched")


def sentiment_by_supplier_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier and price tier: volume, average sentiment and average score."""
    df = text.with_sentiment(raw_reviews(spark, source_dir), sentiment_words(spark, source_dir))
    return df.groupBy("winery", price_tier("price").alias("price_band")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("description_sentiment").alias("avg_sentiment"),
        F.avg("points").alias("avg_points"),
    )


def sentiment_score_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country: correlation of written sentiment with the numeric score."""
    df = text.with_sentiment(raw_reviews(spark, source_dir), sentiment_words(spark, source_dir))
    return linear_fit(df, ["country"], "description_sentiment", "points").select("country", "n", "pearson_r")
