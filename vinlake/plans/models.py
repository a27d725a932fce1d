"""Model jobs: assessor-adjusted supplier scores, score prediction, description vectors."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.operators import models
from vinlake.operators.raw import latest_version
from vinlake.plans.warehouse import Warehouse
from vinlake.sources.tables import raw_reviews


def current_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of every review id."""
    return latest_version(raw_reviews(spark, source_dir), count_as=None)


def taster_adjusted_winery_scores(spark: SparkSession, source_dir: str, lam: float = 10.0,
                                  warehouse: str | None = None) -> DataFrame:
    """Supplier scores with lenient or strict assessors accounted for (ridge fit)."""
    wh = Warehouse(spark, warehouse)
    rows = current_reviews(spark, source_dir).where(
        F.col("points").between(80, 100) & F.col("taster_name").isNotNull() & F.col("winery").isNotNull()
    ).select("winery", "taster_name", "points")
    scores, cells = models.adjusted_supplier_scores(rows, lam)
    try:
        return wh.replace(scores, "gold", "adjusted_supplier_scores")
    finally:
        cells.unpersist()


def points_from_description(spark: SparkSession, source_dir: str, holdout_mod: int = 5,
                            warehouse: str | None = None) -> DataFrame:
    """Train a score model on reviews with id % 5 <> 0; predict every id % 5 = 0 review.

    The current versions are computed once and kept for the fitting passes; the
    predictions are written to the warehouse before that copy is released.
    """
    wh = Warehouse(spark, warehouse)
    rows = models.score_features(current_reviews(spark, source_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = rows.where((F.col("id") % holdout_mod != 0) & F.col("points").between(80, 100)).withColumn(
            "label", F.col("points").cast("double"))
        held = rows.where(F.col("id") % holdout_mod == 0)
        model = models.score_model_pipeline().fit(train)
        pred = model.transform(held).select("id", F.col("prediction").alias("predicted_points"))
        return wh.replace(pred, "gold", "predicted_points")
    finally:
        rows.unpersist()


def description_embedding(spark: SparkSession, source_dir: str, dim: int = 32,
                          warehouse: str | None = None) -> DataFrame:
    """A meaning vector for every current review description (Word2Vec word-vector mean),
    written to the warehouse in the shape of stored review vectors."""
    from pyspark.ml.functions import vector_to_array

    wh = Warehouse(spark, warehouse)
    docs = current_reviews(spark, source_dir).where(F.col("description").isNotNull()).select(
        "id", "description", "loaded_at").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = models.word_vector_pipeline(dim).fit(docs.select("description"))
        out = model.transform(docs).select("id", vector_to_array("_vec", "float32").alias("embedding"),
                                           F.col("loaded_at").alias("embedded_at"))
        return wh.replace(out, "gold", "review_vectors")
    finally:
        docs.unpersist()
