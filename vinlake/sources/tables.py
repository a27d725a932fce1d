"""Readers for the stored input tables.

Each table is one Parquet dataset under a source folder, named ``<table>.parquet``.
Readers are lazy; column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw review layer as loaded from landing files (one row per CSV record).
RAW_COLUMNS = [
    "id", "country", "description", "designation", "points", "price", "province",
    "region_1", "region_2", "taster_name", "taster_twitter_handle", "title", "variety",
    "winery",
]

RAW_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ["country", "description", "designation"]]
    + [T.StructField("points", T.LongType()), T.StructField("price", T.LongType())]
    + [
        T.StructField(c, T.StringType())
        for c in [
            "province", "region_1", "region_2", "taster_name", "taster_twitter_handle",
            "title", "variety", "winery",
        ]
    ]
)

RAW_LAYER_COLUMNS = RAW_COLUMNS + ["source_file", "loaded_at"]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def raw_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw review layer: every loaded record, repeats and corrections included."""
    return read_table(spark, source_dir, "wine_reviews")


def landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries to the landing area: file name, arrival time and the file bytes."""
    return read_table(spark, source_dir, "landing_files")


def sentiment_words(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sentiment_words")
