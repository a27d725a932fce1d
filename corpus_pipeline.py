"""From raw documents to training tokens: five stages, each written and read again.

Every stage takes (spark, docs, source_dir) and returns the documents it keeps with their
columns unchanged; the last returns their tokens.  An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.llm import bpe, decontaminate, exact_dedup, language, near_dedup
from vinlake.llm.storage import stored
from vinlake.sources.tables import read_table

ROW = "_row_key"


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose text is null or has no letter, so that no language fits."""
    model = language.fit(docs)
    if not model.languages:  # nothing was labelled, so only the text can tell
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(spark, F.col("text"), model)["lang"]
    return docs.where(found != language.UNDETERMINED)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Documents with a stored key per row, as ids may be missing, repeated or shared by different texts."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "row-keys")


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Drop the rows whose key is in the only column of ``rows``, and the keys.

    The keys are stored first: once their size is known, Spark sends a short list to the
    documents instead of sorting all texts by key.
    """
    return docs.join(stored(rows.toDF(ROW), "dropped-rows"), ROW, "left_anti").drop(ROW)


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of equal texts, keep one row: one with the largest doc_id."""
    docs = with_row_keys(docs)
    return without_rows(docs, exact_dedup.surplus_rows(docs.select(F.col(ROW).alias("row_id"), "doc_id", "text")))


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of documents linked by similar fingerprints, keep one row: one with the smallest doc_id."""
    docs = with_row_keys(docs)
    return without_rows(docs, near_dedup.surplus_rows(docs.select(F.col(ROW).alias("row_id"), "doc_id", "text")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, verbatim or edited."""
    docs = with_row_keys(docs)
    leaks = decontaminate.leaked_items(docs.select(F.col(ROW).alias("doc_id"), "text"),
                                       read_table(spark, source_dir, "benchmark"))
    return without_rows(docs, leaks.select("doc_id"))


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """doc_id and packed token ids of the remaining documents."""
    return bpe.encode_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontaminate", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
