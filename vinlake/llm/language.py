"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log probabilities, one row per n-gram bucket and one column per
language, small enough to send to every task.  It is fitted on whole texts of a bounded
sample of labelled rows: per language, one document from each of ``SAMPLE`` cells of the
hashed ids.  Prediction reads whole texts of all rows.  A text without a letter, and a
null text, is ``und`` with score 0; so is every text if nothing was labelled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vinlake.sources.tables import read_table

SAMPLE = 2_000
BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
SLICE = 1 << 18
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def buckets_of(text: str) -> np.ndarray:
    """Buckets of every character n-gram of the text's words, other characters being gaps."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = letter_table()[codes]
    if not letters.any():
        return np.empty(0, np.int64)
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    codes = np.where(letters, codes, 32)[keep].astype(np.uint32)
    codes = np.concatenate([np.array([32], np.uint32), codes])
    grams = []
    rolling = np.zeros(len(codes), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        rolling = rolling[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
        if n in ORDERS:
            grams.append(((rolling * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64))
    return np.concatenate(grams) % BUCKETS


@dataclass
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # (BUCKETS, languages)


def sample_of(labelled: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` labelled rows of each language: one per cell of their hashed ids."""
    key = F.xxhash64("doc_id")
    chosen = (labelled.where("lang is not null")
              .groupBy("lang", F.pmod(key, F.lit(per_language)).alias("cell"))
              .agg(F.min_by("doc_id", key).alias("doc_id")).select("doc_id").distinct())
    return (labelled.where("lang is not null").select("doc_id", "lang", "text")
            .join(F.broadcast(chosen), "doc_id", "left_semi"))


def fit(labelled: DataFrame, per_language: int = SAMPLE) -> LanguageModel:
    """Fit the model on rows with doc_id, text and lang; languages are a closed, small set."""

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = np.zeros(BUCKETS, np.int64)
                for text in texts:
                    for start in range(0, len(text or ""), SLICE):
                        total += np.bincount(buckets_of(text[start:start + SLICE]), minlength=BUCKETS)
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    counts = (sample_of(labelled, per_language).select("lang", "text")
              .mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct (lang, score) for each text; the score is the language's posterior."""
    shared = spark.sparkContext.broadcast((model.languages, model.log_probability))

    @pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, log_probability = shared.value
        names, scores = [], []
        for text in texts:
            total, grams = np.zeros(len(languages)), 0
            for start in range(0, len(text or ""), SLICE):
                buckets = buckets_of(text[start:start + SLICE])
                grams += len(buckets)
                counts = np.bincount(buckets, minlength=0)
                seen = np.flatnonzero(counts)
                total += counts[seen] @ log_probability[seen]
            if not grams or not languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            best = int(total.argmax())
            names.append(languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return pd.DataFrame({"lang": names, "score": scores})

    return predict(text)


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; rows whose hashed id falls in one quarter teach nothing."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             identify(spark, F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
