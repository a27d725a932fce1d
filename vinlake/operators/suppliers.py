"""Questions about suppliers as a whole: misspelt names and digests of what reviewers say."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake.functions.text import SENTENCE_PATTERN, tokens

PIECE = 3
SIMILARITY = 0.5
TIMES_AS_FREQUENT = 10
SENTENCES = 3


def pieces(name: Column, size: int = PIECE) -> Column:
    """The distinct runs of ``size`` characters in a name with a space at each end."""
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substr(padded, at, F.lit(size))))


def likely_names(names: DataFrame, similarity: float = SIMILARITY, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """For each name (winery_name, row_count), the most similar one that is ``times`` as frequent.

    Similarity is the share of pieces that two names have in common.  Names that reach it share
    at least one of the first pieces of both, counted from the rarest; so names meet only over
    those few rare pieces, and no more than these meetings are compared in full.
    """
    held = names.select("winery_name", "row_count", F.explode(pieces(F.col("winery_name"))).alias("piece"))
    rarity = held.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    ordered = held.join(rarity, "piece").groupBy("winery_name", "row_count").agg(
        F.sort_array(F.collect_list(F.struct("names", "piece")))["piece"].alias("pieces"))
    size = F.size("pieces")
    first = F.slice("pieces", F.lit(1), size - F.ceil(size * F.lit(similarity)).cast("int") + 1)
    met = ordered.select("*", F.explode(first).alias("first"))
    other = met.select("first", F.col("winery_name").alias("proposed_name"), F.col("row_count").alias("proposed_row_count"),
                       F.col("pieces").alias("other_pieces"))
    pairs = met.join(other, "first").where(F.col("proposed_row_count") >= F.col("row_count") * times)
    common = F.size(F.array_intersect("pieces", "other_pieces"))
    alike = pairs.withColumn("similarity", common / (size + F.size("other_pieces") - common)).where(F.col("similarity") >= similarity)
    best = F.min_by(F.struct("proposed_name", "proposed_row_count", "similarity"),
                    F.struct(-F.col("similarity"), -F.col("proposed_row_count"), "proposed_name"))
    return alike.groupBy("winery_name", "row_count").agg(best.alias("best")).select("winery_name", "row_count", "best.*")


def supplier_digests(reviews: DataFrame, keep: Callable[[DataFrame, str], DataFrame], most: int = SENTENCES) -> DataFrame:
    """Up to ``most`` sentences per supplier that together cover what its reviews mention most.

    ``reviews`` has one row per review (id, winery, description).  A word weighs as many reviews
    as mention it; each next sentence is the one whose words not yet covered weigh most, on ties
    the first by code point.  Suppliers are never gathered: weights are summed per word, gains
    per sentence.  ``keep`` stores a table that several steps read.
    """
    words = reviews.select("winery", F.explode(F.array_distinct(tokens("description"))).alias("word"))
    weights = words.groupBy("winery", "word").agg(F.count(F.lit(1)).alias("weight"))
    sentences = F.regexp_extract_all("description", F.lit(SENTENCE_PATTERN), 0)
    trimmed = F.transform(sentences, lambda sentence: F.regexp_replace(sentence, r"(?U)^\s+|\s+$", ""))
    said = reviews.select("winery", F.explode(trimmed).alias("sentence")).where("sentence <> ''").distinct()
    open_words = keep(said.select("winery", "sentence", F.explode(F.array_distinct(tokens("sentence"))).alias("word"))
                      .join(weights, ["winery", "word"]), "sentence_words")
    chosen = None
    for position in range(1, most + 1):
        gains = open_words.groupBy("winery", "sentence").agg(F.sum("weight").alias("gain"))
        best = F.min_by(F.struct("sentence", "gain"), F.struct(-F.col("gain"), "sentence"))
        picked = keep(gains.groupBy("winery").agg(best.alias("best")).select(
            "winery", F.lit(position).alias("position"), "best.*"), f"sentence_{position}")
        covered = picked.select("winery", F.explode(F.array_distinct(tokens("sentence"))).alias("word"))
        open_words = open_words.join(covered, ["winery", "word"], "left_anti")
        chosen = picked if chosen is None else chosen.unionByName(picked)
    volume = reviews.groupBy("winery").agg(F.count(F.lit(1)).alias("review_count"))
    return chosen.join(volume, "winery")
