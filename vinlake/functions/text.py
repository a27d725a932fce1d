"""Text features: tokens, lexicon sentiment and extractive summaries.

Tokens are the maximal runs of Unicode letters and digits in the lower-cased text.
Sentiment looks every token up in a hashed lexicon, whole Arrow batches at a time, without
a shuffle.  The summary needs per-document term frequencies, which array
functions can only get with a quadratic scan, so it runs as an Arrow-batched pandas
UDF: one linear pass per description, still without any shuffle.
"""

from __future__ import annotations

import heapq
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinlake.functions.keys import as_col

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
SENTENCE_PATTERN = r"[^.!?]+[.!?]*"

# Map s to s / sqrt(s^2 + ALPHA), a VADER-style squashing into (-1, 1).
SENTIMENT_ALPHA = 15.0


def tokens(text: str | Column) -> Column:
    """Lower-cased letter-and-digit tokens, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(as_col(text)), F.lit(TOKEN_PATTERN), 0)


def load_lexicon(lexicon: DataFrame) -> tuple[list[str], list[float], list[str]]:
    """Read a (word, weight, kind) lexicon: one entry per word of a language's vocabulary."""
    rows = lexicon.select("word", "weight", "kind").collect()
    scored = [(r.word, float(r.weight)) for r in rows if r.kind in ("positive", "negative")]
    negators = sorted(r.word for r in rows if r.kind == "negator")
    return [w for w, _ in scored], [x for _, x in scored], negators


def sentiment_sum(toks: Column, words: list[str], weights: list[float], negators: list[str]) -> Column:
    """Sum of lexicon weights over a token array, a weight negated right after a negator."""
    known = pa.array(words, pa.string())
    negating = pa.array(negators, pa.string())
    weight_of = np.array([*weights, 0.0])  # the last entry is that of unknown words

    @F.arrow_udf("double")
    def total(docs: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.list_value_length(docs), 0).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(docs)), lengths)
        flat = docs.flatten()
        found = pc.fill_null(pc.index_in(flat, value_set=known), len(known))
        weight = weight_of[found.to_numpy(zero_copy_only=False)]
        negates = pc.is_in(flat, value_set=negating).to_numpy(zero_copy_only=False)
        after = np.flatnonzero(negates[:-1] & (owner[1:] == owner[:-1])) + 1
        weight[after] *= -1
        return pa.array(np.bincount(owner, weight, len(docs)).astype(float))

    return total(toks)


def squash(s: Column) -> Column:
    """Map a sentiment sum into (-1, 1)."""
    return s / F.sqrt(s * s + F.lit(SENTIMENT_ALPHA))


def add_sentiment(df: DataFrame, text_col: str, out: str, words: list[str], weights: list[float],
                  negators: list[str]) -> DataFrame:
    """``df`` with a sentiment column; null text gives null, no lexicon word gives 0.

    Tokens and the sum are separate projections so that each is evaluated once per row
    (the optimizer does not merge projections that would repeat costly expressions).
    """
    return (
        df.withColumn("_sent_toks", tokens(text_col))
        .withColumn("_sent_sum", sentiment_sum(F.col("_sent_toks"), words, weights, negators))
        .withColumn(out, F.when(F.col(text_col).isNotNull(), squash(F.col("_sent_sum"))))
        .drop("_sent_toks", "_sent_sum")
    )


_TOKEN_RE = regex.compile(TOKEN_PATTERN)
_SENTENCE_RE = regex.compile(SENTENCE_PATTERN)


def summarize(text: str | None, max_sentences: int = 1) -> str | None:
    """The sentences whose tokens are most frequent in the whole text, earliest on ties, in text order."""
    if text is None:
        return None
    freq = Counter(_TOKEN_RE.findall(text.lower()))
    scored = []
    for m in _SENTENCE_RE.finditer(text):
        sentence = m.group().strip()
        if sentence:
            toks = _TOKEN_RE.findall(sentence.lower())
            scored.append((-sum(freq[t] for t in toks) / len(toks) if toks else 0.0, len(scored), sentence))
    best = heapq.nsmallest(max_sentences, scored)
    return " ".join(sentence for _, _, sentence in sorted(best, key=lambda s: s[1])) if best else None


def summary(text: Column, max_sentences: int = 1) -> Column:
    """Extractive summary of each text (null for null or sentence-free text)."""
    @F.pandas_udf(T.StringType())
    def summaries(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: summarize(t, max_sentences) if isinstance(t, str) else None)

    return summaries(text)
