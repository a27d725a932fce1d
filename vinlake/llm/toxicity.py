"""Toxicity scores from two Kneser-Ney models of expressions, one toxic and one ordinary.

An expression is a lower-cased word, or a pair of neighbouring letters in scripts without spaces
between words.  Each class counts how many of its labelled texts hold an expression.  A discount,
in proportion to the size of the class, is taken off every count and given to a backoff that both
classes share: in how many of all documents the expression stands.  So rare expressions speak for
neither class.  A text's evidence is its toxic minus its ordinary log-likelihood per expression.
The difference for an expression shrinks with the chance that its counts arise by luck, down to
nothing at ``LUCK`` standard deviations; thus long texts gather no evidence from noise.

At most ``LABELS`` labels are used, one from each cell of the hashed ids, and the ``EXPRESSIONS``
that differ most are sent to the tasks; both bound the classifier, not the rows it scores.  The
models learn from three of four parts of the labelled rows (by hashed id); the rest sets the
midpoint that turns evidence into a score from 0 to 1.  Null texts and texts without letters have
evidence 0; a single class of labels gives every text the score 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vinlake.llm.storage import stored
from vinlake.sources.tables import read_table

DISCOUNT = 0.75
LUCK = 4.0
LABELS = 1_000_000
EXPRESSIONS = 200_000
SLICE = 1 << 20
BINS_PER_UNIT = 2_000
STEEPNESS = 4.0

ALL = ""  # stands for all expressions together
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
WORD = regex.compile(rf"[{UNSPACED}]+|[\p{{L}}--[{UNSPACED}]]+", regex.V1)
WITHOUT_SPACES = regex.compile(f"[{UNSPACED}]")
GAP = regex.compile(r"\P{L}")


def expressions(text: str | None) -> Iterator[list[str]]:
    """The expressions of a text, in lists that stay small however long it is."""
    text, start = text or "", 0
    while start < len(text):
        gap = GAP.search(text, start + SLICE)
        end = gap.end() if gap else len(text)
        piece = text[start:end].lower()
        words = WORD.findall(piece)
        if WITHOUT_SPACES.search(piece):
            words = [part for word in words for part in (pairs(word) if WITHOUT_SPACES.match(word) else [word])]
        yield words
        start = end


def pairs(letters: str) -> list[str]:
    return [letters[i:i + 2] for i in range(max(1, len(letters) - 1))]


def texts_with(documents: DataFrame, known: list[str] | None = None) -> DataFrame:
    """(toxic, expression, n): in how many texts of each kind an expression stands.

    The sum over all expressions is under ``ALL``; with ``known``, only those are told apart.
    """
    wanted = None if known is None else documents.sparkSession.sparkContext.broadcast(frozenset(known))

    def count(batches):
        for batch in batches:
            totals: Counter = Counter()
            for toxic, text in zip(batch["toxic"], batch["text"]):
                held = {word for words in expressions(text) for word in words}
                totals[toxic, ALL] += len(held)
                totals.update((toxic, word) for word in (held if wanted is None else held & wanted.value))
            yield pd.DataFrame([(*key, n) for key, n in totals.items()], columns=["toxic", "expression", "n"])

    return (documents.select("toxic", "text").mapInPandas(count, "toxic int, expression string, n long")
            .groupBy("toxic", "expression").agg(F.sum("n").alias("n")))


def class_differences(learnt: DataFrame, documents: DataFrame, most: int = EXPRESSIONS) -> pd.Series:
    """Per telling expression, its toxic minus its ordinary log-probability, shrunk by luck.

    ``learnt`` has texts labelled 0 or 1; ``documents`` gives the backoff both classes share.
    """
    nothing = pd.Series(dtype="float64")
    texts = {r["toxic"]: r["count"] for r in learnt.groupBy("toxic").count().collect()}
    of_class = [F.coalesce(F.sum(F.when(F.col("toxic") == y, F.col("n"))), F.lit(0)).alias(f"n{y}") for y in (0, 1)]
    counts = stored(texts_with(learnt).groupBy("expression").agg(*of_class), "expressions")
    sizes = counts.where(F.col("expression") == ALL).select("n0", "n1").first()
    if set(texts) != {0, 1} or not sizes or 0 in sizes:
        return nothing
    discounts = [DISCOUNT * size / min(sizes) for size in sizes]
    counts = counts.where(F.col("expression") != ALL)
    backoff = counts.agg(*[F.sum(F.least(f"n{y}", F.lit(discounts[y]))) / sizes[y] for y in (0, 1)]).first()
    share = texts[1] / (texts[0] + texts[1])
    both = F.col("n0") + F.col("n1")
    luck = (F.abs(F.col("n1") - both * share) - 0.5) / F.sqrt(both * share * (1 - share))
    telling = (counts.withColumn("luck", luck).where(F.col("luck") > LUCK)
               .orderBy(F.desc("luck"), "expression").limit(most).toPandas().set_index("expression"))
    if telling.empty:
        return nothing
    shared = texts_with(documents.withColumn("toxic", F.lit(0)), list(telling.index)).toPandas().set_index("expression")["n"]
    of_all = shared.reindex(telling.index) / shared[ALL]
    logs = [np.log(np.maximum(telling[f"n{y}"] - discounts[y], 0) / sizes[y] + backoff[y] * of_all) for y in (0, 1)]
    return (logs[1] - logs[0]) * (1 - (LUCK / telling["luck"]) ** 2)


def evidence(text: Column, differences: pd.Series) -> Column:
    """The mean difference over all expressions of each whole text."""
    shared = SparkSession.active().sparkContext.broadcast(differences.to_dict())

    @pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        known = shared.value

        def mean(text: str | None) -> float:
            total, n = 0.0, 0
            for words in expressions(text):
                total += sum(known[word] for word in words if word in known)
                n += len(words)
            return total / max(n, 1)

        return texts.map(mean).astype("float64")

    return judge(text)


@dataclass
class ToxicityModel:
    differences: pd.Series
    midpoint: float


def middle(bins: pd.DataFrame) -> float:
    """The evidence that parts the classes with the fewest errors in both alike, above 0."""
    both = bins.pivot_table(index="bin", columns="toxic", values="n", aggfunc="sum", fill_value=0).sort_index()
    if set(both.columns) != {0, 1}:
        return 20 / BINS_PER_UNIT
    errors = both[1].cumsum() / both[1].sum() + 1 - both[0].cumsum() / both[0].sum()
    best = errors.index[np.isclose(errors, errors.min())]
    after = both.index[both.index > best[-1]]
    return max((best[0] + (after[0] if len(after) else best[-1] + 1)) / 2, 1) / BINS_PER_UNIT


def with_labels(documents: DataFrame, labels: DataFrame, most: int = LABELS) -> DataFrame:
    """doc_id, text and toxic of all documents; toxic is null but for at most ``most`` labelled ones."""
    key = F.xxhash64("doc_id")
    chosen = (labels.where("toxic in (0, 1)").groupBy(F.pmod(key, F.lit(most)).alias("cell"))
              .agg(F.min_by(F.struct("doc_id", "toxic"), F.struct(key, "doc_id", "toxic")).alias("label"))
              .select("label.doc_id", "label.toxic"))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")


def fit(documents: DataFrame) -> ToxicityModel:
    """Fit on rows with doc_id, text and toxic: 0, 1 or anything else for unlabelled."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    labelled = documents.where("toxic in (0, 1)").withColumn("toxic", F.col("toxic").cast("int"))
    differences = class_differences(labelled.where(part > 0), documents)
    if differences.empty:
        return ToxicityModel(differences, np.inf)
    found = F.round(evidence(F.col("text"), differences) * BINS_PER_UNIT).cast("int")
    bins = (labelled.where(part == 0).select("toxic", found.alias("bin")).groupBy("toxic", "bin")
            .agg(F.count("*").alias("n")).toPandas())
    return ToxicityModel(differences, middle(bins))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 for each whole text; higher means more likely toxic."""
    if np.isinf(model.midpoint):
        return F.lit(0.0)
    return 1 / (1 + F.exp(-STEEPNESS * (evidence(text, model.differences) / model.midpoint - 1)))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the rows, by hashed id, are never used."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, source_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = fit(with_labels(documents, labels))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
