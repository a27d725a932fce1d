"""Models: assessor-adjusted supplier scores, score prediction and description vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake.functions.text import tokens

# The solve stops when the residual has shrunk by this factor.
SOLVE_TOLERANCE = 1e-11
# Reviews up to this many words count in full when a lexicon is learnt.
USUAL_WORDS = 40
# Weights of a learnt lexicon are stretched so that sentiment scores fill their range.
REACH = 3.0


def _assessor_sums(per_supplier: DataFrame, size: int, lam: float, x: np.ndarray | None = None) -> np.ndarray:
    """Sum over suppliers of v q / (n_w + lam), v being a supplier's counts per assessor and in all.

    q is v . x, or the supplier's score total without ``x``.  Tasks return one number per
    assessor they met, added up before the driver receives them.
    """
    def run(batches):
        out = np.zeros(size)
        for pdf in batches:
            if pdf.empty:
                continue
            owner = np.repeat(np.arange(len(pdf)), pdf["t"].map(len))
            t, n = np.concatenate(pdf["t"].to_numpy()), np.concatenate(pdf["n"].to_numpy())
            n_w = pdf["n_w"].to_numpy()
            q = pdf["s_w"].to_numpy() if x is None else np.bincount(owner, n * x[t], len(pdf)) + n_w * x[-1]
            q = q / (n_w + lam)
            out[:-1] += np.bincount(t, n * q[owner], size - 1)
            out[-1] += n_w @ q
        hit = np.flatnonzero(out)
        yield pd.DataFrame({"i": hit, "v": out[hit]})

    sums = per_supplier.mapInPandas(run, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros(size)
    total[sums["i"].to_numpy(dtype=int)] = sums["v"]
    return total


def _conjugate_gradients(product, rhs: np.ndarray, scale: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Solve A x = rhs for a symmetric positive definite A given by ``product``; ``scale`` is near its diagonal."""
    r = rhs - product(x)
    z = r / scale
    p, rz = z, r @ z
    stop = SOLVE_TOLERANCE ** 2 * (rhs @ (rhs / scale))
    while rz > stop:
        ap = product(p)
        step = rz / (p @ ap)
        x, r = x + step * p, r - step * ap
        z = r / scale
        rz, before = r @ z, rz
        p = z + (rz / before) * p
    return x


def adjusted_supplier_scores(rows: DataFrame, lam: float = 10.0, supplier: str = "winery",
                             assessor: str = "taster_name", score: str = "points") -> tuple[DataFrame, DataFrame]:
    """Fit score = mu + a[supplier] + b[assessor] with ridge penalty ``lam`` on a and b.

    The objective depends on the rows only through per-(supplier, assessor) counts and
    sums, so rows are first reduced to those cells.  Eliminating the supplier effects
    leaves a symmetric system in (b, mu), solved by conjugate gradients: each step is one
    pass over the cells, and the driver holds one number per assessor.  Supplier effects
    then follow in closed form.

    Returns the scores and the persisted table they read; the caller releases the latter
    (``unpersist``) once the scores are written.
    """
    spark = rows.sparkSession
    cells = rows.groupBy(supplier, assessor).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col(score).cast("double")).alias("s")).persist()
    totals = cells.groupBy(assessor).agg(F.sum("n").alias("n"), F.sum("s").alias("s")).toPandas()
    if totals.empty:
        empty = spark.createDataFrame(
            [], f"{supplier} string, review_count bigint, raw_avg_points double, adjusted_points double")
        return empty, cells
    totals = totals.sort_values(assessor, ignore_index=True)
    numbers = spark.createDataFrame(
        list(zip(totals[assessor], range(len(totals)))), f"{assessor} string, t int")
    per_supplier = cells.join(numbers, assessor).groupBy(supplier).agg(
        F.collect_list(F.struct("t", "n")).alias("c"), F.sum("n").alias("n_w"), F.sum("s").alias("s_w"),
    ).select(supplier, F.col("c.t").alias("t"), F.col("c.n").alias("n"), "n_w", "s_w").persist()
    n_t, s_t = totals["n"].to_numpy(), totals["s"].to_numpy()
    size = len(totals) + 1
    rhs = np.append(s_t, s_t.sum()) - _assessor_sums(per_supplier.drop(supplier), size, lam)
    cells.unpersist()

    def product(x: np.ndarray) -> np.ndarray:
        own = np.append((n_t + lam) * x[:-1] + n_t * x[-1], n_t @ x[:-1] + n_t.sum() * x[-1])
        return own - _assessor_sums(per_supplier.drop(supplier), size, lam, x)

    start = np.append(np.zeros(size - 1), s_t.sum() / n_t.sum())
    x = _conjugate_gradients(product, rhs, np.append(n_t + lam, n_t.sum()), start)
    mu = float(x[-1])

    def scores(batches):
        for pdf in batches:
            lenience = np.array([n @ x[t] for t, n in zip(pdf["t"], pdf["n"])], dtype=float)
            n_w, s_w = pdf["n_w"], pdf["s_w"]
            yield pd.DataFrame({
                supplier: pdf[supplier], "review_count": n_w.astype("int64"), "raw_avg_points": s_w / n_w,
                "adjusted_points": mu + (s_w - n_w * mu - lenience) / (n_w + lam)})

    out = per_supplier.mapInPandas(
        scores, f"{supplier} string, review_count bigint, raw_avg_points double, adjusted_points double")
    return out, per_supplier


def score_model_pipeline(text_col: str = "description", buckets: int = 1 << 11):
    """Spark ML pipeline: hashed word and word-pair counts (pairs carry negation such as
    "not pleasant"), category and price features, then a ridge regression of the score.

    The regression is solved by L-BFGS, whose passes need one gradient vector per task
    however many varieties and countries there are.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import (HashingTF, NGram, OneHotEncoder, RegexTokenizer, SQLTransformer,
                                    StringIndexer, VectorAssembler)
    from pyspark.ml.regression import LinearRegression

    stages = [
        RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"[\p{L}\p{N}]+", gaps=False,
                       toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=buckets),
        StringIndexer(inputCols=["variety", "country"], outputCols=["_vi", "_ci"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_vi", "_ci"], outputCols=["_vo", "_co"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_tf", "_vo", "_co", "_logp", "_has_price"], outputCol="features"),
        # Unstandardised ridge: hashed counts share one scale, and standardising would
        # inflate rare buckets.  Held-out error is about 0.84x the mean predictor's.
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0,
                         standardization=False, solver="l-bfgs"),
    ]
    return Pipeline(stages=stages)


def score_features(df: DataFrame) -> DataFrame:
    """Inputs the pipeline expects besides the text: log price and a price indicator."""
    return df.withColumns({
        "description": F.coalesce(F.col("description"), F.lit("")),
        "_logp": F.coalesce(F.log1p(F.col("price").cast("double")), F.lit(0.0)),
        "_has_price": F.col("price").isNotNull().cast("double"),
    })


def word_vector_pipeline(dim: int = 32, text_col: str = "description", seed: int = 7, partitions: int = 8):
    """Word2Vec over description tokens; a description's vector is the mean of its words'.

    Training runs in ``partitions`` parallel tasks (models are averaged per iteration);
    only the vocabulary is gathered on the driver.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import RegexTokenizer, Word2Vec

    return Pipeline(stages=[
        RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"[\p{L}\p{N}]+", gaps=False,
                       toLowercase=True),
        Word2Vec(inputCol="_words", outputCol="_vec", vectorSize=dim, minCount=1, seed=seed, maxIter=1,
                 windowSize=5, numPartitions=partitions),
    ])


def learned_lexicon(reviews: DataFrame, negators: list[str], most_words: int = 2_000) -> DataFrame:
    """A sentiment lexicon (word, weight, kind) learnt from reviews (description, points).

    Weights are those of a ridge regression of the score on word counts, so a word gets no credit
    for the company it keeps.  Words right after a negator are left out, as their meaning turns.
    A text counts less the longer it is beyond ``USUAL_WORDS``, lest a few very long ones decide.
    The lexicon holds the ``most_words`` most frequent words; without differing scores it is empty.
    """
    negating = F.array(*map(F.lit, negators)).cast("array<string>")

    def without_negated(words):
        return F.filter(words, lambda word, at: ~F.array_contains(negating, word)
                        & ~F.coalesce(F.array_contains(negating, F.get(words, at - 1)), F.lit(False)))

    words = tokens("description")
    longer = F.greatest(F.size(words) / USUAL_WORDS, F.lit(1.0))
    # As the variable of a function, the words are found once and not again for each of them.
    rows = reviews.select("points", F.transform(F.array(words), without_negated)[0].alias("words"),
                          (1 / (longer * longer)).alias("weight")).where(F.size("words") > 0)
    counts = CountVectorizer(inputCol="words", outputCol="features", vocabSize=most_words)
    spread = rows.agg(F.stddev("points")).first()[0]
    if not spread:
        return reviews.sparkSession.createDataFrame([], "word string, weight double, kind string")
    counter = counts.fit(rows)
    model = LinearRegression(labelCol="points", weightCol="weight", regParam=0.002, standardization=False,
                             solver="normal").fit(counter.transform(rows))
    weights = [(word, float(REACH * w / spread)) for word, w in zip(counter.vocabulary, model.coefficients) if w]
    return reviews.sparkSession.createDataFrame(
        [(word, w, "positive" if w > 0 else "negative") for word, w in weights], "word string, weight double, kind string")
