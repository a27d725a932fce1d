"""Stored description vectors: validation, orphans and exact cosine similarity search.

Similarity search is exact (every candidate is scored) but never materialises the
(probe, candidate) pairs: probes are broadcast in bounded chunks, each candidate
partition scores its vectors against them with one matrix product per Arrow batch,
and keeps only a per-probe top-k.  The final merge ranks at most
``partitions x k`` rows per probe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinlake.operators.raw import latest_version

EXPECTED_DIM = 32
# Probes broadcast per pass; more probes are answered in further passes.
PROBES_PER_PASS = 50_000
# Probes scored together in one matrix product inside a task.
PROBE_BLOCK = 256
DEFAULT_LIMIT = 5
MATCH_SCHEMA = "probe_id long, id long, cosine double"


def invalid_vectors(vectors: DataFrame, dim: int = EXPECTED_DIM) -> DataFrame:
    """Rows whose embedding similarity search cannot use, with the reason."""
    e = F.col("embedding")
    reason = (F.when(e.isNull(), F.lit("null"))
              .when(F.size(e) != dim, F.lit("wrong_length"))
              .when(F.forall(e, lambda x: x == 0), F.lit("zero")))
    return vectors.select("id", "embedded_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def orphan_vectors(vectors: DataFrame, raw: DataFrame) -> DataFrame:
    """Vectors whose review id is not in the raw layer (an anti-join on id)."""
    return vectors.join(raw.select("id"), "id", "left_anti").select("id", "embedded_at")


def candidates(vectors: DataFrame, raw: DataFrame) -> DataFrame:
    """Usable vectors of existing reviews, with country and price of the latest version."""
    e = F.col("embedding")
    usable = vectors.where(e.isNotNull() & F.exists(e, lambda x: x != 0)).select("id", "embedding")
    attrs = latest_version(raw.select("id", "loaded_at", "source_file", "country", "price"), count_as=None)
    return usable.join(attrs.select("id", "country", "price"), "id")


class BestMatches:
    """The best matches of each probe among the vectors seen so far, at most ``limit`` for each.

    Matches are ordered by cosine rounded to six decimals, then by id.  Where a probe is known to have
    enough matches of a certain cosine, that is its ``floor``: lesser ones are left out at once.
    """

    def __init__(self, probes: dict, floor: np.ndarray | None = None):
        self.probes = probes
        self.countries = pd.Index(pd.unique(probes["country"])).drop([None], errors="ignore")
        self.wanted_country = self.countries.get_indexer(probes["country"])
        self.floor = np.full(len(probes["limit"]), -np.inf) if floor is None else floor
        self.best = pd.DataFrame({"probe": np.empty(0, np.int64), "id": np.empty(0, np.int64), "cosine": np.empty(0)})

    def add(self, rows: pd.DataFrame, which: np.ndarray) -> None:
        """Compare ``rows`` with the probes ``which``, all of one vector length."""
        vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        country = self.countries.get_indexer(rows["country"])[:, None]
        price = rows["price"].to_numpy(dtype="float64", na_value=np.nan)[:, None]
        for start in range(0, which.size, PROBE_BLOCK):
            block = which[start:start + PROBE_BLOCK]
            wanted = np.stack([self.probes["vec"][i] for i in block])
            cosine = vectors @ (wanted / np.linalg.norm(wanted, axis=1, keepdims=True)).T
            most = self.probes["max_price"][block]
            fits = ((cosine >= self.floor[block])
                    & ((self.wanted_country[block] < 0) | (country == self.wanted_country[block]))
                    & (np.isnan(most) | (price <= most)))  # a missing price fails
            row, probe = np.nonzero(fits)
            if row.size:
                self._keep(pd.DataFrame({"probe": block[probe], "id": rows["id"].to_numpy()[row],
                                         "cosine": cosine[row, probe]}))

    def _keep(self, found: pd.DataFrame) -> None:
        both = pd.concat([self.best, found], ignore_index=True)
        both = both.iloc[np.lexsort((both["id"], -both["cosine"].round(6), both["probe"]))]
        place = both.groupby("probe").cumcount().to_numpy() + 1
        limit = self.probes["limit"][both["probe"]]
        last = both[place == limit]
        self.floor[last["probe"]] = np.maximum(self.floor[last["probe"]], last["cosine"] - 1e-6)
        self.best = both[place <= limit]

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame({"probe_id": self.probes["probe_id"][self.best["probe"]], "id": self.best["id"].to_numpy(),
                             "cosine": self.best["cosine"].to_numpy()})


def _local_topk(probes: dict, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare a task's candidates with all probes of their vector length."""
    matches = BestMatches(probes)
    for pdf in batches:
        for length, rows in pdf.groupby(pdf["embedding"].map(len)):
            which = np.nonzero(probes["dim"] == length)[0]
            if which.size:
                matches.add(rows, which)
    yield matches.rows()


def usable_probes(probes: DataFrame) -> DataFrame:
    """Probes with a vector that is not all zero, and how many matches each wants."""
    return probes.select(
        "probe_id", "embedding", "country", "max_price",
        F.coalesce(F.col("result_limit"), F.lit(DEFAULT_LIMIT)).alias("result_limit"),
    ).where(F.col("embedding").isNotNull() & F.exists("embedding", lambda x: x != 0))


def probe_chunks(probes: DataFrame, most: int = PROBES_PER_PASS) -> Iterator[dict]:
    """Usable probes as arrays, about ``most`` at a time."""
    n_chunks = max(1, math.ceil(probes.count() / most))
    for c in range(n_chunks):
        chunk = probes.where(F.pmod(F.xxhash64("probe_id"), F.lit(n_chunks)) == c).toPandas()
        if chunk.empty:
            continue
        yield {
            "probe_id": chunk["probe_id"].to_numpy(dtype="int64"),
            "vec": [np.asarray(v, dtype=np.float64) for v in chunk["embedding"]],
            "dim": chunk["embedding"].map(len).to_numpy(),
            "country": chunk["country"].astype(object).where(chunk["country"].notna(), None).to_numpy(),
            "max_price": chunk["max_price"].to_numpy(dtype="float64", na_value=np.nan),
            "limit": chunk["result_limit"].to_numpy(dtype="int64"),
        }


def ranked_matches(local: DataFrame, probes: DataFrame) -> DataFrame:
    """The best of all tasks' matches, ``result_limit`` for each probe."""
    w = Window.partitionBy("probe_id").orderBy(F.round("cosine", 6).desc(), F.col("id").asc())
    ranked = local.withColumn("rank", F.row_number().over(w)).join(probes.select("probe_id", "result_limit"), "probe_id")
    return ranked.where(F.col("rank") <= F.col("result_limit")).select("probe_id", "rank", "id", "cosine")


def similar(spark: SparkSession, probes: DataFrame, cands: DataFrame) -> DataFrame:
    """Per probe: the closest candidates by cosine, best first, ``result_limit`` rows.

    Probes carry ``probe_id, embedding, country, max_price, result_limit``; candidates
    carry ``id, embedding, country, price``.  A probe only sees candidates of its own
    vector length, its country (when given) and price at most ``max_price`` (when given).
    """
    probes = usable_probes(probes)
    local = spark.createDataFrame([], MATCH_SCHEMA)
    for chunk in probe_chunks(probes):
        sent = spark.sparkContext.broadcast(chunk)
        local = local.unionByName(cands.mapInPandas(lambda it, sent=sent: _local_topk(sent.value, it), MATCH_SCHEMA))
    return ranked_matches(local, probes)
