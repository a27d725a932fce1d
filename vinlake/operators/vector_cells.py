"""An index over stored vectors that rules most of them out before any is compared.

Vectors are grouped into cells around centres, and each is stored with its angle to its centre.
By the triangle inequality for angles, a vector is at least as far from a probe as the probe's and
the vector's angles to the centre differ.  Once a probe has enough matches from the cells nearest to
it, only vectors that could still be closer are compared, so results equal those of a full scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.operators.vectors import EXPECTED_DIM, MATCH_SCHEMA, BestMatches, probe_chunks, ranked_matches, usable_probes

# Centres are fitted to about this many vectors; every vector is indexed.
FIT_ROWS = 200_000
MOST_CELLS = 1024
# Probes broadcast per pass; a task holds their angles to all centres.
PROBES_PER_PASS = 5_000
# Vectors of one cell are ruled out in rings of this width, as an angle.
RING = 0.05
# Room for rounding when angles are compared.
SLACK = 1e-5


def fit_centres(vectors: DataFrame, dim: int = EXPECTED_DIM) -> np.ndarray:
    """Centres of length 1, as many as the square root of the number of vectors, at most ``MOST_CELLS``."""
    rows = vectors.where(F.size("embedding") == dim)
    total = rows.count()
    if total == 0:
        return np.eye(1, dim)
    if total > FIT_ROWS:
        rows = rows.where(F.pmod(F.xxhash64("id"), F.lit(math.ceil(total / FIT_ROWS))) == 0)
    cells = min(MOST_CELLS, math.isqrt(total))
    fitted = KMeans(k=cells, distanceMeasure="cosine", maxIter=10, seed=1).fit(
        rows.select(array_to_vector("embedding").alias("features")))
    centres = np.array(fitted.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def _angles(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(unit @ centres.T, -1, 1))


def in_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Vectors as long as the centres, with the cell of each and its angle to the centre, in that order.

    Sorted files let a search skip the parts it can't need.
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                angles = _angles(np.stack(pdf["embedding"].to_numpy()).astype(np.float64), centres)
                cell = angles.argmin(axis=1)
                yield pdf.assign(cell=cell, angle=angles[np.arange(len(pdf)), cell])

    rows = vectors.where(F.size("embedding") == centres.shape[1]).select("id", "embedding", "country", "price")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", cell int, angle double"
    return rows.mapInPandas(place, schema).repartitionByRange("cell", "angle").sortWithinPartitions("cell", "angle")


def _near_cells(to_centre: np.ndarray) -> np.ndarray:
    """Which cells each probe is compared with first: the nearest, as many as the square root of all."""
    first = math.isqrt(to_centre.shape[1])
    return to_centre.argsort(axis=1).argsort(axis=1) < first


def _compare(probes: dict, centres: np.ndarray, reach: np.ndarray | None,
             batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Best matches of a task's vectors; a row without an id tells how many were compared with a probe.

    Without ``reach``, a probe is compared with the cells nearest to it, else with the vectors that
    can lie within that angle.
    """
    to_centre = _angles(np.stack(probes["vec"]), centres)
    near = _near_cells(to_centre)
    floor = None if reach is None else np.where(reach < math.pi, np.cos(reach), -np.inf)
    matches, compared = BestMatches(probes, floor), np.zeros(len(to_centre), np.int64)
    for pdf in batches:
        for (cell, _), rows in pdf.groupby(["cell", pdf["angle"] // RING]):
            if reach is None:
                which = near[:, cell]
            else:
                which = ((to_centre[:, cell] - reach <= rows["angle"].max())
                         & (to_centre[:, cell] + reach >= rows["angle"].min()))
            which = np.nonzero(which)[0]
            if which.size:
                matches.add(rows, which)
                compared[which] += len(rows)
    yield matches.rows().assign(compared=0)
    yield pd.DataFrame({"probe_id": probes["probe_id"], "id": None, "cosine": None, "compared": compared})


def _needed(cells: DataFrame, probes: dict, centres: np.ndarray, reach: np.ndarray | None) -> DataFrame:
    """The vectors that any probe has to be compared with: a range of angles in each cell."""
    to_centre = _angles(np.stack(probes["vec"]), centres)
    if reach is None:
        ranges = [(int(c), 0.0, math.pi) for c in np.nonzero(_near_cells(to_centre).any(axis=0))[0]]
    else:
        low, high = (to_centre - reach[:, None]).min(axis=0), (to_centre + reach[:, None]).max(axis=0)
        ranges = [(c, float(low[c]), float(high[c])) for c in range(len(centres))]
    table = cells.sparkSession.createDataFrame(ranges, "cell int, low double, high double")
    return cells.join(F.broadcast(table), "cell").where("angle BETWEEN low AND high").drop("low", "high")


def search_cells(spark: SparkSession, probes: DataFrame, cells: DataFrame, centres: np.ndarray) -> DataFrame:
    """Matches that hold those of a full scan, to be ranked by ``ranked_matches``.

    Rows without an id tell how many vectors were ``compared`` with a probe; those of its nearest
    cells may count twice.  Probes of another length than the centres are left out.
    """
    probes = usable_probes(probes).where(F.size("embedding") == centres.shape[1])
    schema = MATCH_SCHEMA + ", compared long"
    found = spark.createDataFrame([], schema)
    sizes = np.zeros(len(centres))
    for cell, size in cells.groupBy("cell").count().collect():
        sizes[cell] = size
    for chunk in probe_chunks(probes, PROBES_PER_PASS):
        sent = spark.sparkContext.broadcast((chunk, centres))

        def compare(reach, chunk=chunk, sent=sent):
            return _needed(cells, chunk, centres, reach).mapInPandas(lambda it: _compare(*sent.value, reach, it), schema)

        near = ranked_matches(compare(None).where("id IS NOT NULL"), probes)
        worst = near.groupBy("probe_id").agg(F.count("id").alias("n"), F.min("cosine").alias("cosine")).toPandas()
        worst = worst.set_index("probe_id").reindex(chunk["probe_id"])
        enough = worst["n"].to_numpy() >= chunk["limit"]
        reach = np.where(enough, np.arccos(np.clip(worst["cosine"].to_numpy() - SLACK, -1, 1)) + SLACK, math.pi)
        looked_at = _near_cells(_angles(np.stack(chunk["vec"]), centres)) @ sizes
        first = [(int(p), None, None, int(n)) for p, n in zip(chunk["probe_id"], looked_at)]
        found = found.unionByName(compare(reach)).unionByName(spark.createDataFrame(first, schema))
    return found
