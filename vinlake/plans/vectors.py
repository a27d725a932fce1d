"""Vector jobs: validation, orphans and similarity search over stored description vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.operators import vector_cells
from vinlake.operators import vectors as v
from vinlake.plans.warehouse import Warehouse
from vinlake.sources.tables import raw_reviews, read_table


def vector_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored vectors that similarity search cannot use, with the reason."""
    return v.invalid_vectors(read_table(spark, source_dir, "review_vectors"))


def vector_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored vectors whose review id is not in the raw layer."""
    return v.orphan_vectors(read_table(spark, source_dir, "review_vectors"), raw_reviews(spark, source_dir))


def vector_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The closest stored vectors to each probe, under its optional country and price filters."""
    cands = v.candidates(read_table(spark, source_dir, "review_vectors"), raw_reviews(spark, source_dir))
    return v.similar(spark, read_table(spark, source_dir, "vector_probes"), cands)


def build_vector_index(wh: Warehouse, cands: DataFrame) -> None:
    """Store candidates in cells, then the centres; an index counts once its centres are stored."""
    centres = vector_cells.fit_centres(cands)
    wh.replace(vector_cells.in_cells(cands, centres), "silver", "vector_cells")
    rows = [(i, c.tolist()) for i, c in enumerate(centres)]
    wh.replace(wh.spark.createDataFrame(rows, "cell int, centre array<double>"), "silver", "vector_centres")


def indexed_vector_search(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The rows of :func:`vector_search` from a stored index, with the share of vectors compared per probe.

    The index is built if the warehouse has none.
    """
    wh = Warehouse(spark, warehouse)
    if not wh.exists("silver", "vector_centres"):
        reviews = raw_reviews(spark, source_dir)
        build_vector_index(wh, wh.replace(v.candidates(read_table(spark, source_dir, "review_vectors"), reviews),
                                          "state", "vector_candidates"))
    cells = wh.read("silver", "vector_cells")
    centres = np.array([r["centre"] for r in wh.read("silver", "vector_centres").orderBy("cell").collect()])
    probes = read_table(spark, source_dir, "vector_probes")
    found = wh.replace(vector_cells.search_cells(spark, probes, cells, centres), "state", "vector_matches")
    share = found.groupBy("probe_id").agg((F.sum("compared") / F.lit(max(cells.count(), 1))).alias("share_compared"))
    return v.ranked_matches(found.where("id IS NOT NULL"), v.usable_probes(probes)).join(share, "probe_id")


VECTOR_VALIDATION_SQL = """
SELECT id, embedded_at,
  CASE WHEN embedding IS NULL THEN 'null' WHEN len(embedding) <> 32 THEN 'wrong_length' ELSE 'zero' END AS reason
FROM review_vectors
WHERE embedding IS NULL OR len(embedding) <> 32 OR list_max(list_transform(embedding, lambda x: abs(x))) = 0
"""
VECTOR_ORPHANS_SQL = """
SELECT id, embedded_at FROM review_vectors WHERE id NOT IN (SELECT id FROM wine_reviews)
"""
