"""Review scores for readers outside: no figure rests on fewer than five assessors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.operators import release
from vinlake.operators.raw import latest_version
from vinlake.plans.warehouse import Warehouse
from vinlake.sources.tables import raw_reviews

# The first loses its value first.
PLACE_AND_VARIETY = ["region_1", "province", "variety", "country"]
LEAST_ASSESSORS = 5


def assessor_safe_release(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Scores by place and variety, made coarser where fewer than five assessors took part.

    Publishes the report ``released_scores`` and writes the number of withheld reviews to the
    monitoring table ``withheld_reviews``.  No name, handle or review id is written.
    """
    wh = Warehouse(spark, warehouse)
    latest = latest_version(raw_reviews(spark, source_dir), count_as=None)
    groups = wh.replace(release.generalised_groups(release.assessor_totals(latest, PLACE_AND_VARIETY),
                                                   PLACE_AND_VARIETY, LEAST_ASSESSORS), "state", "released_groups")
    withheld = F.col("generalised") > len(PLACE_AND_VARIETY)
    wh.replace(groups.agg(F.coalesce(F.sum(F.when(withheld, F.col("review_count"))), F.lit(0)).alias("withheld_reviews")),
               "monitoring", "withheld_reviews")
    return wh.publish(groups.where(~withheld).select("generalised", "country", "province", "region_1", "variety",
                                                     "assessor_count", "review_count", "avg_points", "avg_price"),
                      "gold", "released_scores", "Scores by place and variety, each from at least five assessors.")
