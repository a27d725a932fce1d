"""Release of review scores without tracing any figure to a few assessors.

Groups in which fewer than ``least`` assessors took part are made coarser, one column at a time,
until they hold enough of them; what never does is withheld.  Every review counts in one group at
most, so released figures cannot be subtracted from each other to reveal a small group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinlake.functions.keys import blank_to_null

ANY = "*"
SUMS = ["review_count", "points_sum", "points_count", "price_sum", "price_count"]


def assessor_totals(reviews: DataFrame, columns: list[str]) -> DataFrame:
    """Sums per group and assessor: the name, or the handle where there is no name.

    Reviews without an assessor are left out; empty text counts as null, which is a group value.
    """
    assessor = F.coalesce(blank_to_null("taster_name"), blank_to_null("taster_twitter_handle"))
    return (reviews.withColumn("assessor", assessor).where("assessor IS NOT NULL")
            .groupBy("assessor", *[blank_to_null(c).alias(c) for c in columns])
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.sum("points").alias("points_sum"), F.count("points").alias("points_count"),
                 F.sum("price").alias("price_sum"), F.count("price").alias("price_count")))


def generalised_groups(totals: DataFrame, columns: list[str], least: int) -> DataFrame:
    """Groups of at least ``least`` assessors, with ``generalised`` columns replaced by ``*``.

    ``totals`` comes from :func:`assessor_totals`; ``columns`` lose their value in the order given.
    Reviews of groups that stay too small are added up in one row whose ``generalised`` is one more
    than there are columns and which has no other figure than their number.

    One row per assessor and group is compared at each step, never single reviews.
    """
    group = ["generalised", *columns]
    cells = totals.withColumn("generalised", F.lit(0))
    for column in columns:
        cells = _blur_small_groups(cells, group, least, column).groupBy(*group, "assessor").agg(
            *[F.sum(c).alias(c) for c in SUMS])
    cells = _blur_small_groups(cells, group, least)
    released = F.col("generalised") <= len(columns)
    return cells.groupBy(*group).agg(
        F.when(released, F.count(F.lit(1))).alias("assessor_count"),
        F.sum("review_count").alias("review_count"),
        F.when(released, F.try_divide(F.sum("points_sum"), F.sum("points_count"))).alias("avg_points"),
        F.when(released, F.try_divide(F.sum("price_sum"), F.sum("price_count"))).alias("avg_price"))


def _blur_small_groups(cells: DataFrame, group: list[str], least: int, column: str | None = None) -> DataFrame:
    """Take ``column`` from groups with too few assessors; groups released before keep theirs, as they have enough."""
    enough = F.count(F.lit(1)).over(Window.partitionBy(*group)) >= least
    marked = cells.withColumn("enough", enough)
    changed = {"generalised": F.col("generalised") + F.when(F.col("enough"), 0).otherwise(1)}
    if column:
        changed[column] = F.when(F.col("enough"), F.col(column)).otherwise(ANY)
    return marked.withColumns(changed).drop("enough")
