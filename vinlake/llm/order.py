"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(rows: DataFrame, group: str, chunk: str, order: list[str | Column], amount: Column) -> DataFrame:
    """Add ``place``, the sum of ``amount`` over earlier rows of the group, and ``total``, over all of it.

    ``chunk`` cuts every group into consecutive stretches that a task can sort.  Totals are
    summed per chunk first, so no task sees a whole group's rows.  A null group is a group.
    """
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    nothing_yet = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    whole = Window.partitionBy(group)
    sums = rows.groupBy(group, chunk).agg(F.sum(amount).alias("amount")).select(
        F.col(group).alias("its_group"), F.col(chunk).alias("its_chunk"),
        nothing_yet(F.sum("amount").over(earlier(whole.orderBy(chunk)))).alias("before"),
        F.sum("amount").over(whole).alias("total"))
    in_chunk = earlier(Window.partitionBy(group, chunk).orderBy(*order))
    return (rows.withColumn("place", nothing_yet(F.sum(amount).over(in_chunk)))
            .join(sums, F.col(group).eqNullSafe(F.col("its_group")) & (F.col(chunk) == F.col("its_chunk")))
            .withColumn("place", F.col("place") + F.col("before")).drop("its_group", "its_chunk", "before"))
