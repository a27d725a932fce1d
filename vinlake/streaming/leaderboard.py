"""A live supplier leaderboard kept current as raw rows stream in.

Spark's stateful streaming aggregation keeps per-group partial sums in the checkpointed
state store (partial aggregation happens before the state update, so a supplier with a
large share of rows is no hotter than any other).  Each micro-batch writes the complete
aggregate, replacing the result table, which makes the sink idempotent on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vinlake.plans.warehouse import Warehouse

GROUP = ["winery", "country", "province"]


def running_totals(rows: DataFrame) -> DataFrame:
    """Additive per-group totals (counts, sums, min, max) that a state store can merge."""
    return rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("points").alias("_sum_points"), F.count("points").alias("_n_points"),
        F.sum(F.col("price").cast("double")).alias("_sum_price"), F.count("price").alias("_n_price"),
        F.min("points").alias("min_points"), F.max("points").alias("max_points"),
    )


def leaderboard(totals: DataFrame) -> DataFrame:
    return totals.select(
        *GROUP, "review_count",
        F.when(F.col("_n_points") > 0, F.col("_sum_points") / F.col("_n_points")).alias("avg_points"),
        F.when(F.col("_n_price") > 0, F.col("_sum_price") / F.col("_n_price")).alias("avg_price"),
        "min_points", "max_points",
    )


def start_leaderboard(raw_stream: DataFrame, wh: Warehouse, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    def write(df: DataFrame, epoch_id: int) -> None:
        wh.replace(leaderboard(df), "gold", "live_winery_leaderboard")

    writer = (running_totals(raw_stream).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
