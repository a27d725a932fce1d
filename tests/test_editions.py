"""Reports published as editions, and the mergeable state behind them."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same
from vinlake.plans import editions, gold
from vinlake.plans.warehouse import Warehouse
from vinlake.session import new_run_dir


def test_a_failed_publish_leaves_the_last_edition(spark):
    wh = Warehouse(spark, new_run_dir(spark, "editions"))
    for n in (1, 2, 3):
        wh.publish(spark.range(n), "gold", "board", "A board.")
        assert wh.read("gold", "board").count() == spark.table("gold.board").count() == n
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(PySparkException):
        wh.publish(broken, "gold", "board", "A board.")
    assert wh.read("gold", "board").count() == spark.table("gold.board").count() == 3
    assert {r["edition"]: r["count"] for r in wh.editions("board").groupBy("edition").count().collect()} == {1: 1, 2: 2, 3: 3}
    wh.publish(spark.range(5), "gold", "board", "A board.")
    assert wh.read("gold", "board").count() == 5


def test_monthly_leaderboards(spark, sf):
    root = new_run_dir(spark, "editions")
    assert_same(editions.leaderboard_editions(spark, sf, root), editions.LEADERBOARD_EDITIONS_SQL, sf)
    again = editions.leaderboard_editions(spark, sf, root)  # nothing new, so no further edition
    assert_same(again, editions.LEADERBOARD_EDITIONS_SQL, sf)


class FailsToMove(Warehouse):
    def move_pointer(self, name, value):
        raise RuntimeError("stopped for the test")


def rounded(df):
    return Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())
