"""Rules found in the data: columns whose value nearly always determines another column's.

Value pairs are counted once per pair of columns; everything else - usual values, the strength of
each rule, the value pairs that break it - follows from these counts, which are far fewer than rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["column_a", "column_b", "value_a", "value_b"]
BREAKS_SCHEMA = """id long, column_a string, column_b string, value_a string, value_b string,
 usual_value string, strength double"""


def _pairs(columns: list[tuple[str, str]]):
    """The rows' values of each pair of columns, as an array of ``PAIR`` structs."""
    return F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                              F.col(a).alias("value_a"), F.col(b).alias("value_b")) for a, b in columns])


def value_pairs(rows: DataFrame, columns: list[str]) -> DataFrame:
    """How many rows hold each pair of non-null values, for every two of ``columns``."""
    return (rows.select(F.inline(_pairs(list(combinations(columns, 2)))))
            .where("value_a IS NOT NULL AND value_b IS NOT NULL")
            .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("row_count")))


def both_ways(pairs: DataFrame) -> DataFrame:
    """The counts of :func:`value_pairs` read in both directions."""
    a, b, va, vb = PAIR
    turned = F.struct(F.col(b).alias(a), F.col(a).alias(b), F.col(vb).alias(va), F.col(va).alias(vb), "row_count")
    return pairs.select(F.inline(F.array(F.struct(*PAIR, "row_count"), turned)))


def usual_values(pairs: DataFrame) -> DataFrame:
    """The most frequent ``value_b`` for each ``value_a`` on two rows or more; ties go to the first by code point."""
    best = F.min(F.struct((-F.col("row_count")).alias("n"), "value_b"))
    return pairs.groupBy("column_a", "column_b", "value_a").agg(F.sum("row_count").alias("row_count"), best.alias("best")).where(
        "row_count > 1").select("column_a", "column_b", "value_a", "row_count",
                                (-F.col("best.n")).alias("usual_count"), F.col("best.value_b").alias("usual_value"))


def column_rules(usual: DataFrame, least: float) -> DataFrame:
    """Pairs of columns where at least a share ``least`` of the rows carry the usual value."""
    return usual.groupBy("column_a", "column_b").agg(
        (F.sum("usual_count") / F.sum("row_count")).alias("strength"), F.sum("row_count").alias("row_count")
    ).where(F.col("strength") >= least)


def rule_breaks(rows: DataFrame, pairs: DataFrame, usual: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per row of ``rows`` and rule it breaks, with the value that is usual.

    The value pairs that break a rule are found among the counted pairs and are then looked up in
    the rows; they are few, as a rule holds for nearly all rows.  Files of such repetitive values
    are far smaller than their rows in memory, so both joins sort and broadcast nothing but the rules.
    """
    found = [(r["column_a"], r["column_b"]) for r in rules.collect()]  # at most one per pair of columns
    strengths = F.broadcast(rules.select("column_a", "column_b", "strength"))
    odd = (pairs.join(strengths, ["column_a", "column_b"])
           .join(usual.drop("row_count").hint("merge"), ["column_a", "column_b", "value_a"])
           .where("value_b <> usual_value")
           .select(*PAIR, "usual_value", "strength"))
    if not found:
        return rows.sparkSession.createDataFrame([], BREAKS_SCHEMA)
    return rows.select("id", F.inline(_pairs(found))).join(odd.hint("merge"), PAIR).select("id", *PAIR, "usual_value", "strength")
