"""Discovery of rules between columns of the reviews, and of the reviews that break them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinlake.functions.keys import blank_to_null
from vinlake.operators import rules
from vinlake.operators.raw import latest_version
from vinlake.plans.warehouse import Warehouse
from vinlake.sources.tables import raw_reviews

COLUMNS = ["country", "province", "region_1", "region_2", "variety", "winery", "designation", "taster_name",
           "taster_twitter_handle"]
LEAST_STRENGTH = 0.98


def column_rule_breaks(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Current reviews with a value that differs from what another column normally determines.

    The rules found are written to the monitoring table ``column_rules`` with their strength: the
    share of rows that follow them.
    """
    wh = Warehouse(spark, warehouse)
    latest = latest_version(raw_reviews(spark, source_dir), count_as=None)
    rows = wh.replace(latest.select("id", *[blank_to_null(c).alias(c) for c in COLUMNS]), "state", "rule_rows")
    pairs = rules.both_ways(wh.replace(rules.value_pairs(rows, COLUMNS), "state", "value_pairs"))
    usual = wh.replace(rules.usual_values(pairs), "state", "usual_values")
    found = wh.replace(rules.column_rules(usual, LEAST_STRENGTH), "monitoring", "column_rules")
    return rules.rule_breaks(rows, pairs, usual, found)


# Every pair of values of every current row, compared with the usual one (DuckDB dialect).
COLUMN_RULE_BREAKS_SQL = f"""
WITH latest AS (SELECT * FROM wine_reviews QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC,
  source_file DESC, country DESC NULLS LAST, description DESC NULLS LAST, designation DESC NULLS LAST, points DESC NULLS LAST,
  price DESC NULLS LAST, province DESC NULLS LAST, region_1 DESC NULLS LAST, region_2 DESC NULLS LAST,
  taster_name DESC NULLS LAST, taster_twitter_handle DESC NULLS LAST, title DESC NULLS LAST, variety DESC NULLS LAST,
  winery DESC NULLS LAST) = 1),
v AS ({" UNION ALL ".join(f"SELECT id, '{c}' AS c, {c} AS v FROM latest WHERE {c} <> ''" for c in COLUMNS)}),
p AS (SELECT id, a.c AS column_a, b.c AS column_b, a.v AS value_a, b.v AS value_b FROM v a JOIN v b USING (id) WHERE a.c <> b.c),
n AS (SELECT *, count(*) OVER (PARTITION BY column_a, column_b, value_a) AS n,
             count(*) OVER (PARTITION BY column_a, column_b, value_a, value_b) AS m FROM p),
u AS (SELECT *, first_value(value_b) OVER (PARTITION BY column_a, column_b, value_a ORDER BY m DESC, value_b) AS usual_value
      FROM n WHERE n > 1),
s AS (SELECT *, avg(CAST(value_b = usual_value AS INTEGER)) OVER (PARTITION BY column_a, column_b) AS strength FROM u)
SELECT id, column_a, column_b, value_a, value_b, usual_value, strength FROM s WHERE strength >= 0.98 AND value_b <> usual_value
"""
