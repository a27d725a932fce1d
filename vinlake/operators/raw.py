"""Operators on the raw review layer: versions, change feed and profile."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def latest_version(raw: DataFrame, key: str = "id", order: tuple[str, ...] = ("loaded_at", "source_file"),
                   count_as: str | None = "versions") -> DataFrame:
    """One row per key: the row with the greatest ``order`` values, plus a version count.

    A single aggregation: ``max`` over a struct led by the ordering columns picks the
    latest row (remaining columns break exact ties deterministically).  Partial
    aggregation runs before the shuffle, and no group is ever collected whole.
    """
    rest = [c for c in raw.columns if c != key and c not in order]
    aggs = [F.max(F.struct(*order, *rest)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    g = raw.groupBy(key).agg(*aggs)
    cols = [key] + [F.col(f"_latest.{c}").alias(c) for c in raw.columns if c != key]
    if count_as:
        cols.append(count_as)
    return g.select(*cols).select(*raw.columns, *([count_as] if count_as else []))


def corrections(raw: DataFrame, key: str = "id",
                order: tuple[str, ...] = ("loaded_at", "source_file")) -> DataFrame:
    """One row per value that a later version of a row changed, with the value before and after.

    Identical rows are one version; versions follow each other by ``order``, then by their
    other columns.  Rows are dealt by key once, for both the distinct and the comparison.
    """
    values = [c for c in raw.columns if c != key and c not in order]
    versions = Window.partitionBy(key).orderBy(*order, *[F.col(c).asc_nulls_first() for c in values])
    compared = raw.repartition(key).distinct().select(
        key, *order, F.struct(*values).alias("new"), F.lag(F.struct(*values)).over(versions).alias("old")
    ).where(F.col("old").isNotNull())
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"),
                                 F.col(f"new.{c}").cast("string").alias("new_value")) for c in values])
    return compared.select(key, F.inline(changes), *reversed(order)).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def change_feed(raw: DataFrame, offset: dt.datetime, upto: dt.datetime | None = None,
                ts: str = "loaded_at") -> DataFrame:
    """Rows loaded after ``offset`` and at or before ``upto``; filters reach the scan."""
    cond = F.col(ts) > F.lit(offset)
    if upto is not None:
        cond = cond & (F.col(ts) <= F.lit(upto))
    return raw.where(cond)


@F.pandas_udf(StringType())
def plain_name(spellings: pd.Series) -> pd.Series:
    """A name without the differences that do not matter: composed Unicode (which Spark has no
    function for), single spaces, lower case."""
    return spellings.map(lambda s: " ".join(unicodedata.normalize("NFC", s).split()).lower(), na_action="ignore")


def name_variants(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Spellings of one name in each field, with their rows and the name to use for all of them.

    The most frequent spelling is proposed, on ties the first by code point.  Null and blank
    values are left out.  Rows are counted per spelling before anything else, so names are
    compared over distinct spellings only.
    """
    values = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("spelling")) for c in fields])
    counted = (raw.select(F.inline(values)).where("spelling IS NOT NULL")
               .groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("row_count")))
    named = counted.withColumn("name", plain_name("spelling")).where("name <> ''")
    same = Window.partitionBy("field", "name")
    return named.select(
        "field", "spelling", "row_count",
        F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")).over(same).alias("proposed_name"),
        F.count(F.lit(1)).over(same).alias("spellings"),
    ).where("spellings > 1").drop("spellings")


def profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, empty strings and exact distinct non-null values.

    The table is unpivoted to (column, value) pairs and counted per pair first, so a
    frequent value is pre-aggregated map-side; a second, much smaller aggregation
    gives the per-column figures.
    """
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    cols = df.columns
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols
        ])).alias("p")
    ).select("p.column_name", "p.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("empties"),
        F.count("value").alias("distinct_values"),
    )
    # Every column gets a row, also for an empty table: start from the column list
    # (one row per column, so the join is tiny) and fill absent figures with 0.
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    out = F.broadcast(names).join(out, "column_name", "left").orderBy("_pos")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return out.select(
        "column_name", zero("rows").alias("rows"), zero("nulls").alias("nulls"),
        F.when(F.col("column_name").isin(*text_cols), zero("empties")).otherwise(F.lit(0)).cast("long")
        .alias("empties"),
        zero("distinct_values").alias("distinct_values"))
