"""Analytical questions over report facts or raw rows.

All are single-pass hash aggregations (partial aggregation before the shuffle).  Where
a question compares groups with a global figure (an overall or a tier average), the
figure is a scalar subquery, planned once and never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinlake.functions.bands import price_tier


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def price_band_share(facts: DataFrame) -> DataFrame:
    """Per (country, tier): review count and its share of the country's reviews."""
    counts = facts.groupBy("country", price_tier("price").alias("price_band")).agg(
        F.count(F.lit(1)).alias("review_count")
    )
    # The window runs over aggregated rows (countries x tiers), not over facts.
    total = F.sum("review_count").over(Window.partitionBy("country"))
    return counts.withColumn("share", F.col("review_count") / total)


def tier_avg_points(facts: DataFrame, tier: str) -> Column:
    """Mean points over all facts of one price tier, as a scalar subquery."""
    return facts.where(price_tier("price") == F.lit(tier)).select(F.avg("points")).scalar()


def value_substitutes(facts: DataFrame) -> DataFrame:
    """Budget and Mid products whose average score reaches the Premium tier's average."""
    premium = tier_avg_points(facts, "Premium (30-75)")
    groups = (
        facts.withColumn("price_band", price_tier("price"))
        .where(F.col("price_band").isin("Budget (<15)", "Mid (15-30)"))
        .groupBy("variety", "winery", "designation", "price_band")
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("points").alias("avg_points"))
    )
    return groups.withColumn("premium_avg_points", premium).where(
        F.col("avg_points") >= F.col("premium_avg_points")
    )


def overpriced_suppliers(facts: DataFrame) -> DataFrame:
    """Suppliers priced like Premium on average but scoring below the Mid tier's average."""
    mid = tier_avg_points(facts, "Mid (15-30)")
    per = (
        facts.where(F.col("winery").isNotNull())
        .groupBy("winery")
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("price").alias("avg_price"),
             F.avg("points").alias("avg_points"))
        .withColumn("mid_avg_points", mid)
    )
    return per.where(
        (F.col("avg_price") >= 30) & (F.col("avg_price") < 75)
        & (F.col("avg_points") < F.col("mid_avg_points"))
    )


def linear_fit(df: DataFrame, group: list[str], x: str, y: str) -> DataFrame:
    """Per group: pairs with both values, Pearson r, and least-squares line y = a + b*x."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xx = F.when(both, F.col(x).cast("double"))
    yy = F.when(both, F.col(y).cast("double"))
    g = df.groupBy(*group).agg(
        F.count(F.when(both, F.lit(1))).alias("n"),
        F.covar_samp(xx, yy).alias("_cov"),
        F.var_samp(xx).alias("_vx"),
        F.var_samp(yy).alias("_vy"),
        F.avg(xx).alias("_mx"),
        F.avg(yy).alias("_my"),
    )
    ok_x = (F.col("n") >= 2) & (F.col("_vx") > 0)
    ok_xy = ok_x & (F.col("_vy") > 0)
    slope = F.when(ok_x, F.col("_cov") / F.col("_vx"))
    return g.select(
        *group, "n",
        F.when(ok_xy, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("pearson_r"),
        slope.alias("slope"),
        F.when(ok_x, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    )


def price_points_correlation(facts: DataFrame) -> DataFrame:
    """Per country: how strongly price predicts points (r and the fitted line)."""
    return linear_fit(facts, ["country"], "price", "points")


def taster_leniency(raw: DataFrame) -> DataFrame:
    """Per assessor: volume, average score and its distance from the overall average."""
    overall = raw.select(F.avg("points")).scalar()
    per = (
        raw.where(F.col("taster_name").isNotNull())
        .groupBy("taster_name")
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("points").alias("avg_points"))
        .where(F.col("avg_points").isNotNull())
    )
    return per.withColumn("leniency", F.col("avg_points") - overall)


def missing_price_by_supplier(raw: DataFrame) -> DataFrame:
    """Per winery: reviews, reviews without a price, and that share."""
    g = raw.groupBy("winery").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
    )
    return g.withColumn("null_price_rate", F.col("null_price") / F.col("review_count"))


def approx_distinct_wines_by_country(raw: DataFrame, bits: int = 14) -> DataFrame:
    """Per country: exact review count and a HyperLogLog count of distinct products.

    A sketch of 2^14 registers per group, whatever the data size, has a standard error below 1%;
    small groups are counted exactly.
    """
    from vinlake.operators.star import WINE_NATURAL, normalised, wine_key

    n = normalised(raw, WINE_NATURAL)
    return n.groupBy("country").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(wine_key(), bits)).cast("double").alias("approx_distinct_wines"),
    )


def price_percentiles_by_band(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (country, tier): rows and approximate median and 90th-percentile price.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is at most
    n / accuracy, well inside one percent of the group's rows.
    """
    priced = raw.where(F.col("price").isNotNull()).withColumn("price_band", price_tier("price"))
    g = priced.groupBy("country", "price_band").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(
        "country", "price_band", "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def current_with_first_load(raw: DataFrame) -> DataFrame:
    """Each review's latest version, plus the time it was first loaded (its arrival)."""
    from vinlake.operators.raw import latest_version

    first = raw.groupBy("id").agg(F.min("loaded_at").alias("first_loaded_at"))
    # Both sides are aggregated by id, so the join adds no further shuffle.
    return latest_version(raw, count_as=None).join(first, "id")


def supplier_score_trend(raw: DataFrame) -> DataFrame:
    """Per supplier and arrival month: reviews, average score and the change from the
    supplier's previous month with reviews.  The window runs over the aggregated
    (supplier, month) rows, at most one row per month for any supplier."""
    raw = raw.select("id", "loaded_at", "source_file", "winery", "points")
    cur = current_with_first_load(raw).where(F.col("winery").isNotNull())
    monthly = cur.groupBy("winery", F.date_trunc("month", "first_loaded_at").alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("points").alias("avg_points"))
    w = Window.partitionBy("winery").orderBy("month")
    return monthly.withColumn("change_from_previous", F.col("avg_points") - F.lag("avg_points").over(w))


def taster_disagreement(raw: DataFrame, min_tasters: int = 2) -> DataFrame:
    """Products scored by several assessors, with the spread of their scores."""
    from vinlake.operators.raw import latest_version
    from vinlake.operators.star import WINE_NATURAL, normalised

    raw = raw.select("id", "loaded_at", "source_file", *WINE_NATURAL, "taster_name", "points")
    cur = normalised(latest_version(raw, count_as=None), WINE_NATURAL).where(
        F.col("taster_name").isNotNull() & F.col("points").between(80, 100))
    g = cur.groupBy(*WINE_NATURAL).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("taster_name").alias("tasters"),
        F.min("points").alias("min_points"), F.max("points").alias("max_points"),
        F.stddev_samp(F.col("points").cast("double")).alias("stddev_points"))
    return g.where(F.col("tasters") >= min_tasters).withColumn(
        "spread", F.col("max_points") - F.col("min_points"))


def current_rows(raw: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each id's latest rows; identical rows count once, differing ones all count.

    The other columns travel as one digest, which tells differing rows apart.
    """
    rest = [c for c in raw.columns if c not in {"id", "loaded_at", "source_file", *columns}]
    digest = F.sha2(F.to_json(F.struct(*rest)), 256) if rest else F.lit("")
    latest = Window.partitionBy("id").orderBy(F.desc("loaded_at"), F.desc("source_file"))
    rows = raw.select(*{"id": 0, "loaded_at": 0, "source_file": 0, **dict.fromkeys(columns)}, digest.alias("_rest"))
    return rows.withColumn("_age", F.rank().over(latest)).where("_age = 1").distinct().select(*columns)


def price_outliers(raw: DataFrame, spread: float = 1.5) -> DataFrame:
    """Current reviews whose price is not above 0 or lies outside their variety's usual range.

    The range reaches beyond the quartiles by ``spread`` times their distance on a log
    scale.  Quartiles come from counts per (variety, price), so a variety with a large
    share of all reviews is never sorted as a whole.
    """
    rows = current_rows(raw, ["id", "title", "variety", "winery", "source_file", "price"]).where(
        F.col("price").isNotNull() & F.col("variety").isNotNull())
    counts = rows.where("price > 0").groupBy("variety", "price").agg(F.count(F.lit(1)).alias("n"))
    by_variety = Window.partitionBy("variety")
    placed = counts.select("variety", "price", F.sum("n").over(by_variety).alias("total"),
                           F.sum("n").over(by_variety.orderBy("price")).alias("upto"))
    quartiles = placed.groupBy("variety").agg(
        F.min(F.when(F.col("upto") * 4 >= F.col("total"), F.col("price"))).cast("double").alias("q1"),
        F.min(F.when(F.col("upto") * 4 >= F.col("total") * 3, F.col("price"))).cast("double").alias("q3"))
    usual = quartiles.select("variety", (F.col("q1") * F.pow(F.col("q1") / F.col("q3"), F.lit(spread))).alias("usual_low"),
                             (F.col("q3") * F.pow(F.col("q3") / F.col("q1"), F.lit(spread))).alias("usual_high"))
    return rows.join(usual, "variety", "left").where(
        (F.col("price") <= 0) | (F.col("price") < F.round("usual_low", 6)) | (F.col("price") > F.round("usual_high", 6))
    ).select("id", "title", "variety", "winery", "source_file", "price", "usual_low", "usual_high")


def vintage_year(title: str = "title", winery: str = "winery") -> Column:
    """The first year from 1900 to 2099 in a title, as a run of exactly four digits; null if there is none.

    A supplier's name at the start of the title is skipped, as it may hold a year itself.
    """
    name = F.coalesce(F.trim(winery), F.lit(""))
    rest = F.when(F.startswith(title, name), F.substring(title, F.length(name) + 1, F.length(title))).otherwise(F.col(title))
    return F.nullif(F.regexp_extract(rest, "(?<![0-9])(19|20)[0-9]{2}(?![0-9])", 0), F.lit("")).cast("int")


def vintage_scores(reviews: DataFrame) -> DataFrame:
    """Average score of each vintage beside the usual one of its province and variety.

    Reviews are added up per vintage first; what is usual follows from these sums.
    """
    wine = ["country", "province", "variety"]
    by_vintage = (reviews.where(F.col("points").between(80, 100)).withColumn("vintage", vintage_year())
                  .where("vintage IS NOT NULL").groupBy(*wine, "vintage")
                  .agg(F.count(F.lit(1)).alias("review_count"), F.sum("points").alias("points")))
    all_vintages = Window.partitionBy(*wine)
    return by_vintage.select(
        *wine, "vintage", "review_count", (F.col("points") / F.col("review_count")).alias("avg_points"),
        (F.sum("points").over(all_vintages) / F.sum("review_count").over(all_vintages)).alias("usual_points"))
