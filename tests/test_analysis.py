import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from vinlake.plans import analysis, raw

SQL_CASES = [
    (analysis.price_outliers_by_variety, analysis.PRICE_OUTLIERS_BY_VARIETY_SQL),
    (raw.review_corrections, raw.REVIEW_CORRECTIONS_SQL),
    (raw.dimension_name_variants, raw.DIMENSION_NAME_VARIANTS_SQL),
    (analysis.metric_query_by_name, analysis.METRIC_QUERY_BY_NAME_SQL),
    (analysis.supplier_leaderboard_min_reviews, analysis.SUPPLIER_LEADERBOARD_MIN_REVIEWS_SQL),
    (analysis.price_band_share, analysis.PRICE_BAND_SHARE_SQL),
    (analysis.value_substitutes, analysis.VALUE_SUBSTITUTES_SQL),
    (analysis.overpriced_suppliers, analysis.OVERPRICED_SUPPLIERS_SQL),
    (analysis.price_points_correlation, analysis.PRICE_POINTS_CORRELATION_SQL),
    (analysis.taster_leniency, analysis.TASTER_LENIENCY_SQL),
    (analysis.missing_price_by_supplier, analysis.MISSING_PRICE_BY_SUPPLIER_SQL),
    (analysis.supplier_score_trend, analysis.SUPPLIER_SCORE_TREND_SQL),
    (analysis.taster_disagreement, analysis.TASTER_DISAGREEMENT_SQL),
    (raw.review_latest_version, raw.REVIEW_LATEST_VERSION_SQL),
    (raw.raw_layer_change_feed, raw.RAW_LAYER_CHANGE_FEED_SQL),
    (raw.masked_raw_reviews, raw.MASKED_RAW_REVIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    df = job(spark, sf)
    # Ties in the latest version are identical rows, so every column is compared.
    assert_same(df, sql, sf)


def test_latest_version_picks_one_of_the_tied_rows(spark, odd):
    got = raw.review_latest_version(spark, odd).collect()
    cols, rows = duck("""SELECT * FROM wine_reviews w WHERE (loaded_at, source_file) =
        (SELECT max_by((loaded_at, source_file), (loaded_at, source_file)) FROM wine_reviews v WHERE v.id = w.id)""", odd)
    candidates = {}
    for r in rows:
        candidates.setdefault(r[0], set()).add(tuple(r))
    _, counts = duck("SELECT id, count(*) FROM wine_reviews GROUP BY id", odd)
    assert len(got) == len(counts)
    versions = dict(counts)
    for r in got:
        assert tuple(r[c] for c in cols) in candidates[r.id]
        assert r.versions == versions[r.id]


def test_metric_model_rejects_unknown_names_and_carries_descriptions(spark, sf):
    df = analysis.metric_query_by_name(spark, sf)
    assert df.schema["avg_points"].metadata["comment"]
    assert df.schema["country_name"].metadata["comment"]
    with pytest.raises(ValueError):
        analysis.metric_query_by_name(spark, sf, dimensions=("colour",))
    with pytest.raises(ValueError):
        analysis.metric_query_by_name(spark, sf, metrics=("total_price",))


def test_metric_model_joins_only_needed_tables(spark, sf):
    df = analysis.metric_query_by_name(spark, sf, dimensions=("variety",), metrics=("review_count",))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1  # fact to product dimension only


def test_approx_distinct_within_five_percent(spark, sf):
    got = {r.country: r.approx_distinct_wines for r in analysis.approx_distinct_wines_by_country(spark, sf).collect()}
    _, rows = duck("""SELECT NULLIF(country, '') IS NULL AND country IS NOT NULL, country,
        count(DISTINCT {'v': NULLIF(variety, ''), 'w': NULLIF(winery, ''), 'd': NULLIF(designation, '')})
        FROM wine_reviews GROUP BY country""", sf)
    for _, country, exact in rows:
        assert abs(got[country] - exact) <= 0.05 * exact


def test_percentiles_rank_error_within_one_percent(spark, sf):
    got = analysis.price_percentiles_by_band(spark, sf).collect()
    _, rows = duck("SELECT country, price, price FROM wine_reviews WHERE price IS NOT NULL", sf)
    from vinlake.functions.bands import TIER_EDGES, TIER_TOP

    def tier(p):
        for edge, label in TIER_EDGES:
            if p < edge:
                return label
        return TIER_TOP

    groups = {}
    for country, price, _ in rows:
        groups.setdefault((country, tier(price)), []).append(price)
    assert len(got) == len(groups)
    for r in got:
        prices = sorted(groups[(r.country, r.price_band)])
        n = len(prices)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            target, slack = math.ceil(p * n), math.ceil(0.01 * n)
            ok = [i + 1 for i, x in enumerate(prices) if x == v]
            assert any(abs(i - target) <= slack for i in ok), (r, p)


def test_profile_counts(spark, odd):
    prof = {r.column_name: r for r in raw.raw_layer_profile(spark, odd).collect()}
    assert len(prof) == 16
    _, rows = duck("""SELECT count(*), count(*) - count(designation), count(*) FILTER (WHERE designation = ''),
                      count(DISTINCT designation), count(DISTINCT id) FROM wine_reviews""", odd)
    n, nulls, empties, distinct, ids = rows[0]
    d = prof["designation"]
    assert (d.rows, d.nulls, d.empties, d.distinct_values) == (n, nulls, empties, distinct)
    assert prof["id"].distinct_values == ids and prof["id"].empties == 0


def test_masking_covers_nulls_and_owner_sees_originals(spark, odd):
    masked = raw.masked_taster_dimension(spark, odd).collect()
    assert masked and all(r.taster_name == "***RESTRICTED***" and r.taster_twitter == "***RESTRICTED***" for r in masked)
    # A user filter runs on masked values: the original names are not reachable.
    assert spark.sql("SELECT * FROM dim_taster_masked WHERE taster_name <> '***RESTRICTED***'").count() == 0
    owner = raw.masked_taster_dimension(spark, odd, role="OWNER")
    assert owner.count() == len(masked)
    assert owner.where(F.col("taster_name") == "***RESTRICTED***").count() == 0


def test_name_variants(spark):
    names = ["Caf\u00e9  Rouge", "Cafe\u0301 rouge ", "Cafe rouge", "Cafe\u0301 rouge ", " ", "", None, "b", "B"]
    df = spark.createDataFrame([(n,) for n in names], "winery string")
    got = {(r.spelling, r.row_count, r.proposed_name) for r in raw.raw_ops.name_variants(df, ["winery"]).collect()}
    assert got == {("Caf\u00e9  Rouge", 1, "Cafe\u0301 rouge "), ("Cafe\u0301 rouge ", 2, "Cafe\u0301 rouge "),
                   ("b", 1, "B"), ("B", 1, "B")}


def test_approximate_counts_of_small_groups(spark):
    from pyspark.sql import functions as F

    from vinlake.operators.analysis import approx_distinct_wines_by_country

    # Made-up countries with 15 to 19 products each.
    rows = spark.range(400).select(F.col("id").cast("string").alias("country"), F.explode(F.sequence(F.lit(1), 15 + F.col("id") % 5)).alias("n"))
    wines = rows.select("country", *[F.concat("country", F.lit(c), "n").alias(c) for c in ("variety", "winery", "designation")])
    found = approx_distinct_wines_by_country(wines)
    assert found.where(F.abs(F.col("approx_distinct_wines") / F.col("review_count") - 1) > 0.05).count() == 0


def test_metrics_come_from_the_stored_star_schema(spark, sf, odd, tmp_path):
    root = str(tmp_path / "wh")
    key = lambda df: sorted(map(str, df.collect()))
    want = key(analysis.metric_query_by_name(spark, sf))
    assert key(analysis.metric_query_by_name(spark, sf, warehouse=root)) == want
    # Another source makes no difference once the warehouse has its tables.
    assert key(analysis.metric_query_by_name(spark, odd, warehouse=root)) == want
