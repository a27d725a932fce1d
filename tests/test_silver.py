import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from vinlake.plans import silver

CASES = [
    (silver.dim_country_build, silver.DIM_COUNTRY_SQL),
    (silver.dim_region_build, silver.DIM_REGION_SQL),
    (silver.dim_taster_build, silver.DIM_TASTER_SQL),
    (silver.dim_wine_build, silver.DIM_WINE_SQL),
    (silver.fact_review_build, silver.FACT_REVIEW_SQL),
    (silver.dimension_merge_insert, silver.DIMENSION_MERGE_INSERT_SQL),
    (silver.fact_append_batch, silver.FACT_APPEND_BATCH_SQL),
    (silver.star_schema_full_load, silver.STAR_SCHEMA_FULL_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_star_matches_reference_sql(spark, sf, odd, job, sql, which, tmp_path):
    d = sf if which == "sf" else odd
    assert_same(job(spark, d, warehouse=str(tmp_path / "wh")), sql, d)


def test_sequence_keys_are_dense(spark, odd):
    df = silver.sequence_keys(spark, odd)
    keys = sorted(r.wine_key for r in df.collect())
    assert keys == list(range(1, len(keys) + 1))
    _, n = duck("SELECT count(*) FROM (SELECT DISTINCT NULLIF(variety,''), NULLIF(winery,''), NULLIF(designation,'') FROM wine_reviews)", odd)
    assert len(keys) == n[0][0]


def test_hash_keys_separate_tricky_members(spark):
    from vinlake.operators import star

    # Made-up members: shifted boundaries, null in different places, and '' versus null.
    rows = [("ab", "c", None), ("a", "bc", None), ("x", None, None), (None, "x", None), ("x", "", None)]
    df = spark.createDataFrame(rows, "variety string, winery string, designation string")
    dim = star.dim_wine(df).collect()
    assert len(dim) == 4  # ("x", "") and ("x", null) are one member
    assert len({r.wine_key for r in dim}) == 4


def test_null_country_review_has_no_region(spark, odd):
    from vinlake.operators import star
    from vinlake.sources.tables import raw_reviews

    f = star.fact_reviews(raw_reviews(spark, odd))
    bad = f.where(F.col("country_name").isNull() & F.col("region_key").isNotNull()).count()
    assert bad == 0
    assert f.where(F.col("taster_name").isNull() & F.col("taster_twitter").isNull() & F.col("taster_key").isNotNull()).count() == 0


def test_sequence_keyed_fact_via_lookup_matches_hashed_fact(spark, odd):
    from vinlake.operators import star
    from vinlake.sources.tables import raw_reviews

    raw = raw_reviews(spark, odd)
    members = star.normalised(raw.select(*star.WINE_NATURAL), star.WINE_NATURAL).distinct().checkpoint()
    seq = star.sequence_keys(members, "wine_key")
    joined = star.lookup(raw, seq.withColumnRenamed("wine_key", "seq_key"), star.WINE_NATURAL, "seq_key")
    assert joined.count() == raw.count()
    hashed = star.fact_reviews(raw).select("wine_key")
    # Two keyings of the same members: one-to-one.
    pairs = star.normalised(joined, star.WINE_NATURAL).select(star.wine_key().alias("h"), "seq_key").distinct()
    assert pairs.count() == pairs.select("h").distinct().count() == pairs.select("seq_key").distinct().count()
    assert joined.where("seq_key IS NULL").count() == 0 and hashed.count() == raw.count()
