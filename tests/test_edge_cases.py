"""Hand-computed cases on small rows built here (the values are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from vinlake.functions.bands import price_range, price_tier
from vinlake.operators import reports, star
from vinlake.plans.warehouse import Warehouse

RAW = ("id long, country string, description string, designation string, points long, price long, "
       "province string, region_1 string, region_2 string, taster_name string, "
       "taster_twitter_handle string, title string, variety string, winery string, "
       "source_file string, loaded_at timestamp_ntz")
T0 = dt.datetime(2026, 12, 1, 10, 59)


def raw_rows(spark, rows):
    """Rows given as dicts over the raw-layer columns; the rest are null."""
    cols = [c.split()[0] for c in RAW.split(", ")]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, RAW)


def test_tier_and_range_edges(spark):
    df = spark.createDataFrame([(None,), (14,), (15,), (29,), (30,), (74,), (75,), (10,), (11,), (20,),
                                (21,), (50,), (51,)], "p long")
    got = {r.p: (r.t, r.r) for r in df.select("p", price_tier("p").alias("t"), price_range("p").alias("r")).collect()}
    assert got[None] == ("Unknown", "50+")
    assert [got[p][0] for p in (14, 15, 29, 30, 74, 75)] == [
        "Budget (<15)", "Mid (15-30)", "Mid (15-30)", "Premium (30-75)", "Premium (30-75)", "Luxury (>75)"]
    assert [got[p][1] for p in (10, 11, 20, 21, 50, 51)] == ["0-10", "11-20", "11-20", "21-50", "21-50", "50+"]


def test_rank_ties_share_and_skip(spark):
    rows = [dict(id=i, country="C", winery=w, points=p, price=10)
            for i, (w, p) in enumerate([("A", 90), ("B", 90), ("C", 80), ("D", None)])]
    wm = reports.winery_metrics(star.report_facts(raw_rows(spark, rows)))
    assert {r.winery: r.rank_in_country_by_points for r in wm.collect()} == {"A": 1, "B": 1, "C": 3, "D": 4}


def test_top_k_breaks_ties_by_review_key(spark):
    rows = [dict(id=100 + i, country="C", variety="V", points=90, price=20) for i in range(12)]
    rows += [dict(id=1, country="C", variety="V", points=89, price=20),
             dict(id=2, country="C", variety="V", points=95, price=None)]
    top = reports.top_wines(star.report_facts(raw_rows(spark, rows))).collect()
    assert sorted(r.review_key for r in top) == list(range(100, 110))
    assert sorted(r.rank_within_bucket for r in top) == list(range(1, 11))


def test_null_country_kept_initially_dropped_on_refresh(spark):
    rows = [dict(id=1, country="", winery="W", points=90, price=10),
            dict(id=2, country="C", province="P", winery="W", points=92, price=10)]
    raw = raw_rows(spark, rows)
    assert reports.winery_metrics(star.report_facts(raw, "left")).count() == 2
    assert reports.winery_metrics(star.report_facts(raw, "inner")).count() == 1


def test_tasters_and_blank_designations(spark):
    rows = [dict(id=1, taster_name="N", taster_twitter_handle="@a"), dict(id=2, taster_name="N", taster_twitter_handle="@b"),
            dict(id=3, taster_twitter_handle="@c"), dict(id=4),
            dict(id=5, variety="V", designation=""), dict(id=6, variety="V", designation=None)]
    raw = raw_rows(spark, rows)
    assert star.dim_taster(raw).count() == 3
    facts = {r.review_key: r for r in star.fact_reviews(raw).collect()}
    assert facts[4].taster_key is None and facts[3].taster_key is not None
    assert facts[5].wine_key == facts[6].wine_key
    assert star.fact_reviews(raw).count() == 6


NOW = dt.datetime(2027, 1, 1)


def _metric(df):
    return df.collect()[0]


def test_sequence_keys_on_many_partitions(spark):
    from vinlake.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").cast("string").alias("variety"))
    keyed = star.sequence_keys(df.checkpoint(), "wine_key").collect()
    assert sorted(r.wine_key for r in keyed) == list(range(1, 1001))


def test_profile_of_an_empty_table_lists_every_column(spark):
    from vinlake.operators.raw import profile

    empty = spark.createDataFrame([], RAW)
    rows = profile(empty).collect()
    assert [r.column_name for r in rows] == [c.split()[0] for c in RAW.split(", ")]
    assert all(r.rows == 0 and r.nulls == 0 and r.distinct_values == 0 for r in rows)


def test_configure_sizes_partitions_for_large_inputs(spark):
    from vinlake.session import configure

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        configure(spark, input_bytes=100 * 1024 ** 4)
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 200_000
        configure(spark, input_bytes=10 * 1024 ** 3)
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_hash_keys_are_injective_on_random_members(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from vinlake.functions.keys import hash_key

    part = st.one_of(st.none(), st.text(alphabet="ab:N1é", max_size=4))
    members = st.lists(st.tuples(part, part, part), min_size=1, max_size=300)

    @settings(max_examples=5, deadline=None)
    @given(members)
    def check(rows):
        df = spark.createDataFrame(rows, "a string, b string, c string").distinct()
        keyed = df.select(hash_key("a", "b", "c").alias("k"))
        # Distinct members (nulls, separators and shifted boundaries included) keep distinct keys.
        assert keyed.distinct().count() == df.count()

    check()


def test_replace_drops_partitions_not_in_the_new_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    two = spark.createDataFrame([(1, 0), (2, 1)], "x long, batch_id long")
    wh.replace(two, "silver", "t", partition_by=["batch_id"])
    wh.replace(spark.createDataFrame([(3, 0)], "x long, batch_id long"), "silver", "t", partition_by=["batch_id"])
    assert [r.x for r in wh.read("silver", "t").collect()] == [3]
