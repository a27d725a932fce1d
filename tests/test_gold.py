import pytest

from vinlake.plans import gold
from tests.compare import assert_same

CASES = [
    (gold.winery_metrics, gold.WINERY_METRICS_INITIAL_SQL),
    (gold.winery_metrics_refresh, gold.WINERY_METRICS_REFRESH_SQL),
    (gold.price_band_metrics, gold.PRICE_BAND_METRICS_INITIAL_SQL),
    (gold.price_range_metrics, gold.PRICE_RANGE_METRICS_SQL),
    (gold.top_wines, gold.TOP_WINES_INITIAL_SQL),
    (gold.top_wines_refresh, gold.TOP_WINES_REFRESH_SQL),
    (gold.top_wines_shortlist, gold.TOP_WINES_SHORTLIST_SQL),
    (gold.report_slice, gold.REPORT_SLICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_reference_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=["initial", "refresh"])
def test_reports_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_reports_from_stored_star_equal_projection(spark, sf, tmp_path):
    from vinlake.operators import reports, star
    from vinlake.plans.silver import write_star
    from vinlake.plans.warehouse import Warehouse
    from vinlake.sources.tables import raw_reviews

    wh = Warehouse(spark, str(tmp_path / "wh"))
    raw = raw_reviews(spark, sf)
    write_star(wh, raw)
    for geo in ("left", "inner"):
        joined = star.join_star(wh.read("silver", "fact_wine_review"), wh.read("silver", "dim_wine"),
                                wh.read("silver", "dim_region"), wh.read("silver", "dim_country"), geo)
        a = reports.winery_metrics(joined).collect()
        b = reports.winery_metrics(star.report_facts(raw, geo)).collect()
        assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_gold_builds_publish_three_tables(spark, sf):
    sizes = {r.table_name: r.row_count for r in gold.gold_full_build(spark, sf).collect()}
    assert set(sizes) == {"winery_metrics", "price_band_metrics", "top_wines"}
    assert spark.catalog.getTable("gold.winery_metrics").description
