"""Safe release, rules between columns, daily figures and vintages against brute force."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from vinlake.operators import daily, release, rules
from vinlake.operators.analysis import vintage_year
from vinlake.operators.raw import latest_version
from vinlake.plans.analysis import VINTAGE_CHART_SQL, vintage_chart
from vinlake.plans.daily import PRICE_BAND_LAST_30_DAYS_SQL, add_days, price_band_last_30_days
from vinlake.plans.release import assessor_safe_release
from vinlake.plans.rules import COLUMN_RULE_BREAKS_SQL, column_rule_breaks
from vinlake.plans.warehouse import Warehouse
from vinlake.session import new_run_dir
from vinlake.sources.tables import raw_reviews


def _released(rows, least=5):
    """Rows of (region_1, province, variety, country, assessor, points, price), one group after the other."""
    out, level = {}, 0
    while rows and level <= 4:
        groups = defaultdict(list)
        for r in rows:
            groups[("*",) * level + r[level:4]].append(r)
        rows = []
        for key, members in groups.items():
            people = len({m[4] for m in members})
            if people < least:
                rows += members
                continue
            mean = [[m[i] for m in members if m[i] is not None] for i in (5, 6)]
            out[(level, *key)] = (people, len(members), *[round(sum(v) / len(v), 6) if v else None for v in mean])
        level += 1
    return out, len(rows)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_released_groups_equal_brute_force(spark, sf, odd, which):
    source = sf if which == "sf" else odd
    wh = Warehouse(spark, new_run_dir(spark, "release"))
    found = {(r.generalised, r.region_1, r.province, r.variety, r.country):
             (r.assessor_count, r.review_count, *[x if x is None else round(x, 6) for x in (r.avg_points, r.avg_price)])
             for r in assessor_safe_release(spark, source, wh.root).collect()}
    rows = latest_version(raw_reviews(spark, source), count_as=None).collect()
    people = [((r.region_1 or None, r.province or None, r.variety or None, r.country or None),
               r.taster_name or r.taster_twitter_handle, r.points, r.price) for r in rows]
    want, withheld = _released([(*g, who, points, price) for g, who, points, price in people if who])
    assert found == want and len({k[0] for k in want}) > 1
    assert wh.read("monitoring", "withheld_reviews").first()[0] == withheld


def test_nothing_is_released_from_few_assessors(spark):
    # Made-up reviews by four people.
    rows = [("A", "B", "C", "D", f"taster {i % 4}", None, 90, None) for i in range(40)]
    reviews = spark.createDataFrame(rows, """region_1 string, province string, variety string, country string,
                                             taster_name string, taster_twitter_handle string, points long, price long""")
    columns = ["region_1", "province", "variety", "country"]
    [group] = release.generalised_groups(release.assessor_totals(reviews, columns), columns, 5).collect()
    assert (group.generalised, group.review_count, group.assessor_count, group.avg_points) == (5, 40, None, None)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_rule_breaks_match_sql(spark, sf, odd, which):
    source = sf if which == "sf" else odd
    assert_same(column_rule_breaks(spark, source), COLUMN_RULE_BREAKS_SQL, source)


def test_columns_without_rules_give_no_breaks(spark):
    rows = spark.createDataFrame([(i, str(i % 2), str(i % 3)) for i in range(12)], "id long, a string, b string")
    pairs = rules.both_ways(rules.value_pairs(rows, ["a", "b"]))
    usual = rules.usual_values(pairs)
    assert rules.rule_breaks(rows, pairs, usual, rules.column_rules(usual, 0.98)).count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_trailing_reports_match_sql(spark, sf, odd, which):
    source = sf if which == "sf" else odd
    report = price_band_last_30_days(spark, source)
    assert_same(report, PRICE_BAND_LAST_30_DAYS_SQL, source)
    columns, rows = duck(PRICE_BAND_LAST_30_DAYS_SQL, source)
    exact = {r[:3]: r[columns.index("distinct_wines")] for r in rows}
    for r in report.collect():
        n = exact[r.day, r.price_band, r.country]
        assert abs(r.approx_distinct_wines - n) <= max(1, 0.05 * n)


def test_days_are_added_without_earlier_rows(spark, sf):
    raw = raw_reviews(spark, sf)
    at = dt.datetime(2026, 11, 20, 12)
    wh, whole = (Warehouse(spark, new_run_dir(spark, "days")) for _ in range(2))
    add_days(wh, raw.where(F.col("loaded_at") < at))
    # What is delivered later holds no row of the days before.
    add_days(wh, raw.where(F.col("loaded_at") >= dt.datetime(2026, 11, 1)))
    add_days(whole, raw)
    span = F.col("day").between(dt.date(2026, 10, 15), dt.date(2026, 12, 5))
    report = lambda w: sorted(map(str, daily.merged_figures(w.read("silver", "daily_figures").where(span)).collect()))
    assert report(wh) == report(whole)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_vintage_chart_matches_sql(spark, sf, odd, which):
    source = sf if which == "sf" else odd
    assert_same(vintage_chart(spark, source), VINTAGE_CHART_SQL, source)


def test_vintage_years(spark):
    cases = [("Estate 1907 Merlot 2012 (Napa)", "Estate 1907 ", 2012), ("Red NV", "Red", None), ("12345 1999", None, 1999),
             ("Port 1850 2001", "", 2001), ("Old 2100", "Older", None), (None, "x", None)]
    rows = spark.createDataFrame(cases, "title string, winery string, want int")
    assert rows.where(~vintage_year().eqNullSafe(F.col("want"))).count() == 0


def test_rule_breaks_broadcast_nothing_but_the_rules(spark, capsys):
    rows = spark.createDataFrame([(i, f"a{i // 100}", "odd" if i == 7 else f"b{i // 100}") for i in range(1000)],
                                 "id long, a string, b string")
    pairs = rules.both_ways(rules.value_pairs(rows, ["a", "b"]))
    usual = rules.usual_values(pairs)
    breaks = rules.rule_breaks(rows, pairs, usual, rules.column_rules(usual, 0.98))
    assert [(r["id"], r["value_b"], r["usual_value"]) for r in breaks.where("column_a = 'a'").collect()] == [(7, "odd", "b0")]
    capsys.readouterr()
    breaks.explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastExchange") == 1 and plan.count("SortMergeJoin") == 2
