"""Jobs run again and again on one warehouse: nothing lost, nothing twice."""

import csv
import gzip
import io

from vinlake.plans import gold, landing, silver
from vinlake.plans.warehouse import Warehouse
from vinlake.session import new_run_dir

HEADER = ",".join(["row_id", *"abcdefghijklm"]) + "\n"
DELIVERIES = "file_name string, landed_at timestamp_ntz, content string, content_gzip binary"


def delivery(spark, name, content=None, packed=None):
    import datetime as dt

    return spark.createDataFrame([(name, dt.datetime(2027, 1, 1), content, packed)], DELIVERIES)


def line(i):
    return f"{i}" + ",x" * 3 + ",90,12" + ",x" * 8 + "\n"


def test_a_bulk_load_leaves_earlier_batches(spark, sf):
    wh = Warehouse(spark, new_run_dir(spark, "lasting"))
    first = spark.createDataFrame([(1, 0)], "id long, batch_id long")
    wh.replace(first, "bronze", landing.RAW_LAYER, partition_by=["batch_id"])
    landing.landing_bulk_load(spark, sf, wh.root)
    assert wh.read("bronze", landing.RAW_LAYER).where("batch_id = 0").count() == 1


def test_a_repeated_append_adds_nothing_and_reports_keep_other_facts(spark, sf):
    root = new_run_dir(spark, "lasting")
    want = silver.fact_append_batch(spark, sf, warehouse=root).count()
    silver.fact_append_batch(spark, sf, warehouse=root)
    assert Warehouse(spark, root).read("silver", "fact_wine_review").count() == want

    root = new_run_dir(spark, "lasting")
    gold.gold_refresh(spark, sf, root)
    silver.fact_append_batch(spark, sf, warehouse=root)
    facts = Warehouse(spark, root).read("silver", "fact_wine_review").count()
    gold.gold_refresh(spark, sf, root)
    assert Warehouse(spark, root).read("silver", "fact_wine_review").count() == facts


def test_searches_share_one_index_that_streamed_rows_join(spark, sf):
    from pyspark.sql import functions as F

    from vinlake.plans import search
    from vinlake.sources.tables import raw_reviews
    from vinlake.streaming.index import index_batch

    root = new_run_dir(spark, "lasting")
    wh = Warehouse(spark, root)
    search.text_search(spark, sf, warehouse=root).collect()
    files = wh.read("gold", "search_postings").inputFiles()
    before = wh.read("gold", "search_postings").count()
    search.text_search(spark, sf, query="cherry", warehouse=root).collect()
    assert wh.read("gold", "search_postings").inputFiles() == files
    repeated = raw_reviews(spark, sf).where("description IS NOT NULL").orderBy("id").limit(3)
    new = repeated.limit(1).withColumns({"id": F.lit(-5).cast("long"), "description": F.lit("zyzzyva notes")})
    for batch in (0, 1):
        index_batch(wh, repeated.unionByName(new), batch)
    assert [r.id for r in search.text_search(spark, sf, query="zyzzyva", warehouse=root).collect()] == [-5]
    assert search.SearchIndex(wh).postings.count() == before + 2


def test_a_late_older_version_does_not_bring_back_a_withdrawn_description(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from vinlake.plans import search
    from vinlake.sources.tables import RAW_SCHEMA
    from vinlake.streaming.index import index_batch

    # Made-up reviews: the second version of review 1 has lost its text.
    version = lambda i, text, day: spark.createDataFrame([(i, "Italy", text, *[None] * 11)], RAW_SCHEMA).withColumns(
        {"source_file": F.lit("a.csv"), "loaded_at": F.lit(dt.datetime(2027, 1, day)).cast("timestamp_ntz")})
    wh = Warehouse(spark, new_run_dir(spark, "lasting"))
    search.write_index(wh, version(1, None, 2).unionByName(version(2, "plum", 1)))
    index_batch(wh, version(1, "cherry", 1), 0)
    assert [r["term"] for r in search.SearchIndex(wh).postings.collect()] == ["plum"]
