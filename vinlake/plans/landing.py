"""Landing jobs: list deliveries, bulk-load CSV files into the raw layer, report rejects."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.plans.warehouse import Warehouse
from vinlake.session import side_by_side
from vinlake.sources import landing as L
from vinlake.sources.tables import landing_files

RAW_LAYER = "raw_reviews"
REJECTS = "landing_rejects"
LOAD_LOG = "load_log"
PARSED = "parsed_records"


def load_deliveries(wh: Warehouse, deliveries: DataFrame, batch_id: int,
                    lexicon: DataFrame | None = None) -> DataFrame:
    """Parse deliveries and append them to the raw layer as one batch.

    Returns the parse, which stays readable until the next load.

    File names already in the load log (from earlier batches) are skipped.  Parsed
    records are stored once, in as many parts as their size asks for, then split into
    accepted rows (raw layer) and rejects (quarantine); the load log is written last, so
    a batch that fails part-way is simply rewritten on retry (its partitions are
    overwritten, not appended twice).
    With a sentiment ``lexicon``, accepted rows are enriched (summary and sentiment)
    as they arrive.
    """
    spark = wh.spark
    if wh.exists("bronze", LOAD_LOG):
        done = wh.read("bronze", LOAD_LOG).where(F.col("batch_id") < batch_id).select("file_name")
        deliveries = deliveries.join(done, "file_name", "left_anti")
    # Cached instead, they would keep every shuffle partition, and each table would get a file from each.
    parsed = wh.replace(L.parse_records(deliveries), "state", PARSED)
    batch = F.lit(batch_id).cast("long")
    rows = L.accepted(parsed)
    if lexicon is not None:
        from vinlake.operators.text import enrich

        rows = enrich(rows, lexicon)
    side_by_side(spark, *[partial(wh.replace_partitions, part.withColumn("batch_id", batch), "bronze", name, ["batch_id"])
                          for part, name in ((rows, RAW_LAYER), (L.rejected(parsed), REJECTS))])
    log = deliveries.select("file_name", "landed_at").withColumn("batch_id", batch)
    wh.replace_partitions(log, "bronze", LOAD_LOG, ["batch_id"])
    return parsed


def landing_file_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivery with its size, compression and arrival time."""
    return L.listing(landing_files(spark, source_dir))


def landing_bulk_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every landing file (latest delivery per name) into the raw layer; return its rows."""
    wh = Warehouse(spark, warehouse)
    load_deliveries(wh, L.latest_deliveries(landing_files(spark, source_dir)),
                    wh.next_batch(("bronze", RAW_LAYER), ("bronze", REJECTS), ("bronze", LOAD_LOG)))
    return wh.read("bronze", RAW_LAYER).drop("batch_id", "loaded_at")


def landing_rejects(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every rejected record: file, position and reason.

    The quarantine table written alongside keeps each reject's raw record text.
    """
    wh = Warehouse(spark, warehouse)
    parsed = L.parse_records(L.latest_deliveries(landing_files(spark, source_dir)))
    quarantine = wh.replace(L.rejected(parsed), "bronze", REJECTS)
    return quarantine.select("file_name", "record_no", "reason")


def landing_reject_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file: records read, accepted and rejected by the bulk load."""
    files = L.latest_deliveries(landing_files(spark, source_dir))
    return L.reject_report(L.parse_records(files), files)


def landing_duplicate_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries whose content repeats an earlier delivery, under the same or another name."""
    return L.duplicate_content(landing_files(spark, source_dir))
