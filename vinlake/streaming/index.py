"""Streaming index refresh: keep the description index current as raw rows arrive.

Each micro-batch appends, as its own batch partition, the latest version of every id
it carries (to a document log) and the postings of those versions (to a postings log).
The current index is a view: the latest version of each id across the document log
(skipping ids whose latest version has no description), and the postings of exactly
those versions.  A later version therefore replaces an earlier one without rewriting
any file, and a replayed batch rewrites only its own partitions.  :func:`compact_index`
folds both logs into the stored index from time to time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vinlake.operators import search as s
from vinlake.operators.raw import latest_version
from vinlake.plans.warehouse import Warehouse
from vinlake.streaming.batches import batch_for_epoch, content_key

DOC_LOG = "index_document_log"
POSTING_LOG = "index_posting_log"
VERSION = s.VERSION
# Refresh at least this often when the stream runs continuously.
REFRESH_EVERY = "10 minutes"


def index_batch(wh: Warehouse, rows: DataFrame, batch_id: int) -> None:
    # Same version choice (and tie-break) as a full index build.
    versions = s.document_versions(rows)
    b = F.lit(batch_id).cast("long")
    wh.replace_partitions(versions.withColumn("batch_id", b), "gold", DOC_LOG, ["batch_id"])
    written = wh.read("gold", DOC_LOG).where(F.col("batch_id") == batch_id)
    docs = written.where(F.col("description").isNotNull())
    wh.replace_partitions(s.postings(docs, *VERSION).withColumn("batch_id", b), "gold", POSTING_LOG, ["batch_id"])


def record_withdrawn(wh: Warehouse, raw: DataFrame) -> None:
    """Keep the latest version of each id that has lost its description in the document log, as batch -1."""
    maybe = raw.where("description IS NULL").select("id").distinct()
    latest = s.document_versions(raw.join(maybe, "id", "left_semi")).where("description IS NULL")
    wh.replace_partitions(latest.withColumn("batch_id", F.lit(-1).cast("long")), "gold", DOC_LOG, ["batch_id"])


def has_streamed_rows(wh: Warehouse) -> bool:
    """Whether batches have arrived since the stored index was written or last compacted."""
    return wh.exists("gold", DOC_LOG) and not wh.read("gold", DOC_LOG).where(F.col("batch_id") >= 0).isEmpty()


def _current_versions(wh: Warehouse) -> DataFrame:
    """The latest version of every id, stored or streamed in, with or without a description."""
    known = [wh.read("gold", name).select(*s.DOC_COLUMNS) for name in (DOC_LOG, "search_documents")
             if wh.exists("gold", name)]
    return latest_version(reduce(DataFrame.unionByName, known), count_as=None)


def current_documents(wh: Warehouse) -> DataFrame:
    """The current versions that have a description."""
    return s.with_length(_current_versions(wh).where(F.col("description").isNotNull()))


def current_postings(wh: Warehouse) -> DataFrame:
    """Postings of the current document versions only; rows that arrived twice count once.

    No version is later than the current one, so postings are compared with it rather than looked
    up by it: dealt by id alone, they need not be dealt again to find repeated ones.
    """
    keys = current_documents(wh).select("id", *VERSION)
    columns = ["term", "id", "tf", "doc_length"]
    parts = []
    if wh.exists("gold", POSTING_LOG):
        time, file = VERSION
        p, k = wh.read("gold", POSTING_LOG).alias("p"), keys.alias("k")
        current = (F.col(f"p.{time}") > F.col(f"k.{time}")) | (
            (F.col(f"p.{time}") == F.col(f"k.{time}")) & (F.col(f"p.{file}") >= F.col(f"k.{file}")))
        parts.append(p.join(k, (F.col("p.id") == F.col("k.id")) & current, "left_semi").select(*columns))
    if wh.exists("gold", "search_documents"):
        kept = wh.read("gold", "search_documents").join(keys, ["id", *VERSION], "left_semi").select("id")
        parts.append(wh.read("gold", "search_postings").join(kept, "id", "left_semi").select(*columns))
    return reduce(DataFrame.unionByName, parts).distinct()


def compact_index(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Fold the logs into the stored index and return its postings with each term's ``df``.

    The folded postings must equal a fresh build over ``raw``, the rows streamed in so far;
    otherwise the job raises and the logs stay.  The tables are replaced in an order that
    leaves the current index right after a stop at any point: postings before documents,
    logs last.  Ids whose latest version has no description stay in the document log (as
    batch -1), so that an older version arriving late does not bring them back.
    """
    post = wh.replace(current_postings(wh), "state", "compacted_postings")
    versions = wh.replace(_current_versions(wh), "state", "compacted_documents")
    fresh = s.postings(s.documents(raw)).select(*post.columns)
    both = post.withColumn("n", F.lit(1)).unionByName(fresh.withColumn("n", F.lit(-1)))
    if not both.groupBy(*post.columns).agg(F.sum("n").alias("n")).where("n <> 0").isEmpty():
        raise RuntimeError("the compacted index differs from a fresh build; the logs were kept")
    post = wh.replace(post.repartitionByRange("term", "id").sortWithinPartitions("term"), "gold", "search_postings")
    described = F.col("description").isNotNull()
    docs = wh.replace(s.with_length(versions.where(described)), "gold", "search_documents")
    terms = wh.replace(s.term_frequencies(post), "gold", "search_terms")
    wh.replace(s.corpus_table(docs), "gold", "search_corpus")
    withdrawn = versions.where(~described).withColumn("batch_id", F.lit(-1).cast("long"))
    wh.replace(withdrawn, "gold", DOC_LOG, partition_by=["batch_id"])
    if wh.exists("gold", POSTING_LOG):
        nothing = wh.spark.createDataFrame([], wh.read("gold", POSTING_LOG).schema)
        wh.replace(nothing, "gold", POSTING_LOG, partition_by=["batch_id"])
    return post.join(terms.withColumn("df", F.col("df").cast("long")), "term")


def start_index_refresh(raw_stream: DataFrame, wh: Warehouse, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    def run(df: DataFrame, epoch_id: int) -> None:
        index_batch(wh, df, batch_for_epoch(wh, "index", epoch_id, [("gold", DOC_LOG)], content_key(df)))

    writer = raw_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": REFRESH_EVERY})).start()
