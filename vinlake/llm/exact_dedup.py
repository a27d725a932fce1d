"""Exact duplicates by deterministic block naming.

Every text (lower-cased A-Z, UTF-8) is cut into fixed-size blocks, of which only the SHA-256
digests leave their task.  All digests are sorted and each distinct one gets its rank as an
integer name.  Adjacent names are then
paired and the pairs named the same way, until one name per text remains.  Texts with as many
blocks and the same last name are equal.

Names come from one range sort by the keys' digest and row, so a block shared by a third of all
texts is spread over many tasks.  The sort moves a few dozen bytes per block, however long the
texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.llm.storage import stored
from vinlake.sources.tables import read_table

BLOCK_BYTES = 4096
ROWS_AT_ONCE = 50_000

BLOCKS = "row_id long, doc_id long, n_blocks long, place long, key binary, text_sha256 string"


def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block with its digest as ``key``; the first carries the digest of the whole text."""
    for batch in batches:
        rows: list[tuple] = []
        texts = batch.column("text").cast(pa.binary())
        for i, (row, doc) in enumerate(zip(batch.column("row_id").to_pylist(),
                                           batch.column("doc_id").to_pylist())):
            data = (texts[i].as_py() or b"").lower()  # bytes.lower() changes A-Z only
            n = max(1, -(-len(data) // BLOCK_BYTES))
            digest = hashlib.sha256(data).hexdigest()
            for k in range(n):
                block = data[k * BLOCK_BYTES:(k + 1) * BLOCK_BYTES]
                rows.append((row, doc, n, k, hashlib.sha256(block).digest(), digest if k == 0 else None))
                if len(rows) == ROWS_AT_ONCE:
                    yield to_batch(rows)
                    rows = []
        if rows:
            yield to_batch(rows)


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
    names = ("row_id", "doc_id", "n_blocks", "place", "key", "text_sha256")
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=list(names))


def named(rows: DataFrame, purpose: str) -> DataFrame:
    """Replace ``key`` by ``name``, the rank of its value among all distinct keys."""
    schema = rows.drop("key").schema.add("part", "integer").add("rank", "long").add("edge", "binary")
    others = [c for c in rows.columns if c != "key"]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        last, rank = None, -1
        for batch in batches:
            ranks, edges = [], []
            for key in batch.column("key").to_pylist():
                edge = None
                if key != last:
                    rank += 1
                    edge = hashlib.sha256(key).digest() if rank == 0 else None
                    last = key
                ranks.append(rank)
                edges.append(edge)
            columns = [batch.column(c) for c in others]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([part] * len(ranks), pa.int32()), pa.array(ranks, pa.int64()),
                 pa.array(edges, pa.binary())], names=[*others, "part", "rank", "edge"])
        if last is not None:  # the task's last key, beside its rows
            blank = [pa.nulls(1, batch.schema.field(c).type) for c in others]
            yield pa.RecordBatch.from_arrays(
                [*blank, pa.array([part], pa.int32()), pa.array([rank], pa.int64()),
                 pa.array([hashlib.sha256(last).digest()], pa.binary())], names=[*others, "part", "rank", "edge"])

    digest = F.sha2("key", 256)
    ranked = stored(rows.repartitionByRange(digest, "row_id", "place").sortWithinPartitions(digest, "key")
                    .mapInArrow(rank, schema), purpose)
    edges = (ranked.where("edge is not null")
             .groupBy("part").agg(F.min_by("edge", F.col("row_id").isNull()).alias("first"),
                                  F.max_by("edge", F.col("row_id").isNull()).alias("last"),
                                  F.max("rank").alias("rank"))
             .orderBy("part").collect())
    offsets, start, before = [], 0, None
    for e in edges:
        start -= int(before is not None and e["first"] == before)
        offsets.append((e["part"], start))
        start += e["rank"] + 1
        before = e["last"]
    table = rows.sparkSession.createDataFrame(offsets or [(0, 0)], "part int, start long")
    return (ranked.where("row_id is not null").join(F.broadcast(table), "part")
            .select(*others, (F.col("start") + F.col("rank")).alias("name")))


def named_texts(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of rows with row_id, doc_id and text: (row_id, doc_id, n_blocks, name) and (row_id, text_sha256)."""
    # Placing the ranges of a sort reads its input once more; that is to be the digests, not the texts.
    rows = stored(documents.select("row_id", "doc_id", "text").mapInArrow(cut_blocks, BLOCKS), "block-digests")
    names = named(rows, "block-names")
    digests = names.where("place = 0").select("row_id", "text_sha256")
    level = names.drop("text_sha256").withColumn("left", F.col("n_blocks"))
    finished = []
    while True:
        finished.append(level.where("left = 1").select("row_id", "doc_id", "n_blocks", "name"))
        rest = level.where("left > 1")
        if rest.isEmpty():
            break
        pairs = (rest.groupBy("row_id", "doc_id", "n_blocks", "left",
                              F.floor(F.col("place") / 2).alias("place"))
                 .agg(F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("a"),
                      F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("b"))
                 .select("row_id", "doc_id", "n_blocks", F.ceil(F.col("left") / 2).alias("left"), "place",
                         F.concat(F.lpad(F.hex("a"), 16, "0"), F.coalesce(F.lpad(F.hex("b"), 16, "0"), F.lit("")))
                         .cast("binary").alias("key")))
        level = named(pairs, "pair-names")
    identity = finished[0]
    for part in finished[1:]:
        identity = identity.unionByName(part)
    return identity, digests


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    The largest doc_id of equal texts stays.  A null text counts as empty.  Rows that repeat
    the surviving doc_id with the same text cannot be told apart and all stay; a null doc_id
    stays only if no equal text has an id.
    """
    identity, digests = named_texts(documents.withColumn("row_id", F.monotonically_increasing_id()))
    groups = identity.groupBy("n_blocks", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return (identity.join(groups, ["n_blocks", "name"]).join(digests, "row_id")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def surplus_rows(documents: DataFrame) -> DataFrame:
    """row_id of all rows (row_id, doc_id, text) but one of each text, one with the largest doc_id."""
    identity, _ = named_texts(documents)
    kept = identity.groupBy("n_blocks", "name").agg(F.max(F.struct("doc_id", "row_id"))["row_id"].alias("kept"))
    return identity.join(kept, ["n_blocks", "name"]).where("row_id <> kept").select("row_id")


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays and the size of its group."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))
