"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of ``BLOCK_WORDS`` words each.  Slot n has the point n * golden ratio
mod 1; the sources share the interval from 0 to 1 by their targets, and the source at the point
fills the slot.  So at any moment every source is within a few slots of its share.  A source's
documents are shuffled by a hash and laid end to end, ``MOST_PASSES`` times over, and cut into
equal blocks; its k-th slot takes its k-th block.

Null texts have no words and take part with size 0.  Repeated rows are documents of their own.
A null source is a source and comes last.  The same documents always give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinlake.llm.order import with_running_total
from vinlake.llm.storage import stored
from vinlake.sources.tables import read_table

WEIGHTS = [5, 2, 1]
MOST_PASSES = 3
BLOCK_WORDS = 128
CHUNK_ROWS = 1 << 12
CELLS = 1 << 10
# The golden ratio's fraction in units of 2**-31; odd, so the points repeat only after 2**31 slots.
GOLDEN, UNIT = 1_327_217_885, 1 << 31


def word_count(text: Column) -> Column:
    """The number of runs without ASCII white space, found without an array of the words."""
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    one_each = F.regexp_replace(trimmed, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "x")
    return F.coalesce(F.length(one_each), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """(number, source, source_size, target) of sources with their sizes in words.

    Sources in code-point order get the weights in turn and share the sum of all sizes.  No
    target exceeds ``most_passes`` times its source; the rest is shared by weight.  Sources
    reach that limit in the order of limit to weight, which settles all targets in one pass.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(in_turn) - 1
    weighed = sizes.withColumn("number", number).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")).cast("double"))
    limit = F.col("source_size") * most_passes
    tightest = Window.orderBy(limit / F.col("weight"), "number")
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    after = tightest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    share = weighed.withColumn("rate", left / F.sum("weight").over(after)).withColumn("limit", limit)
    open_rate = F.min(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.struct("rank", "rate"))).over(Window.partitionBy())
    return (share.withColumn("rank", F.row_number().over(tightest)).withColumn("open_rate", open_rate["rate"])
            .select("number", "source", "source_size",
                    F.coalesce(F.least(F.col("limit"), F.col("open_rate") * F.col("weight")), F.col("limit"))
                    .cast("double").alias("target")))


def schedule(targets: DataFrame, words: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(slot, number, block): the source of every slot and which of the source's blocks it takes."""
    upto = F.sum("target").over(Window.orderBy("number"))
    spans = targets.select("number", ((upto - F.col("target")) / words).alias("low"), (upto / words).alias("high"))
    # Sources are found through a grid, so that a slot meets only those near its point.
    cells = spans.where("high > low").withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    point = (F.col("id") % UNIT * GOLDEN % UNIT) / UNIT
    slots = (targets.sparkSession.range(-(-words // block_words)).withColumn("point", point)
             .withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
             .where("point >= low AND point < high")
             .select(F.col("id").alias("slot"), "number", F.floor(F.col("id") / CHUNK_ROWS).alias("chunk")))
    return with_running_total(slots, "number", "chunk", ["slot"], F.lit(1)).select(
        "slot", "number", F.col("place").alias("block"))


def mixed_pieces(sized: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix of documents (row, doc_id, source, size): slot, row, doc_id, first_word and words.

    Pieces of one slot follow each other by ``position``.
    """
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shuffled = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mixture")), 1)
    chunks = rows // CHUNK_ROWS + 1
    named = targets.withColumnRenamed("source", "its_source")
    laid = with_running_total(
        sized.where("size > 0").join(named, F.col("source").eqNullSafe(F.col("its_source")))
        .select("row", "doc_id", "size", "number", "source_size", shuffled.alias("shuffled"))
        .withColumn("chunk", F.floor(F.col("shuffled") / ((1 << 63) / chunks))),
        "number", "chunk", ["shuffled", "doc_id", "size", "row"], F.col("size"))
    start = F.col("place") + F.col("pass") * F.col("source_size")
    first, last = (F.floor(at / block_words) for at in (F.col("position"), F.col("position") + F.col("size") - 1))
    pieces = (laid.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))))
              .withColumn("position", start).withColumn("block", F.explode(F.sequence(first, last))))
    cut_from = F.greatest("position", F.col("block") * block_words)
    cut_to = F.least(F.col("position") + F.col("size"), (F.col("block") + 1) * block_words)
    return pieces.join(schedule(targets, words, block_words), ["number", "block"]).select(
        "slot", cut_from.alias("position"), "row", "doc_id", (cut_from - F.col("position")).alias("first_word"),
        (cut_to - cut_from).alias("words"))


def mixture_shares(documents: DataFrame) -> DataFrame:
    """Per document: its and its source's size, the source's target and the words the mix takes of it."""
    sized = stored(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
                                    word_count(F.col("text")).alias("size")), "sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    taken = mixed_pieces(sized, targets).groupBy("row").agg(F.sum("words").alias("taken"))
    named = targets.withColumnRenamed("source", "its_source")
    return (sized.join(taken, "row", "left").join(named, F.col("source").eqNullSafe(F.col("its_source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document the mix of all sources takes."""
    return mixture_shares(read_table(spark, source_dir, "documents"))
