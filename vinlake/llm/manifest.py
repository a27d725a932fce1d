"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs.

A leaf is the SHA-256 of a row's fields.  The leaves of a source, in order of doc_id, are
digested in runs of three, those digests again in runs of three, until one is left: the
source's subroot.  The subroots, in order of source, are combined the same way into the root.
A row's proof is the digests of its neighbours in each run on the way up.

Ranks are written in base three and leaves are dealt into blocks of ``3 ** DIGITS`` neighbours.
Within a block one rank digit after the other is grouped away, nesting the children in their
parent, without a further shuffle.  Blocks are the leaves of the next round.  On the way back
each block meets its own proof once, and exploding its nested children extends that proof.  So
no row of the table is joined, and no task holds more than a block.

A null field is written as "-".  Rows with equal ids are ordered by their digests.  Repeated
rows are leaves of their own; an empty table gives no rows.  Digests are lower-case hex text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake.llm.order import with_running_total
from vinlake.llm.storage import stored

RUN = 3
DIGITS = 6
BLOCK = RUN ** DIGITS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PATH = "array<struct<left:string,right:string>>"


def field(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: str = "text") -> Column:
    """The digest of a row's fields, with its text taken from the column ``text``."""
    return F.sha2(F.concat(*[field(F.col(text if name == "text" else name)) for name in FIELDS]), 256)


def digest_of(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def ranked(nodes: DataFrame, order: list[str | Column]) -> DataFrame:
    """Add each node's ``place`` in its tree and the number of ``levels`` above it."""
    dealt = stored(nodes.repartitionByRange("tree", *order).withColumn("chunk", F.spark_partition_id()), "nodes")
    powers = F.array(*[F.lit(RUN ** level) for level in range(39)])
    return (with_running_total(dealt, "tree", "chunk", order, F.lit(1))
            .withColumn("levels", F.size(F.filter(powers, lambda leaves: leaves < F.col("total")))))


def nested(nodes: DataFrame) -> DataFrame:
    """One row (tree, block, levels, node) per block of nodes (tree, place, levels, digest, item)."""
    digits = [f"digit_{level}" for level in range(DIGITS)]
    block = F.floor(F.col("place") / BLOCK)
    level_rows = nodes.select(
        "tree", block.alias("block"), "levels", F.struct("digest", "item").alias("node"),
        *[(F.floor(F.col("place") / RUN ** level) % RUN).alias(digit) for level, digit in enumerate(digits)],
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        in_order = F.sort_array(F.collect_list(F.struct(digit, "node")))
        runs = level_rows.groupBy("tree", "block", "levels", *digits[level + 1:]).agg(in_order["node"].alias("run"))
        # A tree that has shrunk to one node is finished and keeps it as it is.
        digest = F.when(F.col("levels") > level, digest_of(F.col("run.digest"))).otherwise(F.col("run")[0]["digest"])
        level_rows = runs.select("tree", "block", "levels", *digits[level + 1:],
                                 F.struct(digest.alias("digest"), F.col("run")).alias("node"))
    return level_rows


def unnested(blocks: DataFrame, kept: list[str]) -> DataFrame:
    """The nodes of blocks that know their own ``path`` to the root: digest, item, path and ``kept``."""
    rows = blocks
    for level in reversed(range(DIGITS)):
        rows = rows.select("levels", "path", *kept, F.col("node.run").alias("run"), F.posexplode("node.run").alias("at", "node"))
        beside = F.struct(
            F.array_join(F.slice(F.col("run.digest"), F.lit(1), F.col("at")), "").alias("left"),
            F.array_join(F.slice(F.col("run.digest"), F.col("at") + 2, F.lit(RUN)), "").alias("right"))
        path = F.when(F.col("levels") > level, F.concat(F.array(beside), "path")).otherwise(F.col("path"))
        rows = rows.select("levels", path.alias("path"), *kept, "node")
    return rows.select("node.digest", "node.item", "path", *kept)


def rounds(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every round, from the nodes up to one block per tree."""
    found = []
    while True:
        blocks = stored(nested(nodes), "blocks")
        found.append(blocks)
        if (blocks.agg(F.max("levels")).first()[0] or 0) <= DIGITS:
            return found
        nodes = blocks.select("tree", F.col("block").alias("place"), F.greatest(F.col("levels") - DIGITS, F.lit(0)).alias("levels"),
                              "node.digest", F.struct("tree", "block").alias("item"))


def proofs(documents: DataFrame, others: dict[str, Column] | None = None) -> DataFrame:
    """Per row: doc_id, leaf, subroot, root, the path of neighbours' digests, and ``others``."""
    others = others or {}
    item = F.struct("doc_id", *[column.alias(name) for name, column in others.items()])
    leaves = documents.select(F.col("source").alias("tree"), "doc_id", leaf_digest().alias("digest"), item.alias("item"))
    sources = rounds(ranked(leaves, ["doc_id", "digest"]))
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node.digest",
                                  F.struct("tree", "block").alias("item"))
    forest = rounds(ranked(subroots, [F.col("source").asc_nulls_first()]))
    above = forest[-1].select(F.struct("tree", "block").alias("item"), F.array().cast(PATH).alias("path"),
                              F.col("node.digest").alias("root"))
    for blocks in reversed(forest):
        above = unnested(below(blocks, above), ["root"])
    above = above.withColumnRenamed("digest", "subroot")
    for blocks in reversed(sources):
        above = unnested(below(blocks, above), ["root", "subroot"])
    return above.select("item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path",
                        *[f"item.{name}" for name in others])


def below(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Blocks with the path, root and subroot of the node above that stands for them."""
    same = F.col("tree").eqNullSafe(F.col("item.tree")) & (F.col("block") == F.col("item.block"))
    return blocks.join(above.drop("digest"), same).drop("item")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def audit(documents: DataFrame, received: str) -> DataFrame:
    """Check each row as received, with its text in the column ``received``, against the manifest.

    ``verified`` tells whether the received row leads to the root; ``proof_sha256`` is the digest
    of the proof's digests, from the leaf up and from left to right.
    """
    found = proofs(documents, {"received_leaf": leaf_digest(received)})
    neighbours = F.transform("path", lambda beside: F.concat(beside["left"], beside["right"]))
    return (found.withColumn("folded_root", folded(F.col("received_leaf"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", digest_of(neighbours).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
