"""Near duplicates by SimHash fingerprints, linked through deletion-variant signatures.

Two 64-bit fingerprints that differ in at most ``distance`` bits are cut into
``distance // 2 + 1`` segments, so that one segment differs in at most one bit.  Each
fingerprint is indexed under all its segments with one bit deleted; fingerprints that meet
under a signature are compared in full.  Only distinct fingerprints are indexed.  A signature
yields a spanning forest of its links, fewer links than it has fingerprints, and a pair is
linked only under the first signature that both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vinlake.llm.components import components
from vinlake.llm.storage import stored
from vinlake.sources.tables import read_table

SHINGLE_WORDS = 4
DISTANCE = 4
HASH_SEED = 42
SHINGLES_AT_ONCE = 255 * 400
FEW = 32
LOW_BITS = np.uint64(0x0101010101010101)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    lanes = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    lanes[: len(hashes)] = hashes
    lanes = lanes.reshape(-1, 255)
    counts = np.empty(64, np.int64)
    for bit in range(8):  # eight byte-wide counters are summed in each 64-bit addition
        sums = ((lanes >> np.uint64(bit)) & LOW_BITS).sum(axis=1, dtype=np.uint64)
        counts[bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return counts


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; a text without words has 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:last], ends[min(shingle_words, len(words)) - 1:] - 1
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, last, SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        counts += bit_counts(np.array(
            [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[part].tolist(), ends[part].tolist())],
            np.uint64))
    return int(np.packbits(counts * 2 > last, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return prints(text)


def segment_cuts(distance: int) -> np.ndarray:
    """Where fingerprints are cut so that one segment differs in at most one bit."""
    return np.linspace(0, 64, max(3, distance // 2 + 2)).astype(int)


def deleted_bits(keys: np.ndarray, distance: int) -> np.ndarray:
    """The bit that each signature leaves out."""
    cuts = segment_cuts(distance)
    high = keys.astype(np.uint64) >> np.uint64(50)
    low = cuts[np.searchsorted(cuts, high.astype(int)) - 1].astype(np.uint64)
    return ((keys.astype(np.uint64) & np.uint64((1 << 50) - 1)) >> (high - low)).astype(int)


def signatures(prints: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """For each of the 64 bits, the fingerprints' segment around it with that bit deleted."""
    cuts = segment_cuts(distance)
    for low, high in zip(cuts[:-1], cuts[1:]):
        segment = (prints >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)
        for bit in range(low, high):
            with_gap = segment & ~np.uint64(1 << int(bit - low))
            yield (np.uint64(bit) << np.uint64(high - low)) | with_gap | (np.uint64(high) << np.uint64(50))


def first_shared(differing: np.ndarray, distance: int) -> np.ndarray:
    """The lowest deleted bit under which fingerprints with these differing bits meet, else 64."""
    cuts = segment_cuts(distance)
    first = np.full(len(differing), 64)
    for low, high in reversed(list(zip(cuts[:-1], cuts[1:]))):
        segment = (differing >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)
        bit = np.where(segment == 0, 0, np.bitwise_count(segment - np.uint64(1)))
        first = np.where(np.bitwise_count(segment) <= 1, low + bit, first)
    return first


def linked(a: np.ndarray, b: np.ndarray, deleted: np.ndarray | int, distance: int) -> np.ndarray:
    """Whether each a and b are close and have no earlier signature in common than this one."""
    differing = a ^ b
    close = np.bitwise_count(differing) <= distance
    close[close] = first_shared(differing[close], distance) == np.broadcast_to(deleted, close.shape)[close]
    return close


def crowded_links(prints: np.ndarray, deleted: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A spanning forest of one signature's links, grown from one fingerprint after another."""
    while len(prints) > 1:
        reached, prints = [prints[0]], prints[1:]
        while reached and len(prints):
            at = reached.pop()
            found = linked(prints, at, deleted, distance)
            if found.any():
                near, prints = prints[found], prints[~found]
                yield np.repeat(at, len(near)), near
                reached += list(near)


def without_cycles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the links between rows a and b join rows that no earlier link has joined."""
    above: dict[int, int] = {}

    def top(i: int) -> int:
        while (j := above.get(i, i)) != i:
            above[i] = i = above.get(j, j)
        return i

    joins = np.zeros(len(a), bool)
    for n, (i, j) in enumerate(zip(a.tolist(), b.tolist())):
        i, j = top(i), top(j)
        if i != j:
            above[i], joins[n] = j, True
    return joins


def links_in(keys: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A spanning forest of the links in each whole group of equal, sorted keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
        yield from crowded_links(prints[start:start + size], int(deleted_bits(keys[start:start + 1], distance)[0]),
                                 distance)
    few = np.repeat(sizes <= FEW, sizes)
    keys, prints = keys[few], prints[few]
    deleted = deleted_bits(keys, distance)
    rows = []
    for step in range(1, FEW):
        meet = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(meet):
            break
        rows.append((meet[linked(prints[meet], prints[meet + step], deleted[meet], distance)], step))
    if rows:
        a = np.concatenate([meet for meet, _ in rows])
        b = np.concatenate([meet + step for meet, step in rows])
        joins = without_cycles(a, b)
        yield prints[a[joins]], prints[b[joins]]


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``print``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("print")
            for key in signatures(column.to_numpy().view(np.uint64), distance):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), column],
                                                 names=["signature", "print"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def settle(keys, prints):
            pairs = list(links_in(keys, prints, distance))
            if pairs:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            keys = batch.column("signature").to_numpy()
            prints = batch.column("print").to_numpy().view(np.uint64)
            if len(keys) == 0:
                continue
            if not held or held[0][0][0] != keys[-1]:  # the batch ends an earlier signature
                last = np.searchsorted(keys, keys[-1])
                held.append((keys[:last], prints[:last]))
                yield from settle(*map(np.concatenate, zip(*held)))
                held = [(keys[last:], prints[last:])]
            else:
                held.append((keys, prints))
        if held:
            yield from settle(*map(np.concatenate, zip(*held)))

    return (prints.select("print").mapInArrow(index, "signature long, print long")
            .repartition("signature").sortWithinPartitions("signature", "print")
            .mapInArrow(link, "a long, b long"))


def rooted(documents: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """Each row's other columns, its fingerprint ``print`` and the fingerprint ``root`` of its group."""
    others = [c for c in documents.columns if c != "text"]
    prints = stored(documents.select(*others, fingerprint(F.col("text"), shingle_words).alias("print")),
                    "fingerprints")
    roots = components(fingerprint_links(prints.select("print").distinct(), distance))
    return (prints.join(roots, prints["print"] == roots["node"], "left")
            .select(*others, "print", F.coalesce("root", "print").alias("root")))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id that can be reached over links, the document's own
    included.  Null, empty and blank texts share fingerprint 0 and are linked like others.
    """
    grouped = rooted(documents.select("doc_id", "text"), shingle_words, distance)
    first = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def surplus_rows(documents: DataFrame) -> DataFrame:
    """row_id of all rows (row_id, doc_id, text) but one of each group, one with the smallest doc_id."""
    grouped = rooted(documents, SHINGLE_WORDS, DISTANCE)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    kept = grouped.groupBy("root").agg(F.min(order)["row_id"].alias("kept"))
    return grouped.join(kept, "root").where("row_id <> kept").select("row_id")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
