"""Training documents that hold benchmark items, verbatim or edited.

Items and documents are compared as sequences of lower-case words.  A Smith-Waterman alignment
scores a passage: +1 for an equal word, -1 for a changed, missing or added one.  The item has
leaked if the score reaches ``SHARE`` of its words.

Only passages that can reach it are aligned.  Edits cut a copy into one more run of equal words
than there are edits, so a copy of score s keeps at least s - 1 of the item's word pairs.  A first
pass over all documents counts in how many each pair occurs; an item's most common pairs are left
out, but only so many that every such copy still holds ``SEEDS_SHARED`` of the others, its seeds.
So common phrases start few comparisons, and no copy is lost, wherever its edits fall.

Items shorter than ``LEAST_WORDS`` words identify no text and never match; null texts count as
empty.  Items are taken in blocks of bounded size, each sent to all tasks.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.sources.tables import read_table

SEED_WORDS = 2
SEEDS_SHARED = 3  # at most SHARE * LEAST_WORDS - 1
SHARE = 0.5
LEAST_WORDS = 8
ITEMS_AT_ONCE = 20_000
CELLS_AT_ONCE = 1 << 20
WORD = re.compile(r"\w+")


class Items(NamedTuple):
    vocabulary: dict[str, int]
    words: list[np.ndarray]  # per item
    ids: list[int]
    edits: np.ndarray  # the most that a leak of each item can have
    grams: np.ndarray  # sorted distinct codes of word pairs


class Seeds(NamedTuple):
    """Items and places of the seeds; those of pair g are at ``first[g]`` to ``first[g + 1]``."""

    first: np.ndarray
    item: np.ndarray
    place: np.ndarray


def least_score(size: int) -> int:
    return math.ceil(SHARE * size)


def codes_of(words: np.ndarray, size: int) -> np.ndarray:
    """A code per word pair; -1 where a word is not in the vocabulary."""
    if len(words) < SEED_WORDS:
        return np.empty(0, np.int64)
    codes, known = np.zeros(len(words) - SEED_WORDS + 1, np.int64), True
    for k in range(SEED_WORDS):
        part = words[k: len(words) - SEED_WORDS + 1 + k]
        codes, known = codes * size + part, known & (part >= 0)
    return np.where(known, codes, -1)


def read_items(rows: list) -> Items:
    vocabulary: dict[str, int] = {}
    words, ids = [], []
    for row in rows:
        found = WORD.findall((row["text"] or "").lower())
        if len(found) >= LEAST_WORDS:
            words.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in found], np.int64))
            ids.append(row["item_id"])
    grams = [codes_of(w, len(vocabulary)) for w in words]
    edits = np.array([len(w) - least_score(len(w)) for w in words], np.int64)
    return Items(vocabulary, words, ids, edits, np.unique(np.concatenate(grams)) if grams else np.empty(0, np.int64))


def numbered(text: str | None, vocabulary: dict[str, int]) -> np.ndarray:
    find = vocabulary.get
    return np.array([find(w, -1) for w in WORD.findall((text or "").lower())], np.int64)


def gram_places(words: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``words`` a word pair of the items starts, and its index in ``items.grams``."""
    codes = codes_of(words, len(items.vocabulary))
    places = np.flatnonzero(codes >= 0)
    at = np.searchsorted(items.grams, codes[places])
    hit = items.grams[np.minimum(at, len(items.grams) - 1)] == codes[places]
    return places[hit], at[hit]


def pick_seeds(items: Items, frequency: np.ndarray) -> Seeds:
    """The rarest word pairs of each item, as many as every leak needs to hold ``SEEDS_SHARED``."""
    grams, owners, places = [], [], []
    for item, words in enumerate(items.words):
        at = np.searchsorted(items.grams, codes_of(words, len(items.vocabulary)))
        spared = least_score(len(words)) - 1 - SEEDS_SHARED
        chosen = np.argsort(frequency[at], kind="stable")[:len(at) - spared]
        grams.append(at[chosen])
        owners.append(np.full(len(chosen), item))
        places.append(chosen)
    gram = np.concatenate(grams)
    order = np.argsort(gram, kind="stable")
    first = np.searchsorted(gram[order], np.arange(len(items.grams) + 1))
    return Seeds(first, np.concatenate(owners)[order], np.concatenate(places)[order])


def align(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of the item in each row of ``passages``, and its last word."""
    width = passages.shape[1]
    steps = np.arange(width + 1)
    row = np.zeros((len(passages), width + 1), np.int64)
    best, end = np.zeros(len(passages), np.int64), np.zeros(len(passages), np.int64)
    for word in item:
        match = row[:, :-1] + np.where(passages == word, 1, -1)
        new = np.maximum(row - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], match)
        # A run of added words costs one each: a running maximum in slanted coordinates.
        row = np.maximum.accumulate(new + steps, axis=1) - steps
        top = row.argmax(axis=1)
        score = row[np.arange(len(row)), top]
        end = np.where(score > best, top - 1, end)
        best = np.maximum(best, score)
    return best, end


def candidate_spans(words: np.ndarray, items: Items, seeds: Seeds) -> Iterator[tuple[int, int, int]]:
    """(item, first word, end) of the stretches of a document to align with an item."""
    places, grams = gram_places(words, items)
    first, counts = seeds.first[grams], seeds.first[grams + 1] - seeds.first[grams]
    at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    if len(at) < SEEDS_SHARED:
        return
    item, start = seeds.item[at], np.repeat(places, counts) - seeds.place[at]
    order = np.lexsort((start, item))
    item, start = item[order], start[order]
    # Added and missing words shift the start that a seed suggests, by one each.
    apart = (np.diff(item) != 0) | (np.diff(start) > items.edits[item[1:]])
    cuts = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(item)]])
    for i in np.flatnonzero(np.diff(cuts) >= SEEDS_SHARED):
        found, low, high = int(item[cuts[i]]), int(start[cuts[i]]), int(start[cuts[i + 1] - 1])
        edits = int(items.edits[found])
        yield found, max(0, low - edits), min(len(words), high + len(items.words[found]) + edits)


def leaks_in(texts: list, items: Items, seeds: Seeds) -> Iterator[tuple[int, int, float, int]]:
    """(text's position, item, score as a share of the item, last word) of every leak."""
    passages = defaultdict(list)
    for i, text in enumerate(texts):
        words = numbered(text, items.vocabulary)
        for item, low, high in candidate_spans(words, items, seeds):
            passages[item].append((i, low, words[low:high]))
    for item, found in passages.items():
        found.sort(key=lambda p: len(p[2]))
        size, start = len(items.words[item]), 0
        while start < len(found):
            stop = start + 1
            while stop < len(found) and (stop + 1 - start) * len(found[stop][2]) <= CELLS_AT_ONCE:
                stop += 1
            block = np.full((stop - start, len(found[stop - 1][2])), -1, np.int64)
            for k, (_, _, words) in enumerate(found[start:stop]):
                block[k, :len(words)] = words
            for (i, low, _), score, end in zip(found[start:stop], *align(items.words[item], block)):
                if score >= SHARE * size:
                    yield i, item, float(score / size), int(low + end)
            start = stop


def leaked_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, score (0.5 to 1), word_end."""
    schema = documents.select("doc_id").schema.add("item_id", "long").add("score", "double").add("word_end", "long")
    spark = documents.sparkSession
    result = spark.createDataFrame([], schema)
    rows, more = [], items.select("item_id", "text").toLocalIterator()
    while True:
        rows = [row for _, row in zip(range(ITEMS_AT_ONCE), more)]
        block = read_items(rows)
        if block.ids:
            result = result.unionByName(leaks_of_block(documents.select("doc_id", "text"), block, schema))
        if len(rows) < ITEMS_AT_ONCE:
            return result.groupBy("doc_id", "item_id").agg(
                F.max("score").alias("score"), F.max_by("word_end", "score").alias("word_end"))


def leaks_of_block(documents: DataFrame, block: Items, schema) -> DataFrame:
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(block)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        total = np.zeros(len(items.grams), np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total[np.unique(gram_places(numbered(text, items.vocabulary), items)[1])] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    counted = (documents.select("text").mapInArrow(count, "gram long, n long")
               .groupBy("gram").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(len(block.grams), np.int64)
    frequency[counted["gram"]] = counted["n"]
    seeds = spark.sparkContext.broadcast(pick_seeds(block, frequency))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            found = list(leaks_in(batch.column("text").to_pylist(), items, seeds.value))
            if found:
                at, item, score, end = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at)), pa.array([items.ids[i] for i in item], pa.int64()),
                     pa.array(score), pa.array(end, pa.int64())], names=["doc_id", "item_id", "score", "word_end"])

    return documents.mapInArrow(search, schema)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document and benchmark item that it holds a copy of."""
    return leaked_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
