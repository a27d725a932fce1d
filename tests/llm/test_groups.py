"""Exact and near duplicates against brute force."""

import hashlib
from itertools import combinations

import xxhash
import numpy as np
from pyspark.sql import functions as F

from vinlake.llm import exact_dedup, near_dedup
from vinlake.llm.components import components

DOCS = "doc_id long, text string, source string, name string"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, None, "x") for i, t in texts], DOCS)


def az_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_equal_texts_share_the_largest_id(spark):
    long = "Über ein sehr langes Wort " * 2_000  # many blocks, three levels of pairs and more
    texts = list(enumerate(["Abc", "aBC", None, "", "É", "é", long, long.replace("langes", "LANGES"), long + "!",
                            long[:-1], "x" * exact_dedup.BLOCK_BYTES, "x" * exact_dedup.BLOCK_BYTES + "x",
                            "\x00", " ", "abc "]))
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs_of(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in texts:
        same = [j for j, other in texts if az_lower(other) == az_lower(text)]
        row = found[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), i == max(same))
        assert row["text_sha256"] == hashlib.sha256(az_lower(text).encode()).hexdigest()


def test_one_text_holding_most_rows_is_named_alike_in_every_task(spark):
    texts = [(i, "same text" if i % 3 else f"own {i}") for i in range(900)]
    found = exact_dedup.exact_duplicates(docs_of(spark, texts).repartition(8)).where("kept").collect()
    assert len(found) == 301
    assert max(r["group_size"] for r in found) == 600


def test_only_digests_of_blocks_are_sorted(spark):
    text = "x" * (3 * exact_dedup.BLOCK_BYTES) + "y"
    docs = docs_of(spark, [(1, text), (2, "short")]).withColumn("row_id", F.col("doc_id"))
    blocks = docs.select("row_id", "doc_id", "text").mapInArrow(exact_dedup.cut_blocks, exact_dedup.BLOCKS).collect()
    assert sorted((b["doc_id"], b["place"], len(b["key"])) for b in blocks) == [(1, i, 32) for i in range(4)] + [(2, 0, 32)]
    assert len({bytes(b["key"]) for b in blocks}) == 3


def test_exact_duplicates_of_odd_tables(spark):
    assert exact_dedup.exact_duplicates(docs_of(spark, [])).count() == 0
    rows = exact_dedup.exact_duplicates(docs_of(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((str(r["doc_id"]), r["group_size"], r["kept"]) for r in rows) == [
        ("1", 3, True), ("1", 3, True), ("None", 1, True), ("None", 3, False)]


def plain_simhash(text, n=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, distance):
    """Smallest id reachable from each, by comparing all pairs."""
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(sorted(prints), 2):
        if bin(prints[i] ^ prints[j]).count("1") <= distance:
            a, b = sorted((top(i), top(j)))
            root[b] = a
    return {i: top(i) for i in prints}


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    words = ["w%d" % i for i in range(300)]
    texts = []
    for i in range(60):
        base = list(rng.choice(words, 400))
        for _ in range(4):
            edited = list(base)
            edited[int(rng.integers(400))] = "edit"
            texts.append(" ".join(edited))
            base = edited
    texts += [None, "", " \t\n", "one two", "ONE two", "é É", "a\x1cb c d e f"]
    rows = list(enumerate(texts))
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs_of(spark, rows)).collect()}
    prints = {i: plain_simhash(t) for i, t in rows}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in found.items()} == reachable(prints, 4)


def test_links_of_crowded_signatures_keep_groups_together(spark):
    rng = np.random.default_rng(2)
    centre = int(rng.integers(1 << 62))
    prints = {centre}
    for _ in range(700):  # one crowd of close fingerprints, a chain leading out of it
        bits = rng.choice(64, int(rng.integers(1, 7)), replace=False)
        prints.add(centre ^ sum(1 << int(b) for b in bits))
    prints |= {int(x) for x in rng.integers(0, 1 << 63, 300)}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    table = spark.createDataFrame([(signed(p),) for p in prints], "print long").repartition(6)
    for distance in (4, 1, 6):
        roots = {r["node"]: r["root"] for r in components(near_dedup.fingerprint_links(table, distance)).collect()}
        by_id = {signed(p): p for p in prints}
        want = reachable(by_id, distance)
        assert {i: roots.get(i, i) for i in by_id} == want


def test_near_duplicates_of_no_rows(spark):
    assert near_dedup.near_duplicates(docs_of(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (1, 0)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 201)}, 501: 500}
