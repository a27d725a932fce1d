"""The mixture's targets against sharing out step by step, and how near the mix comes to them."""

import re

import pytest

from vinlake.llm import mixture

DOCS = "doc_id long, source string, text string, size string, number string"


def plain_targets(sizes):
    """Share all words by weight; what exceeds three times a source is shared again among the others."""
    sources = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: [5, 2, 1][i % 3] for i, s in enumerate(sources)}
    target, excess, open_to = dict.fromkeys(sources, 0.0), float(sum(sizes.values())), list(sources)
    while excess > 1e-9 and open_to:
        share = excess / sum(weight[s] for s in open_to)
        for s in open_to:
            target[s] += share * weight[s]
        excess = sum(max(0, target[s] - 3 * sizes[s]) for s in open_to)
        target = {s: min(t, 3 * sizes[s]) for s, t in target.items()}
        open_to = [s for s in open_to if target[s] < 3 * sizes[s]]
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 20, "d": 400, None: 7, "é": 90}, {"a": 5}, {None: 0}, {"a": 0, "b": 0},
    {"a": 1, "b": 1, "c": 1000}, {f"s{i}": i * i for i in range(30)}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixture.source_targets(table).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_words_are_counted_like_a_pattern_does(spark):
    texts = ["", " ", "a", " a  b\n", "\x1ca b c", "\x0b\x0cx\ty\r", None, "é" * 9 + " ü", "$1 \\ x"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(mixture.word_count(rows.text)).collect()] == [
        len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_mix_comes_near_its_targets(spark):
    texts = lambda source, words: (source, " ".join(["w"] * words))
    docs = ([texts("a", 300 + i) for i in range(40)] + [texts("b", 60_000)] + [texts("c", i) for i in range(200)]
            + [texts(None, 500)] * 5 + [("d", None), ("d", "")])
    rows = [(i // 2, s, t, "x", "x") for i, (s, t) in enumerate(docs)]  # ids that repeat
    table = spark.createDataFrame(rows, DOCS)
    found = mixture.mixture_shares(table.repartition(3)).collect()
    assert len(found) == len(rows)
    assert all(r["taken"] <= 3 * r["size"] for r in found)
    taken, target = {}, {}
    for r in found:
        taken[r["source_size"]] = taken.get(r["source_size"], 0) + r["taken"]
        target[r["source_size"]] = r["target"]
    for source, want in target.items():
        assert abs(taken[source] - want) <= 3 * mixture.BLOCK_WORDS
    again = mixture.mixture_shares(table.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_pieces_of_a_slot_fill_it(spark):
    rows = [(i, "ab"[i % 2], " ".join(["w"] * (i * 37 % 500))) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sized = table.select(table.doc_id.alias("row"), "doc_id", "source", mixture.word_count(table.text).alias("size"))
    targets = mixture.source_targets(sized.groupBy("source").agg({"size": "sum"}).toDF("source", "source_size"))
    slots = {}
    for r in mixture.mixed_pieces(sized, targets).orderBy("slot", "position").collect():
        at = slots.setdefault(r["slot"], [r["position"]])
        assert r["position"] == at[-1] and 0 <= r["first_word"] < r["first_word"] + r["words"]
        at.append(r["position"] + r["words"])
    assert sum(at[-1] - at[0] == mixture.BLOCK_WORDS for at in slots.values()) >= len(slots) - 2


def test_no_documents(spark):
    assert mixture.mixture_shares(spark.createDataFrame([], DOCS)).count() == 0
