"""Supplier names, digests and the learnt lexicon against brute force."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.compare import duck
from vinlake.functions.text import _SENTENCE_RE, _TOKEN_RE, add_sentiment, load_lexicon
from vinlake.operators import suppliers
from vinlake.operators.raw import latest_version
from vinlake.plans.suppliers import learned_sentiment_words, named_reviews, repair_supplier_names, supplier_digest
from vinlake.plans.warehouse import Warehouse
from vinlake.session import new_run_dir
from vinlake.sources.tables import raw_reviews, sentiment_words


def test_likely_names_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    names = {"".join(rng.choice(list("abcdefgé "), rng.integers(1, 14))): int(rng.integers(20, 90)) for _ in range(80)}
    for name in list(names):  # made-up misspellings: one character less or two changed places
        for _ in range(3):
            at = int(rng.integers(0, len(name)))
            names.setdefault(name[:at] + name[at + 1:] or "x", int(rng.integers(1, 9)))
            names.setdefault(name[:at] + name[at:at + 2][::-1] + name[at + 2:], int(rng.integers(1, 9)))
    sets = {n: {f" {n} "[i:i + 3] for i in range(len(n))} for n in names}
    want = {}
    for a in names:
        alike = [(-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), -names[b], b) for b in names if names[b] >= 10 * names[a]]
        alike = [x for x in alike if x[0] <= -0.5]
        if alike:
            s, n, b = min(alike)
            want[a] = (b, -n, -s)
    table = spark.createDataFrame(list(names.items()), "winery_name string, row_count long")
    found = {r[0]: (r[2], r[3], r[4]) for r in suppliers.likely_names(table).collect()}
    assert len(want) > 10 and found == want


def test_rows_without_a_supplier_stay_out_of_the_names(spark, odd):
    wh = Warehouse(spark, new_run_dir(spark, "names"))
    rows = named_reviews(raw_reviews(spark, odd).withColumn("winery", F.when(F.col("id") % 3 > 0, F.col("winery"))))
    assert repair_supplier_names(wh, rows).where("winery_name IS NULL OR proposed_name IS NULL").count() == 0
    assert wh.read("gold", "winery_metrics_repaired").where("winery IS NULL").count() > 0


def test_digests_equal_a_plain_greedy_choice(spark, odd):
    columns, _ = duck("SELECT * FROM wine_reviews LIMIT 0", odd)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["loaded_at", "source_file", *columns])
    _, rows = duck(f"""SELECT winery, description FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}) AS n
                   FROM wine_reviews) WHERE n = 1 AND winery IS NOT NULL AND description IS NOT NULL""", odd)
    by_winery, want = {}, set()
    for winery, text in rows:
        by_winery.setdefault(winery, []).append(text)
    words = lambda text: set(_TOKEN_RE.findall(text.lower()))
    for winery, texts in by_winery.items():
        weight = Counter(w for t in texts for w in words(t))
        said = {m.group().strip() for t in texts for m in _SENTENCE_RE.finditer(t)} - {""}
        covered = set()
        for position in (1, 2, 3):
            gain, sentence = min(((-sum(weight[w] for w in words(s) - covered), s) for s in said), default=(0, ""))
            if gain == 0:
                break
            covered |= words(sentence)
            want.add((winery, position, sentence, -gain, len(texts)))
    assert {tuple(r) for r in supplier_digest(spark, odd).collect()} == want


def test_learnt_lexicon_agrees_better_with_scores(spark, sf):
    lexicon = learned_sentiment_words(spark, sf)
    rows = lexicon.collect()
    assert len({r["word"] for r in rows}) == len(rows)
    assert all((r["kind"] == "positive") == (r["weight"] > 0) and (r["kind"] == "negator") == (r["weight"] == 0) for r in rows)
    held_out = latest_version(raw_reviews(spark, sf), count_as=None).where(
        "id % 5 = 0 AND description IS NOT NULL AND points BETWEEN 80 AND 100")
    agreement = lambda words: add_sentiment(held_out, "description", "s", *load_lexicon(words)).stat.corr("s", "points")
    assert agreement(lexicon) > agreement(sentiment_words(spark, sf))
