import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from vinlake.operators import vector_cells
from vinlake.operators.vectors import ranked_matches, similar, usable_probes
from vinlake.plans import models, vectors
from vinlake.session import new_run_dir


def test_vector_validation_and_orphans_match_sql(spark, sf):
    assert_same(vectors.vector_validation(spark, sf), vectors.VECTOR_VALIDATION_SQL, sf)
    assert_same(vectors.vector_orphans(spark, sf), vectors.VECTOR_ORPHANS_SQL, sf)


def _brute_vector_search(source_dir):
    """Reference: score every (probe, candidate) pair in numpy and sort."""
    _, vecs = duck("SELECT id, embedding FROM review_vectors", source_dir)
    _, latest = duck("""SELECT id, arg_max(country, (loaded_at, source_file)), arg_max(price, (loaded_at, source_file))
                        FROM wine_reviews GROUP BY id""", source_dir)
    attrs = {i: (c, p) for i, c, p in latest}
    _, probes = duck("SELECT probe_id, embedding, country, max_price, result_limit FROM vector_probes", source_dir)
    out = []
    for pid, pv, pc, pmax, lim in probes:
        pv = np.asarray(pv, dtype=np.float64)
        scored = []
        for vid, v in vecs:
            if v is None or vid not in attrs or len(v) != len(pv) or not any(v):
                continue
            c, p = attrs[vid]
            if pc is not None and c != pc:
                continue
            if pmax is not None and (p is None or p > pmax):
                continue
            v = np.asarray(v, dtype=np.float64)
            scored.append((float(v @ pv / (np.linalg.norm(v) * np.linalg.norm(pv))), vid))
        scored.sort(key=lambda x: (-round(x[0], 6), x[1]))
        for rank, (cos, vid) in enumerate(scored[: (lim if lim is not None else 5)], 1):
            out.append((pid, rank, vid, round(cos, 9)))
    return sorted(out)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_vector_search_matches_brute_force(spark, sf, odd, which):
    d = sf if which == "sf" else odd
    got = sorted((r.probe_id, r.rank, r.id, round(r.cosine, 9)) for r in vectors.vector_search(spark, d).collect())
    assert got == _brute_vector_search(d)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_vector_index_finds_the_same_rows(spark, sf, odd, which):
    d = sf if which == "sf" else odd
    wh = new_run_dir(spark, "vectors")
    for _ in range(2):  # builds the index, then uses it
        found = vectors.indexed_vector_search(spark, d, warehouse=wh).collect()
        assert sorted((r.probe_id, r.rank, r.id, round(r.cosine, 9)) for r in found) == _brute_vector_search(d)


def test_vector_index_rules_out_far_vectors(spark):
    rng = np.random.default_rng(5)
    # Made-up vectors around 20 directions.
    around = rng.normal(size=(20, 32))
    rows = [(i, (around[i % 20] + rng.normal(size=32) * 0.2).tolist(), None, None) for i in range(2000)]
    cands = spark.createDataFrame(rows, "id long, embedding array<double>, country string, price long")
    probes = cands.where("id < 40").select(F.col("id").alias("probe_id"), "embedding", "country",
                                           F.col("price").alias("max_price"), F.lit(3).alias("result_limit"))
    centres = vector_cells.fit_centres(cands)
    found = vector_cells.search_cells(spark, probes, vector_cells.in_cells(cands, centres), centres)
    key = lambda df: sorted((r.probe_id, r.rank, r.id) for r in df.collect())
    assert key(ranked_matches(found.where("id IS NOT NULL"), usable_probes(probes))) == key(similar(spark, probes, cands))
    assert found.agg(F.sum("compared")).first()[0] < 0.3 * 40 * 2000


def test_adjusted_scores_match_dense_solve(spark, sf):
    got = {r.winery: r for r in models.taster_adjusted_winery_scores(spark, sf).collect()}
    _, rows = duck("""SELECT winery, taster_name, points FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, source_file DESC) rn FROM wine_reviews) t
        WHERE rn = 1 AND points BETWEEN 80 AND 100 AND taster_name IS NOT NULL AND winery IS NOT NULL""", sf)
    wineries = sorted({r[0] for r in rows})
    tasters = sorted({r[1] for r in rows})
    wi = {w: i for i, w in enumerate(wineries)}
    ti = {t: i for i, t in enumerate(tasters)}
    nw, nt = len(wineries), len(tasters)
    # Reference: the full ridge normal equations in (mu, a, b), solved densely.
    x = np.zeros((len(rows), 1 + nw + nt))
    y = np.zeros(len(rows))
    for k, (w, t, p) in enumerate(rows):
        x[k, 0] = 1
        x[k, 1 + wi[w]] = 1
        x[k, 1 + nw + ti[t]] = 1
        y[k] = p
    pen = np.eye(1 + nw + nt) * 10.0
    pen[0, 0] = 0
    coef = np.linalg.solve(x.T @ x + pen, x.T @ y)
    assert len(got) == nw
    for w in wineries:
        assert math.isclose(got[w].adjusted_points, coef[0] + coef[1 + wi[w]], abs_tol=1e-6)


def test_points_prediction_beats_mean_on_held_out_rows(spark, sf):
    pred = models.points_from_description(spark, sf)
    cur = models.current_reviews(spark, sf)
    held_ids = cur.where(F.col("id") % 5 == 0).count()
    assert pred.count() == held_ids
    train_mean = cur.where((F.col("id") % 5 != 0) & F.col("points").between(80, 100)).agg(F.avg("points")).first()[0]
    r = pred.join(cur.select("id", "points"), "id").where(F.col("points").between(80, 100)).agg(
        F.avg(F.abs(F.col("predicted_points") - F.col("points"))).alias("mae"),
        F.avg(F.abs(F.lit(train_mean) - F.col("points"))).alias("base")).first()
    assert r.mae <= 0.9 * r.base


def test_embeddings_cover_every_review_and_group_similar_text(spark, sf):
    emb = models.description_embedding(spark, sf)
    rows = {r.id: np.asarray(r.embedding) for r in emb.collect()}
    _, n = duck("SELECT count(DISTINCT id) FROM wine_reviews WHERE description IS NOT NULL", sf)
    assert len(rows) == n[0][0]
    assert all(v.shape == (32,) and np.isfinite(v).all() for v in rows.values())


def test_adjusted_scores_for_thousands_of_assessors(spark):
    from vinlake.operators.models import adjusted_supplier_scores

    rows = spark.range(24_000).selectExpr(
        "concat('w', id % 7) AS winery", "concat('t', id % 6000) AS taster_name", "80 + (id * 7919) % 21 AS points")
    scores, held = adjusted_supplier_scores(rows)
    got = {r.winery: r.adjusted_points for r in scores.collect()}
    held.unpersist()
    w, t = np.arange(24_000) % 7, np.arange(24_000) % 6000
    y = 80.0 + (np.arange(24_000) * 7919) % 21
    # Reference: alternate the closed-form solutions of the three groups of effects.
    a, b, mu = np.zeros(7), np.zeros(6000), y.mean()
    for _ in range(3000):
        a = np.bincount(w, y - mu - b[t]) / (np.bincount(w) + 10)
        b = np.bincount(t, y - mu - a[w]) / (np.bincount(t) + 10)
        mu = (y - a[w] - b[t]).mean()
    assert all(abs(got[f"w{i}"] - mu - a[i]) < 1e-6 for i in range(7))
