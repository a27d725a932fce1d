import json
import math
from collections import Counter

import regex

from tests.compare import assert_same, duck
from vinlake.functions.text import summarize
from vinlake.plans import search, text

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def brute_sentiment(description, lexicon):
    """Independent reference: walk the tokens once, remembering the previous one."""
    if description is None:
        return None
    s, prev = 0.0, None
    for tok in TOKEN.findall(description.lower()):
        word = lexicon.get(tok)
        if word and word[1] in ("positive", "negative"):
            neg = prev in lexicon and lexicon[prev][1] == "negator"
            s += -word[0] if neg else word[0]
        prev = tok
    return s / math.sqrt(s * s + 15)


def test_sentiment_matches_brute_force(spark, odd):
    _, lex_rows = duck("SELECT word, weight, kind FROM sentiment_words", odd)
    lexicon = {w: (x, k) for w, x, k in lex_rows}
    _, rows = duck("SELECT id, source_file, loaded_at, description FROM wine_reviews", odd)
    want = Counter((i, f, t, None if d is None else round(brute_sentiment(d, lexicon), 9)) for i, f, t, d in rows)
    got = Counter((r.id, r.source_file, r.loaded_at,
                   None if r.description_sentiment is None else round(r.description_sentiment, 9))
                  for r in text.description_sentiment(spark, odd).collect())
    assert got == want


def brute_summary(d):
    """Independent reference with plain string scanning."""
    if d is None:
        return None
    freq = Counter(TOKEN.findall(d.lower()))
    pieces, cur = [], ""
    i = 0
    while i < len(d):
        cur += d[i]
        if d[i] in ".!?" and (i + 1 == len(d) or d[i + 1] not in ".!?"):
            pieces.append(cur)
            cur = ""
        i += 1
    pieces.append(cur)
    best, score = None, None
    for p in (x.strip() for x in pieces if any(ch not in ".!?" for ch in x)):
        if not p:
            continue
        toks = TOKEN.findall(p.lower())
        sc = sum(freq[t] for t in toks) / len(toks) if toks else 0.0
        if score is None or sc > score:
            best, score = p, sc
    return best


def test_summary_matches_brute_force(spark, odd):
    _, rows = duck("SELECT id, source_file, description FROM wine_reviews", odd)
    want = Counter((i, f, brute_summary(d)) for i, f, d in rows)
    got = Counter((r.id, r.source_file, r.description_summary) for r in text.description_summary(spark, odd).collect())
    assert got == want


def test_summary_edge_cases():
    assert summarize(None) is None
    assert summarize("Only one sentence here.") == "Only one sentence here."
    assert summarize("...") is None
    assert summarize("Hm ...") == "Hm ..."
    assert summarize("   ") is None
    assert summarize("A b. B b b. C.") == "B b b."


def test_enrichment_backfill_keeps_rows(spark, odd, tmp_path):
    df = text.text_enrichment_backfill(spark, odd, warehouse=str(tmp_path / "wh"))
    _, n = duck("SELECT count(*) FROM wine_reviews", odd)
    assert df.count() == n[0][0]
    assert {"description_summary", "description_sentiment"} <= set(df.columns)


def test_index_matches_reference_sql(spark, sf, tmp_path):
    assert_same(search.search_index_build(spark, sf, warehouse=str(tmp_path / "wh")), search.SEARCH_INDEX_BUILD_SQL, sf)


def test_searches_match_reference_sql(spark, sf, tmp_path):
    wh = str(tmp_path / "wh")
    assert_same(search.text_search(spark, sf, warehouse=wh), search.TEXT_SEARCH_SQL, sf)
    assert_same(search.filtered_text_search(spark, sf, warehouse=wh), search.FILTERED_TEXT_SEARCH_SQL, sf)
    assert_same(search.high_score_text_search(spark, sf, warehouse=wh), search.HIGH_SCORE_TEXT_SEARCH_SQL, sf)


def test_request_hits_follow_each_request(spark, sf, tmp_path):
    wh = str(tmp_path / "wh")
    hits = search.search_request_hits(spark, sf, warehouse=wh).collect()
    _, reqs = duck("SELECT request_id, request FROM search_requests", sf)
    by_req = {}
    for h in hits:
        by_req.setdefault(h.request_id, []).append(h)
    for rid, body in reqs:
        try:
            req = json.loads(body)
        except ValueError:
            assert [h.error for h in by_req[rid]] == ["invalid_request"]
            continue
        flt = req.get("filter") or {}
        conds = flt.get("@and", [flt] if flt else [])
        attrs = {a for c in conds for op in c.values() for a in op}
        if attrs - {"COUNTRY", "PROVINCE", "VARIETY", "WINERY", "POINTS", "PRICE"}:
            assert [h.error for h in by_req[rid]] == ["invalid_filter"]
            continue
        where = []
        for c in conds:
            for op, kv in c.items():
                for a, v in kv.items():
                    sym = {"@eq": "=", "@lte": "<=", "@gte": ">="}[op]
                    lit = f"'{v}'" if isinstance(v, str) else str(v)
                    where.append(f"AND {a.lower()} {sym} {lit}")
        q = (req.get("query") or "").replace("'", "''")
        sql = search._BM25_SQL.format(query=q, where=" ".join(where), limit=req.get("limit", 5))
        _, want = duck(sql, sf)
        got = sorted(by_req.get(rid, []), key=lambda h: h.rank)
        assert [(h.rank, h.id, round(h.score, 6)) for h in got] == [(w[0], w[1], round(w[2], 6)) for w in want], rid


def test_results_json_is_valid(spark, sf, tmp_path):
    out = search.search_results_json(spark, sf, warehouse=str(tmp_path / "wh")).collect()
    _, reqs = duck("SELECT count(*) FROM search_requests", sf)
    assert len(out) == reqs[0][0]
    for r in out:
        doc = json.loads(r.response)
        assert "results" in doc or "error" in doc


def test_sentiment_questions_match_brute_force(spark, odd):
    import numpy as np

    _, lex_rows = duck("SELECT word, weight, kind FROM sentiment_words", odd)
    lexicon = {w: (x, k) for w, x, k in lex_rows}
    _, rows = duck("SELECT winery, price, points, country, description FROM wine_reviews", odd)
    tier = lambda p: "Unknown" if p is None else "Budget (<15)" if p < 15 else "Mid (15-30)" if p < 30 \
        else "Premium (30-75)" if p < 75 else "Luxury (>75)"
    groups, by_country = {}, {}
    for w, p, pts, c, d in rows:
        s = brute_sentiment(d, lexicon)
        groups.setdefault((w, tier(p)), []).append((s, pts))
        if s is not None and pts is not None:
            by_country.setdefault(c, []).append((s, pts))
        else:
            by_country.setdefault(c, [])
    got = {(r.winery, r.price_band): r for r in text.sentiment_by_supplier_band(spark, odd).collect()}
    assert len(got) == len(groups)
    for k, vals in groups.items():
        r = got[k]
        sents = [s for s, _ in vals if s is not None]
        pts = [p for _, p in vals if p is not None]
        assert r.review_count == len(vals)
        assert (r.avg_sentiment is None) == (not sents)
        if sents:
            assert abs(r.avg_sentiment - sum(sents) / len(sents)) < 1e-9
        if pts:
            assert abs(r.avg_points - sum(pts) / len(pts)) < 1e-9
    agree = {r.country: r for r in text.sentiment_score_agreement(spark, odd).collect()}
    assert set(agree) == set(by_country)
    for c, pairs in by_country.items():
        assert agree[c].n == len(pairs)
        if len(pairs) >= 2:
            x, y = np.array(pairs, dtype=float).T
            if x.std() > 0 and y.std() > 0:
                assert abs(agree[c].pearson_r - np.corrcoef(x, y)[0, 1]) < 1e-9


def test_summaries_of_several_sentences():
    from vinlake.functions.text import summarize

    text = "Red plum. Old oak! Plum and red cherry. Fin"
    assert summarize(text) == "Red plum."
    assert summarize(text, 2) == "Red plum. Plum and red cherry."
    assert summarize(text, 9) == text
    assert summarize(" ", 2) is None and summarize(None, 2) is None
