import gzip
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tests.compare import duck
from vinlake.plans import landing
from vinlake.plans.warehouse import Warehouse

COLS = ["id", "country", "description", "designation", "points", "price", "province", "region_1",
        "region_2", "taster_name", "taster_twitter_handle", "title", "variety", "winery"]


def _text(content, gz):
    return content if content is not None else gzip.decompress(gz).decode("utf-8")


def _raw_fields(record_text):
    """Split one record into (value, quoted) pairs with a small state machine."""
    out, cur, quoted, inq, i = [], [], False, False, 0
    while i < len(record_text):
        ch = record_text[i]
        if inq:
            if ch == '"' and i + 1 < len(record_text) and record_text[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                inq = False
            else:
                cur.append(ch)
        elif ch == '"':
            inq, quoted = True, True
        elif ch == ",":
            out.append(("".join(cur), quoted))
            cur, quoted = [], False
        else:
            cur.append(ch)
        i += 1
    out.append(("".join(cur), quoted))
    return out


def _records(text):
    """Reference record splitter: line ends outside quotes end a record; blank lines are skipped."""
    recs, cur, inq = [], [], False
    for ch in text:
        if ch == '"':
            inq = not inq
        if not inq and ch in "\r\n":
            if cur:
                recs.append("".join(cur))
            cur = []
            continue
        cur.append(ch)
    if cur:
        recs.append("".join(cur))
    return recs


def _num(v):
    try:
        return int(Decimal(v.strip()).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    except (InvalidOperation, ValueError):
        return "bad"


def reference_load(source_dir):
    _, files = duck("""SELECT file_name, arg_max(content, landed_at), arg_max(content_gzip, landed_at)
                       FROM landing_files GROUP BY file_name""", source_dir)
    good, bad, report = Counter(), Counter(), {}
    for name, content, gz in files:
        text = _text(content, gz).lstrip("﻿")
        recs = _records(text)[1:]
        acc = rej = 0
        for no, rec in enumerate(recs, 1):
            fields = _raw_fields(rec)
            vals = [None if (v == "" or (not q and v in ("NULL", "null"))) else v for v, q in fields]
            if len(vals) != 14:
                bad[(name, no, "field_count")] += 1
                rej += 1
                continue
            row = dict(zip(COLS, vals))
            nums = {c: (None if row[c] is None else _num(row[c])) for c in ("id", "points", "price")}
            if "bad" in nums.values():
                bad[(name, no, "not_a_number")] += 1
                rej += 1
                continue
            row.update(nums)
            good[tuple(row[c] for c in COLS) + (name,)] += 1
            acc += 1
        report[name] = (len(recs), acc, rej)
    return good, bad, report


@pytest.fixture(scope="module")
def reference(sf):
    return reference_load(sf)


def test_bulk_load_matches_reference_parser(spark, sf, reference, tmp_path):
    got = Counter(tuple(r) for r in landing.landing_bulk_load(spark, sf, warehouse=str(tmp_path / "wh"))
                  .select(*COLS, "source_file").collect())
    assert got == reference[0]


def test_rejects_and_report_match_reference_parser(spark, sf, reference):
    got = Counter((r.file_name, r.record_no, r.reason) for r in landing.landing_rejects(spark, sf).collect())
    assert got == reference[1]
    rep = {r.file_name: (r.records, r.accepted, r.rejected) for r in landing.landing_reject_report(spark, sf).collect()}
    assert rep == reference[2]


def test_bulk_load_skips_loaded_names(spark, sf, tmp_path):
    wh = str(tmp_path / "wh")
    first = landing.landing_bulk_load(spark, sf, warehouse=wh).count()
    again = landing.landing_bulk_load(spark, sf, warehouse=wh).count()
    assert first == again


def test_listing_and_duplicates(spark, sf):
    rows = landing.landing_file_listing(spark, sf).collect()
    _, n = duck("SELECT count(*) FROM landing_files", sf)
    assert len(rows) == n[0][0]
    for r in rows:
        assert r.compressed == r.file_name.endswith(".gz")
        assert r.text_bytes >= 0 and r.stored_bytes >= 0
    _, files = duck("SELECT file_name, landed_at, content, content_gzip FROM landing_files", sf)
    texts = [(t, f, _text(c, g)) for f, t, c, g in files]
    want = set()
    for t, f, x in texts:
        earlier = sorted((t2, f2) for t2, f2, x2 in texts if x2 == x and t2 < t)
        if earlier:
            want.add((f, t, earlier[0][1], earlier[0][0], earlier[0][1] == f))
    got = {tuple(r) for r in landing.landing_duplicate_content(spark, sf).collect()}
    assert got == want


def test_loaded_tables_have_few_files(spark, tmp_path):
    # Made-up reviews, small enough for one file whatever the number of shuffle partitions.
    header = ",".join(COLS) + "\n"
    files = [(f"{i}.csv", header + f"{i},Italy,Fresh.,,90,12,,,,,,,Merlot,Alba\n") for i in range(40)]
    deliveries = spark.createDataFrame(files, "file_name string, content string").selectExpr(
        "file_name", "timestamp_ntz '2026-01-01' AS landed_at", "content", "CAST(NULL AS binary) AS content_gzip")
    wh, before = Warehouse(spark, str(tmp_path)), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        landing.load_deliveries(wh, deliveries, 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    rows = wh.read("bronze", "raw_reviews")
    assert rows.count() == 40
    assert len(rows.inputFiles()) < 10
