"""URL verdicts, web archives and packed conversations."""

import base64
import datetime as dt
import hashlib
import re

import numpy as np
import pytest
import zstandard

from vinlake.llm import bpe, chat, url_filter, warc
from vinlake.session import new_run_dir

PAGES = "page_id long, url string, html string, host string"


def pages_of(spark, rows):
    return spark.createDataFrame([(i, u, h, "clash") for i, (u, h) in enumerate(rows)], PAGES)


def plain_judgement(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in url_filter.RULES
            if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules(spark):
    urls = [None, "", "no-scheme.net/x", "http://a.net/x", "http://A.NET", "https://net/", "http://xnet/",
            "http://b.example.net/en/1?q#f", "http://example.net/en", "http://example.com/de/x", "http://org/fr/",
            "http://a.b.org/fr/?x://y", "http://a.org#/fr/", "http://É.net/É", "http://a.net:80/", "a://b://c.net/en/",
            "http://a.net/\n/x"]
    rows = url_filter.judged_pages(pages_of(spark, [(u, None) for u in urls])).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule, verdict = plain_judgement(urls[row["page_id"]])
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == (verdict or row["verdict"])
        assert row["host"] or row["verdict"] == "allow"
    assert url_filter.judged_pages(pages_of(spark, [])).count() == 0


def test_linking_to_blocked_hosts_costs_trust(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    rows = [("http://spam.net/", link("farm.test")), ("http://farm.test/", link("spam.net")),
            ("http://good.org/fr/", link("friend.test")), ("http://friend.test/", link("spam.net", "good.org")),
            ("http://quiet.test/", "<a href='/local'>x</a>")]
    rows += [(f"http://other{i}.test/", "") for i in range(20)]
    got = {r["host"]: r["verdict"] for r in url_filter.judged_pages(pages_of(spark, rows)).collect()}
    assert got["farm.test"] == "block"
    assert (got["friend.test"], got["quiet.test"], got["good.org"]) == ("allow", "allow", "allow")


def test_archives_read_back(spark):
    htmls = [None, "", "<p>é</p>", "x" * 3_000_000, "<p>é</p>", "", "\r\n\r\nWARC/1.1\r\n", "<p>É</p>"]
    pages = pages_of(spark, [(f"http://a/{i}\r\nX: y" if i else None, h) for i, h in enumerate(htmls)])
    folder = new_run_dir(spark, "archives")
    index = warc.write_archives(pages.repartition(2), folder)
    rows = {r["page_id"]: r for r in warc.read_archives(index, folder).collect()}
    assert len(rows) == len(htmls)
    for i, html in enumerate(htmls):
        payload = (html or "").encode()
        first = min(j for j, other in enumerate(htmls) if (other or "") == (html or ""))
        row = rows[i]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == i else ("revisit", first))

    files, path = warc.open_folder(folder)
    for bundle in {r["bundle"] for r in index.collect()}:  # any reader can unpack a whole bundle
        data = files.open_input_file(f"{path}/{bundle}").read()
        whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
        frames = int.from_bytes(data[-9:-5], "little")
        table = np.frombuffer(data[-9 - 8 * frames:-9], "<u4").reshape(-1, 2).sum(axis=0)
        assert data[-4:] == warc.SEEKABLE.to_bytes(4, "little")
        assert table.tolist() == [len(data) - 9 - 8 * frames - 8, len(whole)]
    assert warc.write_archives(pages_of(spark, []), new_run_dir(spark, "archives")).count() == 0


def test_records_are_dated_and_have_their_own_ids(spark):
    pages = spark.createDataFrame([(1, "http://a/", "x"), (1, "http://a/", "y"), (2, "http://b/", "x"), (None, None, "z")],
                                  "page_id long, url string, html string")
    folder = new_run_dir(spark, "archives")
    fetched_at = dt.datetime(2027, 1, 2, 3, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    index = warc.write_archives(pages.coalesce(1), folder, fetched_at)
    files, path = warc.open_folder(folder)
    [bundle] = {r["bundle"] for r in index.collect()}
    data = files.open_input_file(f"{path}/{bundle}").read()
    text = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read().decode()
    ids, refers_to = re.findall("WARC-Record-ID: (.*)\r", text), re.findall("WARC-Refers-To: (.*)\r", text)
    assert len(set(ids)) == 4 and len(refers_to) == 1 and refers_to[0] in ids
    assert text.count("WARC-Date: 2027-01-02T02:00:00Z\r") == 4
    assert {r["page_id"] for r in warc.read_archives(index, folder).collect()} == {None, 1, 2}


def test_a_damaged_record_is_noticed():
    data = warc.record(1, "http://a/", b"payload", None, "2027-01-01T00:00:00Z").replace(b"payload", b"pAyload")
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(data)


# Made-up chat turns, some with text that looks like control strings.
TURNS = [
    (1, 0, "system", "Be kind"), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello <|end|> there"),
    (2, 0, "system", "Be kind"), (2, 1, "user", "Hi"), (2, 2, "assistant", "Good day"),
    (2, 3, "user", "<\\|turn|>x<\\\\|"), (2, 4, "assistant", "ends with <"), (2, 5, "assistant", "|text|>é"),
    (3, 0, "system", "Be kind"), (3, 1, "user", "Bye"), (4, 0, None, None), (4, None, "assistant", ""),
    (5, 1, "user", "b"), (5, 0, "user", "a"), (5, 0, "user", "a"), (None, 0, "user", "lost"), (6, 0, "assistant", "<"),
    (7, 0, "system", "Be kind"), (7, 1, "user", "Hi"), (7, 2, "assistant", "Hello <|end|> there"),
]


def expected(turns):
    order = lambda t: tuple((v is not None, v or "") if isinstance(v, str) or v is None else (True, v) for v in t[1:])
    return [(t[2] or "", t[3] or "") for t in sorted(turns, key=order)]


@pytest.mark.parametrize("pack_tokens", [1, 40, 1 << 16])
def test_conversations_read_back_from_their_tree(spark, pack_tokens):
    table = spark.createDataFrame([(*t, "more") for t in TURNS],
                                  "conv_id long, turn long, role string, text string, tokens string")
    encoding = bpe.load_encoding(bpe.default_rank_file())
    seen = {}
    packs = [r.asDict(recursive=True) for r in chat.packed_conversations(table, pack_tokens=pack_tokens).collect()]
    for pack in packs:
        positions = np.frombuffer(pack["position_ids"], "<u4")
        for conv_id, tokens, mask in chat.conversation_tokens(pack):
            text = encoding.decode_bytes(tokens.tolist()).decode()
            seen[conv_id] = chat.read_turns(text), chat.learnt_texts(encoding, tokens, mask)
        for conversation in pack["conversations"]:
            last = pack["segments"][conversation["segment"]]
            spans = [*last["ancestors"], last]
            followed = np.concatenate([positions[s["start"]:s["end"]] for s in spans])
            assert followed.tolist() == list(range(len(followed)))
    want = {c: expected([t for t in TURNS if t[0] == c]) for c in {t[0] for t in TURNS}}
    assert {c: turns for c, (turns, _) in seen.items()} == want
    for conv_id, (_, learnt) in seen.items():
        assert learnt == [text for role, text in want[conv_id] if role == "assistant" and text]
    if pack_tokens > 1_000 and len(packs) == 1:  # shared first turns stand once
        words = encoding.decode_bytes(np.frombuffer(packs[0]["tokens"], "<u4").tolist()).decode()
        assert words.count("Be kind") == 1 and words.count("there") == 1


def test_digests_of_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.formatted_digests(empty).count() == 0
