"""Archives are read back whole whatever the splits; URL rules match a plain search."""

from __future__ import annotations

import hashlib
import os
import re

from corpuslens.llm import url_rules, warc

SCHEMA = "page_id long, url string, html string, file string, digest string, n long"


def _pages(spark, rows):
    return spark.createDataFrame([(*r, "f", "d", 1) for r in rows], SCHEMA)


def test_archive_round_trip(spark):
    shared, noise = "<p>shared</p>" * 20, os.urandom(40_000).hex()
    rows = [(i, f"http://a/{i}", shared) for i in (9, 4, 7)] + [(i, "http://b/ x\r\ny", "small") for i in (1, 2)]
    rows += [(20, None, None), (21, "http://c", ""), (22, "http://d", noise), (None, "http://e", shared), (23, "u", "é\r\n\r\n" * 9)]
    files = warc.write_warc(_pages(spark, rows))
    whole = sorted(map(str, warc.archive_index(warc.read_warc(files)).collect()))
    split = warc.read_warc(files, split_bytes=101)
    assert split.rdd.getNumPartitions() > 100  # the ranges are read side by side
    assert sorted(map(str, warc.archive_index(split).collect())) == whole
    want = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = html == shared and page_id != 4
        kind = ("revisit", 4) if revisit else ("response", None)
        want.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), *kind))
    assert sorted(map(str, (tuple(r) for r in warc.archive_index(split).collect()))) == sorted(map(str, want))
    assert warc.read_warc(warc.write_warc(_pages(spark, []))).collect() == []


def test_damaged_members_are_passed_over(spark, tmp_path):
    good = [warc._member(i, "http://a", b"text %d" % i, "0", None, warc.UNKNOWN_DATE) for i in range(3)]
    broken = good[1][:40] + b"\x00" * 20 + good[1][60:]  # corrupted on purpose
    path = tmp_path / "x.warc.gz"
    path.write_bytes(good[0] + broken + b"\x1f\x8b\x08junk" + good[2])
    files = spark.createDataFrame([(str(path), path.stat().st_size)], "file string, bytes long")
    assert {bytes(r.payload) for r in warc.read_warc(files).collect()} == {b"text 0", b"text 2"}


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fit = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fit, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_rules(spark):
    urls = [
        "http://www.Example.com/en/a?x=/fr/", "https://example.com/en/", "https://m.example.com/en/b", "http://x.net/fr/1",
        "http://net/es/", "http://internet/es/", "http://a.net/fr", "http://a.com", "http://a.com/#x", "ftp://h?q", "no scheme",
        "://", "http://a://b.com/", None, "", "http://ÉA.com/é", "http://a.com/\nb",
        f"http://{'a.' * 20_000}example.com/en/x", f"http://{'a' * 40_000}.net/es/", f"http://{'.' * 9}com/",
    ]
    pages = _pages(spark, [(i, u, "") for i, u in enumerate(urls)])
    want = {i: plain_verdict(u, url_rules.DEFAULT_RULES) for i, u in enumerate(urls)}
    assert {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages).collect()} == want
    assert url_rules.judge_urls(pages.limit(0)).collect() == []


def test_many_rules_in_many_shards(spark):
    rules = spark.createDataFrame([(f"h{i}.org", "/", "block") for i in range(2000)], "host string, path string, verdict string")
    index = url_rules.RuleIndex([tuple(r) for r in url_rules.build_index(rules, shard_rules=300).collect()])
    assert len(index.parts) > 3
    assert index.find([f"h{i}.org/" for i in range(2010)]) == ["block"] * 2000 + [None] * 10
