from __future__ import annotations

from strata.llm import url_filter

LISTED = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de", "block"), ("org", "", "block")]


def expected(url: str | None) -> tuple:
    """Host, path, rule and verdict by trying every entry."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([k for k, c in enumerate(rest) if c in "/?#"], default=len(rest))
    host, tail = rest[:end], rest[end:]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    path = tail.split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in LISTED if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[1:]) if host and fits else (host, path, None, "allow")


def test_every_url_gets_the_longest_fitting_entry(spark):
    urls = [
        "http://a.example.net/en/1", "http://example.net/en", "https://EXAMPLE.net/fr/?q=/en/", "http://net/", "http://net",
        "http://notexample.com/de/", "http://m.example.com/deutsch#x", "http://example.com?/de", "ftp://x.org", "x.org/a",
        "http:///path", "http://a.b.c.d.e.example.com/de/" + "x" * 5000, "http://x.org/a\nb?c", "", None, None,
        "http://a.example.net/en/1", "http://ÄÖ.net/ä", "http://u://example.com/de/",
    ]  # repeated rows and nulls among them
    rows = [(k % 18, url, "old") for k, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id int, url string, verdict string")
    listed = spark.createDataFrame([*LISTED, LISTED[0], ("x", None, "block"), (None, "/", "block")], "host string, path string, verdict string")
    found = url_filter.judge_urls(pages, listed)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(repr((k, u, *expected(u))) for k, u, _ in rows)


def test_empty_list_and_empty_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id int, url string")
    nothing = spark.createDataFrame([], "host string, path string, verdict string")
    assert url_filter.judge_urls(pages, nothing, "block").first().verdict == "block"
    assert url_filter.judge_urls(pages.where("false"), nothing).count() == 0


def test_bloom_filter_passes_all_listed_and_few_others(spark):
    listed = spark.range(20_000).selectExpr("concat('host', id, '.com/') key")
    assert url_filter.possible_hits(listed, listed).count() == 20_000
    others = spark.range(20_000).selectExpr("concat('other', id, '.com/') key")
    assert url_filter.possible_hits(others, listed).count() < 1_000
