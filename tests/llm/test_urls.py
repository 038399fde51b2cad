"""URL rules against a plain reading of them, and decisions carried over links."""

import re

from tessera.llm import urls

# Made-up addresses.
PAGES = [
    (1, "http://a.example.net/en/1"), (2, "http://EXAMPLE.net/fr/1?x#y"), (3, "https://net"), (4, "https://net/"),
    (5, "http://x.example.com/de/"), (6, "http://x.example.com/de"), (7, "http://notexample.com/de/"), (8, None), (9, "no scheme/de/"),
    (10, "http://m.example.org/fr/2"), (11, "http://example.org#/fr/"), (12, "http://" + "a." * 20000 + "net/"), (12, "http://a.b/c"),
    (13, "http://start.com/1"), (14, "http://middle.com/2"), (15, "http://both.com/3"), (16, ""), (None, "http://example.net?/en/"),
]


def plain(url):
    rest = url.partition("://")[2] if url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = host.lower()
    fits = [(len(r), d, r) for d, r in urls.RULES for h, s, p in [r.partition("/")] if ("." + host).endswith("." + h) and path.startswith(s + p)]
    return host, path, max(fits)[2] if fits else None, max(fits)[1] if fits else None


def test_verdicts(spark):
    links = [
        ("http://start.com/1", "http://middle.com/2/"), ("http://middle.com/2", "http://bad.net/"),
        ("http://both.com/3", "http://other.net/x"), ("http://both.com/3", "http://example.org/fr/ok"), (None, "http://x.net/"),
    ]
    others = ("decision", "component", "address", "_url", "shared", "page")
    df = spark.createDataFrame([(*p, *["clash"] * 7) for p in PAGES], f"page_id bigint, url string, host string, {', '.join(f'{c} string' for c in others)}")
    got = urls.judge_urls(df, spark.createDataFrame(links, "from_url string, to_url string"), urls.rule_table(spark)).collect()
    assert {r[c] for r in got for c in others} == {"clash"}
    carried = {"http://start.com/1": "block", "http://middle.com/2": "block", "http://x.example.com/de": "block", "https://net": "block"}
    wanted = []
    for page, url in PAGES:
        host, path, rule, verdict = plain(url)
        wanted.append((page, url, host, path, rule, verdict or carried.get(url, "allow")))
    columns = ("page_id", "url", "host", "path", "rule", "verdict")
    assert sorted((tuple(r[c] for c in columns) for r in got), key=repr) == sorted(wanted, key=repr)


def test_links_in_html(spark):
    rows = [
        ("http://h.com/a/b?q", "<head><link href='/c?x=1&amp;y=2' rel=\"canonical\"><link rel=stylesheet href=s.css></head>"),
        ("http://h.com/a/b", '<META HTTP-EQUIV="refresh" content="0; URL=next.html">'),
        ("https://h.com", "<link rel=canonical href=//i.com/>"), ("http://x.com/", None), (None, ""),
    ]
    got = urls.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r["to_url"] for r in got) == ["http://h.com/a/next.html", "http://h.com/c?x=1&y=2", "https://i.com/"]


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id bigint, url string")
    links = spark.createDataFrame([], "from_url string, to_url string")
    assert urls.judge_urls(none, links, urls.rule_table(spark)).count() == 0
