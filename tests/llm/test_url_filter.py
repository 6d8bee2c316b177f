"""URL verdicts against a direct check of every entry."""

from tributary.llm import url_filter
from tributary.llm.reports import BLOCKED_SITES, URL_RULES, url_report


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    return host, rest[end:].split("?")[0].split("#")[0]


def fits(entry, host, path):
    own_host, _, own_path = entry.partition("/")
    return (host == own_host or host.endswith("." + own_host)) and path.startswith("/" + own_path)


def expected(url):
    host, path = parts(url)
    rules = sorted((len(e), e, v) for e, v in URL_RULES if fits(e, host, path))
    blocked = any(fits(e, host, path) for e in BLOCKED_SITES)
    return host, path, rules[-1][1] if rules else None, rules[-1][2] if rules else "block" if blocked else "allow"


def test_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("page_id", "url").collect()
    found = {r.page_id: tuple(r)[1:] for r in url_report(spark, f"{data_root}/sf0.01").collect()}
    assert found == {r.page_id: expected(r.url) for r in pages}


def test_blocked_sites(spark, data_root):
    """Unwanted sites are blocked where no rule decides."""
    found = url_report(spark, f"{data_root}/sf0.01").where("host like '%casino-win.example.org' and rule is null").collect()
    assert found and {r.verdict for r in found} == {"block"}


def test_odd_urls(spark, scratch):
    urls = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/x?a=/b", "http://example.com", "http://example.com?x://y/", "http://xexample.com/en/",
            "://example.com/en//a", "http://a.example.com/EN/", "http://net/es/", "http://b.net/es", "http://é.net/fr/ü#z", "http://com/", "a\nb://x.com/en/\n?", "http://..com//"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id int, url string, host string")
    pages.write.parquet(f"{scratch}/t/pages.parquet")
    found = {(r.page_id, *tuple(r)[1:]) for r in url_report(spark, f"{scratch}/t").collect()}
    assert found == {(i, *expected(u)) for i, u in enumerate(urls * 2)}


def test_long_list(spark):
    """The filter lets every listed entry through, whatever else shares its block."""
    entries = spark.range(5000).selectExpr("concat('site', id, '.org/') entry", "'block' verdict", "0 rank")
    pages = spark.range(10_000).selectExpr("id page_id", "concat('https://www.site', id, '.org/a/b') url")
    found = url_filter.judged(pages, entries)
    assert found.where("verdict = 'block'").count() == 5000
    assert url_filter.judged(pages, entries.limit(0)).where("verdict = 'block'").count() == 0
    assert url_filter.judged(pages.limit(0), entries).count() == 0
