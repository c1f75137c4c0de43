from hazewatch.llm.url_rules import RULES, judge_urls


def judged(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
    return host, path, best and best[1] + best[2], best[0] if best else "allow"


def test_rules_against_direct_matching(spark):
    urls = [
        None, "", "no scheme", "http://", "http://com", "http://com/", "http://Example.COM/en/x?y=/fr/", "https://www.example.com/en/",
        "https://a.www.example.com/en/1#x", "https://notexample.com/en/", "http://x.net/es/", "http://x.net/esx", "http://x.net?/es/",
        "http://net/fr/a://b.com/", "http://ÀB.net/fr/\nz", "http://example.com/EN/", "http://..net/es/", "//x.com/", "http://x.com:80/en/",
    ] * 2
    pages = spark.createDataFrame([(i, u, "mine", "old") for i, u in enumerate(urls)], "page_id long, url string, title string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules=[]).collect()} == {"allow"}
