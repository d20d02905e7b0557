import random

from boxoffice.llm.url_templates import judge_urls

RULES = {"org/": "allow", "shop.org/ads/": "block", "shop.org/ads/1": "allow", "com/spam/": "block", "com/ok/": "allow"}


def plain(url):
    """Host, path and rule worked out with string operations."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def judged(spark, urls):
    pages = spark.createDataFrame([(i, u, "h", "t", 1) for i, u in enumerate(urls)], "page_id bigint, url string, host string, template string, n int")
    return {x.page_id: x for x in judge_urls(pages, RULES).collect()}


def test_rules_hosts_and_paths(spark):
    urls = [None, "", "no scheme", "://", "http://", "HTTP://A.Shop.ORG/ads/2?x#y", "http://shop.org/ads/12", "http://workshop.org/ads/2",
            "http://org?u=http://b.com/spam/", "http://a.com/spam/x/y/z/w/v", "x\nhttp://a.org/p\nq", "http://É.org#f", "http://a.net/1/2",
            "http://b.com//spam/", "http://a.org/p://q"] * 2
    got = judged(spark, urls)
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == (RULES[rule] if rule else "allow")


def test_unruled_pages_follow_their_template(spark):
    r = random.Random(1)
    # One host is nearly all spam, another nearly all fine; both have pages that no rule names.
    urls = [f"http://bad.com/spam/{r.randrange(10**6)}" for _ in range(300)] + [f"http://bad.com/other/{i}" for i in range(40)]
    urls += [f"http://good.com/ok/{r.randrange(10**6)}" for _ in range(300)] + [f"http://good.com/other/{i}" for i in range(40)]
    urls += [f"http://good.com/spam/{i}/a/b/c/d" for i in range(60)]
    got = judged(spark, urls)
    assert {got[i].verdict for i in range(300, 340)} == {"block"}
    assert {got[i].verdict for i in range(640, 680)} == {"allow"}
    assert {got[i].template for i in range(300, 340)} == {"/*/*"}
    assert {got[i].template for i in range(680, 740)} == {"/spam/*/*/*/**"}


def test_branches_below_the_fifth_segment_are_judged_apart(spark):
    rules = {"deep.com/a/b/c/d/e/bad/x": "block", "deep.com/a/b/c/d/e/ok/x": "allow"}
    urls = [(f"http://deep.com/a/b/c/d/e/{kind}/{page}{i}",) for kind in ("bad", "ok") for page in "xy" for i in range(50)]
    rows = judge_urls(spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "page_id int, url string"), rules).collect()
    assert len(rows) == len(urls)
    assert all(x.verdict == ("block" if "/bad/" in x.path else "allow") for x in rows)


def test_empty_table(spark):
    assert judged(spark, []) == {}
