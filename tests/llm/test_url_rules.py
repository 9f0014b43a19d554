"""URL verdicts against trying every rule on every URL."""

import random

from klinekit.llm.url_rules import ALLOW, BLOCK, SPAM_SITES, UrlRule, judge_urls

RULES = [UrlRule("net/"), UrlRule("example.net/en/", ALLOW), UrlRule("example.com/de/"), UrlRule("org/fr/", ALLOW), UrlRule("shop-*.org/"), UrlRule("a.org/x", ALLOW)]


def split(url):
    """Host and path by plain string functions."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def fits(rule, host, path):
    rule_host, _, rule_path = rule.text.partition("/")
    labels = host.split(".")
    hosts = [".".join(labels[k:]) for k in range(len(labels))]
    if "*" in rule_host:
        before, after = rule_host.split("*")
        near = any(h.startswith(before) and h.endswith(after) and len(h) >= len(before) + len(after) for h in hosts)
    else:
        near = rule_host in hosts
    return near and path.startswith("/" + rule_path)


def test_every_url_gets_the_longest_fitting_rule(spark):
    rng = random.Random(1)
    pick = lambda *options: rng.choice(options)
    urls = [f"{pick('http', 'HTTPS')}://{pick('', 'www.', 'a.', 'shop-7.')}{pick('example', 'Example', 'a', 'shop-x')}.{pick('net', 'com', 'ORG', 'network')}"
            f"{pick('', '/', '/en/', '/de/', '/fr/', '/x', '/EN/')}{pick('', 'page', '?q=http://a.net/', '#top')}" for _ in range(500)]
    urls += [None, "", "net/", "://", "://net/", "http://", "http:///en/", "http://exämple.net/é", "x" * 100_000, "http://a.net/" + "y" * 100_000, urls[0], urls[0]]
    pages = spark.createDataFrame([(i, url, "kept") for i, url in enumerate(urls)], "page_id long, url string, url_verdict string")
    found = {r["page_id"]: r["url_verdict"] for r in judge_urls(pages, RULES).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path = split(url)
        best = max((r for r in RULES if fits(r, host, path)), key=lambda r: len(r.text), default=None)
        expected = (host, path, best and best.text, best.action if best else ALLOW)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == expected, url


def test_higher_rank_wins_and_empty_inputs(spark):
    pages = spark.createDataFrame([("http://a.example.net/en/",)], "url string")
    ranked = [UrlRule("net/", BLOCK, 1), UrlRule("example.net/en/", ALLOW)]
    assert judge_urls(pages, ranked).first()["url_verdict"]["rule"] == "net/"
    assert judge_urls(pages, []).first()["url_verdict"]["verdict"] == ALLOW
    assert judge_urls(pages.where("false"), ranked).count() == 0


def test_spam_sites_are_blocked_under_any_domain(spark):
    sites = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
    urls = [(f"https://{before}{site}.example.{end}/en/1", BLOCK) for site in sites for before in ("", "m.") for end in ("com", "org")]
    urls += [("https://casino-win.example.com", BLOCK), ("https://news.example.com/casino-win", ALLOW), ("https://adulthood.example.org/", ALLOW)]
    judged = judge_urls(spark.createDataFrame(urls, "url string, expected string"), map(UrlRule, SPAM_SITES))
    assert [r["url"] for r in judged.where("url_verdict.verdict != expected").collect()] == []
