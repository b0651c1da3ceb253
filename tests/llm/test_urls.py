"""Verdicts on web addresses against a plain reading of every rule on every address."""

from __future__ import annotations

import random

from tunestar.llm import queries, urls
from tunestar.llm.urls import Rule

RULES = [*queries.SITE_RULES, Rule("^casino^"), Rule("^ads-*.gif", "block"), Rule("track"), Rule("^free^bets^"), Rule("/en/*/x^", "allow")]


def split(url):
    if not url or "://" not in url:
        return "", "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    behind = rest[end:]
    stop = min([behind.index(c) for c in "?#" if c in behind], default=len(behind))
    return host, behind[:stop], host + behind


def word_at(text, i):
    return 0 <= i < len(text) and text[i].isascii() and text[i].isalnum()


def found(pattern, text, i=0, start=True):
    """Whether the rest of a pattern fits `text` at `i`, or anywhere at the start."""
    if start:
        return any(found(pattern, text, at, False) for at in range(len(text) + 1))
    if not pattern:
        return True
    if pattern[0] == "*":
        return any(found(pattern[1:], text, at, False) for at in range(i, len(text) + 1))
    if pattern[0] == "^":
        return word_at(text, i - 1) != word_at(text, i) and found(pattern[1:], text, i, False)
    return i < len(text) and text[i] == pattern[0] and found(pattern[1:], text, i + 1, False)


def expected(url, rules):
    host, path, address = split(url)
    lowered = "".join(c.lower() if c.isascii() else c for c in address)
    fits = []
    for rule in rules:
        if rule.site is None:
            fits += [(False, len(rule.pattern), rule.pattern, rule.verdict)] if found(rule.pattern, lowered) else []
        else:
            site, slash, start = rule.site.partition("/")
            if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
                fits.append((True, len(rule.pattern), rule.site, rule.verdict))
    is_site, _, name, verdict = max(fits, default=(None, 0, None, "allow"))
    return host, path, name if is_site else None, None if is_site else name, verdict


def made_up_urls():
    rng = random.Random(3)
    hosts = ["net", "Example.NET", "m.example.net", "example.com", "notexample.com", "a.org", "casino.org", "mycasino.de",
             "free.bets.com", "x.net:80", "ads-one.com", "sidetrack.fr", "é.net", ""]
    paths = ["", "/", "/en", "/en/", "/EN/1", "/en/a/x", "/de/2", "/fr/", "/fr/CASINO?x=1", "?/en/", "#/de/", "/ads-b.gif", "/a\n/en/b/x"]
    return [rng.choice(["http://", "https://", "", "://"]) + rng.choice(hosts) + rng.choice(paths) for _ in range(400)] + [
        None, "", "://", "no scheme", "http://a.net/?u=http://b.org/fr/", "http://example.net/en/" + "casino-" * 50_000,
    ]


def test_verdicts_equal_every_rule_tried_on_every_address(spark):
    given = made_up_urls()
    rows = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(given)], "page_id bigint, url string, host string, best int")
    got = {r.page_id: tuple(r)[1:] for r in urls.judged(rows, RULES).collect()}
    assert len(got) == len(given)
    for i, url in enumerate(given):
        if url is None or len(url) < 1000:
            assert got[i] == expected(url, RULES), url
    assert got[len(given) - 1][2:] == ("example.net/en/", None, "allow")


def test_rules_are_filed_under_their_rarest_word(spark):
    rows = spark.createDataFrame([("example.net/en/",), ("example.net/de/",), ("a.net/",)], "address string")
    filed = dict(zip(["||example.net/en/", "||net/", "casino", "^a^"], urls.filed(
        [Rule("||example.net/en/"), Rule("||net/"), Rule("casino"), Rule("^a^")], rows)))
    assert [word for word, _ in filed.values()] == ["en", "net", None, "a"]


def test_repeated_rows_no_rows_and_no_rules(spark):
    rows = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/"), (None, None)], "page_id bigint, url string")
    assert urls.judged(rows, RULES).count() == 3
    assert urls.judged(rows.limit(0), RULES).count() == 0
    assert {r.verdict for r in urls.judged(rows, []).collect()} == {"allow"}


def test_query_judges_every_page(spark, odd):
    got = {r.page_id: r for r in queries.url_verdicts(spark, odd).collect()}
    for page in spark.read.parquet(f"{odd}/pages.parquet").collect():
        want = expected(page.url, [*queries.SITE_RULES, *urls.WORD_RULES])
        assert (got[page.page_id].host, got[page.page_id].path, got[page.page_id].rule, got[page.page_id].verdict) == (*want[:3], want[4])
