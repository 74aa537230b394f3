"""URL rules against a plain loop over the rules, and the automaton against regular expressions."""

import random
import re

import pytest

from lakeload.llm.url_rules import SITE_RULES, Automaton, Rule, judge

# Made-up addresses, odd ones among them.
URLS = [
    "http://a.example.com/en/1", "https://www.EXAMPLE.com/en/x?y#z", "http://example.com/de/", "http://example.com",
    "http://shop.example.net/fr/1", "http://net/es/", "http://foo.net/x.com/en/", "http://notexample.com/en/",
    "example.com/en/", "", None, "http://", "http:///en/", "x://example.com?/en/", "http://example.org/é/" + "a" * 5000,
    "http://a.b.www.example.com/en/1/2", "http://EXAMPLE.NET/es/a#b?c", "a://b://com/", "http://com//", "http://example.com:80/en/",
]


def by_hand(url, rules, otherwise):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    best = None
    for rule in rules:
        site, slash, start = rule.site.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
            best = rule if best is None or len(rule.site) > len(best.site) else best
    return host, path, best and best.site, best.verdict if best else otherwise


def test_verdicts_equal_a_loop_over_the_rules(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS * 2)], "page_id int, url string, host string")
    rows = judge(pages, otherwise="block").orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [by_hand(u, SITE_RULES, "block") for u in URLS * 2]


def test_many_rules_and_no_rules(spark):
    rules = [Rule(f"host{i}.org/p{i % 7}/", "block") for i in range(60)]
    urls = [f"http://www.host{i}.org/p{i % 5}/x" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    assert [r.rule for r in judge(pages, rules).orderBy("page_id").collect()] == [by_hand(u, rules, "")[2] for u in urls]
    assert {r.verdict for r in judge(pages, []).collect()} == {"allow"}
    assert judge(pages.limit(0)).count() == 0
    with pytest.raises(ValueError):
        judge(pages, [Rule("*.org/", "block")])


def test_automaton_equals_regular_expressions():
    draw = random.Random(3)
    patterns = ["".join(draw.choices(["a", "b", "/", "?", "*", "**", "é"], k=draw.randint(0, 9))) for _ in range(80)]
    texts = ["".join(draw.choices("ab/éc", k=draw.randint(0, 12))) for _ in range(300)]
    as_regex = {"*": "[^/]*", "**": ".*", "?": "[^/]"}
    automaton = Automaton(patterns)
    state = automaton.run(texts)
    for i, pattern in enumerate(patterns):
        # Neighbouring stars join to the wider kind.
        parts = re.findall(r"\*+|[^*]", pattern)
        regex = re.compile("".join(as_regex.get(p[:2], re.escape(p)) for p in parts), re.S)
        assert automaton.accepts(state, i).tolist() == [bool(regex.fullmatch(t)) for t in texts], pattern
