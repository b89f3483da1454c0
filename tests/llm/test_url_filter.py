import random

from kiln.llm.url_filter import PAGE_RULES, Rule, Trie, judge_urls


def brute(rules, host, path):
    """The best of all rules that fit, tried one by one."""
    fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fit, key=lambda r: (r.host.count("."), len(r.path), r.action == "block"), default=None)


def test_trie_finds_the_most_specific_rule():
    draw = random.Random(2)
    hosts = ["a", "b.a", "c.b.a", "b", "ab", "x.b"]
    paths = ["/", "/p", "/p/", "/p/q", "/p/q/r", "/pq", "", "//", "/p//q"]
    for _ in range(300):
        rules = [Rule(draw.choice(("allow", "block")), draw.choice(hosts), draw.choice(paths[:7])) for _ in range(4)]
        trie = Trie(rules)
        for host in [*hosts, "", "z.c.b.a", "."]:
            for path in [*paths, "/p/q/r/s"]:
                assert trie.find(host, path) == brute(rules, host, path), (rules, host, path)


def test_verdicts_of_odd_urls(spark):
    # made-up addresses
    rows = {
        "https://www.Example.ORG/es/5?x=1": ("www.example.org", "/es/5", "example.org/es/", "block"),
        "http://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.com?u=b://c/de/": ("a.com", "", None, "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "mailto:x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "old", 1) for u in rows] * 2, "url string, rule string, n int")
    got = judge_urls(df, PAGE_RULES).collect()
    assert len(got) == 2 * len(rows) and set(got[0].asDict()) == {"url", "rule", "n", "host", "path", "verdict"}
    assert all((r.host, r.path, r.rule, r.verdict) == rows[r.url] for r in got)
    assert judge_urls(df.limit(0), PAGE_RULES).collect() == []
