import random

from kiln.llm._components import components


def _reachable(links):
    """{node: smallest node reachable}, by repeated relabelling."""
    root = {n: n for link in links for n in link if None not in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if None not in (a, b) and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_components_of_stars_chains_and_random_links(spark):
    draw = random.Random(4)
    star = [(500, n) for n in range(1000, 1400)]
    chain = [(n, n + 1) for n in range(2000, 2040)]
    scattered = [(draw.randrange(3000, 3300), draw.randrange(3000, 3300)) for _ in range(140)]
    links = [*star, *chain, *scattered, (7, 7), (8, None), *chain[:3]]
    expected = {n: r for n, r in _reachable(links).items() if n != r}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(expected) and {r["node"]: r["root"] for r in found} == expected


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
