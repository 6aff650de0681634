import random

from stylestream.llm.components import connected_components


def expected(links):
    root = {}
    find = lambda x: x if root.setdefault(x, x) == x else find(root[x])
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_chains_stars_cliques_and_random_links(spark):
    pick = random.Random(4)
    links = [(i, i + 1) for i in range(100, 220)] + [(1000, i) for i in range(1001, 1100)] + [(i, j) for i in range(-9, 0) for j in range(-9, i)]
    links += [(pick.randint(5000, 5900), pick.randint(5000, 5900)) for _ in range(500)] + [(7, 7), (7, 8), (8, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == {n: c for n, c in expected(links).items()}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
