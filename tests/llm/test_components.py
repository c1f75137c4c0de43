import random

from hazewatch.llm.components import connected_components


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    links += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(180)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {x: root(x) for x in list(parent)}
    assert len(got) == len(parent)
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
