import random

from headway.operators.components import connected_components


def brute_force(edges):
    label = {x: x for e in edges for x in e}
    while True:
        before = dict(label)
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_chains_stars_loops_and_random_graphs(spark):
    draw = random.Random(2)
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(50)] + [(5000, 5000)]
    edges += [(draw.randint(7000, 7200), draw.randint(7000, 7200)) for _ in range(100)]
    draw.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges + [(1, None)], "a int, b int"))
    rows = found.collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == brute_force(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
