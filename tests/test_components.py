"""Connected components against a search through all links."""

from __future__ import annotations

import itertools
import random

from vitalgrid.operators.components import components


def test_components_equal_a_search(spark, scratch):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 260)] + [(300 + a, 300 + b) for a, b in (
        draw.sample(range(80), 2) for _ in range(60))] + [(5, 4), (5, 4)]
    parent = {n: n for link in links for n in link}
    for a, b in links:
        low, high = sorted((parent[a], parent[b]))
        parent = {n: low if p == high else p for n, p in parent.items()}
    steps = itertools.count()

    def save(df):
        path = f"{scratch}/{next(steps)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    found = components(spark.createDataFrame(links, "a long, b long"), save).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == {n: p for n, p in parent.items() if n != p}
    assert components(spark.createDataFrame([], "a long, b long"), save).isEmpty()
