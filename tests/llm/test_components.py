"""Connected components against union-find on small graphs."""

import random

import pytest

from tallybook.llm.components import connected_components


def union_find(links):
    root = {n: n for link in links for n in link}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in root}


CHAIN = [(i, i + 1) for i in range(40)]
STAR = [(500, i) for i in range(100, 130)] + [(500, 900), (900, 901)]
MIXED = [(random.Random(i).randrange(2000, 2090), random.Random(-i).randrange(2000, 2090)) for i in range(1, 60)]


@pytest.mark.parametrize("links", [CHAIN, STAR + MIXED, [(7, 7), (7, 8), (8, 7)]])
def test_same_groups_as_union_find(spark, links):
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = union_find([link for link in links if link[0] != link[1]])
    assert found.keys() == expected.keys()
    assert len(set(found.values())) == len(set(expected.values())) == len({(found[n], expected[n]) for n in found})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
