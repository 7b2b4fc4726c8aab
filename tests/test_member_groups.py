"""Groups of linked members equal those of a plain search."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from quarry.plans import loading
from tests.helpers import data_root


def plain_groups(members: set[int], pairs: list[tuple[int, int]]) -> set[tuple[int, int, int]]:
    near = {m: set() for m in members}
    for a, b in pairs:
        if a in near and b in near:
            near[a].add(b)
            near[b].add(a)
    group = {}
    for start in sorted(members):
        front = [] if start in group else [start]
        while front:
            at = front.pop()
            if at not in group:
                group[at] = start
                front += near[at]
    sizes = Counter(group.values())
    return {(m, g, sizes[g]) for m, g in group.items()}


def test_links_through_others_and_unknown_ids(spark):
    members = spark.createDataFrame([(i, "x") for i in (-5, 1, 2, 3, 3, 4, 9)], "c0 int, c1 string")
    pairs = spark.createDataFrame([(3, 2), (2, 1), (2, 3), (4, 4), (9, 7), (7, -5)], "c0 int, c1 int")
    found = [tuple(r) for r in loading.member_groups(members, pairs).collect()]
    assert sorted(found) == [(-5, -5, 1), (1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (9, 9, 1)]
    assert loading.member_groups(members.limit(0), pairs).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_groups_of_loaded_members(spark, folder):
    path = os.path.join(data_root(), folder)
    members = {r["c0"] for r in loading.loaded_table(spark, path, "members").collect()}
    pairs = [(r["c0"], r["c1"]) for r in loading.loaded_table(spark, path, "pairs").collect()]
    found = [tuple(r) for r in loading.member_groups_job(spark, path).collect()]
    assert len(found) == len(members) and set(found) == plain_groups(members, pairs)
