"""Sharding: even counts, gapless slots and whole groups."""

from collections import Counter, defaultdict

import pytest

from tickloom.llm import sharding


@pytest.mark.parametrize("hot", [0, 700])
def test_shards_are_even_and_keep_groups_together(spark, hot):
    rows = [(k, None if k % 7 == 0 else f"own{k}") for k in range(1003)]
    rows += [(2000 + k, f"group{k % 60}") for k in range(240)] + [(5000 + k, "hot") for k in range(hot)]
    rows += [(None, "group1"), (3, "own3"), (3, "own3")]
    got = sharding.balanced_shards(spark.createDataFrame(rows, "id long, link string")).collect()
    assert Counter((r.id, r.link) for r in got) == Counter(rows)
    slots, groups = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        groups[r.link].add(r.shard)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(len(groups[f"group{k}"]) == 1 for k in range(60))
    assert len(groups["hot"]) <= 3


def test_groups_that_a_full_shard_refuses_go_elsewhere(spark):
    rows = [(k, f"group{k % 400}") for k in range(2000)] + [(5000 + k, "hot") for k in range(1000)]
    docs = spark.createDataFrame(rows, "id long, link string").selectExpr("*", "'x' shard", "id _tie", "link _group")
    got = sharding.balanced_shards(docs)
    assert got.columns == ["id", "link", "_tie", "_group", "shard", "slot"]
    groups, counts = defaultdict(set), Counter()
    for r in got.collect():
        assert (r._tie, r._group) == (r.id, r.link)
        groups[r.link].add(r.shard)
        counts[r.shard] += 1
    assert set(counts.values()) == {375} and len(groups["hot"]) == 3
    assert sum(len(g) > 1 for name, g in groups.items() if name != "hot") <= 7  # at most one at each end of a shard


def test_fewer_rows_than_shards(spark):
    got = sharding.balanced_shards(spark.createDataFrame([(1, None), (2, "a"), (3, "a")], "id long, link string"))
    assert sorted(r.slot for r in got.collect()) == [0, 0, 0]
    assert sharding.balanced_shards(spark.createDataFrame([], "id long, link string")).count() == 0
