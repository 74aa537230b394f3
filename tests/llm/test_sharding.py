"""Hash tree: balance by weight, movement confined to what changed, gapless slots."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeload.llm.sharding import Shard, layout, place, shard_of


def shards_of(spark, keys, shards):
    rows = keys.select("key", shard_of(F.col("key"), shards).alias("shard"))
    return {r.key: r.shard for r in rows.collect()}


def test_a_further_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20000).withColumnRenamed("id", "key")
    for n in (8, 9, 12):
        before, after = (shards_of(spark, keys, layout(k)) for k in (n, n + 1))
        moved = [k for k in before if before[k] != after[k]]
        assert {after[k] for k in moved} == {n}
        assert abs(len(moved) / len(before) - 1 / (n + 1)) < 0.02
        assert max(abs(c / len(before) - 1 / n) for c in Counter(before.values()).values()) < 0.02


def test_weights_rule_shares_and_a_change_stays_in_its_subtree(spark):
    keys = spark.range(20000).withColumnRenamed("id", "key")
    shards = [Shard("a", "r0", 0, 3), Shard("a", "r0", 1, 1), Shard("a", "r1", 2, 2), Shard("b", "r0", 3, 2), Shard("b", "r0", 4, 0)]
    before = shards_of(spark, keys, shards)
    shares = Counter(before.values())
    assert abs(shares[0] / 20000 - 3 / 8) < 0.02 and abs(shares[3] / 20000 - 2 / 8) < 0.02 and 4 not in shares
    # Weight moved inside rack r0 of region a: no other rack or region changes.
    after = shards_of(spark, keys, [Shard("a", "r0", 0, 1), Shard("a", "r0", 1, 3), *shards[2:]])
    assert {before[k] for k in before if before[k] != after[k]} == {0}
    with pytest.raises(ValueError):
        shard_of(F.col("key"), [Shard("a", "r", 0, 0)])


def test_slots_are_gapless_and_reruns_agree(spark):
    # Null and repeated keys, repeated rows and a column named like a helper.
    data = [(None, "x"), (None, "x"), (7, "a"), (7, "b"), (7, "b"), *[(i, "t") for i in range(500)]]
    rows = spark.createDataFrame(data, "key long, note string")
    runs = [place(rows.repartition(n), "key", layout(8), layout(9)).collect() for n in (1, 5)]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1])) and len(runs[0]) == len(data)
    slots = defaultdict(list)
    for r in runs[0]:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert place(rows.limit(0), "key", layout(8)).count() == 0
