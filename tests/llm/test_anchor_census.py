"""Test that per-shard anchor results are independent of the aggregation tree's depth."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import collect_row_counts
from trisketch.llm.anchor_census import AnchorCounter


@pytest.mark.parametrize("fan_in", [3, 512])
def test_shared_anchors_match_reference_counts(spark, fan_in):
    rng = random.Random(0)
    anchors = [(shard, rng.randrange(400)) for shard in range(1, 20) for _ in range(40)]
    anchors += [(shard, -1) for shard in range(20)] + [(7, -2)] * 9
    anchors_df = spark.createDataFrame(anchors, "shard long, key long")
    packets = AnchorCounter(20, 3, fan_in).shared(
        anchors_df, lambda shard: shard["key"].to_numpy()
    )
    key_counts, shard_counts = (
        Counter(key for _, key in pairs) for pairs in (anchors, set(anchors))
    )
    expected = [
        (shard, key, key_counts[key] > 3)
        for shard, key in set(anchors)
        if shard_counts[key] > 1
    ]
    actual_df = packets.selectExpr("destination", "inline(arrays_zip(key, crowded))")
    assert collect_row_counts(actual_df) == Counter(expected)
