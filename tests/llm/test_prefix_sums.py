"""Tests for prefix sums over groups that span multiple partitions."""

import random

from pyspark.sql.functions import lit

from trisketch.llm.prefix_sums import with_group_sums, with_tie_breaker


def test_tie_breaker_is_independent_of_row_order_within_partition(spark):
    def number_shuffled_rows(seed):
        rows = [(value % 7,) for value in range(200)]
        random.Random(seed).shuffle(rows)
        single_partition_df = spark.createDataFrame(rows, "value long").coalesce(1)
        repartitioned_df = with_tie_breaker(
            single_partition_df, ["value"], "n"
        ).repartitionByRange("value", "n")
        return sorted(repartitioned_df.collect())

    baseline = number_shuffled_rows(0)
    assert (
        baseline == number_shuffled_rows(1) and len({row.n for row in baseline}) == 200
    )


def test_duplicate_rows_get_consecutive_prefix_sums_across_partitions(either):
    input_df = either.range(3000).selectExpr(
        "nullif(id % 3 DIV 2, 0) AS key", "0 AS place"
    )
    result_df = with_group_sums(
        input_df.repartition(5), ["key"], ["place"], lit(2), spread=True
    )
    expected = [
        (key, n, total)
        for key, total in ((None, 4000), (1, 2000))
        for n in range(total)
    ]
    sorted_df = result_df.select("key", "before", "total").orderBy("key", "before")
    assert sorted_df.collect() == expected[::2]
