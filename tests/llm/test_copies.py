"""Test that duplicate rows are numbered consecutively without being shuffled to one partition."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from ledgerhouse.llm.copies import number_duplicates
from tests.llm.corpus import sort_rows
from tests.support import create_df, collect_sorted


def test_duplicates_are_numbered_from_zero_and_spread_across_partitions(spark):
    row_counts = {
        (1, "a"): 1,
        (2, "a"): 2,
        (2, "b"): 1,
        (3, None): 9,
        (None, "a"): 10,
        (4, "c"): 2000,
    }
    df = create_df(spark, list(Counter(row_counts).elements()), "id long, text string")
    numbered = collect_sorted(
        number_duplicates(df, "id").withColumn("task", spark_partition_id())
    )
    expected = [
        (*row, index) for row, count in row_counts.items() for index in range(count)
    ]
    assert [row[:3] for row in numbered] == sort_rows(expected)
    assert max(Counter(partition_id for *_, partition_id in numbered).values()) < 500
