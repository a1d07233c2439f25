"""Deterministic salting of duplicate rows, so that hash partitioning spreads them across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, explode, least, lit, sequence, sqrt

from ledgerhouse.scratch import checkpoint_to_parquet


def number_duplicates(df: DataFrame, id_column: str) -> DataFrame:
    """Add a ``copy`` column that numbers the rows in each set of exact duplicates from 0.

    A window function would send all duplicates of a row to one task, and a random salt would change
    on every retry. Instead, duplicates are aggregated to a count before the shuffle, then exploded
    in blocks of sqrt(count) rows. This applies only to rows with a duplicate ID, including null;
    for all other rows, only the ID is shuffled.
    """
    first_copy = lit(0).cast("long")
    id_counts = df.groupBy(col(id_column).alias("shared_id")).count()
    duplicate_ids = checkpoint_to_parquet(id_counts.filter("count > 1").drop("count"))
    if duplicate_ids.isEmpty():
        return df.withColumn("copy", first_copy)

    join_condition = col(id_column).eqNullSafe(col("shared_id"))
    start = col("start")
    last_copy = col("copies") - 1
    block_size = ceil(sqrt("copies"))
    copy_numbers = sequence(start, least(start + block_size - 1, last_copy))
    # Blocks are small until they are exploded, so AQE must not coalesce their partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered_duplicates = (
        df.join(duplicate_ids, join_condition, "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("start", explode(sequence(first_copy, last_copy, block_size)))
        .repartition(num_partitions)
        .select(*df.columns, explode(copy_numbers).alias("copy"))
    )
    unique_rows = df.join(duplicate_ids, join_condition, "left_anti")
    return unique_rows.withColumn("copy", first_copy).union(numbered_duplicates)
