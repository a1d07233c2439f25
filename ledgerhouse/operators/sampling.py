"""Reproducible random sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ledgerhouse.operators.joins import join_lookup_null_safe
from ledgerhouse.operators.measures import RunningSum
from ledgerhouse.operators.windows import SlicedWindow
from ledgerhouse.scratch import checkpoint_to_parquet

SAMPLE_HASH_BITS = 52
# Only the largest strata are prefiltered before sorting, because the list is sent to every task.
MAX_PREFILTER_STRATA = 256


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` rows from each n-row stratum and add ``stratum_size``.

    Selects the rows with the lowest seeded hash of their unique integer ``key``, so the sample does
    not depend on input order or partitioning. If enough rows fall below a hash threshold to fill a
    stratum's sample, its remaining rows are filtered out before the sort.
    """
    hashed_df = df.withColumn(
        "_draw", shiftrightunsigned(xxhash64(lit(seed), key), 64 - SAMPLE_HASH_BITS)
    )
    below_threshold = col("_draw") < 2 * 2**SAMPLE_HASH_BITS // one_in
    stratum = struct(*strata)
    sample_size = ceil(col("stratum_size") / one_in)

    stratum_counts = hashed_df.groupBy(*strata).agg(
        count("*").alias("stratum_size"), count_if(below_threshold).alias("_low")
    )
    eligible_strata = stratum_counts.filter(col("_low") >= sample_size).orderBy(
        desc("stratum_size")
    )
    prefilter_strata = (
        eligible_strata.limit(MAX_PREFILTER_STRATA).agg(collect_list(stratum)).scalar()
    )
    prefiltered_df = hashed_df.filter(
        below_threshold | ~array_contains(prefilter_strata, stratum)
    )

    candidates = checkpoint_to_parquet(
        join_lookup_null_safe(prefiltered_df, stratum_counts, strata)
    )
    window = SlicedWindow.fit(candidates, strata, ["_draw", key])
    ranked_df = window.apply(candidates, _place=RunningSum(lit(1)))
    return ranked_df.filter(col("_place") <= sample_size).select(
        *df.columns, "stratum_size"
    )
