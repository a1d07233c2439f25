"""Detect hot keys that are too large for one task and split their rows into evenly sized slices."""

from bisect import bisect
from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import pairwise
from math import inf, nextafter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    unix_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DecimalType, IntegralType, TimestampType

from ledgerhouse.functions.times import epoch_micros
from ledgerhouse.schemas import DATE, TIME

MIN_HOT_ROWS_SETTING = "spark.ledgerhouse.minHotKeyRows"
MIN_HOT_ROWS = 50_000
# Many small slices spread more evenly over the tasks than a few large ones.
SLICES_PER_TASK = 64
# Bounds the number of sampled rows, split points and slice summaries regardless of input size.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 10

# Sorts before every non-null value, matching nulls-first ordering.
_NULL_SENTINEL = -1e300

# The hash of a hot key, followed by the order column values at which one of its slices starts.
SplitPoint = tuple[int | Decimal | None, ...]


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key to a value that fits a double exactly. A collision only slices an extra key."""
    return shiftright(xxhash64(*keys), 12)


def as_number(df: DataFrame, name: str) -> Column:
    """Convert an order column to a number: timestamps to microseconds, dates to days."""
    data_type = df.schema[name].dataType
    if data_type == TIME:
        return epoch_micros(col(name))
    if isinstance(data_type, TimestampType):
        return unix_micros(name)
    if data_type == DATE:
        return unix_date(name)
    if isinstance(data_type, BooleanType | IntegralType | DecimalType):
        return col(name)
    raise TypeError(
        f"cannot slice by {name}: it is not a time, date, flag or exact number"
    )


def find_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[SplitPoint, ...]:
    """Count and sample ``df`` to find split points for keys with more rows than an average task."""
    sort_key = struct(*(as_number(df, name).alias(name) for name in order_by))
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    min_hot_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    row_count = df.count()
    if row_count < min_hot_rows:
        return ()
    hot_key_threshold = max(
        min_hot_rows, row_count / min(num_partitions, MAX_SLICES / 2)
    )
    rows_per_slice = max(2, hot_key_threshold / SLICES_PER_TASK, row_count / MAX_SLICES)
    step = int(min(SAMPLES_PER_SLICE, rows_per_slice))
    fraction = step / rows_per_slice

    split_points = (
        df.select(*keys, *order_by)
        .sample(fraction, seed=0)
        .groupBy(key_hash(keys).alias("key"))
        .agg(sort_array(collect_list(sort_key)).alias("sample"))
        .filter(size("sample") >= hot_key_threshold * fraction)
        .select(
            "key", inline(F.filter("sample", lambda _, index: index % step == step - 1))
        )
    )
    return tuple(map(tuple, split_points.collect()))


def assign_slice_ids(
    df: DataFrame,
    sort_key: Sequence[Column],
    split_points: Sequence[SplitPoint],
    output_col: str,
) -> DataFrame:
    """Add a slice ID column: the number of split points at or before each row's ``sort_key``.

    `Bucketizer` is Spark's only binary search, and it takes a single double. The first field of
    the sort key usually distinguishes all split points. If not, the key encoded so far and the
    next field are replaced by their ranks among the split points, which become the high and low
    digits of a new encoded key.
    """
    fields = [coalesce(field.cast("double"), lit(_NULL_SENTINEL)) for field in sort_key]
    split_fields = list(zip(*split_points))
    encoded_df, encoded_splits = df.withColumn(output_col, fields[0]), _to_doubles(
        split_fields[0]
    )
    for field, (prev_values, values) in zip(fields[1:], pairwise(split_fields)):
        # A later field may only break exact ties, not ties caused by floating-point rounding.
        if len(set(encoded_splits)) == len(split_points) or not all(
            map(_is_exact_as_double, prev_values)
        ):
            break
        high_edges, low_edges = _edges_around_values(
            encoded_splits
        ), _edges_around_values(_to_doubles(values))
        base = len(low_edges) + 1
        encoded_df = _bucketize(
            encoded_df.withColumn("_part", field),
            {output_col: high_edges, "_part": low_edges},
        )
        encoded_df = encoded_df.withColumn(
            output_col, col(output_col) * base + col("_part")
        )
        encoded_splits = [
            bisect(high_edges, n) * base + bisect(low_edges, v)
            for n, v in zip(encoded_splits, _to_doubles(values))
        ]
    encoded_df = _bucketize(encoded_df, {output_col: sorted(set(encoded_splits))})
    return encoded_df.select(*df.columns, col(output_col).cast("int"))


def _to_doubles(values: Sequence[int | Decimal | None]) -> list[float]:
    return [_NULL_SENTINEL if value is None else float(value) for value in values]


def _edges_around_values(values: Sequence[float]) -> list[float]:
    """Return edges that give each value, and each gap between values, its own bucket."""
    return sorted({edge for value in values for edge in (value, nextafter(value, inf))})


def _is_exact_as_double(value: int | Decimal | None) -> bool:
    """Check that no other value of the same type converts to the same double."""
    if isinstance(value, Decimal):
        return len(value.as_tuple().digits) <= 15
    return value is None or abs(value) < 2**53


def _bucketize(df: DataFrame, edges: Mapping[str, list[float]]) -> DataFrame:
    """Replace each named column with its bucket index: the count of edges at or below its value."""
    output_to_input = {f"_rank{name}": name for name in edges}
    bucketizer = Bucketizer(
        splitsArray=[[-inf, *inner_edges, inf] for inner_edges in edges.values()],
        inputCols=list(edges),
        outputCols=list(output_to_input),
    )
    return bucketizer.transform(df).drop(*edges).withColumnsRenamed(output_to_input)
