"""Apply a user-defined calculation to each group, regardless of group size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerhouse.operators.joins import join_lookup_null_safe
from ledgerhouse.operators.statistics import exact_quantiles
from ledgerhouse.scratch import checkpoint_to_parquet


class GroupContext:
    """Provides group-level statistics to a per-group calculation.

    Each statistic is returned as a column that later calls can reference. It is computed for all
    groups at once, by partial aggregation or in slices, and joined back, so no task holds an
    entire group.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows = checkpoint_to_parquet(rows)
        self._keys = list(keys)
        self._figures: DataFrame | None = None

    def aggregate(self, *aggregates: Column) -> list[Column]:
        """Compute Spark aggregates per group and return a column referencing each result."""
        existing_cols = self._known()
        named_aggs = {
            f"_figure_{i}": expr
            for i, expr in enumerate(aggregates, len(existing_cols))
        }
        stats = (
            self.rows()
            .groupBy(*existing_cols)
            .agg(*(expr.alias(name) for name, expr in named_aggs.items()))
        )
        self._figures = checkpoint_to_parquet(stats)
        return [col(name) for name in named_aggs]

    def quantile(self, value: Column, probability: float) -> Column:
        """Compute the exact, interpolated quantile of each group's non-null values."""
        existing_cols = self._known()
        name = f"_figure_{len(existing_cols)}"
        rows = self.rows().withColumn("_value", value)
        stats = exact_quantiles(rows, self._keys, "_value", {name: probability})
        if self._figures is not None:
            stats = join_lookup_null_safe(self._figures, stats, self._keys)
        self._figures = checkpoint_to_parquet(stats)
        return col(name)

    def rows(self) -> DataFrame:
        """Return all rows joined with the group statistics computed so far."""
        if self._figures is None:
            return self._rows
        return join_lookup_null_safe(self._rows, self._figures, self._keys)

    def _known(self) -> list[str]:
        return self._keys if self._figures is None else self._figures.columns


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[GroupContext], Mapping[str, Column]],
    schema: StructType | str,
) -> DataFrame:
    """Apply a single-group calculation to every group, treating null as a regular key value.

    ``func`` returns a mapping of names to new columns. The result has one row per input row, with
    the new and existing columns listed in ``schema``, cast to its types.
    """
    context = GroupContext(df, keys)
    new_cols = dict(func(context))
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        context.rows()
        .withColumns(new_cols)
        .select(*(col(f.name).cast(f.dataType) for f in fields))
    )
