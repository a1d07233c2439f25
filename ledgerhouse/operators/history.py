"""Slowly changing dimensions built from a change log."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from ledgerhouse.functions.keys import surrogate_key
from ledgerhouse.operators.dedup import dedup_latest
from ledgerhouse.operators.joins import join_lookup_null_safe, anti_join
from ledgerhouse.operators.measures import Lag, Lead
from ledgerhouse.operators.windows import SlicedWindow


@dataclass(frozen=True)
class ChangeLog:
    """Column configuration for a change log. ``op`` is D for a delete; other values are upserts."""

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    version_key: str
    time: str = "changed_at"
    sequence: str = "seq"

    def window(self, changes: DataFrame) -> SlicedWindow:
        """Return a window partitioned by key and ordered by change time."""
        return SlicedWindow.fit(changes, self.keys, [self.time])


def is_delete() -> Column:
    """Return whether a change is a delete."""
    return col("op") == "D"


def scd1_merge(state: DataFrame, changes: DataFrame, spec: ChangeLog) -> DataFrame:
    """Merge a batch into the state, keeping the latest change per key.

    Deletes are retained as tombstones so that an older, late-arriving update cannot restore a
    deleted key. Filter them out with `is_delete` to get the dimension itself.
    """
    combined = state.unionByName(changes.select(*state.columns))
    return dedup_latest(combined, spec.keys, [spec.time, spec.sequence])


def scd2_build(
    changes: DataFrame, spec: ChangeLog, window: SlicedWindow | None = None
) -> DataFrame:
    """Build SCD Type 2 versions, valid over ``[valid_from, valid_to)``, from a change log.

    Timestamp ties are resolved by the highest sequence number, no-op updates are ignored, and a
    delete closes the current version and leaves a gap.
    """
    window = window or spec.window(changes)
    state = when(~is_delete(), struct(*spec.tracked))
    states = changes.groupBy(*spec.keys, spec.time).agg(
        max_by(state, spec.sequence).alias("_state")
    )
    transitions = window.apply(states, _before=Lag("_state"))
    transitions = transitions.filter(~col("_state").eqNullSafe(col("_before"))).drop(
        "_before"
    )
    return (
        window.apply(transitions, valid_to=Lead(spec.time))
        .filter(col("_state").isNotNull())
        .select(
            surrogate_key(*spec.keys, spec.time).alias(spec.version_key),
            *spec.keys,
            "_state.*",
            col(spec.time).alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def scd2_merge(
    history: DataFrame, all_changes: DataFrame, batch: DataFrame, spec: ChangeLog
) -> DataFrame:
    """Merge a batch, including backdated changes, with the same result as a full rebuild.

    Only keys in the batch are rebuilt, starting from its earliest change. Versions that ended and
    changes that were logged before that time may be omitted from the inputs.

    ``all_changes`` is the retained change log, including the batch. ``history`` alone is not
    enough: it omits no-op updates, which a late-arriving change can turn into real changes.
    """
    # Collect the timestamp as a string to avoid conversion through the driver's time zone.
    if (earliest := batch.agg(F.min(spec.time).cast("string")).first()[0]) is None:
        return history
    replay_start = lit(earliest).cast(batch.schema[spec.time].dataType)
    in_replay_range = col("valid_to").isNull() | (col("valid_to") >= replay_start)

    # Use the version active just before the replay start in place of all earlier changes.
    initial_state = history.filter(
        in_replay_range & (col("valid_from") < replay_start)
    ).withColumns({spec.time: col("valid_from"), spec.sequence: lit(0), "op": lit("U")})
    columns = [*spec.keys, *spec.tracked, spec.time, spec.sequence, "op"]
    recent = all_changes.filter(col(spec.time) >= replay_start).select(*columns)
    batch_keys = batch.select(*spec.keys).distinct()
    replay_changes = join_lookup_null_safe(
        recent.union(initial_state.select(*columns)), batch_keys, spec.keys, "left_semi"
    )
    return (
        history.filter(~in_replay_range)
        .unionByName(anti_join(history.filter(in_replay_range), batch, *spec.keys))
        .unionByName(scd2_build(replay_changes, spec, spec.window(recent)))
    )
