"""Replay archived tables through a streaming job to backfill its output or test a change."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerhouse.operators.increments import incremental_extract
from ledgerhouse.streaming.inbox import MAX_BATCH_BYTES, Inbox, drain


class Replay:
    """Replays archived rows, unchanged and in arrival order, through a job's inboxes.

    Files within a part are unordered. With ``in_order``, each part is therefore processed as a
    single micro-batch, and the number of parts determines the batch size.
    """

    def __init__(self, base_dir: str, parts: int, in_order: bool = False) -> None:
        self.folder = base_dir
        self.parts = parts
        self._max_batch_bytes = None if in_order else MAX_BATCH_BYTES
        self._feeds: list[tuple[Inbox, list[DataFrame]]] = []

    def stream(self, archive_df: DataFrame, arrival: str = "received_at") -> DataFrame:
        """Register an archive and return the stream on which `run` will replay it."""
        path = f"{self.folder}/inbox-{len(self._feeds)}"
        inbox = Inbox(
            archive_df.sparkSession, path, archive_df.schema, self._max_batch_bytes
        )
        self._feeds.append((inbox, self.split(archive_df, arrival)))
        return inbox.stream()

    def split(self, archive_df: DataFrame, arrival: str) -> list[DataFrame]:
        """Split an archive into equal intervals of arrival time."""
        min_ts, max_ts = archive_df.agg(F.min(arrival), F.max(arrival)).first()
        split_points = [
            min_ts and min_ts + (max_ts - min_ts) * n / self.parts
            for n in range(1, self.parts)
        ]
        bounds = pairwise([None, *split_points, None])
        return [
            incremental_extract(archive_df, arrival, lower, upper)
            for lower, upper in bounds
        ]

    def run(self, writer: DataStreamWriter) -> None:
        """Write one part of every archive at a time, draining the inboxes after each."""
        for part_index in range(self.parts):
            for inbox, parts in self._feeds:
                inbox.deliver(parts[part_index])
            drain(writer, f"{self.folder}/checkpoint")
