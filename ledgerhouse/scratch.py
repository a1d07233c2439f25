"""Scratch directories on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.files import ManagedDirectory, compressed_writer
from ledgerhouse.session import is_local_session

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Only local sessions may leave it unset; they fall back to the system temporary directory.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_session(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is removed when the enclosing `scratch_scope` or application exits."""
    directory = ManagedDirectory(spark, get_checkpoint_root(spark), "ledgerhouse")
    directory.remove_on_exit()
    if (scope := _scope.get()) is not None:
        scope.append(directory)
    return directory.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch directories created inside the block on exit.

    Wrap work whose results are persisted elsewhere so that a long-running application does not
    accumulate intermediate files.
    """
    directories: list[ManagedDirectory] = []
    token = _scope.set(directories)
    try:
        yield
    finally:
        _scope.reset(token)
        for directory in directories:
            directory.remove()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage.

    Unlike `DataFrame.checkpoint`, this writes Parquet, so later reads can prune columns and the
    planner has accurate size statistics when choosing a join strategy.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    compressed_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
