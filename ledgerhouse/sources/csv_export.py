"""Date-partitioned CSV exports that round-trip losslessly."""

from collections.abc import Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame

from ledgerhouse.sources.tables import DayTable

# RFC 4180 quoting. Spark's defaults trim whitespace, escape with backslashes and truncate
# timestamps to milliseconds. Nulls are written as empty fields and empty strings as "".
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class CsvExport(DayTable):
    """A table exported for downstream consumers as one directory of CSV files per day."""

    file_format = "csv"
    write_options = DIALECT

    def publish(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions in ``df`` and ``days``; empty ones get a header-only file."""
        self._overwrite(df, set(days))

    def read(self, days: Iterable[date] | None = None, **options: str) -> DataFrame:
        """Read the exported rows back with their original values."""
        # Spark reads empty strings as null, so use a unique sentinel to preserve them.
        sentinel = uuid4().hex
        options = {**DIALECT, "multiLine": "true", "mode": "FAILFAST", **options}
        return super().read(days, emptyValue=sentinel, **options).replace(sentinel, "")
