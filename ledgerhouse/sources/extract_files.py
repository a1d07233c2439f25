"""Extract file sources: a directory of text files or a Parquet archive of their lines."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    regexp_substr,
    replace,
    url_decode,
)

from ledgerhouse.functions.times import day_literal
from ledgerhouse.operators.joins import join_lookup, join_lookup_null_safe
from ledgerhouse.schemas import DATE, TXN_EXTRACTS
from ledgerhouse.scratch import checkpoint_to_parquet
from ledgerhouse.sources.inputs import read_table
from ledgerhouse.sources.tables import create_empty_df

# The columns that identify a delivered file.
FILE_KEY_COLUMNS = ["file_name", "file_date"]
DATE_IN_FILE_NAME = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


class ExtractFiles(ABC):
    """Base class for sources of extract files."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one row per file without reading its contents."""

    @abstractmethod
    def lines(self, files: DataFrame | None = None) -> DataFrame:
        """Return ``raw_line`` and ``line_no`` for each line in ``files`` (default: all files)."""


class TextFolder(ExtractFiles):
    """A directory of text files, dated by file name with a fallback to modification time."""

    def __init__(
        self, spark: SparkSession, folder: str, encoding: str = "UTF-8"
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.encoding = encoding

    def files(self) -> DataFrame:
        return self._listing().select(*FILE_KEY_COLUMNS)

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        """Read and number lines, processing the blocks of large files in parallel tasks.

        The paths of ``files`` are collected to the driver, so keep the number of files bounded.
        """
        paths = [self.folder] if files is None else self._paths(files)
        if not paths:
            return create_empty_df(self.spark, TXN_EXTRACTS)

        lines = checkpoint_to_parquet(
            self.spark.read.text(paths).select(
                *_file_key_columns(),
                col("_metadata.file_block_start").alias("block"),
                monotonically_increasing_id().alias("serial"),
                self._decoded(col("value")).alias("raw_line"),
            )
        )
        running_count = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("block")
        )
        block_offsets = (
            lines.groupBy("file_name", "block")
            .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
            .select(
                "file_name",
                "block",
                (running_count - col("last_serial")).alias("shift"),
            )
        )
        return (
            join_lookup(lines, block_offsets, ["file_name", "block"])
            .withColumn("line_no", col("serial") + col("shift"))
            .select(*TXN_EXTRACTS.names)
        )

    def _paths(self, files: DataFrame) -> list[str]:
        # Spark treats paths as glob patterns, so escape the special characters.
        escaped_path = regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0")
        selected_files = self._listing().join(files, FILE_KEY_COLUMNS, "semi")
        return [path for (path,) in selected_files.select(escaped_path).collect()]

    def _listing(self) -> DataFrame:
        listing = self.spark.read.format("binaryFile").load(self.folder)
        return listing.select("path", *_file_key_columns())

    def _decoded(self, text: Column) -> Column:
        if self.encoding.upper() == "UTF-8":
            return make_valid_utf8(text)
        return decode(text.cast("binary"), self.encoding)


class LineArchive(ExtractFiles):
    """A Parquet table of lines from previously delivered files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = read_table(spark, path, TXN_EXTRACTS)

    def files(self) -> DataFrame:
        return self.table.select(*FILE_KEY_COLUMNS).distinct()

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        if files is None:
            return self.table
        min_date, max_date = map(
            day_literal, files.agg(F.min("file_date"), F.max("file_date")).first()
        )
        in_range = self.table.filter(col("file_date").between(min_date, max_date))
        return join_lookup_null_safe(in_range, files, FILE_KEY_COLUMNS, "left_semi")


def open_inbox(spark: SparkSession, path: str) -> ExtractFiles:
    """Return a `LineArchive` if the path ends in ``.parquet``, otherwise a `TextFolder`."""
    is_archive = path.rstrip("/").endswith(".parquet")
    return LineArchive(spark, path) if is_archive else TextFolder(spark, path)


def _file_key_columns() -> list[Column]:
    # Spark reports URI-encoded file names. Escape "+" so it is not decoded as a space.
    name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    date_from_name = regexp_substr(name, lit(DATE_IN_FILE_NAME)).try_cast(DATE)
    modified_date = col("_metadata.file_modification_time").cast(DATE)
    return [
        name.alias("file_name"),
        coalesce(date_from_name, modified_date).alias("file_date"),
    ]
