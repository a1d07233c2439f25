"""Hadoop file system utilities for operations that Spark's readers and writers don't provide."""

import json
from contextlib import closing
from functools import lru_cache
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

ROW_GROUP_BYTES = 16 << 20


def compressed_writer(df: DataFrame, file_format: str = "parquet") -> DataFrameWriter:
    """Return a writer tuned for Parquet compression; other formats use Spark's defaults.

    Zstandard halves the size of hex keys, which Snappy cannot compress, and matches dictionary
    encoding on numbers. String columns stay dictionary-encoded, with a dictionary page large
    enough for all the keys in a row group.
    """
    if file_format != "parquet":
        return df.write
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    options = {
        "parquet.compression.codec.zstd.level": 1,
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.dictionary.page.size": ROW_GROUP_BYTES,
        "parquet.enable.dictionary": False,
        **{f"parquet.enable.dictionary#{name}": True for name in string_cols},
    }
    return df.write.options(compression="zstd", **options)


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[Any, Any]:
    """Return Hadoop's Path class and configuration, cached to avoid repeated JVM calls."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


@lru_cache(maxsize=1)
def _get_java_array_helpers(context: SparkContext) -> tuple[Any, Any]:
    """Return the Java methods that convert file statuses to paths and an array to a string."""
    apache = context._jvm.org.apache
    return (
        apache.hadoop.fs.FileUtil.stat2Paths,
        apache.commons.lang3.ArrayUtils.toString,
    )


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for a path string."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or ``[]`` if it is missing."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one string, "{scheme:/a,scheme:/b}", to avoid JVM calls for each entry.
    to_paths, to_string = _get_java_array_helpers(spark.sparkContext)
    scheme, _, paths = to_string(to_paths(fs.listStatus(hadoop_path)))[1:-1].partition(
        "/"
    )
    return sorted(
        path.rpartition("/")[2] for path in paths.split(f",{scheme}/") if path
    )


def find_part_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of one part file in a directory, or None if there are none."""
    names = list_directory(spark, directory)
    return next(
        (f"{directory}/{name}" for name in names if name.startswith("part-")), None
    )


def part_file_sizes(spark: SparkSession, directory: str) -> list[int]:
    """Return the size in bytes of each part file in a directory."""
    fs, hadoop_path = _resolve_path(spark, directory)
    entries = fs.listStatus(hadoop_path)
    return [
        entry.getLen()
        for entry in entries
        if entry.getPath().getName().startswith("part-")
    ]


def listing_digest(spark: SparkSession, directory: str) -> str:
    """Return a hash of the entry names in a directory.

    Spark generates new file names on every write, so the hash changes whenever the data does.
    """
    return sha256("/".join(list_directory(spark, directory)).encode()).hexdigest()[:24]


def partition_values(
    spark: SparkSession, table_dir: str, partition_col: str
) -> list[str]:
    """Return the partition values from a table's ``column=value`` subdirectories."""
    prefix = f"{partition_col}="
    names = list_directory(spark, table_dir)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


class JsonMetadataStore:
    """A directory of small, immutable JSON files, each written atomically."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self.spark = spark
        self.folder = directory

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, f"{self.folder}/{name}.json")

    def names(self) -> list[str]:
        """Return the names of all metadata entries."""
        file_names = list_directory(self.spark, self.folder)
        return [
            name.removesuffix(".json") for name in file_names if name.endswith(".json")
        ]

    def add(self, name: str, content: Any = None) -> None:
        """Write a metadata entry unless one with that name already exists."""
        if name in self:
            return
        fs, target_path = _resolve_path(self.spark, f"{self.folder}/{name}.json")
        _, temp_path = _resolve_path(self.spark, f"{self.folder}/.{name}.{uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(content).encode())
        if not fs.rename(temp_path, target_path):
            raise OSError(f"could not write the note {name} in {self.folder}")

    def read(self, name: str) -> Any:
        """Read and deserialize a metadata entry."""
        fs, hadoop_path = _resolve_path(self.spark, f"{self.folder}/{name}.json")
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))


class ManagedDirectory:
    """A new, uniquely named directory. The library only deletes directories created this way."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent_dir.rstrip('/')}/{self.name}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._file_system.deleteOnExit(self._location)
