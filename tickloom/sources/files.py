"""File utilities for table storage on any file system that Spark can write to."""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Iterable
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
ROW_GROUP_BYTES = (
    8 * 2**20
)  # files can be split across tasks only at row group boundaries


def file_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that commits only its own files.

    Hadoop stages completed task output under the job's attempt ID, which is always 0 in Spark. Without a
    unique ID, an append would also commit orphaned files left in the same directory by a killed job.
    """
    return df.write.option(ATTEMPT_ID_KEY, 1 + secrets.randbits(30))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a :func:`file_writer` with dictionary encoding disabled for high-cardinality ``id`` and double columns."""
    high_cardinality_columns = [
        name for name, dtype in df.dtypes if dtype == "double" or name == "id"
    ]
    return file_writer(df).options(
        **{
            f"parquet.enable.dictionary#{name}": "false"
            for name in high_cardinality_columns
        }
    )


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a :func:`parquet_writer` tuned for time series. Parquet v2 pages delta-encode IDs and timestamps."""
    options = {
        "compression": "zstd",
        "parquet.writer.version": "v2",
        "parquet.block.size": ROW_GROUP_BYTES,
    }
    return parquet_writer(df).options(**options)


class SharedPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location.rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def __str__(self) -> str:
        return self._location

    def qualified(self) -> str:
        """Return the fully qualified URI, including the file system scheme and absolute path."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        """Create an empty file and its parent directories if the file does not exist."""
        self._system.createNewFile(self._path)

    def write_lines(self, lines: Iterable[str]) -> None:
        """Create a small text file. Fails if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write("".join(f"{line}\n" for line in lines).encode())

    def read_lines(self) -> list[str]:
        """Read all lines of a small text file."""
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode().splitlines()

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self._spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            self._location
        )

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(
            self._spark.sparkContext._jsc.hadoopConfiguration()
        )


class WorkFolder(SharedPath):
    """A unique directory named ``<label>@<uuid>``. It holds no unrelated data, so it is the only path ever deleted."""

    def __init__(self, parent: SharedPath, label: str) -> None:
        super().__init__(parent._spark, f"{parent}/{label}@{uuid.uuid4().hex}")

    @staticmethod
    def label_of(name: str) -> str:
        """Extract the label from a ``<label>@<uuid>`` directory name."""
        return name.rpartition("@")[0]

    def move_into(self, parent: SharedPath) -> None:
        """Move this directory under ``parent``, publishing all of its files in a single rename."""
        target = parent / self._path.getName()
        if not (
            self._system.mkdirs(parent._path)
            and self._system.rename(self._path, target._path)
        ):
            raise OSError(f"could not move {self} into {parent}")

    def discard(self) -> None:
        """Recursively delete this directory."""
        self._system.delete(self._path, True)
