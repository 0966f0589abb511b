"""Helpers for directories and small JSON records on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from footfall.session import run_concurrently


def column_named(name: str) -> Column:
    """Return a column reference with the name quoted, so that dots are not parsed as nested fields."""
    return col("`" + name.replace("`", "``") + "`")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


@dataclass(frozen=True)
class Location:
    """A file or directory path that may not exist yet. ``location / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self.hadoop_path()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self.hadoop_path()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size_in_bytes(self) -> int:
        """Return the total size of this file or directory tree."""
        file_system, path = self.hadoop_path()
        return file_system.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        file_system, path = self.hadoop_path()
        file_system.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not exist yet."""
        file_system, path = self.hadoop_path()
        _, target_path = target.hadoop_path()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not exist yet."""
        file_system, path = self.hadoop_path()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Atomically write a JSON file to this directory. Never overwrites an existing file."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_bytes(json.dumps(record).encode())
        temp_file.move_to(self / name)

    def read_record(self, name: str) -> dict[str, Any]:
        """Read and parse a JSON file in this directory."""
        file_system, path = (self / name).hadoop_path()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read_table(self, schema: StructType) -> DataFrame:
        """Read the Parquet table at this path, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(*map(column_named, schema.names))
        )

    def write_table(
        self, df: DataFrame, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Overwrite the Parquet table at this path, even if ``df`` is empty, and read it back."""
        df.write.option("partitionOverwriteMode", "static").parquet(
            self.path, "overwrite", partition_by
        )
        return self.read_table(df.schema)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        file_system, path = self.hadoop_path()
        return file_system.makeQualified(path).toUri().toString()

    def hadoop_path(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        context = self.spark.sparkContext
        path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path


def write_tables(
    tables: Mapping[Location, DataFrame], partition_by: list[str] | None = None
) -> list[DataFrame]:
    """Write several tables concurrently and read them back."""

    def write(location: Location) -> DataFrame:
        return location.write_table(tables[location], partition_by)

    return run_concurrently(next(iter(tables)).spark, write, tables)


def find_last_consecutive(exists: Callable[[int], bool]) -> int:
    """Return the last number of a gapless sequence from 1, or 0 if empty. Uses O(log n) probes and no listing."""
    upper_bound = 1
    while exists(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda number: not exists(number),
        )
        - 1
    )


@dataclass(frozen=True)
class Journal:
    """An append-only log of numbered JSON records in a directory. The latest record is the current state."""

    folder: Location

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the journal is empty."""
        return find_last_consecutive(
            lambda number: (self.folder / self._name(number)).exists()
        )

    def last(self) -> dict[str, Any]:
        """Return the latest record, or an empty dict if the journal is empty."""
        number = self.last_number()
        return self.folder.read_record(self._name(number)) if number else {}

    def append(self, record: dict[str, Any]) -> int:
        """Append a record and return its 1-based sequence number."""
        number = self.last_number() + 1
        self.folder.write_record(self._name(number), record)
        return number

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
