"""Validate that every input file has the columns a job requires.

Spark fills a column missing from a file with nulls, which produces a plausible but wrong report. Schema
merging does not detect this either, as long as at least one file has the column.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    lit,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from footfall.sinks.files import Location

# Above this many files, Parquet footers are read on the executors instead of the driver.
SMALL_SCAN_MAX_FILES = 64

# Sentinel values that a stream reads in place of a missing column. They never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    LongType(): "-7046029254386353131L",
    StringType(): "'absent-0f6b1c0e8a7d4e59'",
    TimestampNTZType(): "TIMESTAMP_NTZ '1601-02-03 04:05:06.708091'",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its schema."""


def require_columns(
    present: Sequence[str], required: Sequence[str], description: str
) -> None:
    """Raise :class:`MissingColumnsError` if any required column is missing."""
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{description} lacks required columns: {', '.join(missing)}"
        )


def require_columns_in_files(df: DataFrame, path: str, required: Sequence[str]) -> None:
    """Check that every Parquet file behind ``df`` has each required column in its footer or partition path."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    # An empty partitioned table has no data files, but it does have a _SUCCESS marker.
    if not len(files) and not (Location(spark, path) / "_SUCCESS").exists():
        raise FileNotFoundError(f"{path} holds no Parquet file")
    for file in (
        files
        if len(files) <= SMALL_SCAN_MAX_FILES
        else _find_unverified_files(spark, path, required)
    ):
        partition_columns = [name for name in required if f"/{name}=" in unquote(file)]
        require_columns(
            [*_read_footer_columns(spark, file), *partition_columns], required, file
        )


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a streaming read schema for use with :func:`fail_on_missing_columns`.

    Each column gets a sentinel default, which Spark applies only when a file is missing that column.
    """
    read_schema = StructType()
    for field in schema:
        widened_type = (
            LongType() if isinstance(field.dataType, IntegralType) else field.dataType
        )
        read_schema.add(
            field.name,
            widened_type,
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[widened_type]},
        )
    return read_schema


def fail_on_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to the declared schema, failing the batch if any row comes from a file with a missing column."""
    missing_flags = {
        field.name: col(field.name).eqNullSafe(
            expr(_MISSING_COLUMN_SENTINELS[field.dataType])
        )
        for field in df.schema
    }
    missing_names = concat_ws(
        ", ", *[when(is_missing, name) for name, is_missing in missing_flags.items()]
    )
    message = concat(
        df.metadataColumn("_metadata")["file_path"],
        lit(" lacks required columns: "),
        missing_names,
    )
    validated_df = df.filter(
        assert_true(~greatest(lit(False), *missing_flags.values()), message).isNull()
    )
    return validated_df.select(
        *[col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )


def _find_unverified_files(
    spark: SparkSession, path: str, required: Sequence[str]
) -> Iterator[str]:
    """Check footers on the executors and return the files that lack a column or that PyArrow cannot read."""

    def is_unverified(file: str) -> bool:
        try:
            file_columns = pq.read_schema(file.replace("s3a:", "s3:", 1)).names
        except (OSError, pa.ArrowException):
            return True
        return not all(
            name in file_columns or f"/{name}=" in unquote(file) for name in required
        )

    def filter_unverified(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(map(is_unverified, batch[0].to_pylist()), pa.bool_())
            )

    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path"
    )
    return (
        file
        for (file,) in files_df.mapInArrow(filter_unverified, "file_path string")
        .hint("rebalance")
        .toLocalIterator()
    )


def _read_footer_columns(spark: SparkSession, file: str) -> list[str]:
    context = spark.sparkContext
    jvm_class = partial(getattr, context._jvm)
    path = jvm_class("org.apache.hadoop.fs.Path")(jvm_class("java.net.URI")(file))
    footer = jvm_class("org.apache.parquet.hadoop.ParquetFileReader").readFooter(
        context._jsc.hadoopConfiguration(), path
    )
    return [
        field.getName()
        for field in footer.getFileMetaData().getSchema().getFields().toArray()
    ]
