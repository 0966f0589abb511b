"""The input tables and their declared schemas."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from footfall.sinks.files import Location
from footfall.sources.columns import (
    fail_on_missing_columns,
    with_sentinel_defaults,
    require_columns,
    require_columns_in_files,
)

# Large inputs should be partitioned by the date of ``time``, ``received_at`` or both, using these column names.
# This enables partition pruning in jobs that read only recent days or new arrivals.
DATE_PARTITION_COLUMNS = ("event_date", "received_date")

# In a path, this prefix marks the name of a table or view in the session catalog. In a data directory,
# it marks a database name, which may be empty to use the current database.
TABLE_PREFIX = "table:"


@dataclass(frozen=True)
class InputTable:
    """An input backed by a Parquet file, a directory of Parquet files or a catalog table."""

    name: str
    schema: StructType

    def narrowed(self, *columns: str) -> "InputTable":
        """Return a projection of this table that reads and requires only the given columns."""
        return InputTable(
            self.name, StructType([self.schema[name] for name in columns])
        )

    def path_in(self, data_dir: str) -> str:
        """Return the table's path or catalog reference within ``data_dir``."""
        if data_dir.startswith(TABLE_PREFIX):
            return (
                data_dir + self.name
                if data_dir == TABLE_PREFIX
                else f"{data_dir}.{self.name}"
            )
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the declared columns, regardless of their stored order, plus any ``DATE_PARTITION_COLUMNS``.

        Fails fast if the table or any of its files is missing a declared column.
        """
        if path.startswith(TABLE_PREFIX):
            df = spark.table(path.removeprefix(TABLE_PREFIX))
            require_columns(df.columns, self.schema.names, path)
            df = df.withColumns(
                {
                    field.name: col(field.name).cast(field.dataType)
                    for field in self.schema
                }
            )
        else:
            df = spark.read.schema(self.schema).parquet(path)
            require_columns_in_files(df, path, self.schema.names)
        columns = [
            *self.schema.names,
            *(name for name in DATE_PARTITION_COLUMNS if name in df.columns),
        ]
        return df if df.columns == columns else df.select(*columns)

    def read_in(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``, the directory that holds all inputs."""
        return self.read(spark, self.path_in(data_dir))

    def size_in(self, spark: SparkSession, data_dir: str) -> int:
        """Return the table's size in bytes. Catalog tables are estimated at 8 bytes per value."""
        if data_dir.startswith(TABLE_PREFIX):
            return 8 * len(self.schema) * self.read_in(spark, data_dir).count()
        return Location(spark, self.path_in(data_dir)).size_in_bytes()

    @contextmanager
    def named(self, spark: SparkSession, data_dir: str) -> Iterator[str]:
        """Register the table as a temporary view and yield a reference to it that :meth:`read` accepts."""
        view_name = f"{self.name}_{uuid.uuid4().hex}"
        self.read_in(spark, data_dir).createTempView(view_name)
        try:
            yield TABLE_PREFIX + view_name
        finally:
            spark.catalog.dropTempView(view_name)

    def read_stream(self, spark: SparkSession, path: str, **options: str) -> DataFrame:
        """Stream files recursively from ``path``, passing ``options`` to the file source.

        A file missing a declared column fails the query before its micro-batch is written.
        """
        reader = spark.readStream.schema(with_sentinel_defaults(self.schema)).options(
            recursiveFileLookup="true", **options
        )
        return fail_on_missing_columns(reader.parquet(path), self.schema)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID = LongType()
_CODE = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()

# There is no user table: the user's profile as of the event time is denormalized into every log row.
_SHARED_COLUMN_TYPES = dict(
    user_id=_ID,
    time=_TIME,
    source=_TEXT,
    gender=_CODE,
    age=_CODE,
    os=_TEXT,
    country=_TEXT,
    city=_TEXT,
)
SHARED_COLUMNS = list(_SHARED_COLUMN_TYPES)

FEED_ACTIONS = InputTable(
    "feed_actions",
    _build_schema(**_SHARED_COLUMN_TYPES, post_id=_ID, action=_TEXT, received_at=_TIME),
)
MESSAGE_ACTIONS = InputTable(
    "message_actions",
    _build_schema(**_SHARED_COLUMN_TYPES, receiver_id=_ID, received_at=_TIME),
)
FEED_POSTS = InputTable(
    "feed_posts",
    _build_schema(post_id=_ID, author_id=_ID, published_at=_TIME, topic=_TEXT),
)
LANDING_LINES = InputTable(
    "landing_lines",
    _build_schema(line_id=_ID, service=_TEXT, received_at=_TIME, payload=_TEXT),
)
REPORT_RUNS = InputTable(
    "report_runs",
    _build_schema(
        run_id=_ID,
        report_date=DateType(),
        attempt=_CODE,
        started_at=_TIME,
        outcome=_TEXT,
    ),
)

# Client-reported event fields across both services.
EVENT_FIELDS = _build_schema(
    **_SHARED_COLUMN_TYPES, post_id=_ID, action=_TEXT, receiver_id=_ID
)

# Deduplication key: rows that match on these columns are deliveries of the same event.
EVENT_KEY = ["service", *EVENT_FIELDS.names]
