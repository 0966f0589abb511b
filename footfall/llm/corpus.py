"""Corpus readers, document keys and shared helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from footfall.session import session_settings
from footfall.sinks.scratch import Scratch
from footfall.sources.columns import require_columns


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``, keeping all columns."""
    return _read_table(spark, data_dir, "documents", ["doc_id", "text"])


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``conversations`` table, which has one row per turn, from ``data_dir``."""
    return _read_table(
        spark, data_dir, "conversations", ["conv_id", "turn", "role", "text"]
    )


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return a compact, non-null key that sorts by ``doc_id`` and is equal only for rows of the same document."""
    # Cast to the exact type the key has once stored, so a join on it can reuse an earlier shuffle by the same key.
    return struct("doc_id", xxhash64(sanitise_text())).cast(
        "struct<doc_id long, text_hash long>"
    )


def get_unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


class CheckpointManager(Scratch):
    """Scratch space that cleans up each step's shuffle files as soon as the step is saved.

    A job then only needs enough disk for its largest step, rather than for all steps combined.
    """

    def save(self, df: DataFrame) -> DataFrame:
        with session_settings(
            df.sparkSession,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            return super().save(df)


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, required_columns: list[str]
) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/{table_name}.parquet"
    df = spark.read.parquet(path)
    require_columns(df.columns, required_columns, f"{table_name} at {path}")
    return df
