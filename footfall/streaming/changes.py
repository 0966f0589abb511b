"""Stateful operators that emit each micro-batch's changes, so that no batch has to recount all users.

All of them pre-aggregate before the shuffle and run in ``update`` output mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    get,
    inline,
    sort_array,
    struct,
)


def current_batch_timestamp() -> Column:
    """Return the start time that identifies the current micro-batch. Spark checkpoints it and reuses it on replay."""
    return current_timestamp()


def deduplicate_stream(stream: DataFrame, *keys: Column | str) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears.

    ``dropDuplicates`` returns the same rows, but shuffles every duplicate of a key to one task. An aggregation
    combines duplicates map-side first. A key is new if all its rows belong to one batch. If the key includes
    the event time, its state is evicted once the watermark passes it.
    """
    return (
        stream.withColumn("batch", current_batch_timestamp())
        .groupBy(*keys)
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def deduplicate_stream_by_group(
    stream: DataFrame, group_columns: Sequence[Column | str], keys: Sequence[str]
) -> DataFrame:
    """Like :func:`deduplicate_stream`, but keeps one state row per group. Intended for keys that rarely repeat.

    A key must always map to the same group. The state row holds the distinct (key, batch) pairs, so after sorting,
    a key is new if it belongs to the current batch and differs from both adjacent keys.
    """

    def is_new(entry: Column, index: Column) -> Column:
        matches_previous, matches_next = (
            entry["key"].eqNullSafe(get("seen", index + offset)["key"])
            for offset in (-1, 1)
        )
        return (entry["batch"] == col("batch")) & ~matches_previous & ~matches_next

    return (
        stream.withColumn("batch", current_batch_timestamp())
        .groupBy(*group_columns)
        .agg(collect_set(struct(struct(*keys).alias("key"), "batch")).alias("seen"))
        .withColumns({"seen": sort_array("seen"), "batch": current_batch_timestamp()})
        .select("*", inline(F.filter("seen", is_new)["key"]))
        .drop("seen", "batch")
    )
