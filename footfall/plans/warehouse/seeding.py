"""Deduplicate events and cluster them by date in a single shuffle."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from footfall.session import estimate_task_count
from footfall.sources.tables import EVENT_KEY

# Number of event key hash buckets used to detect skew. A heavily duplicated event shows up as an oversized bucket.
_NUM_BUCKETS = 64


def deduplicate_by_date(events: DataFrame) -> DataFrame:
    """Deduplicate events and cluster them for a write partitioned by service and ``event_date``.

    A plain ``distinct`` spreads each date across all tasks, forcing the write to shuffle all events again. Instead,
    rows are counted first and each output partition gets a proportional share of equally sized tasks, with
    duplicates routed to the same task. Only the counts are collected and broadcast, and their size is bounded by
    the number of dates.
    """
    partition_counts = Counter()
    bucket_counts = [0] * _NUM_BUCKETS
    for partition_hash, bucket, row_count in (
        events.groupBy(_folder(), _hash_bucket()).count().collect()
    ):
        partition_counts[partition_hash] += row_count
        bucket_counts[bucket] += row_count
    if not partition_counts:
        return events.distinct()
    # Assume eight bytes per value.
    num_tasks = estimate_task_count(
        events.sparkSession, 8 * len(EVENT_KEY) * partition_counts.total()
    )
    rows_per_task = partition_counts.total() / num_tasks
    assigned_df = _with_task_id(
        _deduplicate_skewed_buckets(events, bucket_counts, rows_per_task),
        partition_counts,
        rows_per_task,
    )
    # The window and the write share one sort. After the partition columns, time resolves nearly every comparison.
    sort_cols = dict.fromkeys(["service", "event_date", "time", *assigned_df.columns])
    dedup_window = Window.partitionBy(*sort_cols).orderBy("task")
    numbered_df = assigned_df.repartitionById(num_tasks, "task").withColumn(
        "copy", row_number().over(dedup_window)
    )
    return numbered_df.filter(col("copy") == 1).select(*events.columns)


def _deduplicate_skewed_buckets(
    events: DataFrame, bucket_counts: list[int], rows_per_task: float
) -> DataFrame:
    """Deduplicate only the hash buckets whose duplicates would overload a task, leaving other rows unchanged."""
    skewed_buckets = [
        bucket
        for bucket, row_count in enumerate(bucket_counts)
        if row_count - min(bucket_counts) > rows_per_task
    ]
    if not skewed_buckets:
        return events
    is_skewed = _hash_bucket().isin(skewed_buckets)
    return events.filter(~is_skewed).union(events.filter(is_skewed).distinct())


def _with_task_id(
    events: DataFrame, partition_counts: Counter[int], rows_per_task: float
) -> DataFrame:
    """Add a ``task`` ID to each row.

    Output partitions occupy consecutive offset ranges, and the event key hash gives a row's offset within its range.
    """
    partition_hashes, sizes = zip(*sorted(partition_counts.items()))
    offset_ranges = pa.table(
        {
            "folder": partition_hashes,
            "size": sizes,
            "start": [0, *accumulate(sizes[:-1])],
        }
    )
    row_offset = col("start") + pmod(xxhash64(*EVENT_KEY), col("size"))
    # A catalog table may have gained a new date since it was counted. Those rows go to the first task.
    return (
        events.withColumn("folder", _folder())
        .join(
            broadcast(events.sparkSession.createDataFrame(offset_ranges)),
            "folder",
            "left",
        )
        .select(
            *events.columns,
            zeroifnull(row_offset / rows_per_task).cast("int").alias("task")
        )
    )


def _folder() -> Column:
    return xxhash64("service", "event_date")


def _hash_bucket() -> Column:
    return pmod(F.hash(*EVENT_KEY), lit(_NUM_BUCKETS))
