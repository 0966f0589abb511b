"""Replay stored tables through a live table to backfill it or to validate it against the batch jobs."""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.functions.clock import epoch_micros
from footfall.functions.ranges import Ranges
from footfall.session import session_settings, small_task_settings, estimate_task_count
from footfall.sinks.files import Journal, Location, write_tables
from footfall.sources.arrivals import get_uncopied_rows
from footfall.sources.tables import TABLE_PREFIX, InputTable
from footfall.streaming.live_table import LiveTable

# Approximate maximum input size per batch. State holds one batch on top of what the table must retain.
BATCH_BYTES = 64 * 1024**3

_ARRIVAL_PARTITION_PREFIX = "received_date="


def read_inbox_streams(
    table: LiveTable, inbox: Location, **options: str
) -> list[DataFrame]:
    """Return a file stream for each of the table's inputs, each reading its own subdirectory of ``inbox``."""
    for source in table.inputs:
        (inbox / source.name).make_folder()
    return [
        source.read_stream(inbox.spark, (inbox / source.name).path, **options)
        for source in table.inputs
    ]


def replay(
    table: LiveTable,
    data_dir: str,
    batches: int,
    state_partitions: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay all stored rows through a live table in arrival order and return the result.

    The input is split into ``batches`` batches of roughly equal size, or more if they would exceed
    ``batch_bytes``. The table stops after each batch and resumes from its checkpoint, as it would under a
    scheduler. Rerunning a replay processes any pending batches and any rows added to the sources since.

    Sources partitioned by ``received_date`` are read in place, whole days at a time. Other sources are first
    copied to the table's ``inbox``, where adding more files continues the replay.

    Each task holds its share of a batch's keys in memory, so the default ``state_partitions`` scales with batch size.
    """
    if batches < 1:
        raise ValueError(f"a replay needs at least one batch, but got {batches}")
    spark = table.location.spark
    replay_config = {"data_dir": data_dir, "batches": batches}
    source_dfs = {source: source.read_in(spark, data_dir) for source in table.inputs}
    if not (table.location / "_replay.json").exists():
        table.location.write_record("_replay.json", replay_config)
    elif table.location.read_record("_replay.json") != replay_config:
        raise FileExistsError(
            f"{table.location.path} holds another replay; use a new folder"
        )

    source_dirs = (
        {}
        if data_dir.startswith(TABLE_PREFIX)
        else {
            source: Location(spark, source.path_in(data_dir)) for source in source_dfs
        }
    )
    total_bytes = sum(source.size_in(spark, data_dir) for source in source_dfs)
    num_batches = max(batches, math.ceil(total_bytes / batch_bytes))
    is_partitioned = source_dirs and all(
        map(_list_arrival_partitions, source_dirs.values())
    )
    num_partitions = state_partitions or estimate_task_count(
        spark, total_bytes // num_batches
    )
    for streams in (
        _replay_from_partitions(source_dirs, total_bytes / num_batches)
        if is_partitioned
        else _replay_via_inbox(table, source_dfs, total_bytes, num_batches)
    ):
        table.catch_up(*streams, state_partitions=num_partitions)
    return table.read()


def _list_arrival_partitions(folder: Location) -> list[str]:
    return [
        name for name in folder.names() if name.startswith(_ARRIVAL_PARTITION_PREFIX)
    ]


def _replay_from_partitions(
    source_dirs: dict[InputTable, Location], target_bytes: float
) -> Iterator[list[DataFrame]]:
    """Yield streams over consecutive date partitions totaling about ``target_bytes``, skipping processed files."""
    partitions = sorted(
        {
            partition
            for root in source_dirs.values()
            for partition in _list_arrival_partitions(root)
        }
    )
    batch_partitions, current_bytes = [], 0
    for partition in partitions:
        batch_partitions.append(partition)
        current_bytes += sum(
            (root / partition).size_in_bytes()
            for root in source_dirs.values()
            if (root / partition).exists()
        )
        if current_bytes >= target_bytes or partition == partitions[-1]:
            pattern = "{" + ",".join(batch_partitions) + "}"
            # Partitions may have been written in any order, so never skip a file or stop tracking it because of age.
            yield [
                source.read_stream(
                    root.spark, (root / pattern).path, maxFileAge="36500d"
                )
                for source, root in source_dirs.items()
            ]
            batch_partitions, current_bytes = [], 0


def _replay_via_inbox(
    table: LiveTable,
    source_dfs: dict[InputTable, DataFrame],
    total_bytes: int,
    num_batches: int,
) -> Iterator[list[DataFrame]]:
    """Move staged batches into the inbox one at a time, yielding its streams after each. Pending batches go first."""
    inbox = table.location / "inbox"
    staging_dir = table.location / "waiting"
    streams = read_inbox_streams(table, inbox)
    copy_journal = Journal(staging_dir / "_copies")

    def move_staged_batches(
        copy_id: int, batch_count: int
    ) -> Iterator[list[DataFrame]]:
        for batch_index in range(batch_count):
            batch_dirs = {
                source: staging_dir
                / str(copy_id)
                / source.name
                / f"delivery={batch_index}"
                for source in source_dfs
            }
            if batch_dirs := {
                source: batch_dir
                for source, batch_dir in batch_dirs.items()
                if batch_dir.exists()
            }:
                for source, batch_dir in batch_dirs.items():
                    batch_dir.move_to(
                        inbox / source.name / f"replay-{copy_id}-{batch_index}"
                    )
                yield streams

    if last_copy_id := copy_journal.last_number():
        # A previous run may have moved a batch into the inbox without processing it.
        yield streams
        yield from move_staged_batches(last_copy_id, copy_journal.last()["deliveries"])
        total_rows = sum(df.count() for df in source_dfs.values())
        source_dfs = {
            source: _get_undelivered_rows(df, source, inbox / source.name)
            for source, df in source_dfs.items()
        }
        num_batches = math.ceil(
            num_batches
            * sum(df.count() for df in source_dfs.values())
            / max(total_rows, 1)
        )
    if num_batches:
        arrival_micros = epoch_micros(col("received_at"))
        arrivals = reduce(
            DataFrame.union, [df.select("received_at") for df in source_dfs.values()]
        )
        batch_index_col = Ranges.of_keys(arrivals, arrival_micros, num_batches).number(
            arrival_micros
        )
        staged_dfs = {
            staging_dir
            / str(last_copy_id + 1)
            / source.name: df.withColumn("delivery", batch_index_col)
            for source, df in source_dfs.items()
        }
        with session_settings(
            inbox.spark, small_task_settings(inbox.spark, total_bytes)
        ):
            write_tables(staged_dfs, ["delivery"])
        yield from move_staged_batches(
            copy_journal.append({"deliveries": num_batches}), num_batches
        )


def _get_undelivered_rows(
    df: DataFrame, source: InputTable, inbox: Location
) -> DataFrame:
    """Return rows received after the inbox's latest ``received_at``, plus any it is missing at that timestamp."""
    delivered_df = inbox.spark.read.schema(source.schema).parquet(
        inbox.path, recursiveFileLookup=True
    )
    return get_uncopied_rows(
        df, delivered_df, delivered_df.agg(F.max("received_at")).first()[0]
    )
