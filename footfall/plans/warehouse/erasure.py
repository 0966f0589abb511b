"""A store of both logs and the posts table that supports erasing dormant users."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from footfall.functions.aggregates import total
from footfall.functions.clock import moment
from footfall.functions.events import is_valid_user_id
from footfall.functions.periods import to_event_date
from footfall.session import run_concurrently
from footfall.sinks.dated import DatedTable
from footfall.sinks.files import Journal, Location, create_empty_df
from footfall.sinks.scratch import Scratch
from footfall.sources.activity import combine_activity
from footfall.sources.tables import (
    FEED_ACTIONS,
    FEED_POSTS,
    MESSAGE_ACTIONS,
    InputTable,
)

_USER_ID_SCHEMA = StructType().add("user_id", "long")


@dataclass(frozen=True)
class ErasureColumns:
    """Names of the columns that erasure uses in a table.

    ``time`` determines the date partition, ``owner`` identifies the user a row belongs to, and ``mention`` may
    reference a user.
    """

    time: str
    owner: str | None = None
    mention: str | None = None


ERASURE_COLUMNS = {
    FEED_ACTIONS: ErasureColumns("time", owner="user_id"),
    MESSAGE_ACTIONS: ErasureColumns("time", owner="user_id", mention="receiver_id"),
    FEED_POSTS: ErasureColumns("published_at", mention="author_id"),
}


@dataclass(frozen=True)
class ErasableStore:
    """Date-partitioned copies of the three tables. An erasure rewrites only the affected partitions.

    All rewritten partitions are staged and journaled before any is swapped in, so the next run can complete an
    interrupted erasure. The staged rows and user list are cleared at the end.
    """

    location: Location

    def is_seeded(self) -> bool:
        """Return whether the initial load has completed."""
        return self._journal.last_number() > 0

    def seed(self, tables: Mapping[InputTable, DataFrame]) -> None:
        """Copy all rows of the three tables into the store. Safe to retry after a failure."""

        def copy_table(source: InputTable) -> None:
            self._table(source).overwrite_dates(
                tables[source].withColumn(
                    "event_date", to_event_date(ERASURE_COLUMNS[source].time)
                )
            )

        run_concurrently(self.location.spark, copy_table, ERASURE_COLUMNS)
        self._journal.append({})

    def erase_dormant(self, idle_since: date) -> DataFrame:
        """Delete the rows of users with no events received since ``idle_since``, and null out references to them.

        Null and 0 are not valid user IDs. Returns audit row counts per table and date.
        """
        spark = self.location.spark
        with Scratch(spark, "erasure") as scratch:
            if self._journal.last():
                self._finish(scratch)
            activity = combine_activity(
                self._table(FEED_ACTIONS).read(), self._table(MESSAGE_ACTIONS).read()
            )
            users = (
                activity.filter(is_valid_user_id())
                .groupBy("user_id")
                .agg(F.max("received_at").alias("last_seen"))
            )
            dormant_ids = users.filter(col("last_seen") < moment(idle_since)).select(
                "user_id"
            )
            dormant_users = (self._staged / "users").write_table(dormant_ids)

            is_affected = col("deleted_rows") + col("blanked_rows") > 0
            affected_partitions = collect_set(
                when(is_affected, struct("table_name", col("row_date").cast("string")))
            )
            counts_before, metrics = scratch.save_and_measure(
                self._tally(dormant_users), dates=affected_partitions
            )
            dates_by_table = {
                source.name: [
                    day for name, day in metrics["dates"] if name == source.name
                ]
                for source in ERASURE_COLUMNS
            }

            def stage_partitions(source: InputTable) -> None:
                df = self._table(source).read_dates(
                    _parse_dates(dates_by_table[source.name])
                )
                retained_df = _flag_user_rows(
                    df, ERASURE_COLUMNS[source], dormant_users
                ).filter(~col("is_owned"))
                if mention_col := ERASURE_COLUMNS[source].mention:
                    retained_df = retained_df.withColumn(
                        mention_col, when(~col("is_mentioned"), col(mention_col))
                    )
                (self._staged / source.name).write_table(
                    retained_df.select(*df.columns)
                )

            run_concurrently(spark, stage_partitions, ERASURE_COLUMNS)
            self._journal.append(dates_by_table)
            counts_after = self._finish(scratch).withColumnRenamed("rows", "rows_after")
            all_counts = counts_before.withColumnRenamed(
                "rows", "rows_before"
            ).unionByName(counts_after, allowMissingColumns=True)
            agg_exprs = [
                total(name).alias(name)
                for name in (
                    "rows_before",
                    "deleted_rows",
                    "blanked_rows",
                    "rows_after",
                )
            ]
            return scratch.result(
                scratch.save(
                    all_counts.groupBy("table_name", "row_date").agg(*agg_exprs)
                )
            )

    def _finish(self, scratch: Scratch) -> DataFrame:
        """Commit the staged partitions, verify that no erased user ID remains, and return the stored row counts."""
        dates_by_table = self._journal.last()

        def commit_partitions(source: InputTable) -> None:
            table = self._table(source)
            if dates_by_table[source.name]:
                table.replace_dates(
                    (self._staged / source.name).read_table(table.schema),
                    _parse_dates(dates_by_table[source.name]),
                )

        run_concurrently(self.location.spark, commit_partitions, ERASURE_COLUMNS)
        counts = self._tally((self._staged / "users").read_table(_USER_ID_SCHEMA))
        saved_counts, metrics = scratch.save_and_measure(
            counts, left=total(col("deleted_rows") + col("blanked_rows"))
        )
        self._journal.append({})
        if metrics["left"]:
            raise RuntimeError(
                f"{metrics['left']} rows in {self.location.path} still hold an erased user's id"
            )
        self._staged.write_table(create_empty_df(self.location.spark, _USER_ID_SCHEMA))
        return saved_counts

    def _tally(self, dormant_users: DataFrame) -> DataFrame:
        """Count total rows, rows to delete and rows with a reference to null out, per table and date."""
        table_counts = [
            _flag_user_rows(self._table(source).read(), columns, dormant_users)
            .groupBy(
                lit(source.name).alias("table_name"),
                col("event_date").alias("row_date"),
            )
            .agg(
                count("*").alias("rows"),
                count_if("is_owned").alias("deleted_rows"),
                count_if(col("is_mentioned") & ~col("is_owned")).alias("blanked_rows"),
            )
            for source, columns in ERASURE_COLUMNS.items()
        ]
        return reduce(DataFrame.union, table_counts)

    def _table(self, source: InputTable) -> DatedTable:
        table_location = Location(
            self.location.spark, source.path_in(self.location.path)
        )
        return DatedTable(
            table_location,
            StructType([*source.schema]).add("event_date", "date"),
            "event_date",
        )

    @property
    def _staged(self) -> Location:
        return self.location / "_staged"

    @property
    def _journal(self) -> Journal:
        return Journal(self.location / "_erasures")


def _flag_user_rows(
    df: DataFrame, columns: ErasureColumns, users: DataFrame
) -> DataFrame:
    """Add ``is_owned`` and ``is_mentioned`` flags for rows that belong to or reference one of ``users``."""
    for flag_col, join_key in (
        ("is_owned", columns.owner),
        ("is_mentioned", columns.mention),
    ):
        if join_key:
            df = df.join(
                users.select(col("user_id").alias(flag_col)),
                col(join_key) == col(flag_col),
                "left",
            )
        df = df.withColumn(flag_col, isnotnull(flag_col) if join_key else lit(False))
    return df


def _parse_dates(values: list[str | None]) -> list[date | None]:
    return [value and date.fromisoformat(value) for value in values]
