"""Incremental reads of append-only logs, ingesting each row exactly once.

Each log must be appended in ``received_at`` order, though one may lag behind the other. Many rows share an
arrival timestamp, so a log may still receive rows with its latest one. Those rows (``newest``) are therefore
provisional and are read again in the next batch.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.functions.clock import moment
from footfall.functions.events import SERVICES
from footfall.functions.periods import filter_by_received_time

TimestampsByLog = dict[str, datetime]


@dataclass(frozen=True)
class Position:
    """Exclusive high-water marks per log: rows before ``settled`` are final, and rows before ``read`` were read."""

    settled: TimestampsByLog
    read: TimestampsByLog

    @classmethod
    def from_record(cls, record: dict[str, dict[str, str]] | None) -> "Position":
        """Deserialize a saved position, or return the initial position if ``record`` is None."""
        if record is None:
            return cls(*[dict.fromkeys(SERVICES, datetime.min)] * 2)
        return cls(
            **{
                name: {log: datetime.fromisoformat(timestamps[log]) for log in SERVICES}
                for name, timestamps in record.items()
            }
        )

    def to_record(self) -> dict[str, dict[str, str]]:
        """Return the position as a JSON-serializable dict."""
        return {
            name: {log: timestamps[log].isoformat() for log in SERVICES}
            for name, timestamps in vars(self).items()
        }

    def has_passed(self, cutoff: date) -> bool:
        """Return whether either log has been read past ``cutoff``."""
        return max(self.read.values()) > _to_datetime(cutoff)


@dataclass(frozen=True)
class IncrementalBatch:
    """The log rows between the previous position (``earlier``) and the new ``position``."""

    activity: DataFrame
    earlier: Position
    position: Position

    @property
    def has_rows(self) -> bool:
        """Whether the batch may contain changes."""
        return self.position.read != self.earlier.settled

    @property
    def settled(self) -> DataFrame:
        """The finalized rows, which will not be read again."""
        return _filter_arrivals_between(
            self.activity, self.earlier.settled, self.position.settled
        )

    @property
    def newest(self) -> DataFrame:
        """The provisional rows, which replace those of the previous batch."""
        return _filter_arrivals_between(
            self.activity, self.position.settled, self.position.read
        )

    @property
    def rows(self) -> DataFrame:
        """Both finalized and provisional rows, for consumers that tolerate duplicates across batches."""
        return _filter_arrivals_between(
            self.activity, self.earlier.settled, self.position.read
        )


def get_arrivals_since(
    activity: DataFrame, position: Position, before: date | None = None
) -> IncrementalBatch:
    """Return the batch of rows received since ``position``, up to the optional ``before`` cutoff.

    The position never moves backwards, and never advances past a log's latest arrival even if ``before`` is later.
    """
    cutoff = _to_datetime(before or datetime.max)
    pending_df = _filter_arrivals_between(
        activity, position.settled, dict.fromkeys(SERVICES)
    )
    settled_until = dict(position.settled)
    read_until = dict(position.read)
    for log, max_received_at in (
        pending_df.groupBy("service").agg(F.max("received_at")).collect()
    ):
        settled_until[log] = max(settled_until[log], min(max_received_at, cutoff))
        read_until[log] = max(
            read_until[log], min(max_received_at + timedelta(microseconds=1), cutoff)
        )
    return IncrementalBatch(activity, position, Position(settled_until, read_until))


def get_uncopied_rows(
    source_df: DataFrame, target_df: DataFrame, high_water_mark: datetime | None
) -> DataFrame:
    """Return source rows received after the target's ``high_water_mark``, plus any it lacks at that timestamp."""
    recent_df = filter_by_received_time(source_df, high_water_mark, None).select(
        *target_df.columns
    )
    if high_water_mark is None:
        return recent_df
    is_boundary = col("received_at") == moment(high_water_mark)
    return recent_df.filter(~is_boundary).union(
        recent_df.filter(is_boundary).exceptAll(target_df.filter(is_boundary))
    )


def _filter_arrivals_between(
    activity: DataFrame, starts: TimestampsByLog, ends: dict[str, datetime | None]
) -> DataFrame:
    log_dfs = [
        filter_by_received_time(
            activity.filter(col("service") == log), starts[log], ends[log]
        )
        for log in SERVICES
    ]
    return reduce(DataFrame.union, log_dfs)


def _to_datetime(value: date) -> datetime:
    return datetime.fromisoformat(value.isoformat())
