"""Section definitions for the daily report, and the fact tables they are built from."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, when

from footfall.defaults import AGE_BIN_EDGES, CHANNELS, RETENTION_DAYS, TOP_N
from footfall.functions.clock import start_of_day
from footfall.functions.events import has_user_id
from footfall.functions.periods import to_event_date, get_week_start
from footfall.operators.audience import audience_overlap, audience_summary
from footfall.operators.charts import build_chart_points
from footfall.operators.demographics import (
    CELL_DIMENSIONS,
    count_users_by_cell,
    demographic_report,
)
from footfall.operators.retention import (
    cohort_retention,
    retention_matrix,
    get_retention_window,
)
from footfall.operators.weekly import (
    aggregate_weekly_engagement,
    post_weeks,
    weekly_new_users,
)
from footfall.sinks.scratch import cached
from footfall.sources.activity import combine_activity


@dataclass(frozen=True)
class ReportSettings:
    """Report configuration: retention channels and lookback period, top-N limit, and age band edges."""

    channels: Sequence[str] = CHANNELS
    lookback_days: int = RETENTION_DAYS
    top_n: int = TOP_N
    age_edges: Sequence[int] = AGE_BIN_EDGES

    def horizon(self, as_of: date) -> date:
        """Return the start of the retention window, from which the ``as_of`` report needs full daily activity."""
        return get_retention_window(as_of, self.lookback_days).first


DEFAULT_SETTINGS = ReportSettings()


@dataclass(frozen=True)
class Section:
    """A report section: either a whole table or its rows for one ``channel``."""

    position: int
    table: str
    table_rows: DataFrame
    channel: str | None = None

    @property
    def rows(self) -> DataFrame:
        """The table's rows, filtered by ``channel`` if it is set."""
        return (
            self.table_rows
            if self.channel is None
            else self.table_rows.filter(col("source") == self.channel)
        )

    @property
    def name(self) -> str:
        """The section name, unique within the report."""
        return self.table if self.channel is None else f"{self.table}_{self.channel}"


@dataclass(frozen=True)
class ReportFacts:
    """The report's input tables: user presence over time, user profiles, and action counts per week and post.

    Facts from separate batches can be merged and compacted without changing the report.
    """

    presence: DataFrame
    profiles: DataFrame
    post_weeks: DataFrame

    @classmethod
    def of(cls, activity: DataFrame) -> ReportFacts:
        """Build the facts from activity log rows."""
        return cls(
            presence=activity.filter(col("time").isNotNull()),
            profiles=activity.filter(has_user_id()).select("user_id", *CELL_DIMENSIONS),
            post_weeks=post_weeks(activity),
        )

    def __add__(self, other: ReportFacts) -> ReportFacts:
        combined_post_weeks = self.post_weeks.unionByName(other.post_weeks)
        return ReportFacts(
            self.presence.unionByName(other.presence, allowMissingColumns=True),
            self.profiles.unionByName(other.profiles),
            combined_post_weeks.groupBy("event_week", "post_id").agg(
                F.sum("actions").alias("actions")
            ),
        )

    def condensed(self, horizon: date) -> ReportFacts:
        """Compact the facts without changing any report whose retention window starts on or after ``horizon``.

        Before the horizon, only a user's first and last active days per service and channel are kept, so the
        result scales with the number of users and posts rather than the length of their history.
        """
        event_date = to_event_date()
        presence = (
            self.presence.groupBy(
                "service", "user_id", "source", when(event_date >= horizon, event_date)
            )
            .agg(
                array_distinct(
                    array(
                        start_of_day(F.min(event_date)), start_of_day(F.max(event_date))
                    )
                ).alias("days")
            )
            .select("service", "user_id", "source", explode("days").alias("time"))
        )
        return ReportFacts(presence, self.profiles.distinct(), self.post_weeks)

    def sections(
        self, as_of: date, settings: ReportSettings = DEFAULT_SETTINGS
    ) -> list[Section]:
        """Build the ordered report sections for one date. Their DataFrames are evaluated lazily."""
        retention = cohort_retention(
            self.presence, as_of, settings.channels, settings.lookback_days
        )
        matrix = retention_matrix(retention, settings.lookback_days)
        cell_counts = count_users_by_cell(self.profiles, settings.age_edges)
        section_specs = [
            (
                "audience_summary",
                audience_summary(audience_overlap(self.presence, as_of)),
                None,
            ),
            (
                "demographic_report",
                demographic_report(cell_counts, settings.top_n),
                None,
            ),
            ("weekly_new_users", weekly_new_users(self.presence, as_of), None),
            *[
                ("retention_matrix", matrix, channel)
                for channel in dict.fromkeys(settings.channels)
            ],
            (
                "weekly_engagement",
                aggregate_weekly_engagement(
                    self.post_weeks.filter(col("event_week") < get_week_start(as_of))
                ),
                None,
            ),
        ]
        return [
            Section(position, *spec)
            for position, spec in enumerate(section_specs, start=1)
        ]

    def charts(
        self, as_of: date, settings: ReportSettings = DEFAULT_SETTINGS
    ) -> DataFrame:
        """Return the labelled chart data points of the report for one date."""
        tables = {
            section.table: section.table_rows
            for section in self.sections(as_of, settings)
        }
        retention = cohort_retention(
            self.presence, as_of, settings.channels, settings.lookback_days
        )
        series = tables["weekly_new_users"], retention, tables["weekly_engagement"]
        return build_chart_points(tables["demographic_report"], *series)


@contextmanager
def shared_facts(activity: DataFrame, horizon: date) -> Iterator[ReportFacts]:
    """Yield the report facts, with presence compacted and cached for reuse by the three sections that read it."""
    facts = ReportFacts.of(activity)
    with cached(facts.condensed(horizon).presence) as presence:
        yield replace(facts, presence=presence)


def build_report_tables(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Return lazy DataFrames keyed by section name, in report order, for callers that handle their own storage."""
    sections = ReportFacts.of(combine_activity(feed, messages)).sections(
        as_of, settings
    )
    return {section.name: section.rows for section in sections}
