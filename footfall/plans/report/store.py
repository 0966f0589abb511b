"""Storage for published reports.

Each section is stored in ``<table>/report_date=<date>``. It is staged in a hidden directory, committed to its
date's journal, and only then moved into place, so even a plain Parquet reader never sees an incomplete or
uncommitted section. Replaced or withdrawn sections are archived in ``_replaced``, which is safe to expire.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.types import StructType

from footfall.functions.aggregates import create_literal_df
from footfall.functions.events import SEGMENTS
from footfall.plans.report.sections import Section
from footfall.sinks.dated import report_partition_location
from footfall.sinks.files import Journal, Location

SectionEntry = dict[str, Any]


@dataclass(frozen=True)
class MetricColumns:
    """A regex matching a table's metric columns, and the dimension columns that identify each row."""

    measures: str
    series: str | None = None
    item: str | None = None


METRIC_COLUMNS = {
    "audience_summary": MetricColumns("|".join([*SEGMENTS, "all_users"])),
    "demographic_report": MetricColumns("users", "dimension", "category"),
    "weekly_new_users": MetricColumns("new_users", "source", "reg_week"),
    "retention_matrix": MetricColumns(r"d\d+", "source", "start_date"),
    "weekly_engagement": MetricColumns("actions|posts", item="event_week"),
}


@dataclass(frozen=True)
class ReportStore:
    """Reads and writes the published reports in one directory."""

    location: Location

    def begin(self, report_date: date, resume: bool = False) -> int:
        """Register a new run and return its run ID, a sequence number across all runs in this store.

        Unless ``resume`` is set, the date's sections are marked pending again. They stay published until replaced.
        """
        run_id = Journal(self.location / "_starts").append(
            {"report_date": str(report_date)}
        )
        for entry in (entries := self._entries(report_date)):
            self._install(report_date, entry)
        if entries and not resume:
            self._journal(report_date).append(
                {"sections": [{**entry, "due": True} for entry in entries]}
            )
        return run_id

    def write_draft(self, section: Section, run_id: int) -> None:
        """Stage a section's files in a hidden directory, ready for :meth:`record` to commit."""
        df = section.rows if section.channel is None else section.rows.drop("source")
        self._hidden("_drafts", run_id, section.position).write_table(df)

    def record(self, report_date: date, section: Section, run_id: int) -> None:
        """Commit and publish a staged section, replacing any earlier version. Safe to retry after a failure."""
        new_entry = {
            "position": section.position,
            "table": section.table,
            "channel": section.channel,
            "schema": section.table_rows.schema.jsonValue(),
            "start": run_id,
        }
        other_entries = [
            entry
            for entry in self._entries(report_date)
            if not _entry_matches_section(entry, section)
        ]
        self._journal(report_date).append(
            {
                "sections": sorted(
                    [*other_entries, new_entry], key=lambda entry: entry["position"]
                )
            }
        )
        self._install(report_date, new_entry)

    def withdraw_others(self, report_date: date, sections: Collection[Section]) -> None:
        """Unpublish a date's sections that are not in ``sections``, such as a channel that is no longer reported."""
        entries = self._entries(report_date)
        retained_entries = [
            entry
            for entry in entries
            if any(_entry_matches_section(entry, section) for section in sections)
        ]
        if retained_entries != entries:
            for entry in entries:
                if entry not in retained_entries:
                    self._make_way(report_date, entry, "withdrawn")
            self._journal(report_date).append({"sections": retained_entries})

    def published_by(self, report_date: date) -> dict[int, int]:
        """Map each published section position for a date to the ID of the run that published it."""
        return {
            entry["position"]: entry["start"] for entry in self._entries(report_date)
        }

    def due(self, report_date: date, sections: Collection[Section]) -> list[Section]:
        """Return the pending sections: those not published since the date's last non-resumed run began."""
        completed_entries = [
            entry for entry in self._entries(report_date) if not entry.get("due")
        ]
        return [
            section
            for section in sections
            if not any(
                _entry_matches_section(entry, section) for entry in completed_entries
            )
        ]

    def sections(self, report_date: date) -> list[Section]:
        """Read a date's published sections from storage."""
        sections = []
        for entry in self._entries(report_date):
            staging_dir = self._hidden("_drafts", entry["start"], entry["position"])
            section_dir = (
                staging_dir
                if staging_dir.exists()
                else self._folder(report_date, entry)
            )
            df = section_dir.read_table(StructType.fromJson(entry["schema"]))
            if entry["channel"] is not None:
                df = df.withColumn("source", lit(entry["channel"]))
            sections.append(
                Section(entry["position"], entry["table"], df, entry["channel"])
            )
        return sections

    def figures(self, report_date: date) -> DataFrame:
        """Return a date's published metrics in long format, with one row per value."""
        sections = self.sections(report_date)
        if not sections:
            raise LookupError(
                f"nothing is published for {report_date} in {self.location.path}"
            )
        metrics = reduce(DataFrame.unionByName, map(_extract_section_metrics, sections))
        return metrics.select(lit(report_date).alias("report_date"), "*")

    def contents(self, report_date: date) -> DataFrame:
        """Return one row per published section, with its run ID and the count and sum of its metric values."""
        section_metadata = [
            {
                "position": entry["position"],
                "section": entry["table"],
                "published_by": entry["start"],
            }
            for entry in self._entries(report_date)
        ]
        return (
            self.figures(report_date)
            .unionByName(
                create_literal_df(self.location.spark, *section_metadata),
                allowMissingColumns=True,
            )
            .groupBy(lit(report_date).alias("report_date"), "position", "section")
            .agg(
                F.max("published_by").alias("published_by"),
                count("value").alias("figures"),
                zeroifnull(F.sum("value")).alias("total"),
            )
        )

    def _install(self, report_date: date, entry: SectionEntry) -> None:
        """Move a committed section from staging to its final location, unless it has already been moved."""
        if (
            staging_dir := self._hidden("_drafts", entry["start"], entry["position"])
        ).exists():
            self._make_way(report_date, entry, "previous")
            staging_dir.move_to(self._folder(report_date, entry))

    def _make_way(
        self, report_date: date, entry: SectionEntry, archive_name: str
    ) -> None:
        if (section_dir := self._folder(report_date, entry)).exists():
            section_dir.move_to(
                self._hidden("_replaced", entry["start"], entry["position"])
                / archive_name
            )

    def _entries(self, report_date: date) -> list[SectionEntry]:
        return self._journal(report_date).last().get("sections", [])

    def _journal(self, report_date: date) -> Journal:
        return Journal(self.location / "_published" / str(report_date))

    def _hidden(self, subdir: str, run_id: int, position: int) -> Location:
        return self.location / subdir / f"start-{run_id}-section-{position}"

    def _folder(self, report_date: date, entry: SectionEntry) -> Location:
        partition_dir = report_partition_location(
            self.location, entry["table"], report_date
        )
        return (
            partition_dir
            if entry["channel"] is None
            else partition_dir / f"source={quote(entry['channel'], safe='')}"
        )


def _entry_matches_section(entry: SectionEntry, section: Section) -> bool:
    return (entry["table"], entry["channel"]) == (section.table, section.channel)


def _extract_section_metrics(section: Section) -> DataFrame:
    def cast_to_string(column: str | None) -> Column:
        return (col(column) if column else lit(None)).cast("string")

    columns = METRIC_COLUMNS[section.table]
    return (
        section.rows.select(
            lit(section.position).alias("position"),
            lit(section.table).alias("section"),
            cast_to_string(columns.series).alias("series"),
            cast_to_string(columns.item).alias("item"),
            *[
                name
                for name in section.table_rows.columns
                if re.fullmatch(columns.measures, name)
            ],
        )
        .unpivot(["position", "section", "series", "item"], None, "measure", "value")
        .filter(col("value").isNotNull())
        .withColumn("value", col("value").cast("double"))
    )
