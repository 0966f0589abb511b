"""Snapshot tables that are replaced atomically, so readers never see a partial write."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from footfall.sinks.files import Journal, Location, write_tables

# Snapshots rotate through this many directories: the one being written, the current one and the previous one,
# which a slow reader may still be using.
NUM_SLOTS = 3


@dataclass(frozen=True)
class Snapshot:
    """A set of tables published together, with their metadata in ``notes``."""

    tables: dict[str, DataFrame]
    notes: dict[str, Any]


@dataclass(frozen=True)
class Snapshots:
    """A directory of successive snapshots. A snapshot is committed once its record is in the journal."""

    location: Location

    def current(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if there is none."""
        record = self._journal.last()
        if not record:
            return None
        slot_dir = self._slot(record["slot"])
        schemas = {
            name: StructType.fromJson(schema)
            for name, schema in record["schemas"].items()
        }
        tables = {
            name: (slot_dir / name).read_table(schema)
            for name, schema in schemas.items()
        }
        return Snapshot(tables, record["notes"])

    def publish(self, tables: Mapping[str, DataFrame], **metadata: Any) -> None:
        """Write and commit the next snapshot, which may be derived from the current one."""
        slot = (self._journal.last_number() + 1) % NUM_SLOTS
        write_tables({self._slot(slot) / name: df for name, df in tables.items()})
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        self._journal.append({"slot": slot, "schemas": schemas, "notes": metadata})

    def _slot(self, slot: int) -> Location:
        return self.location / f"slot-{slot}"

    @property
    def _journal(self) -> Journal:
        return Journal(self.location / "_snapshots")
