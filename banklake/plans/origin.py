"""Lakehouse provenance, as recorded in table metadata."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from banklake.plans.tables import CUSTOMERS, LOAD_TARGETS
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData


class Origin(NamedTuple):
    raw: RawData
    reporting_date: date

    def notes(self) -> dict[str, object]:
        return {
            "raw_folder": self.raw.folder,
            "raw_elsewhere": self.raw.elsewhere,
            "loads": self.raw.loads,
            "reporting_date": str(self.reporting_date),
        }


def get_origin(lake: Lakehouse) -> Origin | None:
    """Return the raw source, including incremental loads, and the reporting date, or None if no layers are built.

    The customers table is always built first, and each cleaned table records the loads it has ingested.
    """
    metadata = lake.notes(CUSTOMERS)
    if not metadata:
        return None
    loads = {
        name: lake.notes(table).get("loads", {}).get(name, {})
        for name, table in LOAD_TARGETS.items()
    }
    raw = RawData(
        lake.spark, metadata["raw_folder"], loads, metadata.get("raw_elsewhere")
    )
    return Origin(raw, date.fromisoformat(metadata["reporting_date"]))
