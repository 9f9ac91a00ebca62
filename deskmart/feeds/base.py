"""Feed base class and common record schema: 13 string fields, a ticket number and a serial."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr

from deskmart.schemas import TableSpec

# Canonical column names for a record's raw fields across all sources. Empty strings become null.
FIELDS = (
    "ticket",
    "support_area",
    "agent",
    "contact_date",
    "contact_status",
    "channel",
    "customer_type",
    "duration",
    "after_work",
    "ticket_status",
    "first_contact",
    "solution",
    "rating",
)


@dataclass(frozen=True)
class Feed(ABC):
    """A source system and the parsing rules for its format."""

    source_name: str

    table: ClassVar[TableSpec]
    field_names: ClassVar[tuple[str, ...]]
    repeats_rows: ClassVar[bool] = False

    @abstractmethod
    def records(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows of `raw_df`, with FIELDS, `ticket_number` and `serial` added."""

    @abstractmethod
    def read_date(self, field: str) -> Column:
        """Parse a field as a timestamp using this feed's date format."""

    @abstractmethod
    def measures(self) -> dict[str, Column]:
        """Return handle_time, work_time, first_contact_resolution and customer_rating columns."""

    def interaction_status(self) -> Column:
        """Return the contact outcome, normalized to the mart's status values."""
        return expr("contact_status")

    def cleaned_fields(self) -> dict[str, Column]:
        """Return the normalized FIELDS used in a ticket's change detection hash."""
        return {
            field: expr("ticket_number" if field == "ticket" else field)
            for field in FIELDS
        }

    def place(self) -> Column:
        """Return a record's feed position as a string. Only exact duplicates share a position."""
        return concat_ws(":", *self.table.key)
