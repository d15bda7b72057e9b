"""Run configuration. Jobs never read the wall clock, so reruns are deterministic."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Calendar:
    """A range of UTC dates from `first` to `last`, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the calendar ends on {self.last}, before it starts on {self.first}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def month_ends(self) -> list[date]:
        """Return the month-end dates within the range."""
        days = (self.first + timedelta(days=offset) for offset in range(len(self)))
        return [day for day in days if (day + ONE_DAY).day == 1]


@dataclass(frozen=True)
class Settings:
    """The reference time and business rules for a run.

    Attributes:
        as_of: The timestamp used as the current time.
        calendar: The date range for which lifecycle stages are computed.
        time_spine: The date range over which metrics are served.
        snapshot_status: The booking status included in the periodic snapshot.
        resolved_ticket_statuses: The ticket statuses that count as resolved.
        dormant_after_days: Days offline after which a tour is dormant.
        churned_after_days: Days offline after which a tour has churned.
        reviews_to_activate: The number of active reviews required to activate a tour.
        unbookable_ends_period: Whether an unbookable event ends an option's bookable period. If not,
            only the option's next bookable event does.
        own_request_reasons: The reason codes for supplier-requested deactivations.
        internal_name_pattern: The company name pattern that identifies internal marketplace accounts.
        hash_salt: A secret salt that prevents pseudonyms from being reversed by hashing every ID.
        threads: The number of independent tables to write concurrently.
    """

    as_of: datetime = datetime(2025, 3, 1, tzinfo=UTC)
    calendar: Calendar = Calendar(date(2024, 1, 1), date(2024, 12, 31))
    time_spine: Calendar = Calendar(date(2020, 1, 1), date(2026, 12, 30))
    snapshot_status: str = "confirmed"
    resolved_ticket_statuses: tuple[str, ...] = ("resolved",)
    dormant_after_days: int = 90
    churned_after_days: int = 365
    reviews_to_activate: int = 3
    unbookable_ends_period: bool = False
    own_request_reasons: tuple[int, ...] = (1, 3, 5, 6, 16)
    internal_name_pattern: str = "ownbrand"
    hash_salt: str = ""
    threads: int = 8

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        for name, value in vars(self).items():
            if type(value) is int and value < 1:
                raise ValueError(f"{name} must be at least 1")

    @property
    def as_of_date(self) -> date:
        return self.as_of.astimezone(UTC).date()


DEFAULTS = Settings()
