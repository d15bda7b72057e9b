"""Synthetic marketplace data with frequent edge cases. All names, addresses and data errors are fictional.

Low-cardinality IDs and timestamps produce many ties, duplicates and reassignments. One hot key accounts for a
third of each table, and every nullable column is often null.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from martkit.functions.times import END_OF_TIME
from tests.support import at

EDGE_CASE_TIMESTAMPS = [
    "2019-12-31T12:00:00",
    "2023-12-31T23:59:59.999999",
    "2024-01-01T00:00:00",
    "2024-02-29T23:59:59.500000",
    "2024-07-01T00:00:00",
    "2024-11-03T04:00:00",
    "2024-11-03T05:00:00",
    "2024-11-30T23:00:00",
    "2024-12-01T00:00:00",
    "2024-12-31T23:59:59.999999",
    "2025-01-01T00:00:00",
    "2025-02-01T00:00:00",
    "2025-03-01T00:00:00",
    "2026-12-31T00:00:00",
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "Zoo",
    "zoo",
    " padded ",
    'say "hi", twice',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "Łódź 🎈",
]
PLACES = [
    "Paris, France",
    "Salem, Oregon, United States",
    "France",
    "rome, italy",
    "Oslo,  Norway",
    ", Peru",
    "Bern, ",
    "",
]
MALFORMED_TIMESTAMPS = [
    "",
    "n/a",
    "2024-02-30T09:15:00.000Z",
    "2024-05-04T24:00:00.000Z",
    "2024-05-04T09:27:43Z",
    "2024-05-04T09:27:43.000Z\n",
]
BOOKING_STATUSES = [
    "active",
    "active",
    "Active",
    "confirmed",
    "canceled",
    "cancelled",
    "deleted",
    "deleted_by_daemon",
]
EVENT_STATUSES = [
    "pending",
    "pending",
    "confirmed",
    "cancellation_requested",
    "cancelled",
    "canceled",
    "CONFIRMED",
    "",
]

BOOKINGS = 300
CUSTOMERS = 30
DESTINATIONS = 12
SUPPLIERS = 30
TOURS = 60


class RandomDataGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        days = [
            at("2023-03-01") + timedelta(days=self.randrange(730)) for _ in range(16)
        ]
        offsets = [
            timedelta(0),
            timedelta(hours=1, microseconds=1),
            timedelta(hours=23.5),
            timedelta(hours=24),
        ]
        self.times = [
            *map(at, EDGE_CASE_TIMESTAMPS),
            *(day + offset for day in days for offset in offsets),
        ]

    def maybe(self, *values):
        return None if self.random() < 0.1 else self.choice(values)

    def id(self, count: int) -> int:
        """Return a random ID, skewed towards the hot key and occasionally missing from the parent table."""
        return 2 if self.random() < 1 / 3 else self.randint(1, count + 2)

    def time(self) -> datetime:
        return self.choice(self.times)

    def maybe_time(self) -> datetime | None:
        return self.maybe(self.time())

    def flag(self) -> bool | None:
        return self.maybe(True, False)

    def time_text(self) -> str | None:
        local_time = self.time().astimezone(
            timezone(timedelta(hours=self.choice([-5, 0, 2, 5.5])))
        )
        text = local_time.isoformat(timespec="milliseconds").replace("+00:00", "Z")
        return self.maybe(text, text, text, self.choice(MALFORMED_TIMESTAMPS))

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 12
        self.shuffle(rows)
        return rows


def generate_edge_case_sources(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve source tables, keyed by table name."""
    rng = RandomDataGenerator(seed)
    maybe = rng.maybe
    flag = rng.flag
    time = rng.time
    maybe_time = rng.maybe_time

    def make_text() -> str | None:
        return maybe(*EDGE_CASE_TEXTS)

    def make_fk(parent_count: int) -> int | None:
        return maybe(rng.id(parent_count))

    def make_booking(booking_id: int) -> tuple:
        foreign_keys = (
            make_fk(TOURS),
            make_fk(CUSTOMERS),
            make_fk(SUPPLIERS),
            make_fk(DESTINATIONS),
        )
        price = (maybe(0, -101, 101, 9999, 3_000_010_051), maybe("EUR", "eur", "USD"))
        rate = maybe(*map(Decimal, ["0.1550", "0.3333", "-0.0500", "1.0000", "2.5000"]))
        timestamps = [maybe_time() for _ in range(4)]
        return (
            booking_id,
            *foreign_keys,
            maybe(*BOOKING_STATUSES),
            maybe(0, 2, 5),
            *price,
            rate,
            *timestamps,
        )

    def make_status_event() -> tuple:
        return (
            rng.id(BOOKINGS),
            maybe(*EVENT_STATUSES),
            maybe_time(),
            maybe("system", "Customer", ""),
            time(),
        )

    def make_ticket() -> tuple:
        labels = (
            make_text(),
            maybe("low", "High", "medium"),
            maybe("open", "resolved", "solved", "Closed", "closed"),
        )
        return (
            rng.id(80),
            make_fk(BOOKINGS),
            make_fk(CUSTOMERS),
            *labels,
            *(rng.time_text() for _ in range(3)),
        )

    def make_customer(customer_id: int) -> tuple:
        return (
            customer_id,
            make_text(),
            maybe("NA", "de"),
            maybe("organic", "paid", "Paid", ""),
            flag(),
            maybe_time(),
            time(),
        )

    def make_destination(destination_id: int) -> tuple:
        location = (maybe("Peru", "Peru ", "Japan"), maybe("Asia", "South America"))
        return (
            destination_id,
            make_text(),
            make_text(),
            *location,
            flag(),
            maybe_time(),
            maybe_time(),
        )

    def make_tour(tour_id: int) -> tuple:
        details = (
            maybe("boat", "Boat", "boat ", ""),
            maybe(0, 2500),
            maybe("EUR"),
            maybe(90),
        )
        return (
            tour_id,
            make_text(),
            make_fk(SUPPLIERS),
            make_fk(DESTINATIONS),
            *details,
            flag(),
            maybe_time(),
            maybe_time(),
        )

    def make_review(review_id: int) -> tuple:
        return (
            review_id,
            make_fk(TOURS),
            maybe("active", "active", "active", "inactive", "Active"),
            maybe_time(),
            maybe(time().date()),
        )

    def make_tour_change() -> tuple:
        tour_id = rng.id(TOURS)
        supplier_id = (
            rng.id(SUPPLIERS) if rng.random() < 0.3 else tour_id % SUPPLIERS + 1
        )
        return (tour_id, supplier_id, maybe(True, False, False), time())

    def make_option_change() -> tuple:
        tour_id = rng.id(TOURS // 2)
        option_id = (
            rng.randint(1, 4) if rng.random() < 0.3 else tour_id * 10 + rng.randrange(2)
        )
        statuses = [
            maybe("ACTIVE", "paused") if rng.random() < 0.1 else "active"
            for _ in range(3)
        ]
        return (tour_id, option_id, time(), flag(), *statuses)

    def make_account(account_id: int) -> tuple:
        account_type = maybe(*["supplier"] * 8, "Supplier")
        name = maybe(*EDGE_CASE_TEXTS, "The OwnBrand Shop")
        return (
            account_id,
            account_type,
            name,
            maybe_time(),
            maybe("active", "in_review"),
            maybe(*PLACES),
        )

    def make_supplier() -> tuple:
        email = maybe("desk@one.example", "Desk@one.example")
        return (
            rng.id(SUPPLIERS),
            maybe("Zoo", "zoo", "Łoo"),
            email,
            make_fk(DESTINATIONS),
            flag(),
            flag(),
            maybe_time(),
        )

    def make_supplier_version() -> tuple:
        status = (
            maybe("active", "active", "deactivated", "in_review"),
            maybe(1, 2, 16),
        )
        return (
            *make_supplier(),
            maybe(time(), time(), END_OF_TIME),
            maybe("insert", "update"),
            *status,
        )

    return {
        "bookings": [make_booking(i + 1) for i in range(BOOKINGS)],
        "booking_status_history": rng.with_copies(
            [make_status_event() for _ in range(1200)]
        ),
        "care_tickets": rng.with_copies([make_ticket() for _ in range(200)]),
        "customers": [make_customer(i + 1) for i in range(CUSTOMERS)],
        "destinations": [make_destination(i + 1) for i in range(DESTINATIONS)],
        "tours": [make_tour(i + 1) for i in range(TOURS)],
        "reviews": rng.with_copies([make_review(i + 1) for i in range(400)]),
        "tour_history": rng.with_copies([make_tour_change() for _ in range(400)]),
        "tour_option_bookable_history": rng.with_copies(
            [make_option_change() for _ in range(200)]
        ),
        "supplier_accounts": [make_account(i + 1) for i in range(SUPPLIERS)],
        "suppliers": rng.with_copies(
            [(*make_supplier(), maybe_time()) for _ in range(100)]
        ),
        "supplier_history": rng.with_copies(
            [make_supplier_version() for _ in range(240)]
        ),
    }
