"""Business settings: service boundaries, booking cleaning rules and time slot definitions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

EPOCH = datetime(1970, 1, 1)
DAY_SECONDS = 86_400
SLOT_SECONDS = 1_800
SLOTS_PER_DAY = DAY_SECONDS // SLOT_SECONDS
SLOT = timedelta(seconds=SLOT_SECONDS)

# Models are trained on days 1 to 23 of every month and tested on the remaining days.
LAST_TRAIN_DAY = 23


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude rectangle in degrees. Bounds are exclusive."""

    min_lat: float
    max_lat: float
    min_lng: float
    max_lng: float


# Bounding boxes of the home market: India, Karnataka and Bangalore.
COUNTRY = BoundingBox(6.2325274, 35.6745457, 68.1113787, 97.395561)
STATE = BoundingBox(11.5945587, 18.4767308, 74.0543908, 78.588083)
CITY = BoundingBox(12.8340125, 13.1436649, 77.4601025, 77.7840515)


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for filtering out duplicate and invalid ride requests.

    Attributes:
        rebooking_seconds: a booking within this interval of the rider's previous one is a rebooking if the
            rider uses its pickup point more than once.
        retry_seconds: a booking within this interval of the rider's previous one is a retry, regardless of pickup.
        short_trip_km: a trip of at most this length is a data entry error.
        long_trip_km: a longer trip is suspect if it starts or ends outside ``state``.
        country: rides that start or end outside this bounding box are not served.
        state: the bounding box within which ``long_trip_km`` does not apply.
    """

    rebooking_seconds: int = 7_200
    retry_seconds: int = 480
    short_trip_km: float = 0.05
    long_trip_km: float = 500.0
    country: BoundingBox = COUNTRY
    state: BoundingBox = STATE


DEFAULT_RULES = CleaningRules()


@dataclass(frozen=True)
class Period:
    """A range of consecutive half-hour slots in wall-clock time."""

    start: datetime
    slots: int

    def __post_init__(self) -> None:
        if self.start.tzinfo is not None or (self.start - EPOCH) % SLOT:
            raise ValueError(
                f"a period starts at :00 or :30 and has no time zone, got {self.start}"
            )
        if self.slots < 1:
            raise ValueError(f"a period has at least one slot, got {self.slots}")

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> Period:
        """Create a period covering all slots from ``first_day`` to ``last_day``, inclusive."""
        return cls(
            datetime.combine(first_day, time()),
            ((last_day - first_day).days + 1) * SLOTS_PER_DAY,
        )

    @classmethod
    def of_slots(cls, first_slot: int, last_slot: int) -> Period:
        """Create a period from ``first_slot`` to ``last_slot``, inclusive."""
        return cls(EPOCH + first_slot * SLOT, last_slot - first_slot + 1)

    @property
    def first_slot(self) -> int:
        """Index of the first slot, counted from 1970-01-01 00:00."""
        return (self.start - EPOCH) // SLOT

    @property
    def last_slot(self) -> int:
        """Index of the last slot."""
        return self.first_slot + self.slots - 1

    def following(self, num_slots: int) -> Period:
        """Return the period of ``num_slots`` slots immediately after this one."""
        return Period(self.start + self.slots * SLOT, num_slots)

    def preceding(self, num_slots: int) -> Period:
        """Return the period of ``num_slots`` slots immediately before this one."""
        return Period(self.start - num_slots * SLOT, num_slots)
