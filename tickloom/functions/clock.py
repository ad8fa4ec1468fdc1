"""Date and time arithmetic on ``TIMESTAMP_NTZ`` (wall-clock) values.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the
session time zone, which shifts timestamps in a daylight-saving gap. These helpers avoid that
conversion.
"""

from __future__ import annotations

from typing import NamedTuple

TEN_MINUTES = 600
HOUR = 3600
MICROS_PER_SECOND = 1_000_000

# An origin of 0001-01-01 keeps offsets non-negative, so integer division rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


class Month(NamedTuple):
    """A calendar month that sorts chronologically."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a ``YYYY-MM`` string, such as ``2022-09``."""
        year, _, month = text.rpartition("-")
        if not 1 <= int(month) <= 12:
            raise ValueError(f"{text} is not a month")
        return cls(int(year), int(month))

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def following(self) -> Month:
        """The next calendar month."""
        return Month(self.year + self.month // 12, self.month % 12 + 1)

    @property
    def first_day(self) -> str:
        """SQL expression for the first day of the month."""
        return f"make_date({self.year:d}, {self.month:d}, 1)"


def interval(seconds: int) -> str:
    """Return an interval literal for the given number of seconds."""
    return f"INTERVAL '{seconds:d}' SECOND"


def micros_between(start: str, end: str) -> str:
    """Return the whole microseconds from ``start`` to ``end``."""
    return f"((({end}) - ({start})) DIV INTERVAL '0.000001' SECOND)"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end`` as a double."""
    return f"({micros_between(start, end)} / {MICROS_PER_SECOND}D)"


def hours_between(start: str, end: str) -> str:
    """Return the hours from ``start`` to ``end`` as a double."""
    return f"({micros_between(start, end)} / {HOUR * MICROS_PER_SECOND}D)"


def to_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since 0001-01-01."""
    return micros_between(_ORIGIN, timestamp)


def time_bucket_index(timestamp: str, seconds: int) -> str:
    """Return the index of the clock-aligned bucket, ``seconds`` wide, containing ``timestamp``."""
    return f"((({timestamp}) - {_ORIGIN}) DIV {interval(seconds)})"


def time_bucket_start(bucket_index: str, seconds: int) -> str:
    """Return the start timestamp of the bucket with the given index."""
    return f"({_ORIGIN} + {interval(seconds)} * ({bucket_index}))"


def slot_start(timestamp: str, seconds: int) -> str:
    """Round ``timestamp`` down to the start of its clock-aligned bucket."""
    return time_bucket_start(time_bucket_index(timestamp, seconds), seconds)


def month_start(timestamp: str) -> str:
    """Return the first day of the month containing ``timestamp``."""
    return f"trunc(CAST({timestamp} AS DATE), 'MONTH')"


def year_and_month(timestamp: str) -> tuple[str, str]:
    """Extract integer ``year`` and ``month`` columns from a timestamp or date."""
    return f"year({timestamp}) AS year", f"month({timestamp}) AS month"


def inclusive_end(exclusive_end: str) -> str:
    """Convert an exclusive end timestamp to an inclusive one by subtracting a microsecond."""
    return f"({exclusive_end} - INTERVAL '0.000001' SECOND)"
