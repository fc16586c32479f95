"""Date ranges: resolve a dashboard range at an as-of time and tag rows with their period.

A range is resolved on the driver into literal bounds, so filters on raw timestamp
columns fold to constants and reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Preset ranges: days back from the as-of date to the range start (at midnight).
PRESET_DAYS_BACK = {"7days": 6, "30days": 29, "90days": 89, "6months": 179, "12months": 364}
ALLTIME_START = datetime(2000, 1, 1)
PRESET_RANGES = ["7days", "30days", "90days", "6months", "12months", "alltime"]

DEFAULT_RANGE = "30days"


@dataclass(frozen=True)
class Period:
    name: str
    start: datetime
    end: datetime

    def contains(self, ts: Column) -> Column:
        """Both ends inclusive."""
        return ts.between(ts_literal(self.start), ts_literal(self.end))


def ts_literal(value: datetime) -> Column:
    """A timestamp constant in the session zone (UTC), independent of the Python zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def parse_instant(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    try:
        return datetime.fromisoformat(value.strip().replace("T", " "))
    except ValueError as exc:
        raise ValueError(f"not a date or time: {value!r}") from exc


def _parse_day(value: str | date) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    try:
        return datetime.fromisoformat(value.strip()).date()
    except ValueError as exc:
        raise ValueError(f"not a date: {value!r}") from exc


def resolve_range(
    range_name: str = DEFAULT_RANGE,
    as_of: str | datetime = "",
    start: str | date | None = None,
    end: str | date | None = None,
    compare: bool = True,
) -> list[Period]:
    """Current period, and the previous one when comparing.

    Presets run from midnight N days before the as-of date to ``as_of``; ``alltime``
    starts 2000-01-01 and never compares; ``custom`` runs from 00:00:00 of ``start`` to
    23:59:59 of ``end``, a missing bound taking its 30-day value. An unknown name means
    30 days. The previous period is the current one shifted back by the whole days
    between its bounds plus one.
    """
    as_of_ts = parse_instant(as_of)
    name = range_name if range_name in PRESET_DAYS_BACK or range_name in ("alltime", "custom") else DEFAULT_RANGE
    if name == "alltime":
        return [Period("current", ALLTIME_START, as_of_ts)]
    if name == "custom":
        default_start = datetime.combine(as_of_ts.date() - timedelta(days=PRESET_DAYS_BACK[DEFAULT_RANGE]), time())
        cur_start = datetime.combine(_parse_day(start), time()) if start else default_start
        cur_end = datetime.combine(_parse_day(end), time(23, 59, 59)) if end else as_of_ts
    else:
        cur_start = datetime.combine(as_of_ts.date() - timedelta(days=PRESET_DAYS_BACK[name]), time())
        cur_end = as_of_ts
    periods = [Period("current", cur_start, cur_end)]
    if compare:
        shift = timedelta(days=(cur_end - cur_start).days + 1)
        periods.append(Period("previous", cur_start - shift, cur_end - shift))
    return periods


def current_period(periods: list[Period]) -> Period:
    return next(p for p in periods if p.name == "current")
