"""The data delivery schedule and the default dates for named queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

HISTORY = "history"


@dataclass(frozen=True)
class DropCalendar:
    """Drop schedule: one historical backfill going ``history_days`` back from ``history_end``, then daily drops."""

    history_end: date = date(2025, 12, 31)
    history_days: int = 91
    daily_days: int = 41

    @property
    def history_start(self) -> date:
        return self.history_end - timedelta(days=self.history_days)

    @property
    def last_day(self) -> date:
        return self.history_end + timedelta(days=self.daily_days)

    @property
    def buckets(self) -> list[str]:
        """The names of all drops: ``history``, then each day as ``YYYY-MM-DD``."""
        days = (
            self.history_end + timedelta(days=n + 1) for n in range(self.daily_days)
        )
        return [HISTORY, *(day.isoformat() for day in days)]


CALENDAR = DropCalendar()
AS_OF = CALENDAR.last_day

# Run dates of the scheduled loads: after the backfill, at month end, and on the as-of date.
RUN_DATES = (CALENDAR.history_end, date(2026, 1, 31), AS_OF)

# Inclusive range of drop dates loaded by each run. The last run loads all remaining drops.
RUN_DROP_DATE_RANGES = tuple(
    zip(
        (date.min, *(day + timedelta(days=1) for day in RUN_DATES)),
        (*RUN_DATES[:-1], date.max),
    )
)

# The recent activity window starts this many days before the as-of date.
RECENT_DAYS = 30

# Lookback window for incremental merges, in days before the stored watermark.
LOOK_BACK_DAYS = 7

# Catalog publication dates: month end and the Saturday after the last drop.
PUBLICATION_DATES = (RUN_DATES[1], date(2026, 2, 14))
