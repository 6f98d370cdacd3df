"""Time arithmetic on zone-free timestamps and the load clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a zone-free timestamp (floored).

    Computed from the wall-clock value, so the session time zone and its
    daylight-saving shifts never change the result.
    """
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _as_col(ts).cast("timestamp_ntz"))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Difference of whole epoch seconds, ``end - start``; negative values are kept."""
    return epoch_seconds(end) - epoch_seconds(start)


@dataclass(frozen=True)
class LoadClock:
    """One load time per run, resolved once on the driver and injectable in tests."""

    load_time: datetime
    batch_date: date

    @classmethod
    def now(cls) -> "LoadClock":
        t = datetime.now(timezone.utc)
        return cls(t.replace(tzinfo=None), t.date())

    def load_time_col(self) -> Column:
        """The load time as a ``timestamp`` literal, equal on every row."""
        instant = self.load_time.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
        return F.lit(instant).cast("timestamp")


def load_clock(at: datetime | None = None) -> LoadClock:
    """The clock of one load: now, or a fixed time (for replays and tests)."""
    if at is None:
        return LoadClock.now()
    return LoadClock(at.replace(tzinfo=None), at.date())
