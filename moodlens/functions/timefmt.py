"""Time formatting and the collector's date cut-offs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The feed's creation-time form, e.g. 'Mon Mar 02 12:00:00 +0000 2026'.
FEED_TIME_RE = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$"
TEN_SECONDS_US = 10_000_000
DAY_US = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def format_time(ts: Column, fmt: str = DEFAULT_FORMAT) -> Column:
    """Render a timestamp in UTC, whatever the session's time zone; fractions are dropped."""
    clock = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
             + F.make_dt_interval(secs=F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("decimal(18,6)")))
    # A timestamp without a zone prints in the default form as it is.
    return clock.cast("string") if fmt == DEFAULT_FORMAT else F.date_format(clock, fmt)


def parse_feed_time(s: Column) -> Column:
    """Parse the feed's created_at form as UTC; anything else gives NULL."""
    body = F.substring(s, 5, 100)
    return F.when(s.rlike(FEED_TIME_RE), F.try_to_timestamp(body, F.lit("MMM dd HH:mm:ss xx yyyy")))


def window_start(ts: Column, width_us: int = TEN_SECONDS_US) -> Column:
    """Start of the tumbling window [t, t + width) holding ts, t a multiple of width since the epoch."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_us)))


def cutoff_slots(created_at: Column, as_of: str | dt.date) -> tuple[Column, Column]:
    """The earliest of three collection slots admitting a post: (slot, until).

    Slot 1 admits posts before as_of - 4 days, slot 2 before as_of - 2 days,
    slot 3 everything (no cut-off).
    """
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    cut1, cut2 = day - dt.timedelta(days=4), day - dt.timedelta(days=2)

    def before(d: dt.date) -> Column:
        return created_at < F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc))

    slot = F.when(before(cut1), 1).when(before(cut2), 2).otherwise(3).cast("int")
    until = (F.when(slot == 1, F.lit(cut1)).when(slot == 2, F.lit(cut2))).cast("date")
    return slot, until
