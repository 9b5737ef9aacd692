"""Time bounds, UTC dates and formatting, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# The ISO-8601 UTC forms accepted on the wire: 'YYYY-MM-DDTHH:MM:SS[.fraction]Z'.
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def day_start(day: dt.date | str) -> dt.datetime:
    """Midnight UTC of a calendar day, as an aware datetime literal."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def instant(value: dt.datetime | str) -> dt.datetime:
    """An aware UTC datetime from an ISO string (a trailing 'Z' is allowed)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def parse_iso_utc(s: Column | str) -> Column:
    """Parse the wire time form; anything else (a comma before the fraction, a
    missing zone, a number) gives null.  Digits beyond microseconds are cut."""
    c = F.col(s) if isinstance(s, str) else s
    micros = F.regexp_replace(c, r"(\.\d{6})\d+", "$1")
    return F.when(c.rlike(ISO_UTC), micros.try_cast("timestamp"))


def _in_utc(ts: Column) -> Column:
    # Shift so that rendering in the session zone shows the UTC wall clock.
    return F.to_utc_timestamp(ts, F.current_timezone())


def iso_millis(ts: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.mmmZ' in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(_in_utc(c), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def iso_seconds(ts: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' in UTC, truncated to the second."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(_in_utc(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def permalink(tweet_id: Column | str, template: str) -> Column:
    """Fill '{tweet_id}' in ``template`` with the id's decimal digits."""
    c = F.col(tweet_id) if isinstance(tweet_id, str) else tweet_id
    digits = c.cast("decimal(38,0)").cast("string")
    return F.replace(F.lit(template), F.lit("{tweet_id}"), digits)
