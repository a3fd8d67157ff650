"""Text forms of minutes used by the store and by forecast requests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_DAY = "yyyyMMdd"        # speed statistics hash key prefix
STORE_MINUTE = "HHmm"          # speed statistics field
FORECAST_KEY = "yyyy-MM-dd HH:mm"  # forecast hash key and request form
MODEL_VERSION = "yyyyMMddHHmmss"   # version suffix of a saved model


def instant(moment: datetime) -> Column:
    """The moment as a timestamp; one without a zone is read as UTC, whatever the machine's zone."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def _int(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def checked_minute(year: Column, month: Column, day: Column, hour: Column, minute: Column,
                   second: Column | None = None) -> Column:
    """UTC timestamp of a calendar minute, or null if any part is out of range."""
    second = F.lit(0) if second is None else second
    ok = (hour < 24) & (minute < 60) & (second < 60)
    return F.when(ok, F.try_make_timestamp(year, month, day, hour, minute, F.lit(0)))


def parse_store_day_minute(day_text: Column, hhmm_text: Column) -> Column:
    """Timestamp of 'yyyyMMdd' plus 'HHmm' when both are exact and real."""
    ok = day_text.rlike(r"^[0-9]{8}\z") & hhmm_text.rlike(r"^[0-9]{4}\z")
    ts = checked_minute(_int(day_text, 1, 4), _int(day_text, 5, 2), _int(day_text, 7, 2),
                        _int(hhmm_text, 1, 2), _int(hhmm_text, 3, 2))
    return F.when(ok, ts)


def parse_forecast_key(text: Column) -> Column:
    """Timestamp of an exact 'yyyy-MM-dd HH:mm' text with a real date and time."""
    ok = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z")
    ts = checked_minute(_int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2),
                        _int(text, 12, 2), _int(text, 15, 2))
    return F.when(ok, ts)


_REQUEST = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\z"


def strip_space(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_request_minute(text: Column) -> Column:
    """Minute asked for in a typed request, seconds dropped; null when invalid.

    Accepted: 'yyyy-MM-dd H:mm' or 'yyyy-MM-dd HH:mm', optionally ':ss', all
    ASCII digits, after trimming white space.
    """
    t = strip_space(text)
    ok = t.rlike(_REQUEST)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _REQUEST, i).cast("int")

    second = F.when(F.regexp_extract(t, _REQUEST, 7) != "", part(7)).otherwise(F.lit(0))
    ts = checked_minute(part(1), part(2), part(3), part(4), part(5), second)
    return F.when(ok, ts)


def stats_hash_key(bucket_ts: Column, monitor_id: Column) -> Column:
    return F.concat(F.date_format(bucket_ts, STORE_DAY), F.lit("_"), monitor_id)


def stats_field(bucket_ts: Column) -> Column:
    return F.date_format(bucket_ts, STORE_MINUTE)


def forecast_hash_key(bucket_ts: Column) -> Column:
    return F.date_format(bucket_ts, FORECAST_KEY)


def minute_slot(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 UTC."""
    return F.floor(F.unix_seconds(ts) / F.lit(60)).cast("long")
