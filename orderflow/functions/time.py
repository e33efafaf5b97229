"""Clock and business-zone helpers.

Local days and hours are derived from epoch microseconds shifted by the zone's
offset, so results never depend on the session time zone. Parameters such as
``as_of`` are resolved on the driver into literals, which lets Catalyst fold
them and push time bounds on the raw ``created_at`` column into the scan.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow import config
from orderflow.errors import InvalidFilter

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_instant(value: str | dt.datetime | None) -> dt.datetime:
    """An aware UTC datetime from a datetime or ISO text; naive values are UTC."""
    if value is None:
        return config.DEFAULT_AS_OF
    if isinstance(value, str):
        text = value.strip().replace(" UTC", "").replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def zone(tz: str | None) -> ZoneInfo:
    try:
        return ZoneInfo(tz or config.DEFAULT_TZ)
    except Exception as exc:
        raise InvalidFilter(f"unknown time zone {tz!r}") from exc


def local_date(as_of: dt.datetime, tz: str) -> dt.date:
    return as_of.astimezone(zone(tz)).date()


def local_midnight_utc(day: dt.date, tz: str) -> dt.datetime:
    """The UTC instant at which ``day`` starts in zone ``tz``."""
    return dt.datetime.combine(day, dt.time(0), tzinfo=zone(tz)).astimezone(dt.timezone.utc)


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def local_micros(col: Column | str, tz: str) -> Column:
    """Epoch microseconds of the local wall-clock time of ``col`` in ``tz``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(F.from_utc_timestamp(c, tz))


def local_day(col: Column | str, tz: str) -> Column:
    """The local calendar date of an instant."""
    return F.date_from_unix_date(F.floor(local_micros(col, tz) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_hour(col: Column | str, tz: str) -> Column:
    """The local hour of day, 0 to 23, of an instant."""
    return F.pmod(F.floor(local_micros(col, tz) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def local_month(col: Column | str, tz: str) -> Column:
    """The local calendar month of an instant as yyyy-MM text."""
    return F.date_format(local_day(col, tz), "yyyy-MM")


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end``, microseconds kept."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
