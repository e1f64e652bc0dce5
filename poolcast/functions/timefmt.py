"""Timestamp parsing and display. Jobs run with the session time zone at UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from poolcast import settings as S


_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text such as 2030-06-17T16:00:00Z as an instant; null unless it has a full date and a time."""
    return F.when(text.rlike(_INSTANT), text.try_cast("timestamp"))


def parse_form_time(text: Column, fmt: str = S.FORM_TS_FORMAT, offset: str = S.FORM_UTC_OFFSET) -> Column:
    """Form wall time at a fixed UTC offset, as an instant; null if unreadable."""
    return F.try_to_timestamp(F.concat(text, F.lit(" " + offset)), F.lit(fmt + " XXX"))


def parse_form_day(text: Column, fmt: str = S.FORM_TS_FORMAT) -> Column:
    """The calendar day of a form timestamp, in its own wall time."""
    return F.to_date(F.try_to_timestamp(text, F.lit(fmt)))


def local_wall_time(ts: Column, zone: str = S.DISPLAY_TZ) -> Column:
    """The wall-clock time of an instant in `zone` (for a UTC session)."""
    return F.from_utc_timestamp(ts, zone)


def local_date(ts: Column, zone: str = S.DISPLAY_TZ) -> Column:
    return F.to_date(local_wall_time(ts, zone))


def format_kickoff(ts: Column, zone: str = S.DISPLAY_TZ, fmt: str = S.KICKOFF_FORMAT) -> Column:
    """Kick-off as local date, two spaces, a bar, two spaces, 24-hour time."""
    return F.date_format(local_wall_time(ts, zone), fmt)
