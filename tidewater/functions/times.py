"""Time column expressions. They assume a UTC session (see ``session``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written cursor values look like 2025-10-01T12:00:00Z.
ISO_Z_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# An ISO-8601 date-time as the API writes it: seconds, an optional fraction,
# then Z or a numeric offset. T and Z are upper case.
ISO_DATETIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(c: str | Column) -> Column:
    """An ISO-8601 string (``Z`` or ``+HH:MM`` offset) as a timestamp instant.

    Offsets are honoured. In ANSI mode an unreadable string fails the job.
    """
    return _col(c).cast("timestamp")


def utc_wallclock(c: str | Column) -> Column:
    """A timestamp instant as UTC wall-clock time without a zone."""
    return _col(c).cast("timestamp_ntz")


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(_col(c))


def iso_utc_text(c: str | Column) -> Column:
    """A timestamp written as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC."""
    return F.date_format(_col(c), ISO_Z_PATTERN)


def utc_literal(value: dt.datetime, kind: str = "timestamp") -> Column:
    """A UTC date-time as a literal, whatever time zone the driver runs in.

    A Python date-time passed to Spark is read in the driver's own zone, so the
    literal is built from text, which the session reads as UTC.
    """
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(kind)
