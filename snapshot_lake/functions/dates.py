"""Day labels: eight-digit ``yyyyMMdd`` text naming a snapshot day."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = "yyyyMMdd"
_DAY_RE = re.compile(r"\d{8}")


def day_label(ts: Column | str) -> Column:
    """Calendar date of a timestamp as ``yyyyMMdd``; null stays null.

    Timestamps without a time zone are labelled as stored, with no shift.
    """
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, DAY_PATTERN)


def label_to_date(label: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` label back into a DATE (null when not a date)."""
    c = F.col(label) if isinstance(label, str) else label
    return F.try_to_date(c, DAY_PATTERN)


def is_day(label: Column | str) -> Column:
    """True for a real ``yyyyMMdd`` date, false for anything else."""
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(c.rlike(r"^[0-9]{8}$") & label_to_date(c).isNotNull(), F.lit(False))


def check_day(day: str) -> str:
    """Return ``day`` if it is a real ``yyyyMMdd`` date, else raise ValueError.

    Day labels become path segments, so they are checked before any write.
    """
    if not isinstance(day, str) or not _DAY_RE.fullmatch(day):
        raise ValueError(f"day label must be eight digits yyyyMMdd, got {day!r}")
    try:
        _dt.datetime.strptime(day, "%Y%m%d")
    except ValueError as exc:
        raise ValueError(f"day label {day!r} is not a calendar date") from exc
    return day


def today_label() -> str:
    """Today's label in UTC, the default day of a run."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d")
