"""Parsing landed date text.

Landed order dates are zone-less ISO text.  Only ``YYYY-MM-DD`` followed by
``T`` or one space, ``HH:MM:SS`` and an optional fraction of up to six digits
is accepted; everything else parses to NULL instead of failing the job (the
session runs in ANSI mode, where a plain cast would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_timestamp(c: str | Column) -> Column:
    """Text to a UTC timestamp under the strict pattern above, else NULL."""
    text = _col(c)
    return F.when(text.rlike(ORDER_TS_PATTERN), text.try_cast("timestamp"))


def parse_iso_date(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text to a date, else NULL (invalid days included)."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c), "month")
