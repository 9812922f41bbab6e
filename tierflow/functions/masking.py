"""Masks for personal data.  They are data transformations, not a security
boundary: whoever can read the stored files can read the raw values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_email(c: str | Column) -> Column:
    """First two characters, then ``***@***.com``; NULL stays NULL."""
    e = _col(c)
    return F.concat(F.substring(e, 1, 2), F.lit("***@***.com"))


def mask_phone(c: str | Column) -> Column:
    """``***-***-`` and the last four characters; NULL stays NULL."""
    p = _col(c)
    return F.concat(F.lit("***-***-"), F.substring(p, -4, 4))


def mask_ssn(c: str | Column) -> Column:
    """``***-**-`` and the last four characters; NULL stays NULL."""
    s = _col(c)
    return F.concat(F.lit("***-**-"), F.substring(s, -4, 4))
