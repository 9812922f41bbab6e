"""Text standardisation for customer records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def proper_name(c: str | Column) -> Column:
    """Trim spaces at both ends, then upper-case the first letter of every
    space-separated word and lower-case the rest (``mary-JANE`` becomes
    ``Mary-jane``)."""
    return F.initcap(F.trim(_col(c)))


def normalized_email(c: str | Column) -> Column:
    """Trim and lower-case; malformed addresses are kept as they are."""
    return F.lower(F.trim(_col(c)))


def email_is_valid(c: str | Column) -> Column:
    """Exactly one ``@`` with non-empty parts, no spaces, and a ``.`` after the
    ``@``.  NULL counts as invalid."""
    e = _col(c)
    return F.coalesce(
        e.rlike(r"^[^@\s]+@[^@\s]+$") & F.substring_index(e, "@", -1).contains("."),
        F.lit(False))


def email_domain(c: str | Column) -> Column:
    e = _col(c)
    return F.when(email_is_valid(e), F.substring_index(e, "@", -1))


def digits_only(c: str | Column) -> Column:
    """Digits of a text, NULL when there are none."""
    d = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def zip5(c: str | Column) -> Column:
    """Five-digit zip from ``NNNNN`` or ``NNNNN-NNNN`` text, leading zeros kept."""
    z = _col(c)
    return F.when(z.rlike(r"^\d{5}(-\d{4})?$"), F.substring(z, 1, 5))


def capitalized(c: str | Column) -> Column:
    """First character upper case, the rest lower case."""
    t = _col(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
