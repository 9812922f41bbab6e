"""Exact money rounding written as DuckDB SQL text.

The reference SQL beside each query (``*_SQL`` constants) is evaluated by
DuckDB in the test suite.  DuckDB averages decimals as doubles, so these
helpers aggregate integer micro-units and round half away from zero with
integer arithmetic, which matches the decimal arithmetic used on Spark.
"""

from __future__ import annotations


def units(x: str) -> str:
    """A money expression as an integer count of millionths."""
    return f"CAST(round(({x}) * 1000000) AS HUGEINT)"


def round_units(total: str, places: int = 2, n: str = "1") -> str:
    """Round ``total / n`` (``total`` in millionths) to ``places`` decimals."""
    d = 10 ** (6 - places)
    return (f"(CASE WHEN ({n}) = 0 OR ({total}) IS NULL THEN NULL ELSE "
            f"CAST(sign({total}) * ((2 * abs({total}) + ({n}) * {d}) // (2 * ({n}) * {d})) AS DOUBLE)"
            f" / {10 ** places}.0 END)")


def sum_round(x: str, places: int = 2) -> str:
    """``round(sum(x), places)`` computed exactly."""
    return round_units(f"sum({units(x)})", places)


def avg_round(x: str, places: int = 2) -> str:
    """``round(avg(x), places)`` computed exactly."""
    return round_units(f"sum({units(x)})", places, f"count({x})")


def value_round(x: str, places: int = 2) -> str:
    """``round(x, places)`` half away from zero."""
    return round_units(units(x), places)


ORDER_TS_SQL = (r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')"
                r" THEN TRY_CAST({c} AS TIMESTAMP) END")
ISO_DATE_SQL = r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST({c} AS DATE) END"

COUNTED = "(status IS NOT NULL AND status NOT IN ('cancelled', 'refunded'))"
