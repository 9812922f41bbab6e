"""Merging a change set into a table, as functions that return the table's
next state.

Semantics follow SQL ``MERGE``: NULL keys never match, unmatched target rows
survive unchanged, and the source must hold at most one row per non-NULL key
(``reduce_changes`` makes it so).  A match is detected with a marker column,
never by coalescing the two sides, so a NULL in the source can overwrite a
value.

Plan shape: the target is joined to the source with the source on the build
side, so when the change set is small adaptive execution broadcasts it and
the large target is scanned without being shuffled.  New keys are found with
an anti join of the source against the target's key column only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators.dedup import keep_first

_SRC = "_src_"
_MATCHED = "_src_matched"


def reduce_changes(source: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per non-NULL key (the first under ``order``); NULL-key rows all
    stay, since they never match anything."""
    keyed = keep_first(source.filter(F.col(key).isNotNull()), [key], order)
    return keyed.unionByName(source.filter(F.col(key).isNull()))


class Sides:
    """Column accessors for merge conditions: ``t("c")`` is the target's
    value, ``s("c")`` the source's."""

    @staticmethod
    def t(name: str) -> Column:
        return F.col(name)

    @staticmethod
    def s(name: str) -> Column:
        return F.col(_SRC + name)


def merge(target: DataFrame, source: DataFrame, key: str, *,
          update: Mapping[str, Callable[[type[Sides]], Column]] | str | None = None,
          update_when: Callable[[type[Sides]], Column] | None = None,
          delete_when: Callable[[type[Sides]], Column] | None = None,
          insert: bool = True) -> DataFrame:
    """The next state of ``target`` after merging ``source`` on ``key``.

    ``update`` is ``"all"`` (replace the whole row with the source row) or a
    mapping of column to new value; ``update_when`` and ``delete_when`` are
    extra conditions on a matched pair (a NULL condition is false);
    ``insert`` adds source rows whose key matches no target row.
    """
    cols = target.columns
    src = source.select(*[F.col(c).alias(_SRC + c) for c in source.columns],
                        F.lit(True).alias(_MATCHED))
    joined = target.join(src, F.col(key) == F.col(_SRC + key), "left")
    matched = F.col(_MATCHED).isNotNull()
    if delete_when is not None:
        joined = joined.filter(~(matched & F.coalesce(delete_when(Sides), F.lit(False))))
    do_update = matched
    if update_when is not None:
        do_update = matched & F.coalesce(update_when(Sides), F.lit(False))
    if update == "all":
        values = {c: Sides.s(c) for c in cols}
    else:
        values = {c: fn(Sides) for c, fn in (update or {}).items()}
    out = joined.select(*[F.when(do_update, values[c]).otherwise(F.col(c)).alias(c)
                          if c in values else F.col(c) for c in cols])
    if not insert:
        return out
    new_rows = source.join(target.select(key), key, "left_anti").select(*cols)
    return out.unionByName(new_rows)


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Replace matched rows whole and insert the rest (type 1 history)."""
    keys = source.select(key).filter(F.col(key).isNotNull())
    return target.join(keys, key, "left_anti").unionByName(source.select(*target.columns))


def insert_new(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Add source rows whose key is not in the target; leave the rest."""
    return target.unionByName(
        source.join(target.select(key), key, "left_anti").select(*target.columns))


def delete_matching(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Remove target rows whose key appears in ``keys`` (NULL matches nothing)."""
    return target.join(keys.select(key).filter(F.col(key).isNotNull()).distinct(), key,
                       "left_anti")


def update_where(df: DataFrame, predicate: Column, values: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE predicate`` (a NULL predicate updates nothing)."""
    cond = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in values.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE ... WHERE predicate`` (a NULL predicate keeps the row)."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))
