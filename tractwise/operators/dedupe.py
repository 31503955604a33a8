"""Keeping one row per key, and appending only rows whose key is new."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_key(col: str | Column, nulls_last: bool = True, descending: bool = False) -> Column:
    """A struct that orders like ``col`` ascending (or descending for numbers), NULLs last/first.

    Used inside ``min(struct(...))``: a leading NULL flag moves NULLs to the chosen end, since
    struct comparison puts a NULL field first.
    """
    c = F.col(col) if isinstance(col, str) else col
    value = -c if descending else c
    flag = c.isNull() if nulls_last else c.isNotNull()
    return F.struct(flag.alias("n"), value.alias("v"))


def first_per_key(df: DataFrame, keys: list[str], order: list[Column],
                  payload: list[str] | None = None) -> DataFrame:
    """Keep one row per key: the row whose ``order`` tuple is least.

    Written as ``min(struct(order..., payload...))`` grouped by the keys rather than a
    ``row_number`` window, so Spark combines map-side before the shuffle.  A key holding a third
    of all rows then costs one partial aggregate per input partition instead of one huge sorted
    window partition.  ``order`` must break ties among distinct rows for a deterministic pick;
    the payload columns are compared last.
    """
    payload = payload if payload is not None else [c for c in df.columns if c not in keys]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [sort_key(c).alias(f"_p{i}") for i, c in enumerate(payload)]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return picked.select(*keys, *[F.col(f"_best._p{i}.v").alias(c) for i, c in enumerate(payload)])


def least_row(df: DataFrame, keys: list[str], columns: list[str] | None = None,
              nulls_last: bool = True) -> DataFrame:
    """One row per key: the least row comparing ``columns`` in order, text in binary order."""
    columns = columns if columns is not None else [c for c in df.columns if c not in keys]
    order = [sort_key(c, nulls_last).alias(f"_o{i}") for i, c in enumerate(columns)]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_best"))  # holds each value once
    return picked.select(*keys, *[F.col(f"_best._o{i}.v").alias(c) for i, c in enumerate(columns)])


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def insert_if_absent(target: DataFrame | None, new: DataFrame, keys: list[str],
                     null_safe: bool = True) -> DataFrame:
    """Rows of ``new`` whose key is not already in ``target`` (a left anti join).

    ``new`` must already hold one row per key.  With ``null_safe`` a NULL key part matches a
    NULL, which is what makes a natural key holding NULLs repeatable; without it NULL keys never
    collide, as in a SQL unique constraint.
    """
    if target is None:
        return new
    existing = target.select(*keys)
    if null_safe:
        return new.join(existing, null_safe_condition(new, existing, keys), "left_anti")
    return new.join(existing, keys, "left_anti")
