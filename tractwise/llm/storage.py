"""Intermediate tables of long text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tractwise.sources import intermediate


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """As :func:`tractwise.sources.intermediate.stored`, freeing the exchange files behind it."""
    return intermediate.stored(df, name, release=True)
