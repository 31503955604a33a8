"""Compact, ordered surrogate keys without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.sources.intermediate import stored


def assign_surrogate_keys(df: DataFrame, order: list[str], id_col: str, start: int = 1,
                          id_type: str = "bigint", partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending ``order`` (NULLs first).

    ``order`` must be unique per row.  Rows are range-partitioned by it, sorted and written with their
    place in their partition; adding the row counts of the partitions before gives the number, without
    another exchange.  Only these counts, one per partition, reach the driver.
    """
    by = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    # The upper bits of this id hold the partition, the lower 33 the place in it.
    rows = stored(ranged.sortWithinPartitions(*by).withColumn("_place", F.monotonically_increasing_id()), "keys")
    part = F.shiftright("_place", 33)
    offsets, before = [], start
    for key, count in sorted(tuple(r) for r in rows.groupBy(part.alias("_part")).count().collect()):
        offsets.append((key, before))
        before += count
    shifts = df.sparkSession.createDataFrame(offsets, "_part bigint, _before bigint")
    numbered = rows.join(F.broadcast(shifts), part == F.col("_part"))
    return numbered.select(*df.columns, (F.col("_place").bitwiseAND((1 << 33) - 1) + F.col("_before")).cast(id_type).alias(id_col))


def next_id(existing: DataFrame | None, id_col: str) -> int:
    """One above the highest id in ``existing`` (1 for an empty or absent table)."""
    if existing is None:
        return 1
    top = existing.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1
