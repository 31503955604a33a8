"""Data-quality checks that return violating rows instead of aborting a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def required(col: str) -> tuple[str, str, Column]:
    return col, "required", F.col(col).isNull()


def too_long(col: str, limit: int) -> tuple[str, str, Column]:
    return col, "too_long", F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False))


def unknown_label(col: str, allowed: list[str]) -> tuple[str, str, Column]:
    return col, "unknown_label", F.col(col).isNotNull() & ~F.col(col).isin(allowed)


def violations(df: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Per row, the (column, rule) pairs it breaks, as an array (empty when the row is clean)."""
    hits = [F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
            for col, rule, cond in rules]
    return df.withColumn("_violations", F.filter(F.array(*hits), lambda x: x.isNotNull()))


def check_domains(df: DataFrame, table_name: str, rules: list[tuple[str, str, Column]],
                  record_id: str | None = None) -> DataFrame:
    """One row per distinct (table, record id, column, rule) that a row violates."""
    record_id = record_id or df.columns[0]
    flagged = violations(df.select(*df.columns), rules)
    out = (flagged.select(F.lit(table_name).alias("table_name"),
                          F.col(record_id).cast("string").alias("record_id"),
                          F.explode("_violations").alias("v"))
           .select("table_name", "record_id", "v.column_name", "v.rule"))
    return out.distinct()


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, else NULL (a chain of ``when``)."""
    expr = None
    for name, cond in reversed(rules):
        inner = F.lit(None).cast("string") if expr is None else expr
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(inner)
    return expr


def with_first_violation(df: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Each row with the first rule it breaks as ``reason`` and that rule's column as
    ``reason_column`` (both NULL for a valid row)."""
    return df.select("*", first_failure([(rule, cond) for _, rule, cond in rules]).alias("reason"),
                     first_failure([(col, cond) for col, _, cond in rules]).alias("reason_column"))


def check_unique(df: DataFrame, table_name: str, key: Column, parts: list[Column]) -> DataFrame:
    """Keys that occur in more than one row; a key with any NULL part never collides."""
    present = None
    for p in parts:
        present = p.isNotNull() if present is None else present & p.isNotNull()
    return (df.where(present).groupBy(key.alias("key_value")).count()
            .where(F.col("count") > 1)
            .select(F.lit(table_name).alias("table_name"), "key_value",
                    F.col("count").alias("rows")))


def check_foreign_keys(child: DataFrame, parent: DataFrame, child_cols: list[Column],
                       parent_cols: list[Column], relation: str) -> DataFrame:
    """Child references with no parent, counted per key; a key with a NULL part passes.

    Child rows are counted per key before the anti join (combined map-side), so a hot child key
    reaches the join as one row; parent keys are de-duplicated likewise.
    """
    names = [f"_k{i}" for i in range(len(child_cols))]
    c = child.select(*[col.alias(n) for col, n in zip(child_cols, names)])
    for n in names:
        c = c.where(F.col(n).isNotNull())
    counted = c.groupBy(*names).agg(F.count(F.lit(1)).alias("rows"))
    p = parent.select(*[col.alias(n) for col, n in zip(parent_cols, names)]).distinct()
    orphans = counted.join(p, names, "left_anti")
    key = F.concat_ws("|", *[F.col(n).cast("string") for n in names])
    return orphans.select(F.lit(relation).alias("relation"), key.alias("child_key"), "rows")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: its rows, filled (non-NULL) values and exact number of distinct ones; for text the
    total length in characters (NULL for other columns), for numbers the least and greatest value (NULL
    for other columns).

    The table is read once.  Equal values of a column are counted together before anything is exchanged,
    so neither a common value nor a column lands in one task as a whole."""
    cells = []
    for name, kind in df.dtypes:
        value, is_number = F.col(f"`{name}`"), kind not in ("string", "date", "timestamp", "boolean", "binary")
        if kind in ("double", "float"):
            value = F.when(~F.isnan(value), value + F.lit(0.0))  # one zero, and NaN as missing
        cells.append(F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"), value.cast("string").alias("value"),
                              (value.cast("double") if is_number else F.lit(None).cast("double")).alias("number")))
    values = df.select(F.explode(F.array(*cells)).alias("c")).groupBy("c.column_name", "c.kind", "c.value").agg(
        F.count(F.lit(1)).alias("n"), F.min("c.number").alias("number"))
    filled = F.col("value").isNotNull()
    length = F.coalesce(F.sum(F.when(filled, F.char_length("value") * F.col("n"))), F.lit(0))
    return values.groupBy("column_name", "kind").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"), length.alias("characters"), F.min("number").alias("least"),
        F.max("number").alias("greatest")).select(
        "column_name", "rows", "filled", "distinct_values", F.when(F.col("kind") == "string", F.col("characters")).alias("characters"),
        "least", "greatest")
