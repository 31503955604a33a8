"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.numeric import coerce_number
from tractwise.schemas import EXTRACT_SCHEMAS, MISSING_TOKENS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one raw table with its declared schema; project early so the scan prunes columns."""
    reader = spark.read
    schema = EXTRACT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def read_typed_csv(spark: SparkSession, path: str, schema, text_columns=()) -> DataFrame:
    """Read a headed CSV (RFC 4180 quoting) binding columns by header name, not position.

    Every field is read as text.  A declared text column, or one listed in ``text_columns``, stays
    exactly as delivered: leading zeros, blanks, commas, quotes and line breaks.  Others are parsed
    as numbers or dates, and what does not parse becomes NULL, as do empty fields and the usual
    missing-value tokens in any column.  A declared column that the file lacks is NULL.

    A quoted field may hold line breaks, so a file is read by one task, as a stream; a delivery of
    several files (a folder, all with one header) is read in parallel.
    """
    raw = spark.read.options(header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE",
                             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    present = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        src, kind = present.get(field.name.lower()), field.dataType.simpleString()
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        given = F.col(f"`{src}`")
        value = F.when(~given.isin("", *MISSING_TOKENS), given)
        if field.name not in text_columns and kind != "string":
            value = value.try_cast(kind) if kind in ("date", "timestamp", "boolean") else coerce_number(value, kind)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def scan_delivery(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A delivered file of table ``name``, as a headed CSV (``*.csv``) or as Parquet."""
    schema = EXTRACT_SCHEMAS[name]
    if path.lower().endswith(".csv"):
        return read_typed_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy access to the raw tables of one folder (``<dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_table(self.spark, self.dir, name)

    def path(self, name: str) -> str:
        return table_path(self.dir, name)
