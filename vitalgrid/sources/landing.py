"""Landing the raw indicator extract as a staging table.

The extract is read by position: whatever its header says, the first 34
fields become the 34 staging columns.  The text landing keeps every field
exactly as stored; the typed landing parses the declared integer and decimal
fields and names the fields that did not fit, so those rows can be held back.
CSV input is read with quotes and doubled-quote escapes (a field holding a
comma and doubled quotes stays one field) and an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..schemas import STAGING_COLUMNS, STAGING_TEXT_SCHEMA, STAGING_TYPED

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER = r"^[+-]?[0-9]+$"


def read_extract_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a comma-separated, quoted extract with a header, all fields as text.

    Values may hold line breaks, so a file is read by one task; spread a large
    extract over several files.  ``multiline=False`` splits files, but only
    for extracts without such values.
    """
    return (spark.read.schema(STAGING_TEXT_SCHEMA)
            .option("header", True).option("quote", '"').option("escape", '"').option("lineSep", "\n")
            .option("multiLine", multiline).option("mode", "PERMISSIVE")
            .csv(path))


def write_extract_csv(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write an extract as CSV files that ``read_extract_csv`` reads back without a change.

    Each file has a header.  NULL and '' are both written as nothing.
    """
    (df.write.option("header", True).option("quote", '"').option("escape", '"').option("lineSep", "\n")
     .option("nullValue", "").option("emptyValue", "").option("maxRecordsPerFile", rows_per_file)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def land_csv(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Land CSV files as the text staging table at ``out``/staging; the row count goes to ``out``/report."""
    land_text(read_extract_csv(spark, path)).write.parquet(f"{out}/staging")
    landed = spark.read.parquet(f"{out}/staging")
    landed.agg(F.count(F.lit(1)).alias("landed_rows")).write.parquet(f"{out}/report")
    return landed


def read_csv_inferred(spark: SparkSession, path: str, na_values: list[str] | None = None) -> DataFrame:
    """Names from the header, types inferred from all values but missing ones.

    Raises ``FileNotFoundError`` when the path does not exist.
    """
    from .store import path_exists
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    from ..operators.profiling import staging_infer_schema
    text = spark.read.option("header", True).option("escape", '"').csv(path)
    if na_values:
        text = text.replace({token: None for token in na_values})
    types = {r["column_name"]: r["inferred_type"] for r in staging_infer_schema(text).collect()}  # one row a column
    return text.select(*[F.expr(f"try_cast(trim(`{c}`) AS {types[c]})").alias(c)
                         if types.get(c, "string") != "string" else F.col(f"`{c}`") for c in text.columns])


def by_position(df: DataFrame) -> DataFrame:
    """The first 34 fields of any input as the 34 staging columns, as text."""
    if len(df.columns) < len(STAGING_COLUMNS):
        raise ValueError(f"extract has {len(df.columns)} fields, expected {len(STAGING_COLUMNS)}")
    return df.select(*[F.col(f"`{src}`").cast("string").alias(dst)
                       for src, dst in zip(df.columns, STAGING_COLUMNS)])


def land_text(df: DataFrame) -> DataFrame:
    """Staging rows as stored: no trimming, case change or number parsing."""
    return by_position(df)


def _typed_field(c: str, dtype) -> tuple[Column, Column]:
    s = strip_ws(F.col(c))
    if dtype.typeName() == "decimal":
        ok = s.rlike(PLAIN_DECIMAL)
        parsed = F.when(ok, s.try_cast(dtype))
    else:
        ok = s.rlike(INTEGER)
        parsed = F.when(ok, s.try_cast(dtype))
    failed = F.col(c).isNotNull() & (s != "") & parsed.isNull()
    return parsed, failed


def land_typed(df: DataFrame) -> DataFrame:
    """Staging rows with declared types and ``bad_fields`` naming fields that did not fit."""
    text = by_position(df)
    cols, failures = [], []
    for c in STAGING_COLUMNS:
        if c in STAGING_TYPED:
            parsed, failed = _typed_field(c, STAGING_TYPED[c])
            cols.append(parsed.alias(c))
            failures.append(F.when(failed, F.lit(c)))
        else:
            cols.append(F.col(c))
    bad = F.array_join(F.array_compact(F.array(*failures)), ",")
    return text.select(*cols, bad.alias("bad_fields"))


def quarantine(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed rows into (clean, held back) by ``bad_fields``."""
    return typed.where(F.col("bad_fields") == ""), typed.where(F.col("bad_fields") != "")
