"""Extract-side cleaning: deduplicate, strip, parse numbers, stamp the batch.

Duplicates are removed before stripping, so rows that differ only in padding
both survive (and become equal).  Only hashes of the rows are shuffled, and the
few rows whose hash repeats; everything else is a projection of the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import maybe_padded, parse_decimal_text, parse_whole_number, strip_ws
from ..schemas import STAGING_COLUMNS
from .keys import BROADCAST_MAX_BYTES, plan_size_bytes


def dedupe_rows(df: DataFrame, save: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Drop rows equal in every column (NULL equals NULL), keeping one.

    ``save`` stores a table and returns it as read back.  With it, the hashes
    that several rows share are found first: all other rows are kept where they
    are, and only rows with such a hash are shuffled and compared.  Without it,
    or when too many hashes repeat to broadcast them, all rows are shuffled.
    """
    if save is None:
        return df.dropDuplicates()
    row = F.xxhash64(*df.columns)
    repeated = save(df.groupBy(row.alias("_row")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_row"))
    if plan_size_bytes(repeated) > BROADCAST_MAX_BYTES:
        return df.dropDuplicates()
    hashed, repeated = df.withColumn("_row", row), F.broadcast(repeated)
    return (hashed.join(repeated, "_row", "left_anti").drop("_row")
            .unionByName(hashed.join(repeated, "_row", "left_semi").drop("_row").dropDuplicates()))


def strip_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Strip outer Unicode whitespace from every (or the listed) text column."""
    text = [c for c, t in df.dtypes if t == "string"]
    cols = [c for c in (cols or text) if c in text]
    if not cols:
        return df
    # Most rows need no stripping, which costs far more than a look at the whole row.
    return (df.withColumn("_padded", maybe_padded(cols))
            .withColumns({c: F.when(F.col("_padded"), strip_ws(c)).otherwise(F.col(c)) for c in cols}).drop("_padded"))


def coerce_measure(df: DataFrame, col: str = "DataValue", out: str = "DataValue_numeric") -> DataFrame:
    """Add a numeric copy of a text measure; NULL where it is not decimal text."""
    return df.withColumn(out, parse_decimal_text(col, "double"))


def coerce_years(df: DataFrame, cols: tuple[str, ...] = ("YearStart", "YearEnd")) -> DataFrame:
    """Replace year text by integers; '2019.0' counts, fractions and words do not."""
    return df.withColumns({c: parse_whole_number(c) for c in cols if c in df.columns})


def stamp_load(df: DataFrame, at: Column | None = None) -> DataFrame:
    """Add one load timestamp shared by the whole batch."""
    return df.withColumn("load_timestamp", at if at is not None else F.current_timestamp())


def clean_observations(raw: DataFrame, at: Column,
                       save: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Deduplicate, strip, parse the measure and years, stamp; absent columns are skipped.

    ``save`` is that of ``dedupe_rows``.
    """
    cols = [c for c in STAGING_COLUMNS if c in raw.columns] or [c for c in raw.columns]
    df = dedupe_rows(raw.select(*cols), save)
    df = strip_text(df)
    if "DataValue" in df.columns:
        df = coerce_measure(df)
    df = coerce_years(df)
    return stamp_load(df, at)


NATURAL_DIMENSIONS = {
    # dimension: (name, code, detail)
    "topics": ("Topic", "TopicID", None),
    "questions": ("Question", "QuestionID", "Topic"),
    "locations": ("LocationDesc", "LocationAbbr", "Geolocation"),
    "value_types": ("DataValueType", None, "DataValueUnit"),
}


def natural_dimensions(cleaned: DataFrame) -> dict[str, DataFrame]:
    """Four frames of distinct (name, code, detail) tuples with a non-NULL name."""
    out = {}
    for dim, (name, code, detail) in NATURAL_DIMENSIONS.items():
        c = lambda x: F.col(x) if x else F.lit(None).cast("string")
        out[dim] = (cleaned.where(F.col(name).isNotNull())
                    .select(F.lit(dim).alias("dimension"), c(name).alias("name"),
                            c(code).alias("code"), c(detail).alias("detail"))
                    .dropDuplicates())
    return out


def etl_run_report(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows in, out and removed, column count and NULL-cell share after cleaning."""
    cols = cleaned.columns
    nulls = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long"))
    rows_in = raw.agg(F.count(F.lit(1)).alias("rows_in"))
    out = cleaned.agg(F.count(F.lit(1)).alias("rows_out"), F.sum(nulls).alias("_nulls"))
    n = len(cols)
    return rows_in.crossJoin(out).select(
        F.col("rows_in").cast("long"), F.col("rows_out").cast("long"),
        (F.col("rows_in") - F.col("rows_out")).cast("long").alias("rows_removed"),
        F.lit(n).cast("int").alias("n_columns"),
        F.when(F.col("rows_out") > 0, F.col("_nulls") * 100.0 / (F.col("rows_out") * n)).alias(
            "null_cell_pct"))
