"""Profiling of raw and cleaned extracts.

Every profile is one or two Spark jobs whatever the number of columns: wide
aggregates compute all per-column counts in one scan, and per-value work
unpivots the columns into (column, value) rows that are counted with partial
(map-side) aggregation, so a value that fills a third of a column costs one
row per task before the shuffle.  Top-k lists use ``row_number() <= k``
filters, which Spark turns into a per-partition limit ahead of the shuffle.
Results are DataFrames; nothing is collected to the driver except the
one-row wide aggregates that decide output types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import DECIMAL_TEXT, WHOLE_TEXT, parse_decimal_text, parse_whole_number, strip_ws
from ..sources.tables import POSITION
from .relational import first_distinct_per_group, top_values_per_group


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != POSITION]


def unpivot(df: DataFrame, cols: list[str], keep: list[str] | None = None,
            value_type: str = "string") -> DataFrame:
    """(position, column_name, value[, keep...]) rows, one per cell, in one scan."""
    keep = keep or []
    cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                               F.col(c).cast(value_type).alias("value"),
                               *[F.col(k).alias(k) for k in keep])
                      for i, c in enumerate(cols)])
    return df.select(F.inline(cells))


def table_summary(df: DataFrame) -> DataFrame:
    """Rows, columns, share of NULL cells and surplus duplicate rows (NULL equals NULL)."""
    cols = _data_columns(df)
    nulls = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long"))
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"), F.first(nulls).alias("_nulls"))
    agg = grouped.agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
                      F.sum(F.col("_n") * F.col("_nulls")).alias("_null_cells"))
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    return agg.select(
        rows.alias("n_rows"), F.lit(len(cols)).cast("int").alias("n_columns"),
        F.when(rows > 0, F.col("_null_cells") * 100.0 / (rows * len(cols))).alias("null_cell_pct"),
        (rows - F.col("_distinct")).cast("long").alias("duplicate_rows"))


def _counts_row(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])


def _per_column_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(position, column_name, data_type, non_null, rows) per column, one scan."""
    types = dict(df.dtypes)
    one = _counts_row(df, cols)
    stack = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                               F.lit(types[c]).alias("data_type"),
                               F.col(f"_nn{i}").alias("non_null")) for i, c in enumerate(cols)])
    return one.select(F.col("_rows").alias("rows"), F.inline(stack))


def column_profile(df: DataFrame) -> DataFrame:
    """Type, non-NULL count, NULL percentage and exact distinct count per column."""
    cols = _data_columns(df)
    counts = _per_column_counts(df, cols)
    distinct = (unpivot(df, cols).where(F.col("value").isNotNull())
                .groupBy("position", "value").agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("position").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (counts.join(distinct, "position", "left")
            .select("column_name", F.col("position").cast("int"), "data_type",
                    F.col("non_null").cast("long"),
                    F.when(F.col("rows") > 0, (F.col("rows") - F.col("non_null")) * 100.0
                           / F.col("rows")).alias("null_pct"),
                    F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")))


def column_profile_approx(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """As ``column_profile`` with HyperLogLog++ distinct counts.

    Cells are unpivoted and sketched per column, so each aggregation buffer
    holds one sketch; partial aggregation ships one sketch per column per
    task, whatever the number of rows.  ``non_null`` and ``null_pct`` are exact.
    """
    cols = _data_columns(df)
    counts = _per_column_counts(df, cols)
    sketches = (unpivot(df, cols).groupBy("position")
                .agg(F.approx_count_distinct("value", rsd).alias("approx_distinct")))
    return (counts.join(sketches, "position", "left")
            .select("column_name", F.col("non_null").cast("long"),
                    F.when(F.col("rows") > 0, (F.col("rows") - F.col("non_null")) * 100.0
                           / F.col("rows")).alias("null_pct"),
                    F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct")))


def missing_rate_rank(df: DataFrame, n: int = 10) -> DataFrame:
    """The n most and n least complete columns (ties by column position)."""
    cols = _data_columns(df)
    rates = _per_column_counts(df, cols).select(
        "position", "column_name",
        F.when(F.col("rows") > 0, (F.col("rows") - F.col("non_null")) / F.col("rows")).alias(
            "missing_rate"))
    # One row per column: the windows below run over a table of column count size.
    most = rates.withColumn("rank", F.row_number().over(
        Window.orderBy(F.asc("missing_rate"), "position"))).withColumn(
        "end", F.lit("most_complete"))
    least = rates.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("missing_rate"), "position"))).withColumn(
        "end", F.lit("least_complete"))
    return (most.unionByName(least).where(F.col("rank") <= n)
            .select("end", F.col("rank").cast("int"), "column_name", "missing_rate"))


def top_values(df: DataFrame, cols: list[str], k: int) -> DataFrame:
    """(column_name, rank, value, n): the k most frequent non-NULL values per column."""
    counts = (unpivot(df, cols).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int"), "value", F.col("n").cast("long")))


def value_counts(df: DataFrame, cols: list[str], k: int = 10, chart_col: str = "Topic",
                 chart_k: int = 20) -> DataFrame:
    """Top-k values of each listed column that exists, plus the chart's top list."""
    present = [c for c in cols if c in df.columns]
    top = top_values(df, present, max(k, chart_k) if chart_col in present else k)
    out = top.where(F.col("rank") <= k).withColumn("list", F.lit("top"))
    if chart_col in df.columns:
        chart = (top if chart_col in present else top_values(df, [chart_col], chart_k))
        out = out.unionByName(chart.where((F.col("column_name") == chart_col)
                                          & (F.col("rank") <= chart_k))
                              .withColumn("list", F.lit("chart")))
    return out.select("list", "column_name", "rank", "value", "n")


NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def numeric_describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles, max per column.

    Without ``cols``, the first three numeric columns are described.  Exact
    quartiles keep one counter per distinct value of a column, not one per
    row; ``measure_quantiles_approx`` is the bounded-memory alternative.
    """
    if cols is None:
        cols = [c for c, t in df.dtypes if t in NUMERIC_TYPES or t.startswith("decimal")][:3]
    cells = unpivot(df, cols, value_type="double").where(F.col("value").isNotNull())
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = cells.groupBy("position", "column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), q.alias("_q"),
        F.max("value").alias("max"))
    return (_column_list(df, cols).join(stats, ["position", "column_name"], "left").orderBy("position")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    "mean", "std", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), "max"))


def measure_quantiles_approx(df: DataFrame, group: str, value: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group with a bounded-memory sketch (rank error 1/accuracy)."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col(group).isNotNull())
            .groupBy(group).agg(F.count(value).cast("long").alias("n"), q.alias("_q"))
            .select(group, "n", F.col("_q")[0].cast("double").alias("q25"),
                    F.col("_q")[1].cast("double").alias("q50"),
                    F.col("_q")[2].cast("double").alias("q75")))


def key_domain_profile(df: DataFrame, cols: list[str], pos: str = POSITION) -> DataFrame:
    """Exact distinct count and the first three non-NULL values (file order) per column."""
    cells = unpivot(df, cols, keep=[pos]).where(F.col("value").isNotNull())
    distinct = (cells.groupBy("position", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("position", "column_name").agg(
                    F.count(F.lit(1)).cast("long").alias("distinct_values")))
    w = Window.partitionBy("position").orderBy(pos)
    first3 = (cells.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 3)
              .groupBy("position").agg(F.sort_array(F.collect_list(F.struct("_rn", "value"))).alias(
                  "_s")))
    return (_column_list(df, cols).join(distinct, ["position", "column_name"], "left")
            .join(first3, "position", "left")
            .select("column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias(
                "distinct_values"),
                    F.coalesce(F.transform("_s", lambda s: s["value"]),
                               F.array().cast("array<string>")).alias("samples")))


def measure_stats(df: DataFrame, column: str = "DataValue") -> DataFrame:
    """Count, min, max and mean of the entries that parse as numbers."""
    v = parse_decimal_text(column, "double")
    return df.agg(F.count(v).cast("long").alias("numeric_count"), F.min(v).alias("min_value"),
                  F.max(v).alias("max_value"), F.avg(v).alias("mean_value"))


def value_checks(df: DataFrame) -> DataFrame:
    """Numeric DataValue entries and the range of whole-number start years."""
    y = parse_whole_number("YearStart")
    return df.agg(F.count(parse_decimal_text("DataValue", "double")).cast("long").alias(
        "numeric_values"), F.min(y).alias("year_min"), F.max(y).alias("year_max"))


def required_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Presence and completeness of the required columns; only absence fails."""
    present = [c for c in required if c in df.columns]
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(c)).alias(f"_nn_{c}") for c in present])
    rows = []
    for c in required:
        if c in present:
            pct = F.when(F.col("_rows") > 0, F.col(f"_nn_{c}") * 100.0 / F.col("_rows"))
        else:
            pct = F.lit(None).cast("double")
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(c in present).alias("present"),
                             pct.alias("non_null_pct"), F.lit(c in present).alias("passed")))
    return one.select(F.inline(F.array(*rows)))


# Tokens a schema-inferring reader treats as missing.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null"]
INTEGER_TEXT_RE = r"^[+-]?[0-9]+$"


def _column_list(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: its position and name."""
    names = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"))
                      for i, c in enumerate(cols)])
    return df.sparkSession.range(1).select(F.inline(names))


def _inference_stats(df: DataFrame) -> DataFrame:
    """Per column: missing cells, other cells, non-integer and non-numeric others, width."""
    cells = unpivot(df, _data_columns(df))
    s = F.trim(F.col("value"))
    missing = F.col("value").isNull() | s.isin(MISSING_TOKENS)
    other = ~missing
    stats = cells.groupBy("position", "column_name").agg(
        F.sum(missing.cast("long")).alias("missing"),
        F.sum(other.cast("long")).alias("_v"),
        F.sum((other & ~s.rlike(INTEGER_TEXT_RE)).cast("long")).alias("_ni"),
        F.sum((other & ~s.rlike(DECIMAL_TEXT)).cast("long")).alias("_nd"),
        F.max(F.coalesce(F.length("value"), F.lit(3))).alias("width"))
    # An empty extract has no cells, but still its columns.
    return (_column_list(df, _data_columns(df)).join(stats, ["position", "column_name"], "left")
            .fillna(0, ["missing", "_v", "_ni", "_nd", "width"]))


def _inferred_type() -> Column:
    return (F.when(F.col("_v") == 0, "string").when(F.col("_ni") == 0, "bigint")
            .when(F.col("_nd") == 0, "double").otherwise("string"))


def staging_infer_schema(df: DataFrame) -> DataFrame:
    """Type each text column from all of its values: bigint, double or string.

    One scan: cells are unpivoted and counted per column with partial
    aggregation, so the generated code stays small for wide extracts.
    """
    return _inference_stats(df).select(
        F.col("position").cast("int"), "column_name", _inferred_type().alias("inferred_type"),
        F.col("missing").cast("long")).orderBy("position")


def infer_storage_types(df: DataFrame) -> DataFrame:
    """Storage type per column: INT, DECIMAL(18, 4), BOOLEAN, VARCHAR(w) or TEXT.

    Types come from ``staging_infer_schema``'s rule; text width is the longest
    value in characters (a NULL counts as 3, the length of its text form), at
    least 255.  Computed in the same single scan.
    """
    t = _inferred_type()
    sql = (F.when(t == "bigint", "INT").when(t == "double", "DECIMAL(18, 4)")
           .when(t == "boolean", "BOOLEAN")
           .when(t == "string", F.concat(F.lit("VARCHAR("),
                                         F.greatest(F.lit(255), F.col("width")).cast("string"),
                                         F.lit(")")))
           .otherwise("TEXT"))
    return _inference_stats(df).select(F.col("position").cast("int"), "column_name",
                                       sql.alias("sql_type")).orderBy("position")


def question_summary(df: DataFrame, question: str = "Question", code: str = "QuestionID",
                     response: str = "Response", pos: str = POSITION) -> DataFrame:
    """Per stripped question: records, indicator codes, frequent codes and responses,
    first value types and units in file order, and numeric values; largest first."""
    if question not in df.columns:
        raise ValueError(f"column {question!r} is required")
    opt = lambda c: F.col(c) if c in df.columns else F.lit(None).cast("string")
    # Without the indicator code column, the topic code stands in for it.
    code = code if code in df.columns else "TopicID"
    base = df.select(strip_ws(question).alias("Question"), opt(code).alias("_code"),
                     opt(response).alias("_resp"), opt("DataValueType").alias("_vtype"),
                     opt("DataValueUnit").alias("_unit"), opt("DataValue").alias("_value"),
                     F.col(pos).alias("_pos"))
    main = base.groupBy("Question").agg(
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.countDistinct("_code").cast("long").alias("n_indicators"),
        F.count(parse_decimal_text("_value", "double")).cast("long").alias("numeric_count"))

    out = main
    for part in (top_values_per_group(base, "Question", "_code", 5, "top_indicators"),
                 top_values_per_group(base, "Question", "_resp", 5, "sample_responses"),
                 first_distinct_per_group(base, "Question", "_vtype", "_pos", 5, "data_value_types"),
                 first_distinct_per_group(base, "Question", "_unit", "_pos", 5, "value_units")):
        part = part.withColumnRenamed("Question", "_qj")
        out = out.join(part, out["Question"].eqNullSafe(part["_qj"]), "left").drop("_qj")
    return out.select(
        "Question", "n_records", "n_indicators",
        *[F.coalesce(c, F.lit("")).alias(c) for c in
          ("top_indicators", "sample_responses", "data_value_types", "value_units")],
        "numeric_count").orderBy(F.desc("n_records"), F.asc_nulls_last("Question"))


def sample_top_groups(df: DataFrame, key: Column, order: str = POSITION, groups: int = 3,
                      rows: int = 5, keep: list[str] | None = None) -> DataFrame:
    """The first ``rows`` rows (by ``order``) of the ``groups`` largest groups."""
    keep = keep or []
    keyed = df.select(key.alias("_g"), order, *keep).where(F.col("_g").isNotNull())
    sizes = keyed.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    top = (sizes.orderBy(F.desc("_n"), F.asc("_g")).limit(groups)
           .withColumn("group_rank", F.row_number().over(Window.orderBy(F.desc("_n"), F.asc("_g")))))
    picked = keyed.join(F.broadcast(top.select("_g", "group_rank")), "_g")
    w = Window.partitionBy("group_rank").orderBy(order)
    return (picked.withColumn("row_in_group", F.row_number().over(w))
            .where(F.col("row_in_group") <= rows)
            .select(F.col("group_rank").cast("int"), F.col("row_in_group").cast("int"),
                    F.col(order).cast("long").alias("OriginalRecordID"), *keep))
