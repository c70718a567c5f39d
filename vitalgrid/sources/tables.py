"""Reading input tables, with an optional file-order row position.

Several reports speak of "file order" (the first rows of a group, the first
values of a column).  Spark does not keep file order through a shuffle, so
the position is materialised at the scan: each row gets
``offset(file) + row_index + 1`` where ``row_index`` is the row's index
inside its Parquet file and ``offset`` is the number of rows in the files
that sort before it.  The per-file counts are one row per file, so the
offset table is small and broadcast; the rest is a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POSITION = "_pos"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _file_columns(scan: DataFrame) -> DataFrame:
    return scan.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row_index"))


def _positions(with_files: DataFrame, whole: DataFrame, out: str) -> DataFrame:
    """Join per-file row offsets onto rows carrying ``_file`` and ``_row_index``.

    Offsets come from the ``whole`` files: row indexes count every row, also
    where ``with_files`` is a filtered scan.
    """
    offsets = (whole.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_file").rowsBetween(
                       Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_file", "_offset"))
    # One row per file, so the offsets table is broadcast.  Every file has one; the left join lets
    # Spark leave out the whole position where a reader drops it.
    return (with_files.join(F.broadcast(offsets), "_file", "left")
            .withColumn(out, F.col("_offset") + F.col("_row_index") + 1)
            .drop("_offset"))


def read_table(spark: SparkSession, tables_dir: str, name: str,
               with_position: bool = False) -> DataFrame:
    """Read ``name`` from a folder holding one Parquet dataset per table.

    ``with_position`` adds each row's position in file order.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")  # arrival times are stored in UTC
    scan = spark.read.parquet(table_path(tables_dir, name))
    return add_file_position(scan) if with_position else scan


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """The files of a table as a stream, with the schema that the table has now."""
    reader = spark.readStream.schema(spark.read.parquet(table_path(tables_dir, name)).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """The table's path for a stream, which accepts a single file only as a match of a pattern."""
    return f"{table_path(tables_dir, name)[:-1]}[t]"


def add_file_position(df: DataFrame, out: str = POSITION) -> DataFrame:
    """Add the 1-based row position in file order to a Parquet scan."""
    data_cols = df.columns
    whole = _file_columns(df.sparkSession.read.schema(df.schema).parquet(*df.inputFiles())) if df.inputFiles() \
        else _file_columns(df)
    return _positions(_file_columns(df), whole.select("_file"), out).select(*data_cols, out)


def add_partition_position(df: DataFrame, out: str = POSITION) -> DataFrame:
    """Row position in partition order, for frames that are not file scans.

    ``monotonically_increasing_id`` packs the partition index in the upper
    bits; per-partition counts (one row per partition) turn it into a dense
    1-based position.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    counts = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_offset", F.coalesce(
                  F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
                      Window.unboundedPreceding, -1)), F.lit(0)))
              .select("_pid", "_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(counts), "_pid")
            .withColumn(out, F.col("_offset") + local + 1)
            .drop("_pid", "_mid", "_offset"))


def ensure_position(df: DataFrame, out: str = POSITION) -> DataFrame:
    """Keep an existing position column, else derive one."""
    if out in df.columns:
        return df
    try:
        return add_file_position(df, out)
    except Exception:
        return add_partition_position(df, out)
