"""Versioned table storage on Parquet.

Built-in Parquet tables support neither UPDATE nor MERGE, so a table is a
folder of immutable snapshots plus a small pointer file naming the current
one.  A writer puts a complete new snapshot next to the old ones and only
then moves the pointer, so readers never see a half-written table and a
failed job leaves the previous version in place.  One writer per table is
assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, p


def _write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` through a temporary file and a rename."""
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, tmp_p = _fs(spark, tmp)
    out = fs.create(tmp_p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # One step replaces the old file, so there is always a pointer to read.
    jvm = spark._jvm
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    final_p = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(final_p.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp_p), final_p, options)


def _read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return line.strip() if line else None


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                   sort_within: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of ``table_dir`` and make it current."""
    spark = df.sparkSession
    name = f"snapshot-{int(time.time() * 1e6):020d}-{uuid.uuid4().hex[:8]}"
    target = f"{table_dir}/{name}"
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    _write_text_file(spark, f"{table_dir}/{POINTER}", name)
    return target


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    name = _read_text_file(spark, f"{table_dir}/{POINTER}")
    return f"{table_dir}/{name}" if name else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current snapshot of a table written by ``write_snapshot``."""
    snap = current_snapshot(spark, table_dir)
    if snap is None:
        raise FileNotFoundError(f"no committed snapshot under {table_dir}")
    return spark.read.parquet(snap)


def table_append(df: DataFrame, table_dir: str, schema: StructType,
                 defaults: dict[str, object] | None = None) -> None:
    """Append by column list: ``df``'s columns land on the table's schema by name;
    omitted columns take their declared default or NULL."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    df.select(*cols).write.mode("append").parquet(table_dir)


def append_new(df: DataFrame, table_dir: str, schema: StructType, key: str,
               defaults: dict[str, object] | None = None) -> DataFrame:
    """Append the rows whose ``key`` the table lacks, one for each; returns the table.

    Keys compare exactly, and rows without one are left out.  Columns land as
    in ``table_append``.  A table that does not exist yet is created.
    """
    spark = df.sparkSession
    new = df.where(F.col(key).isNotNull()).dropDuplicates([key])
    if path_exists(spark, table_dir):
        new = new.join(spark.read.schema(schema).parquet(table_dir).select(key), key, "left_anti")
    table_append(new, table_dir, schema, defaults)
    return spark.read.schema(schema).parquet(table_dir)
