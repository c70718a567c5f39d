"""Surrogate keys and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup table, in bytes, that is broadcast to every task.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def plan_size_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (exact file size for a stored table)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its size is known to be below ``max_bytes``.

    Lookup tables here are stored dimensions or aggregates of them; for a
    scan, filter or projection of stored files the estimate is bounded by the
    files' size, so no job is needed to check it.  Above the bound the
    planner's shuffle join is used instead.
    """
    return F.broadcast(df) if plan_size_bytes(df) <= max_bytes else df


def sequential_ids(df: DataFrame, order: list[str | Column], id_col: str, offset: int = 0,
                   id_type: str = "int", bounded: bool = False) -> DataFrame:
    """Number rows densely ``offset + 1 .. offset + n``; ``order`` must be unique.

    With ``bounded`` (dimension members, whose number is bounded by a code
    list rather than by the data volume) ids follow ``order`` exactly: one
    ``row_number()`` window over a small table.

    Otherwise rows go to hash buckets of ``order``; inside a bucket they are
    numbered by ``order`` and shifted by the row counts of the preceding
    buckets (a table with one row per bucket).  Every step depends only on the
    key values, never on row order or partitioning, so a retried or
    recomputed task yields the same ids, and no task holds more than one
    bucket.
    """
    if bounded:
        w = Window.orderBy(*order)
        return df.withColumn(id_col, (F.lit(offset) + F.row_number().over(w)).cast(id_type))
    spark = df.sparkSession
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(n_buckets)))
    counts = (keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(
                  Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("_bucket", "_before"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (keyed.withColumn("_local", local)
            .join(F.broadcast(counts), "_bucket")
            .withColumn(id_col, (F.lit(offset) + F.col("_before") + F.col("_local")).cast(id_type))
            .drop("_bucket", "_before", "_local"))


def max_id(df: DataFrame | None, id_col: str) -> int:
    """Largest id in ``df`` (0 for none); a one-value aggregate."""
    if df is None:
        return 0
    v = df.agg(F.max(id_col)).first()[0]
    return int(v) if v is not None else 0
