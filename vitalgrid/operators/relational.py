"""Top values per group.

``row_number() <= k`` is limited per partition before the shuffle, so a group
that holds a large share of the rows never travels whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_values_per_group(df: DataFrame, key: str, col: str, k: int = 5,
                         out: str | None = None, sep: str = ", ") -> DataFrame:
    """Per group: the ``k`` most frequent non-NULL values, most frequent first
    (ties by value), joined by ``sep``.  Groups with none are absent; callers
    left-join and default to ''."""
    out = out or f"top_{col}"
    counts = df.where(F.col(col).isNotNull()).groupBy(key, col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(F.desc("_n"), F.asc(col))
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.groupBy(key).agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("_r", col))), lambda s: s[col]), sep).alias(out))


def first_distinct_per_group(df: DataFrame, key: str, col: str, order: str, k: int = 5,
                             out: str | None = None, sep: str = ", ") -> DataFrame:
    """Per group: the first ``k`` distinct non-NULL values by ``order``, joined by ``sep``."""
    out = out or f"first_{col}"
    firsts = df.where(F.col(col).isNotNull()).groupBy(key, col).agg(F.min(order).alias("_p"))
    w = Window.partitionBy(key).orderBy("_p", col)
    top = firsts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.groupBy(key).agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("_r", col))), lambda s: s[col]), sep).alias(out))
