"""Loading rows that refer to a parent in their own table.

A rejected row rejects everything below it, at any depth.  Instead of one pass
a level, every row keeps a pointer to an ancestor and whether the way there is
free of faults.  In each round it takes over its target's pointer, so the way
doubles, and a chain of n rows is settled after about log2(n) rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_hierarchy(rows: DataFrame, id_col: str, parent_col: str, faulty: Column,
                    save: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with ``faulty``, ``orphan`` and ``accepted``.

    ``faulty`` holds for rows that break a rule of their own.  An orphan names
    a parent that is absent or not accepted.  Rows in a circle, and those
    below it, are orphans.  Ids are unique; a NULL id is nobody's parent.
    ``save(name, df)`` stores a table and reads it back, once a round.
    """
    own = rows.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), F.coalesce(faulty, F.lit(False)).alias("faulty"))
    ids = own.where("id IS NOT NULL").select(F.col("id").alias("known")).distinct()
    way = save("round-0", own.where("id IS NOT NULL").join(ids, F.col("parent") == F.col("known"), "left").select(
        "id", F.col("known").alias("next"), (F.col("faulty") | (F.col("parent").isNotNull() & F.col("known").isNull())).alias("bad")))
    most = max(way.count(), 1).bit_length()   # after so many rounds only circles are left
    for n in range(1, most + 1):
        if way.where("next IS NOT NULL AND NOT bad").isEmpty():
            break
        ahead = way.select(F.col("id").alias("_id"), F.col("next").alias("_next"), F.col("bad").alias("_bad"))
        # A faulty way needs no further steps.
        way = save(f"round-{n}", way.join(ahead, (F.col("next") == F.col("_id")) & ~F.col("bad"), "left").select(
            "id", F.col("_next").alias("next"), (F.col("bad") | F.coalesce("_bad", F.lit(False))).alias("bad")))
    settled = way.select(F.col("id").alias("_parent"), (~F.col("bad") & F.col("next").isNull()).alias("_accepted"))
    orphan = F.col(parent_col).isNotNull() & ~F.coalesce("_accepted", F.lit(False))
    return (rows.withColumn("faulty", F.coalesce(faulty, F.lit(False)))
            .join(settled, F.col(parent_col) == F.col("_parent"), "left").withColumn("orphan", orphan)
            .withColumn("accepted", ~F.col("faulty") & ~F.col("orphan")).drop("_parent", "_accepted"))
