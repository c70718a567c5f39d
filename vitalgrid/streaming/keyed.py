"""Streams that keep one value per key: the newest row, or the earliest arrival.

The value is the greatest or smallest that was ever seen, so neither the order
of the rows, nor late, repeated or replayed ones, nor a stop in between change
the result.  Spark combines rows before it shuffles them and keeps one value
per key as the stream's state.  Every micro-batch writes the keys that it
changed to a folder of its own, so a batch that runs again replaces its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import ACCOUNT_KEY, BILLING_ACCOUNT
from ..sources.store import read_current, write_snapshot

# What decides between two rows of an account, most important first; NULL is lowest.
NEWEST = ["source_file", "arrived_at", "NumberOfEmployees", "AnnualizedPremium", "TotalPolicyCount", "ActivityStatus"]
BILLING = [*BILLING_ACCOUNT, "RelationshipType", "StartDate"]


def fold_stream(rows: DataFrame, keys: list[str], value: Column, folder: str, name: str = "value") -> DataFrame:
    """Fold what has arrived into ``value`` per key, then stop; returns all keys so far.

    ``value`` is a ``min`` or ``max``.  NULL keys equal each other.  ``folder``
    keeps progress, state and changes: a later call goes on from there.
    """
    spark = rows.sparkSession
    folded = rows.groupBy(*keys).agg(value.alias(name))

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/changes/{number}")

    spark.createDataFrame([], folded.schema).write.mode("overwrite").parquet(f"{folder}/changes/none")
    (folded.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
     .option("checkpointLocation", f"{folder}/progress").start().awaitTermination())
    return spark.read.schema(folded.schema).option("recursiveFileLookup", True).parquet(f"{folder}/changes")


def current_accounts(accounts: DataFrame, folder: str) -> DataFrame:
    """One row per employer account: the newest by extract, then by arrival.

    ``accounts`` is a stream.  A late row of an older extract never replaces a
    newer one, while a newer NULL does replace an older value.
    """
    newest = F.max(F.struct(*NEWEST))
    changes = fold_stream(accounts, ACCOUNT_KEY, newest, folder, "newest")
    current = changes.groupBy(*ACCOUNT_KEY).agg(F.max("newest").alias("newest"))
    out = [*NEWEST[2:], *NEWEST[:2]]
    write_snapshot(current.select(*ACCOUNT_KEY, *[F.col(f"newest.{c}").alias(c) for c in out]), f"{folder}/current")
    return read_current(accounts.sparkSession, f"{folder}/current")


def match_billing(relations: DataFrame, accounts: DataFrame, folder: str) -> DataFrame:
    """Every billing relation with the first arrival of its account, NULL while it waits for it.

    Both inputs are streams, and either side may come first, however much
    later the other one follows.  A relation with a NULL in its account key
    never matches.
    """
    first = F.min("arrived_at")
    billed = (fold_stream(relations, [*ACCOUNT_KEY, *BILLING], first, f"{folder}/relations", "billing_arrived")
              .groupBy(*ACCOUNT_KEY, *BILLING).agg(F.min("billing_arrived").alias("billing_arrived")))
    known = (fold_stream(accounts, ACCOUNT_KEY, first, f"{folder}/accounts", "account_arrived")
             .groupBy(*ACCOUNT_KEY).agg(F.min("account_arrived").alias("account_arrived")))
    same = reduce(Column.__and__, [billed[c] == known[c] for c in ACCOUNT_KEY])
    return billed.join(known, same, "left").select(
        *[billed[c] for c in (*ACCOUNT_KEY, *BILLING)], "billing_arrived", "account_arrived",
        F.when(F.col("account_arrived").isNotNull(), F.greatest("billing_arrived", "account_arrived")).alias("matched_at"))
