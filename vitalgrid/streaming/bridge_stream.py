"""Incremental bridge refresh from arriving address and account files.

One Structured Streaming query reads both arrival folders as file streams,
turns each micro-batch into (RecordType, key, state) pairs (addresses are
semi-joined to the static customer profiles), and appends the pairs the
bridge does not hold yet.  The query's checkpoint records which files have
been processed, so a stopped refresh resumes where it left off; a replayed
micro-batch, a late row or a repeated extract finds its pairs already in the
bridge and adds nothing.  Batches run one at a time, so new ids are always
numbered after the current maximum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import state_code, state_code_ok
from ..operators import bridge as B
from ..schemas import ACCOUNT_KEY, CUSTOMER_KEY
from ..sources.store import path_exists

def append_new_pairs(spark: SparkSession, pairs: DataFrame, bridge_dir: str,
                     at: dt.datetime | None = None) -> None:
    """Append the pairs not yet in the bridge table, numbered after its maximum id."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    existing = spark.read.parquet(bridge_dir) if path_exists(spark, bridge_dir) else None
    new = B.insert_pairs(existing, pairs.dropDuplicates(B.PAIR), F.lit(at).cast("timestamp"))
    new.select(*B.BRIDGE_COLUMNS).write.mode("append").parquet(bridge_dir)


def bridge_refresh_stream(spark: SparkSession, profiles: DataFrame, address_path: str,
                          account_path: str, bridge_dir: str, checkpoint_dir: str,
                          address_schema: T.StructType, account_schema: T.StructType,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True, address_filter: str | None = None,
                          account_filter: str | None = None):
    """Start (and, with ``available_now``, finish) the refresh; returns the query.

    ``address_path`` and ``account_path`` are folders that receive extract
    files; ``*_filter`` optionally restricts them to matching file names.
    """
    opts = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}

    def source(path: str, schema: T.StructType, name_filter: str | None) -> DataFrame:
        r = spark.readStream.schema(schema).options(**opts)
        if name_filter:
            r = r.option("pathGlobFilter", name_filter)
        return r.parquet(path)

    addr = source(address_path, address_schema, address_filter)
    acct = source(account_path, account_schema, account_filter)
    known = profiles.select(*CUSTOMER_KEY).dropDuplicates()
    cust = (addr.where(F.col("CustState").isNotNull())
            .join(known, CUSTOMER_KEY, "left_semi")
            .select(F.lit("Customer").alias("RecordType"),
                    B.customer_key().alias("EntityKey"), F.col("CustState").alias("_state")))
    accts = acct.select(F.lit("Account").alias("RecordType"), B.account_key().alias("EntityKey"),
                        F.col("LocationState").alias("_state"))
    pairs = (cust.unionByName(accts).where(state_code_ok("_state"))
             .select("RecordType", "EntityKey", state_code("_state").alias("StateCode")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_pairs(batch.sparkSession, batch, bridge_dir)

    writer = (pairs.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
