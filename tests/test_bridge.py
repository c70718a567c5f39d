"""Bridge loading, upsert and the streaming refresh."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from tests.duck import assert_matches
from vitalgrid import jobs
from vitalgrid.operators import bridge as B
from vitalgrid.plans import arrivals_sql as A
from vitalgrid.plans import integration as I
from vitalgrid.plans import warehouse_sql as S
from vitalgrid.streaming.bridge_stream import bridge_refresh_stream
from vitalgrid.sources.tables import read_table

PAIR_COLS = ["CustomerKey", "AccountKey", "StateCode", "RecordType"]


def test_bridge_load_matches_reference_and_is_idempotent(spark, odd, scratch):
    table = os.path.join(scratch, "bridge")
    biz = I.read_business(spark, odd)
    first = I.load_bridge(spark, biz, table)
    assert_matches(first, odd, S.BRIDGE_PAIRS_SQL, columns=PAIR_COLS)
    n = first.count()
    again = I.load_bridge(spark, biz, table)
    assert again.count() == n
    assert again.select("BridgeID").distinct().count() == n
    assert again.agg(F.min("BridgeID")).first()[0] >= 1


def test_upsert_pairs_match_reference(spark, odd):
    out = jobs.bridge_upsert(spark, odd)
    assert_matches(out, odd, S.BRIDGE_UPSERT_PAIRS_SQL,
                   columns=["RecordType", "CustomerKey", "AccountKey", "StateCode"])
    assert out.select("BridgeID").distinct().count() == out.count()
    assert out.select("LastUpdated").distinct().count() == 1


def test_arrival_jobs_match_reference(spark, odd):
    assert_matches(jobs.arrival_lateness(spark, odd), odd, A.ARRIVAL_LATENESS_SQL)
    assert_matches(jobs.bridge_growth_by_day(spark, odd), odd, A.BRIDGE_GROWTH_BY_DAY_SQL)
    growth = jobs.bridge_growth_by_day(spark, odd).groupBy("RecordType").agg(F.sum("new_pairs"))
    summary = jobs.bridge_summary(spark, odd).select("RecordType", "RecordCount")
    assert sorted(growth.collect()) == sorted(summary.collect())


def test_upsert_twice_keeps_ids_and_refreshes_time(spark, sf001):
    biz = I.read_business(spark, sf001)
    pairs = B.upsert_pairs(biz.profiles, biz.addresses, biz.accounts)
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    first = B.upsert(None, pairs, F.lit(t1).cast("timestamp"))
    first_rows = {(r.RecordType, r.CustomerKey, r.AccountKey, r.StateCode): r.BridgeID
                  for r in first.collect()}
    frozen = spark.createDataFrame(first.collect(), first.schema)
    second = B.upsert(frozen, pairs, F.lit(t2).cast("timestamp")).collect()
    assert len(second) == len(first_rows) == pairs.count()
    assert all(r.LastUpdated == t2 for r in second)
    assert {(r.RecordType, r.CustomerKey, r.AccountKey, r.StateCode): r.BridgeID
            for r in second} == first_rows
    # An account whose key has a NULL part gets a NULL key, matched NULL-safely on the rerun.
    job = jobs.bridge_upsert(spark, sf001)
    assert job.count() == len(first_rows)


def land(df, folder: str, name: str) -> None:
    """Write ``df`` and drop its Parquet files into ``folder`` as extract files."""
    staging = f"{folder}_{name}_tmp"
    df.write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(sorted(os.listdir(staging))):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(staging, f), os.path.join(folder, f"{name}-{i:04d}.parquet"))


def test_stream_equals_batch_across_a_restart(spark, sf001, scratch):
    """Arrival files are written by the test in arrival order, in several extracts."""
    biz = I.read_business(spark, sf001)
    addr_dir, acct_dir = os.path.join(scratch, "addr"), os.path.join(scratch, "acct")
    bridge_dir, ck = os.path.join(scratch, "bridge"), os.path.join(scratch, "ck")
    days = [r[0] for r in biz.addresses.select(F.to_date("arrived_at")).distinct()
            .orderBy(1).collect()]
    cut = days[len(days) // 2]
    early_a, late_a = biz.addresses.where(F.to_date("arrived_at") <= cut), \
        biz.addresses.where(F.to_date("arrived_at") > cut)
    early_c, late_c = biz.accounts.where(F.to_date("arrived_at") <= cut), \
        biz.accounts.where(F.to_date("arrived_at") > cut)
    land(early_a, addr_dir, "part1")
    land(early_c, acct_dir, "part1")

    def run_once():
        bridge_refresh_stream(spark, biz.profiles, addr_dir, acct_dir, bridge_dir, ck,
                              biz.addresses.schema, biz.accounts.schema, max_files_per_trigger=2)

    run_once()                                      # first half, then the refresh stops
    land(late_a, addr_dir, "part2")
    land(late_c, acct_dir, "part2")
    land(early_a, addr_dir, "replay")               # a replayed extract
    run_once()                                      # resumes from the checkpoint
    run_once()                                      # nothing new: adds nothing
    streamed = spark.read.parquet(bridge_dir)
    assert streamed.select("BridgeID").distinct().count() == streamed.count()
    batch = I.load_bridge(spark, biz, os.path.join(scratch, "batch"))
    key = lambda df: sorted(tuple(str(x) for x in r) for r in df.select(*PAIR_COLS).collect())
    assert key(streamed) == key(batch)
