"""Monitoring of the daily address and account extracts.

Each row of the arrival feeds carries ``arrived_at`` (UTC) and the extract
file it came in (``..._YYYYMMDD.csv``).  These jobs are grouped aggregates
only (no windows over an address or a file), so a file or an address that
holds a large share of rows is still reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import bridge as B
from ..schemas import ACCOUNT_KEY, CUSTOMER_KEY

ADDRESS_IDENTITY = CUSTOMER_KEY + ["CustAddress1", "AnnualStartDate", "CustState"]


def file_date(col: str = "source_file"):
    """The YYYYMMDD date embedded in an extract file name."""
    return F.to_date(F.regexp_extract(F.col(col), r"(\d{8})", 1), "yyyyMMdd")


def arrival_lateness(addresses: DataFrame) -> DataFrame:
    """Per extract file: rows, late rows, replayed rows and the longest delay in days.

    A row is replayed when an earlier row of the same address (key, address
    line, start date, state; NULL equal to NULL) arrived before it; of equal
    earliest rows exactly one counts as the first.
    """
    rows = addresses.select(*ADDRESS_IDENTITY, "arrived_at", "source_file")
    delay = F.datediff(F.to_date("arrived_at"), file_date())
    per_file = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((delay > 0).cast("long")).alias("late_rows"),
        F.max(F.when(delay > 0, delay)).alias("_max_delay"))
    firsts = (rows.groupBy(*ADDRESS_IDENTITY)
              .agg(F.min(F.struct("arrived_at", "source_file")).alias("_first"))
              .groupBy(F.col("_first.source_file").alias("source_file"))
              .agg(F.count(F.lit(1)).alias("_firsts")))
    return (per_file.join(firsts, "source_file", "left")
            .select("source_file", F.col("n_rows").cast("long"),
                    F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
                    (F.col("n_rows") - F.coalesce("_firsts", F.lit(0))).cast("long").alias(
                        "replayed_rows"),
                    F.coalesce("_max_delay", F.lit(0)).cast("int").alias("max_delay_days")))


def bridge_growth_by_day(profiles: DataFrame, addresses: DataFrame,
                         accounts: DataFrame) -> DataFrame:
    """New bridge pairs per arrival day and record type.

    A pair's day is the UTC date of the earliest arrival among the rows that
    produce it, so the daily counts add up to the bridge's row counts.
    """
    cust = (B.customer_state_rows(profiles, addresses.select(*CUSTOMER_KEY, "CustState", "arrived_at"),
                                  extra=["arrived_at"])
            .groupBy("CustomerKey", "StateCode").agg(F.min("arrived_at").alias("_first"))
            .select(F.to_date("_first").alias("arrival_date"), F.lit("Customer").alias("RecordType")))
    acct = (B.account_state_rows(accounts.select(*ACCOUNT_KEY, "arrived_at"), extra=["arrived_at"])
            .groupBy("AccountKey", "StateCode").agg(F.min("arrived_at").alias("_first"))
            .select(F.to_date("_first").alias("arrival_date"), F.lit("Account").alias("RecordType")))
    return (cust.unionByName(acct).groupBy("arrival_date", "RecordType")
            .agg(F.count(F.lit(1)).cast("long").alias("new_pairs")))
