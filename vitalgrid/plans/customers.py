"""Customers as people: one identity for several keys, and the removal of former customers."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import name_key
from ..operators import bridge as B
from ..operators.components import components
from ..schemas import CUSTOMER_KEY
from ..sources.store import _read_text_file, _write_text_file


def _same(a: DataFrame, b: DataFrame, cols: list[str]) -> Column:
    return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in cols])


def customer_identities(profiles: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each customer key with the person it belongs to.

    Two customers are one person if they share names (ignoring case and
    trailing spaces) and birth date, or a tax number; this carries on over any
    number of customers.  A tax number counts if it has nine digits, not all
    zero, besides dashes and spaces.  ``PersonKey`` is the smallest customer
    key string of the person.  Missing names or dates never match.  ``save``
    stores a table and returns it as read back.
    """
    number = F.translate("SSN_TIN", "- ", "")
    number = F.when(number.rlike("^[0-9]{9}$") & (number != "0" * 9), number)
    rows = profiles.select(*CUSTOMER_KEY, number.alias("number")).distinct()
    # Ids are set once and stored, so they stay the same when a task runs again.
    known = save(rows.groupBy(*CUSTOMER_KEY).agg(F.collect_set("number").alias("numbers"))
                 .withColumn("node", F.monotonically_increasing_id()))
    name = F.struct(name_key("CustLastName").alias("a"), name_key("CustFirstName").alias("b"),
                    F.col("CustDOB").cast("string").alias("c"))
    complete = F.col("CustLastName").isNotNull() & F.col("CustFirstName").isNotNull() & F.col("CustDOB").isNotNull()
    by_name = known.where(complete).select("node", name.alias("mark"))
    by_number = known.select("node", F.explode("numbers").alias("a")).select(
        "node", F.struct("a", F.lit(None).cast("string").alias("b"), F.lit(None).cast("string").alias("c")).alias("mark"))
    marks = by_name.unionByName(by_number).select("node", F.to_json("mark").alias("mark"))
    shared = marks.groupBy("mark").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = save(marks.join(shared, "mark").where("node != hub").select("node", "hub"))
    placed = save(known.drop("numbers").withColumn("CustomerKey", B.customer_key())
                  .join(components(links, save), "node", "left").withColumn("root", F.coalesce("root", "node")))
    people = placed.groupBy("root").agg(F.min("CustomerKey").alias("PersonKey"), F.count(F.lit(1)).alias("person_customers"))
    return placed.join(people, "root").select(*CUSTOMER_KEY, "PersonKey", "person_customers")


PURGED = ["cust_profile", "cust_address", "bridge"]


def current_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame] | None:
    """The tables of the last purge that was completed in ``folder``; None before the first."""
    version = _read_text_file(spark, f"{folder}/_CURRENT")
    return version and {t: spark.read.parquet(f"{folder}/{version}/{t}") for t in PURGED}


def purge_customers(folder: str, tables: dict[str, DataFrame], accounts: DataFrame, cutoff: dt.date) -> DataFrame:
    """Remove customers whose relationship ended before ``cutoff`` from ``tables`` (those of ``PURGED``).

    A customer leaves if each of their profile rows ended before it, and takes
    their addresses along; addresses without a profile stay.  Bridge rows stay,
    unchanged, if the remaining tables still give their pair.  What remains is
    written to ``folder``, where ``current_tables`` shows it once everything is
    written.  Returns the number of rows per table.
    """
    profiles, addresses, bridge = (tables[t] for t in PURGED)
    spark = profiles.sparkSession
    version = f"version-{uuid.uuid4().hex}"
    path = f"{folder}/{version}"
    active = F.coalesce(F.col("EndDate") >= F.lit(cutoff), F.lit(True))
    (profiles.groupBy(*CUSTOMER_KEY).agg(F.max(active).alias("stays")).where("NOT stays").drop("stays")
     .write.parquet(f"{path}/leaving"))
    leaving = spark.read.parquet(f"{path}/leaving")

    def keep(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    left = [keep(t, rows.join(leaving, _same(rows, leaving, CUSTOMER_KEY), "left_anti"))
            for t, rows in (("cust_profile", profiles), ("cust_address", addresses))]
    pairs = B.bridge_pairs(*left, accounts)
    left.append(keep("bridge", B.with_entity_key(bridge).join(pairs, B.PAIR, "left_semi").select(*bridge.columns)))
    rows = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), F.lit(kind).alias("kind"), "n")
            for kind, found in (("before", (profiles, addresses, bridge)), ("after", left)) for t, df in zip(PURGED, found)]
    number = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))
    keep("report", reduce(DataFrame.unionByName, rows).groupBy("table_name").agg(
        number("before").alias("rows_before"), (number("before") - number("after")).alias("removed"), number("after").alias("remaining")))
    _write_text_file(spark, f"{folder}/_CURRENT", version)
    return spark.read.parquet(f"{path}/report")
