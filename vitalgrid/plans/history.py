"""Histories and runs: customers' stays in states, years covered by facts, and clashing names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import name_key, state_code, state_code_ok
from ..operators.keys import broadcast_if_small
from ..schemas import CUSTOMER_KEY
from .warehouse import Warehouse


def customer_state_history(addresses: DataFrame) -> DataFrame:
    """Each customer's state over time: one row per stay, from ``valid_from`` until before ``valid_to``.

    An address holds until the customer's next one starts; of several that
    start on one day, the smallest state code counts.  Successive addresses in
    one state are one stay.  The last stay is open (``valid_to`` is NULL).
    Customers are told apart by their key columns, NULL equal to NULL.
    """
    moves = (addresses.where(state_code_ok("CustState"))
             .select(*CUSTOMER_KEY, F.col("AnnualStartDate").alias("valid_from"), state_code("CustState").alias("StateCode"))
             .groupBy(*CUSTOMER_KEY, "valid_from").agg(F.min("StateCode").alias("StateCode")))
    by_day = Window.partitionBy(*CUSTOMER_KEY).orderBy("valid_from")
    stays = (moves.withColumn("_before", F.lag("StateCode").over(by_day))
             .where(~F.col("StateCode").eqNullSafe(F.col("_before"))).drop("_before"))
    return stays.select(*CUSTOMER_KEY, "StateCode", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"))


def fact_year_coverage(wh: Warehouse) -> DataFrame:
    """Per location and topic: each unbroken run of years with facts, and the years missing before it."""
    years = wh.fact.groupBy("LocationID", "TopicID", "YearStart").agg(F.count(F.lit(1)).alias("facts"))
    by_year = Window.partitionBy("LocationID", "TopicID").orderBy("YearStart")
    # Within a run, the year minus its place in the order stays the same.
    runs = (years.withColumn("_run", F.col("YearStart") - F.row_number().over(by_year))
            .groupBy("LocationID", "TopicID", "_run")
            .agg(F.min("YearStart").alias("from_year"), F.max("YearStart").alias("to_year"), F.sum("facts").alias("facts")))
    by_run = Window.partitionBy("LocationID", "TopicID").orderBy("from_year")
    gap = (F.col("from_year") - F.lag("to_year").over(by_run) - 1).cast("long")
    return (runs.withColumn("missing_before", gap)
            .join(broadcast_if_small(wh.locations.select("LocationID", "LocationAbbr")), "LocationID")
            .join(broadcast_if_small(wh.topics.select("TopicID", "TopicName")), "TopicID")
            .select("LocationAbbr", "TopicName", "from_year", "to_year", "facts", "missing_before"))


# The warehouse's unique keys: the dimension and the column that must not repeat.
UNIQUE_KEYS = {"TopicName": ("topics", "name"), "QuestionText": ("questions", "name"),
               "LocationAbbr": ("locations", "code"), "TypeName": ("value_types", "name")}


def unique_key_clashes(natural: DataFrame) -> DataFrame:
    """Key values that several rows of their natural dimension hold, ignoring case and trailing spaces.

    NULL never clashes.  Returns ``unique_key``, ``key_value`` (the smallest
    spelling), ``n_rows`` and ``n_spellings``.
    """
    pairs = [F.when(F.col("dimension") == dimension, F.struct(F.lit(key).alias("unique_key"), F.col(column).alias("value")))
             for key, (dimension, column) in UNIQUE_KEYS.items()]
    return (natural.select(F.coalesce(*pairs).alias("k")).where("k.value IS NOT NULL")
            .groupBy("k.unique_key", name_key("k.value").alias("_key"))
            .agg(F.min("k.value").alias("key_value"), F.count(F.lit(1)).alias("n_rows"), F.countDistinct("k.value").alias("n_spellings"))
            .where("n_rows > 1").select("unique_key", "key_value", "n_rows", "n_spellings"))
