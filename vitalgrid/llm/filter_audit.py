"""What each of five quality filters removes, in every order they could run in.

Documents arrive as a stream of files.  Four filters judge a text by itself.
The fifth removes texts that a document with a smaller id has too, so its
verdict can change later: a keyed state holds the smallest id seen of every
text, and when a smaller one arrives, the document that held the place is
taken back from the counter of its failures and added to another one.

The counters have one entry per part of the corpus and set of failed filters.
Every order of the filters is a sum over them, so no document is read again.
"""

from __future__ import annotations

import string
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.llm.tables import new_folder

FILTERS = "ABCDE"      # few words, repetitive, upper case, symbols, copy
COPY = 1 << FILTERS.index("E")
NO_ID = (1 << 63) - 1  # a row without an id comes after all others

CELL = ["part", "failed", "good", "toxic"]
COUNTERS = "part string, failed int, good boolean, toxic boolean, n long"
# The documents that hold a text's smallest id, and the micro-batch that brought them.
STATE = "digest binary, id long, cells array<struct<part:string,failed:int,good:boolean,toxic:boolean,n:bigint>>, batch long"


def failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits.

    A: under 50 words; B: under 65 distinct words in 100; C: more than 5
    capital letters (A-Z) in 100 characters; D: one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    fails = [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
             100 * capitals > 5 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0)).cast("int")


def _originals(rows: DataFrame) -> DataFrame:
    """The smallest id of each text and the counters of the rows that have it.

    Rows are counted first, so neither a text with many copies nor an often
    repeated row is gathered anywhere.
    """
    return (rows.groupBy("digest", "id", *CELL).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("digest", "id").agg(F.collect_list(F.struct(*CELL, "n")).alias("cells"))
            .groupBy("digest").agg(F.min(F.struct("id", "cells")).alias("new")))


def _as(cells: str, sign: int, copy: bool) -> Column:
    """Changes of the counters for ``cells``, as originals or as copies."""
    return F.transform(F.coalesce(F.col(cells), F.array()), lambda c: F.struct(
        c["part"].alias("part"), (c["failed"] + (COPY if copy else 0)).alias("failed"), c["good"].alias("good"),
        c["toxic"].alias("toxic"), (c["n"] * sign).alias("n")))


def count_failures(docs: DataFrame, labels: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source") -> DataFrame:
    """Documents per part, set of failed filters and label, from a stream of documents.

    Reads what has arrived, in micro-batches, and stops.  ``folder``, on
    shared storage, keeps the progress, the state of the texts and the
    counters: a later call with it goes on where this one ended, also after a
    failure.  Null texts count as empty and null parts as ''.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                         F.unhex(F.sha2(text, 256)).alias("digest"), failures(text).alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic"))

    def update(batch: DataFrame, number: int) -> None:
        # A batch that runs again after a failure replaces what it wrote before.
        def saved(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{folder}/{name}/{number}")
            return spark.read.schema(df.schema).parquet(f"{folder}/{name}/{number}")

        rows = saved(batch.join(marks, F.col("_id") == F.col("doc_id"), "left").select(
            "digest", "part", "failed", F.coalesce("_good", F.lit(False)).alias("good"), F.coalesce("_toxic", F.lit(False)).alias("toxic"),
            F.coalesce(F.col("_id").cast("long"), F.lit(NO_ID)).alias("id")), "rows")
        state = (_stored(spark, folder, "state", STATE).where(F.col("batch") < number).groupBy("digest")
                 .agg(F.max_by(F.struct("id", "cells"), "batch").alias("old")))
        # Texts whose smallest id so far is repeated or undercut.
        moved = saved(_originals(rows).join(state, "digest", "left").where("old IS NULL OR new.id <= old.id").select(
            "digest", F.col("new.id").alias("id"), F.col("new.cells").alias("cells"),
            F.when(F.expr("new.id < old.id"), F.col("old.cells")).alias("retracted"),
            F.when(F.expr("new.id = old.id"), F.col("old.cells")).alias("joined")), "moved")
        saved(moved.select("digest", "id", F.concat("cells", F.coalesce("joined", F.array())).alias("cells"),
                           F.lit(number).cast("long").alias("batch")), "state")
        changes = moved.select(F.inline(F.concat(_as("cells", 1, False), _as("cells", -1, True),
                                                 _as("retracted", -1, False), _as("retracted", 1, True))))
        copies = rows.select("part", (F.col("failed") + COPY).alias("failed"), "good", "toxic", F.lit(1).cast("long").alias("n"))
        saved(copies.unionByName(changes).groupBy(*CELL).agg(F.sum("n").alias("n")), "counters")

    for name, schema in (("state", STATE), ("counters", COUNTERS)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{name}/none")
    (judged.writeStream.foreachBatch(update).trigger(availableNow=True)
     .option("checkpointLocation", f"{folder}/progress").start().awaitTermination())
    return _stored(spark, folder, "counters", COUNTERS).groupBy(*CELL).agg(F.sum("n").alias("n")).where("n != 0")


def _stored(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """What all micro-batches have written under ``name``."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{folder}/{name}")


def all_orders(counters: DataFrame) -> DataFrame:
    """Effect of every filter at every place of every order, per part, from ``count_failures``.

    Returns ``part``, ``filter_order``, ``step`` and, of the step's filter:
    ``kept`` documents after it, ``removed`` by it, ``redundant`` (failing it,
    but removed earlier), ``unique_fails`` (failing nothing else),
    ``good_lost``, ``toxic_lost`` and ``shapley`` (removed, over all orders).
    """
    everything = (1 << len(FILTERS)) - 1
    # Documents that fail none of a set of filters, for each set: they are left once these filters have run.
    left = (counters.select("*", F.explode(F.sequence(F.lit(0), F.lit(everything))).alias("run"))
            .groupBy("part", "run").agg(*[F.sum(F.when((F.col("failed").bitwiseAND(F.col("run")) == 0) & only, F.col("n")).otherwise(0)).alias(c)
                                          for c, only in (("n", F.lit(True)), ("good", F.col("good")), ("toxic", F.col("toxic")))])
            .groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("run", F.struct("n", "good", "toxic")))).alias("left")))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = (left.select("part", "left", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")))

    def bits(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))

    at = steps.select("part", "left", "filter_order", "step", bits(F.substring("filter_order", F.lit(1), F.col("step") - 1)).alias("before"),
                      bits(F.substring("filter_order", F.col("step"), F.lit(1))).alias("own"))
    after = F.col("before").bitwiseOR(F.col("own"))
    lost = {c: F.col("left")[F.col("before")][c] - F.col("left")[after][c] for c in ("n", "good", "toxic")}
    n = lambda run: F.col("left")[run]["n"]
    effects = at.select(
        "part", "filter_order", "step", "own", n(after).alias("kept"), lost["n"].alias("removed"),
        (n(F.lit(0)) - n(F.col("own")) - lost["n"]).alias("redundant"),
        (n(F.lit(everything) - F.col("own")) - n(F.lit(everything))).alias("unique_fails"),
        lost["good"].alias("good_lost"), lost["toxic"].alias("toxic_lost"))
    share = effects.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return effects.join(share, ["part", "own"]).drop("own")


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """All orders of the five filters over a stream of documents; see ``count_failures`` and ``all_orders``.

    Rows that repeat an id and its text are no copies of each other; an id
    with several labels is good or toxic if one of them says so.  An empty
    table gives no rows.
    """
    return all_orders(count_failures(docs, labels, new_folder(docs.sparkSession, "filters"), id_col, text_col, part_col))
