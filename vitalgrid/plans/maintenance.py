"""Warehouse maintenance: corrections to facts and the lenient load variant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import name_key, parse_decimal_text, parse_integer_text
from ..operators.facts import FACT_COLUMNS, MEASURE
from ..operators.keys import broadcast_if_small, sequential_ids
from ..sources.store import read_current, write_snapshot
from ..sources.tables import POSITION, ensure_position
from .warehouse import Warehouse, at_column


def apply_observation_updates(fact: DataFrame, changes: DataFrame, at: Column) -> DataFrame:
    """Facts with corrections applied by ObservationID.

    Matched facts take the corrected DataValue (NULL stays NULL) and
    ``UpdatedAt = at``; all other facts are unchanged, and corrections that
    name no fact are ignored.  When several corrections name one fact the
    largest value wins, so the result does not depend on row order.
    """
    fixes = (changes.groupBy("ObservationID")
             .agg(F.max("DataValue").cast(MEASURE).alias("_new"))
             .withColumn("_hit", F.lit(True)))
    joined = fact.join(broadcast_if_small(fixes), "ObservationID", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(*[
        F.when(hit, F.col("_new")).otherwise(F.col("DataValue")).alias("DataValue")
        if c == "DataValue" else
        F.when(hit, at).otherwise(F.col("UpdatedAt")).alias("UpdatedAt")
        if c == "UpdatedAt" else F.col(c)
        for c in fact.columns])


def update_fact_table(spark: SparkSession, table_dir: str, changes: DataFrame,
                      at: dt.datetime) -> DataFrame:
    """Apply corrections to the current fact snapshot and switch to the new one.

    The new snapshot is written next to the old one; the pointer moves only
    after the write succeeds, so readers never see a partial update.
    """
    current = read_current(spark, table_dir)
    updated = apply_observation_updates(current, changes, at_column(at))
    write_snapshot(updated, table_dir, partition_by=["YearStart"])
    return read_current(spark, table_dir).select(*FACT_COLUMNS)


def load_defaulted(staging: DataFrame, wh: Warehouse, at: Column, default_id: int = 1) -> DataFrame:
    """Lenient fact load: unresolved keys take ``default_id`` instead of rejecting the row.

    Rows need a value, a start year and a location name; years must be
    integer text as in the strict load.  Locations are matched by name
    (LocationDesc) and the slot-1 stratum by its value alone, so a name shared
    by two locations or a value shared by two categories yields one fact per
    match, as a value-only lookup does.  Ids are numbered per (row, location,
    stratum).
    """
    staged = ensure_position(staging)
    d = F.lit(default_id)
    topics = broadcast_if_small(wh.topics.select(name_key("TopicName").alias("_tnk"),
                                                 F.col("TopicID").alias("_t")))
    questions = broadcast_if_small(wh.questions.select(name_key("QuestionText").alias("_qnk"),
                                                       F.col("QuestionID").alias("_q")))
    locations = broadcast_if_small(wh.locations.select(name_key("LocationDesc").alias("_ldnk"),
                                                       F.col("LocationID").alias("_l")))
    vtypes = broadcast_if_small(wh.value_types.select(name_key("TypeName").alias("_vnk"),
                                                      F.col("DataValueTypeID").alias("_v")))
    strata = broadcast_if_small(wh.strata.select(name_key("StratificationValue").alias("_snk"),
                                                 F.col("StratificationID").alias("_s")))
    rows = (staged.where(F.col("DataValue").isNotNull() & F.col("YearStart").isNotNull()
                         & F.col("LocationDesc").isNotNull()
                         & parse_integer_text("YearStart").isNotNull()
                         & parse_integer_text("YearEnd").isNotNull())
            .select("*", name_key("Topic").alias("_tnk"), name_key("Question").alias("_qnk"),
                    name_key("LocationDesc").alias("_ldnk"), name_key("DataValueType").alias("_vnk"),
                    name_key("Stratification1").alias("_snk")))
    joined = (rows.join(topics, "_tnk", "left").join(questions, "_qnk", "left")
              .join(locations, "_ldnk", "left").join(vtypes, "_vnk", "left")
              .join(strata, "_snk", "left"))
    numbered = sequential_ids(joined.withColumn("_lk", F.coalesce("_l", d))
                              .withColumn("_sk", F.coalesce("_s", d)),
                              [POSITION, "_lk", "_sk"], "ObservationID", id_type="long")
    return numbered.select(
        "ObservationID", F.coalesce("_t", d).alias("TopicID"), F.coalesce("_q", d).alias("QuestionID"),
        F.col("_lk").alias("LocationID"), F.col("_sk").alias("StratificationID"),
        F.coalesce("_v", d).alias("DataValueTypeID"),
        parse_integer_text("YearStart").alias("YearStart"),
        parse_integer_text("YearEnd").alias("YearEnd"),
        parse_decimal_text("DataValue", MEASURE).alias("DataValue"),
        parse_decimal_text("LowConfidenceLimit", MEASURE).alias("LowConfidenceLimit"),
        parse_decimal_text("HighConfidenceLimit", MEASURE).alias("HighConfidenceLimit"),
        F.col("Response").alias("ResponseValue"),
        F.lit(None).cast("string").alias("DataValueFootnoteSym"), "DataValueFootnote", "DataSource",
        parse_integer_text("LocationID").alias("Original_LocationID"),
        F.col("TopicID").alias("Original_TopicID"), F.col("QuestionID").alias("Original_QuestionID"),
        F.col("StratificationCategoryID1").alias("Original_StratCatID1"),
        F.col("StratificationID1").alias("Original_StratID1"),
        F.col("StratificationCategoryID2").alias("Original_StratCatID2"),
        F.col("StratificationID2").alias("Original_StratID2"),
        F.col("StratificationCategoryID3").alias("Original_StratCatID3"),
        F.col("StratificationID3").alias("Original_StratID3"),
        at.alias("CreatedAt"), at.alias("UpdatedAt"), F.to_date(at).alias("LoadDate"))
