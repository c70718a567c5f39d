"""Fact loading: resolve dimension keys, type the measures, classify rejects.

A staging row becomes a fact when it has a value, a start year and a location
code, both years are integer text, and its topic, question and location are
dimension members.  The value type and the slot-1 stratum are optional
lookups.  Rows that fail are kept as rejects with the first failing rule, so
facts plus rejects always add up to the staging rows.

All lookups are broadcast hash joins against the (size-checked) stored
dimensions, so the staging scan is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import name_key, parse_decimal_text, parse_integer_text
from ..schemas import STAGING_COLUMNS
from .keys import broadcast_if_small

# Fact-load rules in the order they are checked.
REJECT_RULES = ["missing_value", "missing_year", "missing_location", "bad_year",
                "unknown_topic", "unknown_question", "unknown_location"]

MEASURE = "decimal(18,4)"

FACT_COLUMNS = [
    "ObservationID", "TopicID", "QuestionID", "LocationID", "StratificationID",
    "DataValueTypeID", "YearStart", "YearEnd", "DataValue", "LowConfidenceLimit",
    "HighConfidenceLimit", "ResponseValue", "DataValueFootnoteSym", "DataValueFootnote",
    "DataSource", "Original_LocationID", "Original_TopicID", "Original_QuestionID",
    "Original_StratCatID1", "Original_StratID1", "Original_StratCatID2", "Original_StratID2",
    "Original_StratCatID3", "Original_StratID3", "CreatedAt", "UpdatedAt", "LoadDate",
]


def resolve_keys(staging: DataFrame, dims: dict[str, DataFrame], optional: bool = True) -> DataFrame:
    """Attach dimension ids to staging rows (NULL where a lookup fails).

    Without ``optional``, value types and strata, which no rule asks for, are not looked up.
    """
    topics = broadcast_if_small(dims["topics"].select(
        name_key("TopicName").alias("_tnk"), F.col("TopicID").alias("_topic_id")))
    questions = broadcast_if_small(dims["questions"].select(
        name_key("QuestionText").alias("_qnk"), F.col("QuestionID").alias("_question_id")))
    locations = broadcast_if_small(dims["locations"].select(
        name_key("LocationAbbr").alias("_lnk"), F.col("LocationID").alias("_location_id")))
    keyed = staging.select("*", name_key("Topic").alias("_tnk"), name_key("Question").alias("_qnk"),
                           name_key("LocationAbbr").alias("_lnk"))
    found = (keyed.join(topics, "_tnk", "left").join(questions, "_qnk", "left")
             .join(locations, "_lnk", "left").drop("_tnk", "_qnk", "_lnk"))
    if not optional:
        return found
    vtypes = broadcast_if_small(dims["value_types"].select(
        name_key("TypeName").alias("_vnk"), F.col("DataValueTypeID").alias("_vtype_id")))
    strata = broadcast_if_small(
        dims["strata"].join(dims["categories"], "StratifCategoryID").select(
            name_key("CategoryName").alias("_c1nk"), name_key("StratificationValue").alias("_s1nk"),
            F.col("StratificationID").alias("_stratum_id")))
    keyed = found.select("*", name_key("DataValueType").alias("_vnk"),
                         name_key("StratificationCategory1").alias("_c1nk"),
                         name_key("Stratification1").alias("_s1nk"))
    return (keyed.join(vtypes, "_vnk", "left").join(strata, ["_c1nk", "_s1nk"], "left")
            .drop("_vnk", "_c1nk", "_s1nk"))


def failed_rules() -> list[Column]:
    """Per rule, in rule order: its name where a resolved row fails it, else NULL."""
    y0 = parse_integer_text("YearStart")
    y1 = parse_integer_text("YearEnd")
    checks = {
        "missing_value": F.col("DataValue").isNull(),
        "missing_year": F.col("YearStart").isNull(),
        "missing_location": F.col("LocationAbbr").isNull(),
        "bad_year": y0.isNull() | y1.isNull(),
        "unknown_topic": F.col("_topic_id").isNull(),
        "unknown_question": F.col("_question_id").isNull(),
        "unknown_location": F.col("_location_id").isNull(),
    }
    return [F.when(checks[r], F.lit(r)) for r in REJECT_RULES]


def classify(staging: DataFrame, dims: dict[str, DataFrame], optional: bool = True) -> DataFrame:
    """Staging rows with dimension ids, ``_reason`` (the first failed rule, NULL for facts)
    and ``_failures`` (all of them, joined by '; ')."""
    failed = failed_rules()
    return resolve_keys(staging, dims, optional).select(
        "*", F.coalesce(*failed).alias("_reason"), F.concat_ws("; ", *failed).alias("_failures"))


def fact_rows(classified: DataFrame, at: Column, id_col: str = "_pos",
              id_offset: int = 0) -> DataFrame:
    """Project accepted rows onto the fact schema.

    ObservationID is the staging row position (plus ``id_offset`` when facts
    are appended to an existing table), so it is stable under retries.
    """
    ok = classified.where("_reason IS NULL")
    return ok.select(
        (F.col(id_col) + F.lit(id_offset)).cast("long").alias("ObservationID"),
        F.col("_topic_id").alias("TopicID"),
        F.col("_question_id").alias("QuestionID"),
        F.col("_location_id").alias("LocationID"),
        F.col("_stratum_id").alias("StratificationID"),
        F.col("_vtype_id").alias("DataValueTypeID"),
        parse_integer_text("YearStart").alias("YearStart"),
        parse_integer_text("YearEnd").alias("YearEnd"),
        parse_decimal_text("DataValue", MEASURE).alias("DataValue"),
        parse_decimal_text("LowConfidenceLimit", MEASURE).alias("LowConfidenceLimit"),
        parse_decimal_text("HighConfidenceLimit", MEASURE).alias("HighConfidenceLimit"),
        F.col("Response").alias("ResponseValue"),
        F.lit(None).cast("string").alias("DataValueFootnoteSym"),
        "DataValueFootnote", "DataSource",
        parse_integer_text("LocationID").alias("Original_LocationID"),
        F.col("TopicID").alias("Original_TopicID"),
        F.col("QuestionID").alias("Original_QuestionID"),
        F.col("StratificationCategoryID1").alias("Original_StratCatID1"),
        F.col("StratificationID1").alias("Original_StratID1"),
        F.col("StratificationCategoryID2").alias("Original_StratCatID2"),
        F.col("StratificationID2").alias("Original_StratID2"),
        F.col("StratificationCategoryID3").alias("Original_StratCatID3"),
        F.col("StratificationID3").alias("Original_StratID3"),
        at.alias("CreatedAt"), at.alias("UpdatedAt"), F.to_date(at).alias("LoadDate"),
    )


def reject_rows(classified: DataFrame) -> DataFrame:
    """Raw rows not loaded, each with the first rule that applies."""
    return classified.where("_reason IS NOT NULL").select(
        *STAGING_COLUMNS, F.col("_reason").alias("reason"))


def flagged_rows(classified: DataFrame, at: Column, job: str,
                 pos_col: str = "_pos") -> DataFrame:
    """Every staging row typed and flagged against the fact-load rules."""
    return classified.select(
        F.col(pos_col).cast("long").alias("RecordID"),
        F.col(pos_col).cast("long").alias("OriginalRecordID"),
        parse_integer_text("YearStart").alias("YearStart"),
        parse_integer_text("YearEnd").alias("YearEnd"),
        "LocationAbbr", "LocationDesc", "Topic", "Question", "DataValueType",
        parse_decimal_text("DataValue", MEASURE).alias("DataValue"),
        F.col("_reason").isNull().alias("IsValid"),
        F.when(F.col("_reason").isNotNull(), F.col("_failures")).alias("ValidationErrorMsg"),
        F.lit(job).alias("ProcessedBy"),
        at.alias("ProcessedAt"),
    )
