"""Integration of the business tables with the health warehouse.

* ``load_bridge`` builds the bridge from addresses and accounts and appends
  only unseen pairs to the bridge table.
* ``unified_location`` attaches bridge rows to their location member.
* ``risk_wide`` / ``risk_compact`` pair every entity with every observation of
  its state.  Their size is the sum over states of entities x facts, so they
  stay lazy views for ad-hoc SQL; reports never expand them (see
  ``plans.reports``).  The expansion joins on a location id with only a few
  dozen values, one of which may hold a large share of rows, so the join is
  salted: facts are spread over ``salt_buckets`` sub-keys and the (much
  smaller) entity side is replicated to each sub-key.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import name_key
from ..operators import bridge as B
from ..operators.keys import broadcast_if_small
from ..session import store_root
from ..sources.store import _read_text_file, _write_text_file, path_exists
from ..sources.tables import read_table
from .warehouse import Warehouse, at_column, input_signature, utc_now

SALT_BUCKETS = 16


@dataclass
class Business:
    profiles: DataFrame
    addresses: DataFrame
    accounts: DataFrame


def read_business(spark: SparkSession, tables_dir: str) -> Business:
    return Business(profiles=read_table(spark, tables_dir, "cust_profile"),
                    addresses=read_table(spark, tables_dir, "cust_address"),
                    accounts=read_table(spark, tables_dir, "employer_account"))


def load_bridge(spark: SparkSession, biz: Business, table_dir: str,
                at: dt.datetime | None = None) -> DataFrame:
    """Append the unseen (RecordType, key, state) pairs to the bridge table."""
    atc = at_column(at or utc_now())
    existing = spark.read.parquet(table_dir) if path_exists(spark, table_dir) else None
    pairs = B.bridge_pairs(biz.profiles, biz.addresses, biz.accounts)
    new = B.insert_pairs(existing, pairs, atc)
    new.select(*B.BRIDGE_COLUMNS).write.mode("append").parquet(table_dir)
    return spark.read.parquet(table_dir).select(*B.BRIDGE_COLUMNS)


def ensure_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bridge for these business tables, loaded on first use."""
    sig = "".join(input_signature(spark, f"{tables_dir.rstrip('/')}/{t}.parquet")
                  for t in ("cust_profile", "cust_address", "employer_account"))
    root = f"{store_root(spark)}/bridge/{sig[:32]}"
    current = _read_text_file(spark, f"{root}/_CURRENT")
    if current is None:
        # Each build goes to its own folder and the pointer moves last, so two
        # first calls running at once never append to the same table.
        current = f"bridge-{uuid.uuid4().hex}"
        biz = read_business(spark, tables_dir)
        bridge = load_bridge(spark, biz, f"{root}/{current}")
        # Entity weights depend only on these inputs: store them once so that
        # reports do not re-aggregate the business tables.
        (B.entity_weights(bridge, biz.profiles, biz.accounts)
         .write.parquet(f"{root}/{current}-weighted"))
        _write_text_file(spark, f"{root}/_CURRENT", current)
    return spark.read.parquet(f"{root}/{current}").select(*B.BRIDGE_COLUMNS)


def ensure_weighted_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bridge with ``EntityKey`` and weight ``w`` (see ``entity_weights``)."""
    ensure_bridge(spark, tables_dir)
    sig = "".join(input_signature(spark, f"{tables_dir.rstrip('/')}/{t}.parquet")
                  for t in ("cust_profile", "cust_address", "employer_account"))
    root = f"{store_root(spark)}/bridge/{sig[:32]}"
    current = _read_text_file(spark, f"{root}/_CURRENT")
    return spark.read.parquet(f"{root}/{current}-weighted")


def location_lookup(wh: Warehouse) -> DataFrame:
    return broadcast_if_small(wh.locations.select(
        "LocationID", "LocationAbbr", "LocationDesc", "LocationType", "Geolocation",
        name_key("LocationAbbr").alias("_lnk")))


def unified_location(wh: Warehouse, bridge: DataFrame) -> DataFrame:
    """Bridge rows with their location; states the dimension lacks drop out."""
    loc = location_lookup(wh)
    return (bridge.withColumn("_lnk", name_key("StateCode")).join(loc, "_lnk")
            .select("LocationID", "LocationAbbr", "LocationDesc", "LocationType", "Geolocation",
                    "BridgeID", "CustomerKey", "AccountKey", "StateCode", "RecordType",
                    "LastUpdated"))


def labelled_facts(wh: Warehouse) -> DataFrame:
    """Facts with topic, question, stratum, category and value-type labels."""
    topics = broadcast_if_small(wh.topics.select("TopicID", "TopicName", "TopicCode"))
    questions = broadcast_if_small(wh.questions.select("QuestionID", "QuestionText", "QuestionCode"))
    strata = broadcast_if_small(
        wh.strata.join(wh.categories, "StratifCategoryID", "left").select(
            "StratificationID", "StratificationValue", "StratifCategoryID",
            F.col("CategoryName").alias("StratificationCategory")))
    vtypes = broadcast_if_small(wh.value_types.select(
        "DataValueTypeID", F.col("TypeName").alias("DataValueType"), "UnitOfMeasure"))
    return (wh.fact.join(topics, "TopicID", "left").join(questions, "QuestionID", "left")
            .join(strata, "StratificationID", "left").join(vtypes, "DataValueTypeID", "left"))


CUSTOMER_ATTRS = ["CustFirstName", "CustLastName", "CustMiddleInitial", "CustSuffix", "CustDOB",
                  "CustomerGender"]
ACCOUNT_ATTRS = ["AccountName", "AccountCity", "AccountZip", "NumberOfEmployees", "CompanyCode"]


def entity_rows(wh: Warehouse, bridge: DataFrame, biz: Business) -> DataFrame:
    """Unified-location rows with the attributes of matching business rows.

    A key matched by k business rows gives k rows; no match keeps one row
    with NULL attributes.
    """
    ul = unified_location(wh, bridge)
    cust = biz.profiles.select(
        B.customer_key().alias("_ckey"), "CustFirstName", "CustLastName", "CustMiddleInitial",
        "CustSuffix", "CustDOB", F.col("Gender").alias("CustomerGender"))
    acct = biz.accounts.select(
        B.account_key().alias("_akey"), "AccountName", F.col("LocationCity").alias("AccountCity"),
        F.col("LocationZip").alias("AccountZip"), "NumberOfEmployees", "CompanyCode")
    with_cust = ul.join(cust, (ul.RecordType == "Customer") & (ul.CustomerKey == cust._ckey), "left")
    with_acct = with_cust.join(
        acct, (with_cust.RecordType == "Account") & (with_cust.AccountKey == acct._akey), "left")
    return with_acct.drop("_ckey", "_akey")


RISK_WIDE_COLUMNS = [
    "BridgeID", "RecordType", "StateCode", "LocationAbbr", "StateName", "Geolocation",
    "CustomerKey", *CUSTOMER_ATTRS[:5], "CustomerGender", "AccountKey", *ACCOUNT_ATTRS,
    "ObservationID", "YearStart", "YearEnd", "DataValue", "LowConfidenceLimit",
    "HighConfidenceLimit", "DataValueFootnote", "DataSource", "TopicID", "TopicName", "TopicCode",
    "QuestionID", "QuestionText", "QuestionCode", "StratificationID", "StratificationValue",
    "StratifCategoryID", "StratificationCategory", "DataValueTypeID", "DataValueType",
    "UnitOfMeasure",
]


def salted_fanout(entities: DataFrame, facts: DataFrame, key: str,
                  salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Many-to-many equi-join on a low-cardinality, possibly skewed key.

    Facts keep their rows and get a salt from their id; entities are
    replicated once per salt value.  Each (key, salt) task then holds
    1/``salt_buckets`` of a hot key's facts instead of all of them.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_salt")
    e = entities.select("*", salts)
    f = facts.withColumn("_salt", F.pmod(F.xxhash64("ObservationID"), F.lit(salt_buckets)).cast("int"))
    return e.join(f, [key, "_salt"]).drop("_salt")


def _risk_rows(wh: Warehouse, bridge: DataFrame, biz: Business, salt_buckets: int) -> DataFrame:
    ents = entity_rows(wh, bridge, biz).withColumnRenamed("LocationDesc", "StateName").drop(
        "LocationType", "LastUpdated")
    facts = labelled_facts(wh).select(
        "LocationID", "ObservationID", "YearStart", "YearEnd", "DataValue", "LowConfidenceLimit",
        "HighConfidenceLimit", "DataValueFootnote", "DataSource", "TopicID", "TopicName",
        "TopicCode", "QuestionID", "QuestionText", "QuestionCode", "StratificationID",
        "StratificationValue", "StratifCategoryID", "StratificationCategory", "DataValueTypeID",
        "DataValueType", "UnitOfMeasure")
    return salted_fanout(ents, facts, "LocationID", salt_buckets)


def risk_wide(wh: Warehouse, bridge: DataFrame, biz: Business,
              salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Every entity paired with every observation of its state (lazy)."""
    return _risk_rows(wh, bridge, biz, salt_buckets).select(*RISK_WIDE_COLUMNS)


def risk_compact(wh: Warehouse, bridge: DataFrame, biz: Business,
                 salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """The narrow risk view: names, location, year, topic, question, value."""
    return _risk_rows(wh, bridge, biz, salt_buckets).select(
        F.col("BridgeID").alias("bridge_id"), F.col("RecordType").alias("record_type"),
        F.coalesce("CustFirstName", "AccountName").alias("primary_name"),
        F.coalesce("CustLastName", "CompanyCode").alias("secondary_name"),
        "CustDOB", "NumberOfEmployees", F.col("LocationID").alias("location_id"),
        F.col("LocationAbbr").alias("state_abbr"), F.col("StateName").alias("state_name"),
        F.col("ObservationID").alias("observation_id"), F.col("YearStart").alias("year_start"),
        F.col("TopicName").alias("topic_name"), F.col("QuestionText").alias("question_text"),
        F.col("DataValue").alias("data_value"), F.col("UnitOfMeasure").alias("data_value_unit"),
        F.col("StratificationCategory").alias("stratification_category"),
        F.col("StratificationValue").alias("stratification_name"))


def publish_views(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL users under stable names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def publish_model(spark: SparkSession, wh: Warehouse, bridge: DataFrame, biz: Business) -> list[str]:
    """Register every layer as SQL views: ``dw_*`` (warehouse), ``eda_*`` (business
    tables) and ``integration_*`` (bridge and risk views).  Views are lazy;
    nothing is computed until a query runs."""
    views = {
        "dw_topics": wh.topics, "dw_questions": wh.questions, "dw_locations": wh.locations,
        "dw_value_types": wh.value_types, "dw_strat_categories": wh.categories,
        "dw_stratifications": wh.strata, "dw_fact_health_observations": wh.fact,
        "eda_customer": biz.profiles, "eda_customer_address": biz.addresses,
        "eda_account": biz.accounts,
        "integration_bridge": bridge,
        "integration_unified_location": unified_location(wh, bridge),
        "integration_customer_health_risk": risk_wide(wh, bridge, biz),
        "integration_customer_health_risk_compact": risk_compact(wh, bridge, biz),
    }
    publish_views(spark, views)
    return list(views)
