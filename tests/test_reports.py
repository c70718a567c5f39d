"""Risk reports: the pre-aggregated plans against the literal entity-observation join."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.duck import assert_matches, run
from vitalgrid import jobs
from vitalgrid.operators import bridge as B
from vitalgrid.plans import integration as I
from vitalgrid.plans import reports as R
from vitalgrid.plans import warehouse as WH
from vitalgrid.plans import warehouse_sql as S


@pytest.mark.parametrize("job, sql", [
    (jobs.state_topic_average, S.STATE_TOPIC_AVERAGE_SQL),
    (jobs.top_states_by_accounts, S.TOP_STATES_BY_ACCOUNTS_SQL),
    (jobs.state_customer_indicator, S.STATE_CUSTOMER_INDICATOR_SQL),
    (jobs.state_risk_profile, S.STATE_RISK_PROFILE_SQL),
    (jobs.customer_risk_by_state, S.CUSTOMER_RISK_BY_STATE_SQL),
    (jobs.customers_with_topic_mean, S.CUSTOMERS_WITH_TOPIC_MEAN_SQL),
    (jobs.account_risk, S.ACCOUNT_RISK_SQL),
    (jobs.market_top_states, S.MARKET_TOP_STATES_SQL),
    (jobs.state_single_topic, S.STATE_SINGLE_TOPIC_SQL),
    (jobs.top_states_windowed, S.TOP_STATES_WINDOWED_SQL),
    (jobs.state_health_scorecard, S.STATE_HEALTH_SCORECARD_SQL),
    (jobs.account_premium_exposure, S.ACCOUNT_PREMIUM_EXPOSURE_SQL),
    (jobs.bridge_summary, S.BRIDGE_SUMMARY_SQL),
    (jobs.multi_state_customers, S.MULTI_STATE_CUSTOMERS_SQL),
])
def test_report_matches_literal_join(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql, places=9)


def test_risk_views_have_the_literal_row_count(spark, sf001):
    expected = run(sf001, S.RISK_WIDE_COUNT_SQL)[0][0][0]
    wide = jobs.risk_wide(spark, sf001)
    assert wide.count() == expected
    assert jobs.risk_compact(spark, sf001).count() == expected
    assert spark.table("customer_health_risk").count() == expected
    by_sql = spark.sql("SELECT count(*) FROM integration_customer_health_risk").first()[0]
    assert by_sql == expected
    assert spark.sql("SELECT count(*) FROM dw_fact_health_observations").first()[0] > 0


def test_unified_location_matches_reference(spark, odd):
    cols = ["LocationID", "LocationAbbr", "LocationDesc", "LocationType", "Geolocation",
            "CustomerKey", "AccountKey", "StateCode", "RecordType"]
    assert_matches(jobs.unified_location(spark, odd), odd, S.UNIFIED_LOCATION_PAIRS_SQL, columns=cols)


def test_pair_counts_on_a_hand_built_state(spark):
    """Three customers and one account in one state, two observations of one question."""
    at = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp")
    locs = spark.createDataFrame([(1, "CA", "California", None, "POINT (0 0)", dt.datetime(2024, 1, 1))],
                                 "LocationID int, LocationAbbr string, LocationDesc string, "
                                 "LocationType string, Geolocation string, CreatedAt timestamp")
    topics = spark.createDataFrame([(1, "Asthma", "AST")], "TopicID int, TopicName string, TopicCode string")
    questions = spark.createDataFrame([(1, "Q", "Q1", 1)],
                                      "QuestionID int, QuestionText string, QuestionCode string, TopicID int")
    empty_vt = spark.createDataFrame([], "DataValueTypeID int, TypeName string, UnitOfMeasure string")
    empty_st = spark.createDataFrame([], "StratificationID int, StratifCategoryID int, StratificationValue string")
    empty_c = spark.createDataFrame([], "StratifCategoryID int, CategoryName string")
    fact = spark.createDataFrame(
        [(1, 1, 1, 1, None, None, 2020, 2020, 2.0), (2, 1, 1, 1, None, None, 2021, 2021, 4.0)],
        "ObservationID long, TopicID int, QuestionID int, LocationID int, StratificationID int, "
        "DataValueTypeID int, YearStart int, YearEnd int, DataValue double"
    ).withColumn("DataValue", F.col("DataValue").cast("decimal(18,4)"))
    wh = WH.Warehouse(topics=topics, questions=questions, locations=locs, value_types=empty_vt,
                      categories=empty_c, strata=empty_st, fact=fact)
    pairs = spark.createDataFrame(
        [("Customer", f"c{i}", "CA") for i in range(3)] + [("Account", "a0", "CA")],
        "RecordType string, EntityKey string, StateCode string")
    bridge = B.insert_pairs(None, pairs, at)
    profiles = spark.createDataFrame([], "CustLastName string, CustFirstName string, "
                                     "CustMiddleInitial string, CustSuffix string, CustDOB date")
    accounts = spark.createDataFrame([], ", ".join(f"{c} string" for c in B.ACCOUNT_KEY))
    biz = I.Business(profiles=profiles, addresses=profiles, accounts=accounts)
    customers = R.state_topic_average(wh, bridge, biz, "CA").collect()
    assert [(r.ObservationCount, r.AverageIndicatorValue) for r in customers] == [(6, 3.0)]
    both = R.state_risk_profile(wh, bridge, biz, "CA", 2020).collect()
    assert [r.MeasurementCount for r in both] == [8]
    top = R.market_top_states(wh, bridge, biz, "Asthma", 5).collect()
    assert [(r.StateCode, r.AccountCount) for r in top] == [("CA", 1)]
