"""Warehouse load: dimensions, facts and rejects against reference SQL, plus invariants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.duck import assert_matches, run
from vitalgrid import jobs
from vitalgrid.operators import dimensions as D
from vitalgrid.operators import facts as FX
from vitalgrid.plans import live
from vitalgrid.plans import warehouse as WH
from vitalgrid.plans import warehouse_sql as S
from vitalgrid.schemas import STAGING_COLUMNS
from vitalgrid.session import new_run_dir
from vitalgrid.sources.tables import read_table

AT = dt.datetime(2024, 5, 1, 12, 0, 0)


@pytest.mark.parametrize("job, sql, cols", [
    (jobs.load_topics, S.TOPIC_DIMENSION_SQL, ["TopicID", "TopicName", "TopicCode"]),
    (jobs.load_locations, S.LOCATION_DIMENSION_SQL,
     ["LocationID", "LocationAbbr", "LocationDesc", "LocationType", "Geolocation"]),
    (jobs.load_value_types, S.VALUE_TYPE_DIMENSION_SQL, ["DataValueTypeID", "TypeName", "UnitOfMeasure"]),
    (jobs.load_questions, S.QUESTION_DIMENSION_SQL,
     ["QuestionID", "QuestionText", "QuestionCode", "TopicID", "TopicName"]),
    (jobs.load_strat_categories, S.CATEGORY_DIMENSION_SQL,
     ["StratifCategoryID", "CategoryName", "CategoryDescription"]),
    (jobs.load_stratifications, S.STRATUM_DIMENSION_SQL,
     ["StratificationID", "StratifCategoryID", "CategoryName", "StratificationValue"]),
])
def test_dimensions_match_reference(spark, odd, job, sql, cols):
    assert_matches(job(spark, odd), odd, sql, columns=cols)


@pytest.mark.parametrize("job, sql", [
    (jobs.warehouse_counts, S.WAREHOUSE_COUNTS_SQL),
    (jobs.fact_rejects, S.FACT_REJECTS_SQL),
    (jobs.dimension_conflicts, S.DIMENSION_CONFLICTS_SQL),
    (jobs.state_year_trend, S.STATE_YEAR_TREND_SQL),
    (jobs.state_year_trend_recent, S.STATE_YEAR_TREND_RECENT_SQL),
    (jobs.stratum_breakdown, S.STRATUM_BREAKDOWN_SQL),
    (jobs.stratum_breakdown_rounded, S.STRATUM_BREAKDOWN_ROUNDED_SQL),
])
def test_warehouse_queries_match_reference(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_facts_plus_rejects_equal_staging(spark, odd):
    wh = WH.ensure_warehouse(spark, odd)
    staging = read_table(spark, odd, "health_indicators").count()
    assert wh.fact.count() + wh.rejects.count() == staging
    assert wh.fact.select("ObservationID").distinct().count() == wh.fact.count()


def test_flag_invalid_rows_agrees_with_fact_load(spark, sf001):
    flagged = jobs.flag_invalid_rows(spark, sf001)
    wh = WH.ensure_warehouse(spark, sf001)
    assert flagged.where("IsValid").count() == wh.fact.count()
    assert flagged.count() == read_table(spark, sf001, "health_indicators").count()
    firsts = (flagged.where(~F.col("IsValid"))
              .groupBy(F.split("ValidationErrorMsg", "; ")[0].alias("reason")).count())
    rejects = wh.rejects.groupBy("reason").count()
    assert sorted(firsts.collect()) == sorted(rejects.collect())
    assert flagged.select("OriginalRecordID").distinct().count() == flagged.count()


def test_reloading_the_same_input_adds_nothing(spark, sf001):
    staged = read_table(spark, sf001, "health_indicators")
    at = WH.at_column(AT)
    first = WH.build_dimensions(staged, at)
    again = WH.build_dimensions(staged, at, existing=first)
    for name in WH.DIMENSION_TABLES:
        assert again[name].count() == first[name].count(), name
        assert again[name].exceptAll(first[name]).count() == 0, name


def test_append_batches_keep_ids(spark, sf001):
    staged = read_table(spark, sf001, "health_indicators", with_position=True)
    early = F.col("YearStart").isin(["2015", "2016", "2017", "2018", "2019"])
    b1, b2 = staged.where(early), staged.where(~early | F.col("YearStart").isNull())
    root = new_run_dir(spark, "test_append")
    for name, batch in (("1", b1), ("2", b2), ("3", b2)):
        state = live.add_load(spark, root, name, batch, at=AT)
    rows = live.member_history(spark, state).collect()
    by_dim: dict[str, list] = {}
    for r in rows:
        by_dim.setdefault(r.dimension, []).append(r)
    for dim, rs in by_dim.items():
        ids = sorted(r.id for r in rs)
        assert ids == list(range(1, len(ids) + 1)), dim
        first = [r.id for r in rs if r.first_batch == 1]
        later = [r.id for r in rs if r.first_batch == 2]
        if first and later:
            assert min(later) > max(first), dim
        assert all(r.first_batch in (1, 2) for r in rs), dim
    # Full refresh members equal the appended members (names only: ids differ by batch order).
    full = {(r[0], r[1]) for r in run(sf001, S.TOPIC_DIMENSION_SQL)[0]}
    assert {r.natural_key for r in rows if r.dimension == "topic"} == {n for _, n in full}


def _staging_rows(spark, rows):
    full = [{c: None for c in STAGING_COLUMNS} | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in STAGING_COLUMNS) for r in full],
                                 ", ".join(f"{c} string" for c in STAGING_COLUMNS))


def test_edge_cases_of_the_strict_load(spark):
    base = dict(YearStart="2020", YearEnd="2020", LocationAbbr="CA", LocationDesc="California",
                Question="Q one", QuestionID="Q1", DataValueType="Crude Rate",
                DataValueUnit="per 100", StratificationCategory1="Income", Stratification1="Other")
    rows = [
        base | dict(Topic="Asthma", TopicID="AST", DataValue="abc"),     # loads, NULL value
        base | dict(Topic="asthma ", TopicID="AST", DataValue=None),     # missing_value
        base | dict(Topic="Asthma", TopicID="AST", DataValue="1", YearStart="abc"),  # bad_year
        base | dict(Topic="", TopicID="X", DataValue="2"),               # unknown_topic
        base | dict(Topic="Asthma", TopicID="AST", DataValue="3",
                    DataValueUnit="per 1,000", StratificationCategory1="Race",
                    Stratification1="Other"),
    ]
    staging = _staging_rows(spark, rows).withColumn("_pos", F.monotonically_increasing_id() + 1)
    at = WH.at_column(AT)
    dims = WH.build_dimensions(staging, at)
    assert dims["topics"].count() == 1                     # 'Asthma' and 'asthma ' are one topic
    assert dims["value_types"].first().UnitOfMeasure == "per 1,000"   # smallest unit kept
    assert dims["strata"].count() == 2                     # 'Other' under two categories
    classified = FX.classify(staging, dims)
    facts = FX.fact_rows(classified, at).collect()
    rejects = sorted(r.reason for r in FX.reject_rows(classified).collect())
    assert len(facts) == 2 and any(f.DataValue is None for f in facts)
    assert rejects == ["bad_year", "missing_value", "unknown_topic"]
    conflicts = WH.dimension_conflicts(staging).collect()
    assert [(c.dimension, c.kept, c.rejected) for c in conflicts] == [
        ("value_type", "per 1,000", "per 100")]


def test_update_observations_touches_matched_rows_only(spark, sf001):
    from vitalgrid.plans.maintenance import update_fact_table
    from vitalgrid.sources.store import write_snapshot
    wh = WH.ensure_warehouse(spark, sf001)
    table = f"{new_run_dir(spark, 'test_update')}/fact"
    write_snapshot(wh.fact, table, partition_by=["YearStart"])
    ids = [r.ObservationID for r in wh.fact.orderBy("ObservationID").limit(2).collect()]
    changes = spark.createDataFrame([(ids[0], 5.0), (10**12, 1.0)], "ObservationID long, DataValue double")
    t1, t2 = AT, AT + dt.timedelta(hours=1)
    once = update_fact_table(spark, table, changes, t1)
    twice = update_fact_table(spark, table, changes, t2)
    assert once.count() == wh.fact.count() == twice.count()
    a = {r.ObservationID: r for r in twice.where(F.col("ObservationID").isin(ids)).collect()}
    assert float(a[ids[0]].DataValue) == 5.0 and a[ids[0]].UpdatedAt == t2
    assert a[ids[1]].UpdatedAt != t2
    assert twice.where(F.col("UpdatedAt") == t2).count() == 1


def test_lenient_load_row_count_follows_its_rules(spark, odd):
    """Each qualifying row gives one fact per matching location name times matching
    stratum value (at least one of each, unresolved keys taking the default id)."""
    sql = S._WITH + f""",
    q AS (SELECT * FROM health_indicators
          WHERE DataValue IS NOT NULL AND YearStart IS NOT NULL AND LocationDesc IS NOT NULL
            AND {S.int_text('YearStart')} IS NOT NULL AND {S.int_text('YearEnd')} IS NOT NULL)
    SELECT sum(greatest(1, (SELECT count(*) FROM dim_locations l
                            WHERE lower(rtrim(l.LocationDesc)) = lower(rtrim(q.LocationDesc))))
             * greatest(1, (SELECT count(*) FROM dim_strata s
                            WHERE s.nk = lower(rtrim(q.Stratification1)))))::BIGINT
    FROM q"""
    expected = run(odd, sql)[0][0][0]
    fact = jobs.load_defaulted(spark, odd)
    assert fact.count() == expected
    assert fact.select("ObservationID").distinct().count() == expected
    assert fact.where("TopicID IS NULL OR QuestionID IS NULL OR LocationID IS NULL").count() == 0


def test_member_keys_are_made_from_distinct_values(spark, sf001):
    """Names are expanded and keyed once for each distinct tuple, not for each row of the extract."""
    plan = D.candidate_rows(read_table(spark, sf001, "health_indicators"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Generate", 1)[1]


def test_judging_rows_looks_up_only_what_the_rules_need(spark, sf001):
    wh = WH.ensure_warehouse(spark, sf001)
    staged = read_table(spark, sf001, "health_indicators", with_position=True)
    short, full = (FX.classify(staged, wh.dims(), optional=o) for o in (False, True))
    plan = FX.reject_rows(short)._jdf.queryExecution().optimizedPlan().toString()
    assert "_vnk" not in plan and "_s1nk" not in plan and "lambda" not in plan
    columns = ["_pos", "_reason", "_failures"]
    assert short.select(columns).exceptAll(full.select(columns)).count() == 0


def test_facts_are_computed_once_when_written(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def year(i):
        seen.add(1)
        return 2015 + i % 3

    facts = spark.range(0, 300, 1, 4).select(
        F.col("id").alias("ObservationID"), F.udf(year, "int")("id").alias("YearStart"),
        (F.col("id") % 5).cast("int").alias("LocationID"), F.lit(1).alias("TopicID"))
    WH.write_fact(facts, f"{scratch}/fact")
    assert seen.value == 300
    stored = spark.read.parquet(f"{scratch}/fact")
    assert stored.count() == 300 and stored.select("YearStart").distinct().count() == 3
