"""Stays, runs of years, national ratios, clashing names, hierarchies and CSV files.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from vitalgrid.operators.hierarchy import check_hierarchy
from vitalgrid.plans import history, reports
from vitalgrid.plans.warehouse import Warehouse
from vitalgrid.schemas import STAGING_COLUMNS, STAGING_TEXT_SCHEMA
from vitalgrid.sources import landing


def test_stays_have_no_gaps_and_merge_moves_within_a_state(spark):
    d = lambda y: dt.date(y, 1, 1)
    rows = [("A", d(2010), "CA"), ("A", d(2012), "ca "), ("A", d(2014), "NY"), ("A", d(2014), "TX"), ("A", d(2016), "CA"), ("A", d(2010), "CA"),
            ("A", d(2015), "California"), ("A", d(2017), None), (None, d(2011), "WA"), (None, d(2012), "OR")]
    table = spark.createDataFrame([(n, "F", None, "", d(1990), start, s) for n, start, s in rows],
                                  "CustLastName string, CustFirstName string, CustMiddleInitial string, CustSuffix string, CustDOB date, "
                                  "AnnualStartDate date, CustState string")
    found = {(r["CustLastName"], r["StateCode"], r["valid_from"], r["valid_to"]) for r in history.customer_state_history(table).collect()}
    assert found == {("A", "CA", d(2010), d(2014)), ("A", "NY", d(2014), d(2016)), ("A", "CA", d(2016), None),
                     (None, "WA", d(2011), d(2012)), (None, "OR", d(2012), None)}


def small_warehouse(spark, facts) -> Warehouse:
    named = lambda rows, cols: spark.createDataFrame(rows, cols)
    return Warehouse(
        topics=named([(1, "Asthma"), (2, "Diabetes")], "TopicID int, TopicName string"), questions=None, categories=None, strata=None,
        locations=named([(1, "US", "Nation"), (2, "CA", "California"), (3, "NY", "New York")], "LocationID int, LocationAbbr string, LocationDesc string"),
        value_types=named([(1, "Percent"), (2, "Number ")], "DataValueTypeID int, TypeName string"),
        fact=spark.createDataFrame([(*f[:-1], None if f[-1] is None else Decimal(f[-1])) for f in facts],
                                   "LocationID int, TopicID int, QuestionID int, DataValueTypeID int, StratificationID int, YearStart int, DataValue decimal(18,4)"))


def test_runs_of_years(spark):
    facts = [(2, 1, 1, 1, None, y, None) for y in (2015, 2016, 2016, 2019, 2021, 2022)] + [(3, 1, 1, 1, None, 2020, 1)]
    found = sorted((tuple(r) for r in history.fact_year_coverage(small_warehouse(spark, facts)).collect()), key=str)
    assert found == [("CA", "Asthma", 2015, 2016, 3, None), ("CA", "Asthma", 2019, 2019, 1, 2), ("CA", "Asthma", 2021, 2022, 2, 1),
                     ("NY", "Asthma", 2020, 2020, 1, None)]


def test_national_ratios_compare_like_with_like(spark):
    facts = [(1, 1, 1, 1, None, 2020, 10), (2, 1, 1, 1, None, 2020, 5), (2, 1, 1, 1, None, 2020, 15), (2, 1, 1, 1, None, 2020, None),  # 1.0
             (1, 1, 1, None, 7, 2020, 4), (2, 1, 1, None, 7, 2020, 8),    # 2.0, without a value type
             (1, 1, 1, 2, None, 2020, 1), (2, 1, 1, 2, None, 2020, 9),    # counts are left out
             (1, 2, 1, 1, None, 2020, 0), (2, 2, 1, 1, None, 2020, 3),    # the national level is 0
             (3, 1, 1, 1, None, 2021, 3)]                                 # no national level that year
    assert [tuple(r) for r in reports.state_national_benchmark(small_warehouse(spark, facts)).collect()] == [
        ("CA", "California", "Asthma", 2, 1.5)]


def test_clashing_names(spark):
    rows = [("topics", "Asthma", "A"), ("topics", "asthma ", "B"), ("topics", "Other", "C"), ("locations", "Ohio", "OH"), ("locations", "OHIO", "OH"),
            ("locations", "x", None), ("locations", "y", None), ("questions", "", "1"), ("questions", "", "2")]
    found = {tuple(r) for r in history.unique_key_clashes(spark.createDataFrame(rows, "dimension string, name string, code string")).collect()}
    assert found == {("TopicName", "Asthma", 2, 2), ("LocationAbbr", "OH", 2, 1), ("QuestionText", "", 2, 1)}


def test_hierarchy(spark, scratch):
    """A chain of 100 settles within eight rounds; results equal a walk up every chain."""
    draw = random.Random(4)
    parent = {i: i - 1 if i % 100 else None for i in range(200, 400)}
    parent |= {i: draw.choice([None, 999, *range(500, i)]) if i > 500 else None for i in range(500, 600)}
    parent |= {701: 702, 702: 701, 703: 702}   # a circle and a row below it
    bad = {250, 399, 510, 520, 703}

    def accepted(i) -> bool:
        seen = set()
        while i is not None:
            if i not in parent or i in bad or i in seen:
                return False
            seen.add(i)
            i = parent[i]
        return True

    rounds = []

    def save(name, df):
        rounds.append(name)
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    rows = spark.createDataFrame([(i, p, i in bad) for i, p in parent.items()], "id long, up long, wrong boolean")
    found = {r["id"]: (r["faulty"], r["orphan"], r["accepted"]) for r in check_hierarchy(rows, "id", "up", F.col("wrong"), save).collect()}
    assert found == {i: (i in bad, p is not None and not accepted(p), accepted(i)) for i, p in parent.items()}
    assert len(rounds) <= 10
    chain = spark.createDataFrame([(i, i - 1 if i else None) for i in range(100)], "id long, up long")
    rounds.clear()
    assert check_hierarchy(chain, "id", "up", F.lit(False), lambda n, df: save(f"chain-{n}", df)).where("accepted").count() == 100
    assert len(rounds) <= 8


def test_csv_files_keep_every_character(spark, scratch):
    odd = ['say "hi"', '"', "a,b", " padded\t", " x ", "back\\slash", "\\", 'end\\"', "line\nbreak", "carriage\r\nreturn", "\r", "n/a", "NaN", "é漢",
           "#x", "''", "null", ",", "\n"]
    width = len(STAGING_COLUMNS)
    rows = [tuple(odd[(i + j) % len(odd)] if (i + j) % 3 else None for j in range(width)) for i in range(40)]
    rows += [(None,) * width, (None,) * width, ("",) * width, rows[0]]
    landing.write_extract_csv(spark.createDataFrame(rows, STAGING_TEXT_SCHEMA).coalesce(2), f"{scratch}/csv", rows_per_file=7)
    landed = [tuple(r) for r in landing.land_csv(spark, f"{scratch}/csv", f"{scratch}/out").collect()]
    assert sorted(landed, key=str) == sorted((tuple(v or None for v in r) for r in rows), key=str)
    assert spark.read.parquet(f"{scratch}/out/report").first()[0] == len(rows)
