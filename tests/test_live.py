"""Loads onto a live warehouse and bridge: retries, failures, ids and history.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from vitalgrid.plans import live
from vitalgrid.schemas import STAGING_COLUMNS


def staging(spark, rows):
    fixed = {"YearEnd": "2020", "LocationDesc": "Some State", "DataValueType": "Percent", "DataValue": "1"}
    return spark.createDataFrame([tuple({**fixed, **r}.get(c) for c in STAGING_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in STAGING_COLUMNS))


def row(topic, question, place, **more):
    return {"Topic": topic, "Question": question, "LocationAbbr": place, "YearStart": "2020", **more}


def business(spark, people, firms=()):
    day = dt.date(1990, 1, 1)
    profiles = spark.createDataFrame([(n, "A", "B", "", day) for n, _ in people],
                                     "CustLastName string, CustFirstName string, CustMiddleInitial string, CustSuffix string, CustDOB date")
    addresses = spark.createDataFrame([(n, "A", "B", "", day, s) for n, s in people], profiles.schema.add("CustState", "string"))
    accounts = spark.createDataFrame([(n, "1 Road", "City", s, "00000", "C01") for n, s in firms],
                                     "AccountName string, LocationAddress1 string, LocationCity string, LocationState string, "
                                     "LocationZip string, CompanyCode string")
    return profiles, addresses, accounts


def facts(spark, state):
    return sorted((r["ObservationID"], r["TopicID"], r["LocationID"], r["load"]) for r in state.facts(spark).collect())


def pairs(spark, state):
    return sorted((r["BridgeID"], r["CustomerKey"] or r["AccountKey"], r["StateCode"], r["load"]) for r in state.bridge(spark).collect())


def test_a_night_is_added_once_and_changes_nothing_that_exists(spark, scratch, monkeypatch):
    root = f"{scratch}/live"
    first = live.add_load(spark, root, "one", staging(spark, [
        row("Diabetes", "q1", "CA", DataValue="2"), row("Asthma", "q2", "NY"), row(None, "q3", "CA")]),
        business(spark, [("Ann", "CA"), ("Bob", "ny")], [("Firm", "CA")]))
    before = facts(spark, first), pairs(spark, first)
    night = (staging(spark, [row("diabetes ", "q1", "CA", DataValue="5"), row("Cancer", "q4", "AK"), row("Cancer", "q4", "CA", DataValue=None)]),
             business(spark, [("Ann", "CA"), ("Ann", "AK"), ("Cy", "CA")], [("Firm", "CA"), ("New", "AK")]))

    # A failure just before the commit leaves the old state to readers.
    with monkeypatch.context() as m:
        m.setattr(live, "_write_text_file", lambda *a: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            live.add_load(spark, root, "two", *night)
    assert [x.name for x in live.open_live(spark, root).loads] == ["one"]

    second = live.add_load(spark, root, "two", *night)
    again = live.add_load(spark, root, "two", *night)
    assert facts(spark, again) == facts(spark, second) and pairs(spark, again) == pairs(spark, second)
    assert [f for f in facts(spark, second) if f[-1] == "one"] == before[0] and len(facts(spark, second)) == 4
    assert [p for p in pairs(spark, second) if p[-1] == "one"] == before[1]
    assert len({p[0] for p in pairs(spark, second)}) == len(pairs(spark, second)) == 6
    assert second.warehouse(spark).rejects.count() == 2

    report = {r["LocationAbbr"]: tuple(r)[1:] for r in live.location_report(spark, second).collect()}
    assert report == {"CA": (2, 1, 2, 1, 1, 0, 3.5), "NY": (1, 0, 1, 0, 0, 0, None), "AK": (1, 1, 1, 1, 1, 1, None)}


def test_history_of_members(spark, scratch):
    root = f"{scratch}/live"
    loads = [[row("Diabetes", "q1", "CA")], [row("Asthma", "q1", "NY")], [row("DIABETES", "q2", "CA")]]
    for name, rows in zip("abc", loads):
        state = live.add_load(spark, root, name, staging(spark, rows))
    found = {(r["dimension"], r["natural_key"]): (r["first_batch"], r["last_batch"], r["batches"], r["first_id"], r["id"])
             for r in live.member_history(spark, state).collect()}
    assert found == {("topic", "Diabetes"): (1, 3, 2, 1, 1), ("topic", "Asthma"): (2, 2, 1, 2, 2),
                     ("question", "q1"): (1, 2, 2, 1, 1), ("question", "q2"): (3, 3, 1, 2, 2),
                     ("location", "CA"): (1, 3, 2, 1, 1), ("location", "NY"): (2, 2, 1, 2, 2),
                     ("value_type", "Percent"): (1, 3, 3, 1, 1)}
