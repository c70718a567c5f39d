"""People behind customer keys, former customers, and deliveries with missing columns.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from vitalgrid.operators.bridge import bridge_pairs, insert_pairs
from vitalgrid.plans import customers
from vitalgrid.plans.warehouse import at_column, utc_now
from vitalgrid.schemas import CONTRACTING_ROLE_DEFAULTS, CONTRACTING_ROLES
from vitalgrid.sources.store import append_new

KEY = "CustLastName string, CustFirstName string, CustMiddleInitial string, CustSuffix string, CustDOB date"


@pytest.fixture()
def save(spark, scratch):
    steps = itertools.count()

    def to_files(df):
        path = f"{scratch}/{next(steps)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    return to_files


def test_identities_equal_a_search_over_all_pairs(spark, save):
    draw = random.Random(7)
    days = [dt.date(1980, 1, d) for d in (1, 2, 3)]
    rows = [(draw.choice(["Li", "LI ", "Roe", "Poe", "Moe"]), draw.choice(["Al", "al", "Bo", "Cy"]), draw.choice([None, "", "X"]), "", draw.choice(days),
             draw.choice([None, "n/a", "000-00-0000", *[f"000-00-{n:04}" for n in range(1, 60)], "000000007 "])) for _ in range(60)]
    rows += [(f"Chain{i}", "A", None, None, days[0], f"00001{n:04}") for i in range(60) for n in (i, i + 1)] + rows[:5]
    found = customers.customer_identities(spark.createDataFrame(rows, f"{KEY}, SSN_TIN string"), save).collect()

    keys = sorted({r[:5] for r in rows}, key=str)
    number = lambda t: n if t and len(n := t.replace("-", "").replace(" ", "")) == 9 and n.isdigit() and int(n) else None
    marks = {k: {(k[0].rstrip(" ").lower(), k[1].rstrip(" ").lower(), k[4])} | {number(r[5]) for r in rows if r[:5] == k} - {None} for k in keys}
    person = {k: k for k in keys}
    for a, b in itertools.combinations(keys, 2):
        if marks[a] & marks[b] and person[a] != person[b]:
            old, new = person[b], person[a]
            person = {k: new if p == old else p for k, p in person.items()}
    text = lambda k: "|".join("" if v is None else str(v) for v in k)
    members = {p: [k for k in keys if person[k] == p] for p in person.values()}
    expected = {k: (min(map(text, members[person[k]])), len(members[person[k]])) for k in keys}
    assert len(found) == len(keys) and {tuple(r)[:5]: tuple(r)[5:] for r in found} == expected
    assert expected["Chain59", "A", None, None, days[0]][1] == 60


def test_former_customers_leave_every_table(spark, scratch):
    d = dt.date
    born = d(1970, 1, 1)
    who = lambda name, middle=None: (name, "A", middle, "", born)
    profiles = spark.createDataFrame(
        [(*who("Gone"), d(2019, 1, 1)), (*who("Gone"), d(2018, 1, 1)), (*who("Back"), d(2019, 1, 1)), (*who("Back"), None),
         (*who("Edge", "B"), d(2020, 1, 1)), (*who("Twin", "C"), d(2010, 1, 1)), (*who("Left", "C"), d(2010, 1, 1))], f"{KEY}, EndDate date")
    addresses = spark.createDataFrame(
        [(*who("Gone"), "CA"), (*who("Gone"), "CA"), (*who("Back"), "NY"), (*who("Edge", "B"), "TX"), (*who("Left", "C"), "CA"), (*who("Orphan"), "CA")],
        f"{KEY}, CustState string")
    accounts = spark.createDataFrame([("Acme", "1 St", "X", "CA", "1", "C01")], "AccountName string, LocationAddress1 string, LocationCity string, "
                                     "LocationState string, LocationZip string, CompanyCode string")
    bridge = insert_pairs(None, bridge_pairs(profiles, addresses, accounts), at_column(utc_now()))
    bridge.write.parquet(f"{scratch}/bridge")
    tables = {"cust_profile": profiles, "cust_address": addresses, "bridge": spark.read.parquet(f"{scratch}/bridge")}
    counts = lambda df: {r[0]: tuple(r)[1:] for r in df.collect()}

    assert customers.current_tables(spark, f"{scratch}/purged") is None
    found = customers.purge_customers(f"{scratch}/purged", tables, accounts, d(2020, 1, 1))
    # Keys with a NULL part are removed like any other, although they never enter the bridge.
    assert counts(found) == {"cust_profile": (7, 4, 3), "cust_address": (6, 3, 3), "bridge": (3, 1, 2)}
    now = customers.current_tables(spark, f"{scratch}/purged")
    assert now["bridge"].exceptAll(tables["bridge"]).isEmpty()
    again = customers.purge_customers(f"{scratch}/purged", now, accounts, d(2020, 1, 1))
    assert {r[1] for r in counts(again).values()} == {0}


def test_new_roles_take_declared_defaults(spark, scratch):
    load = lambda rows, cols: append_new(spark.createDataFrame(rows, cols), f"{scratch}/roles", CONTRACTING_ROLES, "RoleType", CONTRACTING_ROLE_DEFAULTS)
    load([("owner",), (None,), ("owner",)], "RoleType string")
    found = load([("payer", None), ("owner", True), ("heir", True)], "RoleType string, IsBeneficiary boolean")
    assert {tuple(r) for r in found.collect()} == {("owner", None, False), ("payer", None, None), ("heir", None, True)}
