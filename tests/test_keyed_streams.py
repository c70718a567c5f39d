"""Keyed streams give the same rows for any order, split, repetition and restart.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from vitalgrid.streaming import keyed

KEY = "AccountName string, LocationAddress1 string, LocationCity string, LocationState string, LocationZip string, CompanyCode string"
ACCOUNT = (f"{KEY}, NumberOfEmployees int, AnnualizedPremium decimal(18,2), TotalPolicyCount int, ActivityStatus string, "
           "source_file string, arrived_at timestamp")
RELATION = (f"{KEY}, BAccName string, BillingAddress1 string, BillingCity string, BillingState string, BillingZip string, "
            "RelationshipType string, StartDate date, source_file string, arrived_at timestamp")


def at(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, 12)


def account(name, employees, extract, arrived, code="C01"):
    return (name, "1 Road", "City", "CA", None if name == "Null" else "00000", code, employees, None, 1, "Active", f"extract_{extract:02d}.csv", at(arrived))


ACCOUNTS = [account("A", 10, 1, 1), account("A", 20, 3, 3), account("A", 15, 2, 9), account("A", 20, 3, 3),
            account("B", 5, 1, 1), account("B", None, 2, 2), account("Null", 1, 1, 1), account("Null", 2, 1, 1)]


def relation(name, biller, arrived):
    return (name, "1 Road", "City", "CA", None if name == "Null" else "00000", "C01", biller, "PO", "Town", "NY", "11111", "Primary",
            dt.date(2020, 1, 1), "x.csv", at(arrived))


RELATIONS = [relation("A", "p", 5), relation("A", "p", 2), relation("A", "q", 1), relation("Gone", "p", 1), relation("Null", "p", 1)]


def files(spark, rows, schema, folder, parts):
    for part in parts:
        spark.createDataFrame([rows[i] for i in part], schema).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("seed", [1, 2])
def test_current_accounts(spark, scratch, seed):
    order = random.Random(seed).sample(range(len(ACCOUNTS)), len(ACCOUNTS))
    # The first part arrives, the stream stops, and the rest comes later, some of it again.
    files(spark, ACCOUNTS, ACCOUNT, f"{scratch}/in", [order[:2], order[2:4]])
    keyed.current_accounts(stream(spark, f"{scratch}/in", ACCOUNT), f"{scratch}/out")
    files(spark, ACCOUNTS, ACCOUNT, f"{scratch}/in", [order[4:], order[:3]])
    current = keyed.current_accounts(stream(spark, f"{scratch}/in", ACCOUNT), f"{scratch}/out")
    assert sorted((r["AccountName"], r["NumberOfEmployees"], r["source_file"]) for r in current.collect()) == [
        ("A", 20, "extract_03.csv"), ("B", None, "extract_02.csv"), ("Null", 2, "extract_01.csv")]


def test_relations_wait_for_their_accounts(spark, scratch):
    def run():
        found = keyed.match_billing(stream(spark, f"{scratch}/billing", RELATION), stream(spark, f"{scratch}/accounts", ACCOUNT), f"{scratch}/out")
        return sorted((r["AccountName"], r["BAccName"], r["billing_arrived"], r["account_arrived"], r["matched_at"]) for r in found.collect())

    files(spark, RELATIONS, RELATION, f"{scratch}/billing", [[0, 3], [4]])
    files(spark, ACCOUNTS, ACCOUNT, f"{scratch}/accounts", [[4, 6]])
    assert run() == [("A", "p", at(5), None, None), ("Gone", "p", at(1), None, None), ("Null", "p", at(1), None, None)]
    files(spark, RELATIONS, RELATION, f"{scratch}/billing", [[1, 2], [0, 1]])
    files(spark, ACCOUNTS, ACCOUNT, f"{scratch}/accounts", [[2, 1], [1]])
    assert run() == [("A", "p", at(2), at(3), at(3)), ("A", "q", at(1), at(3), at(3)), ("Gone", "p", at(1), None, None),
                     ("Null", "p", at(1), None, None)]
