"""Constraint checks against reference SQL, and cascading rejects on hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.duck import assert_matches
from vitalgrid import jobs
from vitalgrid.operators import constraints as K
from vitalgrid.operators import constraints_sql as S
from vitalgrid.schemas import ForeignKey, TableSpec


@pytest.mark.parametrize("job, sql", [
    (jobs.check_primary_key, S.CHECK_PRIMARY_KEY_SQL),
    (jobs.check_foreign_key, S.CHECK_FOREIGN_KEY_SQL),
    (jobs.check_not_null, S.CHECK_NOT_NULL_SQL),
    (jobs.check_domain, S.CHECK_DOMAIN_SQL),
    (jobs.check_type_fit, S.CHECK_TYPE_FIT_SQL),
    (jobs.customer_key_collisions, S.CUSTOMER_KEY_COLLISIONS_SQL),
    (jobs.business_tables_load_checked, S.BUSINESS_TABLES_LOAD_CHECKED_SQL),
])
def test_constraint_matches_reference(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_partly_null_reference_passes_and_orphans_cascade(spark):
    parent_spec = TableSpec(name="region", key=("rid",), not_null=("rid",))
    child_spec = TableSpec(
        name="district", key=("did",), not_null=("did",),
        foreign_keys=(ForeignKey("district_region", "region", (("rid", "rid"), ("zone", "zone_of"))),
                      ForeignKey("district_parent", "district", (("parent", "did"),))))
    region = spark.createDataFrame([("r1", "z1"), ("r2", "z2"), (None, "z3")], "rid string, zone_of string")
    district = spark.createDataFrame(
        [("d1", "r1", "z1", None),     # accepted
         ("d2", "r9", "z1", None),     # orphan: no region r9
         ("d3", "r1", "z1", "d2"),     # child of an orphan: rejected in the next round
         ("d4", "r1", "z1", "d3"),     # grandchild: rejected after that
         ("d5", None, "z1", "d1"),     # partly NULL reference: skipped, parent d1 exists
         ("d5", None, "z1", "d1")],    # exact repeat collapses
        "did string, rid string, zone string, parent string")
    out = K.load_checked_tables({"region": region, "district": district},
                                {"region": parent_spec, "district": child_spec},
                                ["region", "district"])
    accepted = sorted(r.did for r in out["district"].accepted.collect())
    assert accepted == ["d1", "d5"]
    rep = out["district"].report.first()
    assert (rep.rows_in, rep.accepted, rep.rejected, rep.orphan) == (6, 2, 3, 3)
    assert out["region"].report.first().not_null == 1


def test_domain_and_width_rules(spark):
    df = spark.createDataFrame([("Salaried",), ("HOURLY ",), ("contract",), (None,), ("contract",)],
                               "EmployeeType string")
    bad = K.check_domain(df, "EmployeeType", ("salaried", "hourly")).collect()
    assert [(r.value, r.n_rows) for r in bad] == [("contract", 2)]
    fit = K.check_type_fit(df, "t", {"EmployeeType": 8}).first()
    assert fit.violations == 0
    fit = K.check_type_fit(df.withColumn("EmployeeType", F.concat("EmployeeType", F.lit("xx"))),
                           "t", {"EmployeeType": 8}).first()
    assert fit.violations == 4


def test_unique_key_with_both_null_rules(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", None), ("b", None), ("c", "y")],
                               "k1 string, k2 string")
    distinct_nulls = {(r.k1, r.k2) for r in K.check_unique(df, ["k1", "k2"]).collect()}
    equal_nulls = {(r.k1, r.k2) for r in K.check_unique(df, ["k1", "k2"], nulls_distinct=False).collect()}
    assert distinct_nulls == {("a", "x")}
    assert equal_nulls == {("a", "x"), ("b", None)}


def test_rejection_runs_down_a_long_chain(spark, scratch):
    """Row 0 breaks a rule; every other row refers to the one before it."""
    from vitalgrid.schemas import ForeignKey, TableSpec
    spec = TableSpec(name="t", key=("id",), not_null=("name",),
                     foreign_keys=(ForeignKey("up", "t", (("parent", "id"),)),))
    rows = [(i, i - 1 if i else None, "x" if i else None) for i in range(53)] + [(100, None, "x"), (101, 100, "x")]
    saved = iter(range(1000))

    def save(df):
        path = f"{scratch}/{next(saved)}"
        df.coalesce(1).write.parquet(path)
        return spark.read.parquet(path)

    result = K.check_table(spark.createDataFrame(rows, "id int, parent int, name string"), spec, {}, save=save)
    assert {r.id for r in result.accepted.collect()} == {100, 101}


def test_small_lookups_are_broadcast(spark):
    from vitalgrid.operators.keys import broadcast_if_small
    small = spark.range(10)
    plan = lambda limit: spark.range(100).join(broadcast_if_small(small, limit), "id")._jdf.queryExecution().toString()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(1 << 20) and "BroadcastHashJoin" not in plan(1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
