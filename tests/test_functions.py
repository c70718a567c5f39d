"""Column helpers on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitalgrid.functions import text as X


def test_strip_removes_unicode_padding(spark):
    df = spark.createDataFrame([(" a\t",), (" b ",), ("\tc d ",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(X.strip_ws("s")).collect()]
    assert got == ["a", "b", "c d", "", None]


def test_maybe_padded_misses_no_value_that_stripping_changes(spark):
    rows = [(f"a{c}", "b", None) for c in X.WHITESPACE_CHARS] + [(None, "b", f"{c}c d") for c in X.WHITESPACE_CHARS]
    rows += [(c, "", None) for c in X.WHITESPACE_CHARS] + [("\x7f", " \x7f", ""), ("a", "b\x7f ", "c")]
    plain = [("a b", "", None), (None, None, None), ("x\ty", "1", "-")]
    df = spark.createDataFrame(rows + plain, "a string, b string, c string")
    assert [r[0] for r in df.select(X.maybe_padded(df.columns)).collect()] == [True] * len(rows) + [False] * len(plain)


def test_decimal_and_year_parsing(spark):
    vals = ["12.5", "1e3", "1,234", "1d", "NaN", " 7 ", "", None, "-.5", "inf"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(X.parse_decimal_text("v", "double")).collect()]
    assert got == [12.5, 1000.0, None, None, None, 7.0, None, None, -0.5, None]
    years = spark.createDataFrame([("2020.0",), ("2020.5",), ("2019",), ("n/a",), (" 2021 ",)], "y string")
    assert [r[0] for r in years.select(X.parse_whole_number("y")).collect()] == [
        2020, None, 2019, None, 2021]
    assert [r[0] for r in years.select(X.parse_integer_text("y")).collect()] == [
        None, None, 2019, None, 2021]


def test_name_key_ignores_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("Asthma",), ("asthma  ",), (" Asthma",)], "t string")
    keys = [r[0] for r in df.select(X.name_key("t")).collect()]
    assert keys[0] == keys[1] and keys[2] != keys[0]
    present = [r[0] for r in spark.createDataFrame([("",), ("   ",), (None,), ("x",)], "t string")
               .select(X.is_present("t")).collect()]
    assert present == [False, False, False, True]


def test_joined_key_keeps_parts_unescaped(spark):
    row = spark.createDataFrame([("a|b", None, dt.date(1970, 1, 2))], "x string, y string, d date")
    got = row.select(X.joined_key([F.col("x"), F.col("y"), X.date_text("d")])).first()[0]
    assert got == "a|b||1970-01-02"


def test_state_code_rule(spark):
    df = spark.createDataFrame([("ny",), ("CA ",), ("ZZ",), ("California",), (" CA",), ("",), (None,)],
                               "s string")
    kept = [r[0] for r in df.where(X.state_code_ok("s")).select(X.state_code("s")).collect()]
    assert kept == ["NY", "CA", "ZZ"]


def test_relational_helpers(spark):
    from vitalgrid.operators import relational as R
    df = spark.createDataFrame(
        [("a", "x", 1, "CA "), ("a", "y", 2, "California"), ("a", "x", 3, None), ("b", None, 4, "ny"),
         ("b", "z", 5, "NY")], "g string, v string, o int, s string")
    top = {r.g: r.top_v for r in R.top_values_per_group(df, "g", "v", 5).collect()}
    assert top == {"a": "x, y", "b": "z"}
    first = {r.g: r.first_v for r in R.first_distinct_per_group(df, "g", "v", "o", 1).collect()}
    assert first == {"a": "x", "b": "z"}


def test_table_append_fills_defaults(spark, scratch):
    from pyspark.sql import types as T
    from vitalgrid.sources.store import table_append
    schema = T.StructType([T.StructField("RoleID", T.StringType()),
                           T.StructField("IsActive", T.BooleanType()),
                           T.StructField("Note", T.StringType())])
    path = f"{scratch}/roles"
    table_append(spark.createDataFrame([("r1",)], "RoleID string"), path, schema, {"IsActive": False})
    row = spark.read.parquet(path).first()
    assert (row.RoleID, row.IsActive, row.Note) == ("r1", False, None)


def test_bucketed_ids_are_dense_and_independent_of_row_order(spark):
    from vitalgrid.operators.keys import sequential_ids
    df = spark.range(0, 5000).selectExpr("id", "cast(pmod(id * 7919, 5000) as string) AS k")
    a = {r.k: r.sid for r in sequential_ids(df, ["k"], "sid", offset=10, id_type="long").collect()}
    shuffled = df.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    b = {r.k: r.sid for r in sequential_ids(shuffled, ["k"], "sid", offset=10, id_type="long").collect()}
    assert sorted(a.values()) == list(range(11, 5011))
    assert a == b


def test_salted_fanout_equals_plain_join(spark):
    from vitalgrid.plans.integration import salted_fanout
    ents = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "LocationID int, e string")
    facts = spark.range(0, 200).selectExpr("id AS ObservationID",
                                           "cast(CASE WHEN id < 150 THEN 1 ELSE 2 END AS int) AS LocationID")
    salted = salted_fanout(ents, facts, "LocationID", salt_buckets=7).select("e", "ObservationID")
    plain = ents.join(facts, "LocationID").select("e", "ObservationID")
    assert salted.count() == plain.count() == 350
    assert salted.exceptAll(plain).count() == 0
