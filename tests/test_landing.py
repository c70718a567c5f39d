"""Landing the extract from CSV and from a table, by position and with declared types."""

from __future__ import annotations

import os

from tests.duck import assert_matches
from vitalgrid import jobs
from vitalgrid.schemas import STAGING_COLUMNS
from vitalgrid.sources import landing as L
from vitalgrid.sources import landing_sql as S


def _line(values):
    out = []
    for v in values:
        if v is None:
            out.append("")
        elif any(ch in v for ch in ',"\n'):
            out.append('"' + v.replace('"', '""') + '"')
        else:
            out.append(v)
    return ",".join(out)


def test_csv_round_trip_by_position(spark, scratch):
    header = [f"col{i}" for i in range(len(STAGING_COLUMNS))]   # names differ on purpose
    rows = [
        ["2020", "2020", "CA", 'San "Big" Town, CA'] + ["x"] * 30,
        ["2021", "", "NY", "Zürich – ünïcode"] + [None] * 30,
    ]
    path = os.path.join(scratch, "extract.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(_line(header) + "\n")
        for r in rows:
            f.write(_line(r) + "\n")
    landed = L.land_text(L.read_extract_csv(spark, path)).collect()
    assert landed[0].LocationDesc == 'San "Big" Town, CA' and landed[0].StratificationID3 == "x"
    assert landed[1].YearEnd is None and landed[1].LocationDesc == "Zürich – ünïcode"
    assert list(landed[0].asDict()) == STAGING_COLUMNS


def test_text_and_typed_landing_match_reference(spark, odd):
    assert_matches(jobs.staging_land_text(spark, odd), odd, S.STAGING_LAND_TEXT_SQL)
    assert_matches(jobs.staging_land_typed(spark, odd), odd, S.STAGING_LAND_TYPED_SQL)


def test_typed_landing_flags_unfit_fields(spark):
    vals = [("2019.0", "unknown", "12", "1.5"), ("", " 2020 ", "n/a", None), ("2020", "2020", "", "x")]
    cols = {"YearStart": 0, "YearEnd": 1, "LocationID": 23, "Response": 7}
    rows = []
    for v in vals:
        r = [None] * len(STAGING_COLUMNS)
        for name, i in cols.items():
            r[i] = v[list(cols).index(name)]
        rows.append(tuple(r))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in STAGING_COLUMNS))
    out = L.land_typed(df).collect()
    assert [r.bad_fields for r in out] == ["YearStart,YearEnd", "LocationID", "Response"]
    assert out[1].YearEnd == 2020 and out[1].YearStart is None and out[0].LocationID == 12
    clean, held = L.quarantine(L.land_typed(df))
    assert clean.count() == 0 and held.count() == 3


def test_inferred_reader_raises_on_missing_file(spark, scratch):
    import pytest
    with pytest.raises(FileNotFoundError):
        L.read_csv_inferred(spark, os.path.join(scratch, "missing.csv"))


def test_missing_tokens_do_not_change_inferred_types(spark, scratch):
    path = os.path.join(scratch, "typed.csv")
    with open(path, "w") as f:
        f.write("a,b\n1,x\nNA,y\n3,NA\n")
    df = L.read_csv_inferred(spark, path, na_values=["NA"])
    assert dict(df.dtypes) == {"a": "bigint", "b": "string"}
    assert sorted((r.a is None, r.a or 0) for r in df.collect()) == [(False, 1), (False, 3), (True, 0)]


def test_positions_on_a_filtered_scan(spark, scratch):
    from vitalgrid.sources.tables import add_file_position
    path = os.path.join(scratch, "several")
    spark.range(40).repartition(4).write.parquet(path)
    whole = {r.id: r._pos for r in add_file_position(spark.read.parquet(path)).collect()}
    some = {r.id: r._pos for r in add_file_position(spark.read.parquet(path).where("id % 3 = 0")).collect()}
    assert len(set(whole.values())) == 40 and some == {i: whole[i] for i in some} and len(some) == 14


def test_types_of_an_empty_extract(spark):
    from vitalgrid.operators import profiling as P
    from vitalgrid.schemas import STAGING_COLUMNS
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in STAGING_COLUMNS))
    assert P.staging_infer_schema(empty).count() == P.infer_storage_types(empty).count() == 34


def test_dropped_positions_cost_nothing(spark, scratch):
    from vitalgrid.sources.tables import read_table
    spark.range(5).write.parquet(f"{scratch}/numbers.parquet")
    rows = read_table(spark, scratch, "numbers", with_position=True)
    assert sorted(r._pos for r in rows.collect()) == [1, 2, 3, 4, 5]
    plan = rows.drop("_pos")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "row_index" not in plan
