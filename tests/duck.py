"""Run reference SQL in DuckDB over a folder of tables and compare with Spark."""

from __future__ import annotations

import decimal
import math
import os

import duckdb


def connect(tables_dir: str, with_positions: bool = False) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            opts = ", file_row_number = true" if with_positions else ""
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}'{opts})")
    return con


def run(tables_dir: str, sql: str, with_positions: bool = False):
    con = connect(tables_dir, with_positions)
    rows = con.execute(sql).fetchall()
    return rows, [d[0] for d in con.description]


def _norm(v, places: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def canonical(rows, places: int = 6):
    out = [tuple(_norm(x, places) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches(df, tables_dir: str, sql: str, columns: list[str] | None = None,
                   places: int = 6, with_positions: bool = False) -> None:
    """Spark rows equal the SQL rows as multisets (floats to ``places`` decimals)."""
    expected, cols = run(tables_dir, sql, with_positions)
    got_df = df.select(*columns) if columns else df
    if columns is None:
        assert list(got_df.columns) == cols, (got_df.columns, cols)
    got = canonical([tuple(r) for r in got_df.collect()], places)
    want = canonical(expected, places)
    if got != want:
        only_got = [r for r in got if r not in want][:5]
        only_want = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only spark {only_got}; "
                             f"only sql {only_want}")
