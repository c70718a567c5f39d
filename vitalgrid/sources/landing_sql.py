"""Reference SQL (DuckDB dialect) for landing the extract."""

from __future__ import annotations

from ..plans.warehouse_sql import WS
from ..schemas import STAGING_COLUMNS, STAGING_TYPED

STAGING_LAND_TEXT_SQL = "SELECT " + ", ".join(STAGING_COLUMNS) + " FROM health_indicators"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def _parsed(c: str) -> str:
    s = _strip(c)
    if c == "Response":
        return (f"CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
                f"THEN TRY_CAST({s} AS DECIMAL(18,4)) END")
    return f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS INTEGER) END"


_BAD = ", ".join(
    f"CASE WHEN {c} IS NOT NULL AND {_strip(c)} <> '' AND ({_parsed(c)}) IS NULL THEN '{c}' END"
    for c in STAGING_COLUMNS if c in STAGING_TYPED)

STAGING_LAND_TYPED_SQL = ("SELECT " + ", ".join(
    f"{_parsed(c)} AS {c}" if c in STAGING_TYPED else c for c in STAGING_COLUMNS)
    + f", concat_ws(',', {_BAD}) AS bad_fields FROM health_indicators")
