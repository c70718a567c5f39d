"""Reference SQL (DuckDB dialect) for the profiles of the raw and cleaned extract.

Each statement reads ``health_indicators`` under its own name and states
what the matching profiling job returns; tests compare the two.
"""

from __future__ import annotations

from ..plans.warehouse_sql import DECIMAL_RE, strip
from ..schemas import KEY_DOMAIN_COLUMNS, REQUIRED_COLUMNS, STAGING_COLUMNS

_COLS = ", ".join(STAGING_COLUMNS)
_NULLS = " + ".join(f"({c} IS NULL)::BIGINT" for c in STAGING_COLUMNS)
_POSITIONS = ", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(STAGING_COLUMNS))
WHOLE_RE = r"^[+-]?[0-9]+(\.0*)?$"


def _num(x: str) -> str:
    return f"CASE WHEN regexp_matches({strip(x)}, '{DECIMAL_RE}') THEN TRY_CAST({strip(x)} AS DOUBLE) END"


def _whole(x: str) -> str:
    return (f"CASE WHEN regexp_matches({strip(x)}, '{WHOLE_RE}') "
            f"THEN TRY_CAST(regexp_replace({strip(x)}, '\\.0*$', '') AS INTEGER) END")


TABLE_SUMMARY_SQL = f"""
WITH g AS (SELECT count(*) AS n, {_NULLS} AS nulls FROM health_indicators GROUP BY {_COLS})
SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, {len(STAGING_COLUMNS)}::INTEGER AS n_columns,
       CASE WHEN sum(n) > 0 THEN sum(n * nulls)::DOUBLE * 100.0
            / (sum(n) * {len(STAGING_COLUMNS)})::DOUBLE END AS null_cell_pct,
       (coalesce(sum(n), 0) - count(*))::BIGINT AS duplicate_rows
FROM g
"""

_UNPIVOT = """u AS (UNPIVOT health_indicators ON COLUMNS(*) INTO NAME column_name VALUE value)"""

COLUMN_PROFILE_SQL = f"""
WITH cols(position, column_name) AS (VALUES {_POSITIONS}),
{_UNPIVOT},
s AS (SELECT column_name, count(value) AS non_null, count(DISTINCT value) AS d FROM u GROUP BY 1),
r AS (SELECT count(*) AS n_rows FROM health_indicators)
SELECT c.column_name, c.position::INTEGER AS position, 'string' AS data_type,
       coalesce(s.non_null, 0)::BIGINT AS non_null,
       CASE WHEN r.n_rows > 0 THEN (r.n_rows - coalesce(s.non_null, 0))::DOUBLE * 100.0
            / r.n_rows::DOUBLE END AS null_pct,
       coalesce(s.d, 0)::BIGINT AS distinct_values
FROM cols c CROSS JOIN r LEFT JOIN s USING (column_name)
"""

MISSING_RATE_RANK_SQL = f"""
WITH cols(position, column_name) AS (VALUES {_POSITIONS}),
{_UNPIVOT},
s AS (SELECT column_name, count(value) AS non_null FROM u GROUP BY 1),
r AS (SELECT count(*) AS n_rows FROM health_indicators),
rates AS (
  SELECT c.position, c.column_name,
         CASE WHEN r.n_rows > 0 THEN (r.n_rows - coalesce(s.non_null, 0))::DOUBLE
              / r.n_rows::DOUBLE END AS missing_rate
  FROM cols c CROSS JOIN r LEFT JOIN s USING (column_name)
)
SELECT * FROM (
  SELECT 'most_complete' AS "end",
         row_number() OVER (ORDER BY missing_rate ASC NULLS FIRST, position)::INTEGER AS rank,
         column_name, missing_rate FROM rates
  UNION ALL
  SELECT 'least_complete',
         row_number() OVER (ORDER BY missing_rate DESC NULLS LAST, position)::INTEGER,
         column_name, missing_rate FROM rates
) WHERE rank <= 10
"""

_KEY_COLS = ", ".join(KEY_DOMAIN_COLUMNS)

VALUE_COUNTS_SQL = f"""
WITH u AS (UNPIVOT (SELECT {_KEY_COLS} FROM health_indicators)
           ON {_KEY_COLS} INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank FROM c)
SELECT 'top' AS list, column_name, rank::INTEGER AS rank, value, n::BIGINT AS n
FROM r WHERE rank <= 10
UNION ALL
SELECT 'chart', column_name, rank::INTEGER, value, n::BIGINT
FROM r WHERE column_name = 'Topic' AND rank <= 20
"""

MEASURE_STATS_SQL = f"""
SELECT count(v)::BIGINT AS numeric_count, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value
FROM (SELECT {_num('DataValue')} AS v FROM health_indicators)
"""

VALUE_CHECKS_SQL = f"""
SELECT count({_num('DataValue')})::BIGINT AS numeric_values,
       min({_whole('YearStart')}) AS year_min, max({_whole('YearStart')}) AS year_max
FROM health_indicators
"""

REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, true AS present, "
    f"CASE WHEN count(*) > 0 THEN count({c})::DOUBLE * 100.0 / count(*)::DOUBLE END "
    f"AS non_null_pct, true AS passed FROM health_indicators"
    for c in REQUIRED_COLUMNS)

_MISSING = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null')"
_INFER_ROWS = "\nUNION ALL\n".join(
    f"""SELECT {i + 1} AS position, '{c}' AS column_name,
  sum(CASE WHEN {c} IS NULL OR trim({c}) IN {_MISSING} THEN 1 ELSE 0 END) AS m,
  sum(CASE WHEN {c} IS NOT NULL AND trim({c}) NOT IN {_MISSING} THEN 1 ELSE 0 END) AS v,
  sum(CASE WHEN {c} IS NOT NULL AND trim({c}) NOT IN {_MISSING}
           AND NOT regexp_matches(trim({c}), '^[+-]?[0-9]+$') THEN 1 ELSE 0 END) AS ni,
  sum(CASE WHEN {c} IS NOT NULL AND trim({c}) NOT IN {_MISSING}
           AND NOT regexp_matches(trim({c}), '{DECIMAL_RE}') THEN 1 ELSE 0 END) AS nd,
  max(length(coalesce({c}, 'nan'))) AS width
FROM health_indicators""" for i, c in enumerate(STAGING_COLUMNS))

_INFERRED = f"""inferred AS (
  SELECT position, column_name,
         CASE WHEN coalesce(v, 0) = 0 THEN 'string' WHEN coalesce(ni, 0) = 0 THEN 'bigint'
              WHEN coalesce(nd, 0) = 0 THEN 'double' ELSE 'string' END AS inferred_type,
         coalesce(m, 0)::BIGINT AS missing, coalesce(width, 3) AS width
  FROM ({_INFER_ROWS})
)"""

STAGING_INFER_SCHEMA_SQL = f"""
WITH {_INFERRED}
SELECT position::INTEGER AS position, column_name, inferred_type, missing FROM inferred
"""

INFER_STORAGE_TYPES_SQL = f"""
WITH {_INFERRED}
SELECT position::INTEGER AS position, column_name,
       CASE inferred_type WHEN 'bigint' THEN 'INT' WHEN 'double' THEN 'DECIMAL(18, 4)'
            WHEN 'boolean' THEN 'BOOLEAN'
            WHEN 'string' THEN 'VARCHAR(' || greatest(255, width)::VARCHAR || ')'
            ELSE 'TEXT' END AS sql_type
FROM inferred
"""

_CLEAN_SELECT = ", ".join(
    (_whole(c) + f" AS {c}") if c in ("YearStart", "YearEnd") else f"{strip(c)} AS {c}"
    for c in STAGING_COLUMNS)

# The cleaned extract (without its load timestamp).
CLEANED_CTE = f"""cleaned AS (
  SELECT {_CLEAN_SELECT}, {_num('DataValue')} AS DataValue_numeric
  FROM (SELECT DISTINCT * FROM health_indicators)
)"""

_CLEAN_NULLS = " + ".join(f"({c} IS NULL)::BIGINT" for c in STAGING_COLUMNS + ["DataValue_numeric"])

ETL_RUN_REPORT_SQL = f"""
WITH {CLEANED_CTE}
SELECT (SELECT count(*) FROM health_indicators)::BIGINT AS rows_in,
       count(*)::BIGINT AS rows_out,
       ((SELECT count(*) FROM health_indicators) - count(*))::BIGINT AS rows_removed,
       36::INTEGER AS n_columns,
       CASE WHEN count(*) > 0 THEN sum({_CLEAN_NULLS})::DOUBLE * 100.0
            / (count(*) * 36)::DOUBLE END AS null_cell_pct
FROM cleaned
"""

NATURAL_DIMENSIONS_SQL = f"""
WITH {CLEANED_CTE}
SELECT DISTINCT 'topics' AS dimension, Topic AS name, TopicID AS code, NULL::VARCHAR AS detail
FROM cleaned WHERE Topic IS NOT NULL
UNION ALL
SELECT DISTINCT 'questions', Question, QuestionID, Topic FROM cleaned WHERE Question IS NOT NULL
UNION ALL
SELECT DISTINCT 'locations', LocationDesc, LocationAbbr, Geolocation FROM cleaned
WHERE LocationDesc IS NOT NULL
UNION ALL
SELECT DISTINCT 'value_types', DataValueType, NULL, DataValueUnit FROM cleaned
WHERE DataValueType IS NOT NULL
"""

NUMERIC_DESCRIBE_SQL = f"""
WITH {CLEANED_CTE},
u AS (SELECT 1 AS position, 'YearStart' AS column_name, YearStart::DOUBLE AS v FROM cleaned
      UNION ALL SELECT 2, 'YearEnd', YearEnd::DOUBLE FROM cleaned
      UNION ALL SELECT 3, 'DataValue_numeric', DataValue_numeric FROM cleaned)
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM u GROUP BY position, column_name
"""
