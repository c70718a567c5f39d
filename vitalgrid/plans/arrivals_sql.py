"""Reference SQL (DuckDB dialect) for the arrival monitoring jobs."""

from __future__ import annotations

_UTC_DATE = "(arrived_at AT TIME ZONE 'UTC')::DATE"
_FILE_DATE = "strptime(regexp_extract(source_file, '(\\d{8})', 1), '%Y%m%d')::DATE"
_IDENTITY = ("CustLastName, CustFirstName, CustMiddleInitial, CustSuffix, CustDOB, CustAddress1, "
             "AnnualStartDate, CustState")

ARRIVAL_LATENESS_SQL = f"""
WITH r AS (SELECT *, {_UTC_DATE} - {_FILE_DATE} AS delay FROM cust_address),
firsts AS (
  SELECT (arg_min(source_file, (arrived_at, source_file))) AS source_file, count(*) AS _n
  FROM r GROUP BY {_IDENTITY}
),
f AS (SELECT source_file, count(*) AS n FROM firsts GROUP BY 1)
SELECT r.source_file, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE delay > 0)::BIGINT AS late_rows,
       (count(*) - coalesce(any_value(f.n), 0))::BIGINT AS replayed_rows,
       coalesce(max(delay) FILTER (WHERE delay > 0), 0)::INTEGER AS max_delay_days
FROM r LEFT JOIN f USING (source_file) GROUP BY 1
"""

BRIDGE_GROWTH_BY_DAY_SQL = """
WITH c AS (
  SELECT concat_ws('|', coalesce(a.CustLastName, ''), coalesce(a.CustFirstName, ''),
                   coalesce(a.CustMiddleInitial, ''), coalesce(a.CustSuffix, ''),
                   coalesce(strftime(a.CustDOB, '%Y-%m-%d'), '')) AS k,
         upper(trim(a.CustState)) AS s, min(a.arrived_at) AS first_at
  FROM cust_address a
  WHERE a.CustState IS NOT NULL AND length(rtrim(a.CustState)) = 2
    AND EXISTS (SELECT 1 FROM cust_profile p WHERE p.CustLastName = a.CustLastName
                AND p.CustFirstName = a.CustFirstName AND p.CustMiddleInitial = a.CustMiddleInitial
                AND p.CustSuffix = a.CustSuffix AND p.CustDOB = a.CustDOB)
  GROUP BY 1, 2
),
ac AS (
  SELECT concat_ws('|', coalesce(AccountName, ''), coalesce(LocationAddress1, ''),
                   coalesce(LocationCity, ''), coalesce(LocationState, ''),
                   coalesce(LocationZip, ''), coalesce(CompanyCode, '')) AS k,
         upper(trim(LocationState)) AS s, min(arrived_at) AS first_at
  FROM employer_account
  WHERE LocationState IS NOT NULL AND length(rtrim(LocationState)) = 2
  GROUP BY 1, 2
)
SELECT (first_at AT TIME ZONE 'UTC')::DATE AS arrival_date, 'Customer' AS RecordType,
       count(*)::BIGINT AS new_pairs FROM c GROUP BY 1
UNION ALL
SELECT (first_at AT TIME ZONE 'UTC')::DATE, 'Account', count(*)::BIGINT FROM ac GROUP BY 1
"""
