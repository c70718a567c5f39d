"""Reference SQL (DuckDB dialect) for the business-table constraint checks."""

from __future__ import annotations

from ..schemas import ACCOUNT_KEY, BUSINESS_LOAD_ORDER, BUSINESS_SPECS, CUSTOMER_KEY


def _text(c: str, dates: set[str]) -> str:
    return f"strftime({c}, '%Y-%m-%d')" if c in dates else f"{c}::VARCHAR"


_DATES = {"CustDOB", "AnnualStartDate", "StartDate"}

CHECK_PRIMARY_KEY_SQL = f"""
SELECT {', '.join(CUSTOMER_KEY)}, count(*)::BIGINT AS n_rows,
       CASE WHEN {' OR '.join(f'{c} IS NULL' for c in CUSTOMER_KEY)} THEN 'null_part'
            ELSE 'duplicate' END AS reason
FROM cust_profile GROUP BY ALL
HAVING {' OR '.join(f'{c} IS NULL' for c in CUSTOMER_KEY)} OR count(*) > 1
"""


def _fk_sql(relation: str, child: str, parent: str, pairs: list[tuple[str, str]]) -> str:
    filled = " AND ".join(f"c.{a} IS NOT NULL" for a, _ in pairs)
    match = " AND ".join(f"c.{a} = p.{b}" for a, b in pairs)
    key = ", ".join(f"coalesce({_text('c.' + a, {'c.' + d for d in _DATES})}, '')" for a, _ in pairs)
    return f"""SELECT '{relation}' AS relation, concat_ws('|', {key}) AS child_key,
       count(*)::BIGINT AS n_rows
FROM {child} c WHERE {filled}
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})
GROUP BY 2"""


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    _fk_sql(fk.name, name, fk.parent, list(fk.pairs))
    for name in ("cust_address", "employer_account", "account_billing")
    for fk in BUSINESS_SPECS[name].foreign_keys)

CHECK_NOT_NULL_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT "
    f"AS null_rows FROM {t}"
    for t in BUSINESS_LOAD_ORDER for c in BUSINESS_SPECS[t].not_null) + "\n) WHERE null_rows > 0"

CHECK_DOMAIN_SQL = """
SELECT EmployeeType AS value, count(*)::BIGINT AS n_rows FROM account_billing
WHERE EmployeeType IS NOT NULL AND lower(rtrim(EmployeeType)) NOT IN ('salaried', 'hourly')
GROUP BY 1
"""

CHECK_TYPE_FIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {w}::INTEGER AS width, "
    f"count(*) FILTER (WHERE length(rtrim({c})) > {w})::BIGINT AS violations FROM {t}"
    for t in ("cust_profile", "cust_address", "employer_account", "account_billing")
    for c, w in BUSINESS_SPECS[t].widths.items())

CUSTOMER_KEY_COLLISIONS_SQL = """
SELECT concat_ws('|', coalesce(CustLastName, ''), coalesce(CustFirstName, ''),
                 coalesce(CustMiddleInitial, ''), coalesce(CustSuffix, ''),
                 coalesce(strftime(CustDOB, '%Y-%m-%d'), '')) AS CustomerKey,
       count(*)::BIGINT AS n_tuples
FROM (SELECT DISTINCT CustLastName, CustFirstName, CustMiddleInitial, CustSuffix, CustDOB
      FROM cust_profile)
GROUP BY 1 HAVING count(*) >= 2
"""


def _checked_table_sql(name: str, accepted_parent: dict[str, str]) -> tuple[str, str]:
    """(CTE text defining <name>_flags and <name>_ok, report SELECT) for one table."""
    spec = BUSINESS_SPECS[name]
    key = ", ".join(spec.key)
    nn = " OR ".join(f"{c} IS NULL" for c in spec.not_null) or "false"
    width = " OR ".join(f"coalesce(length(rtrim({c})) > {w}, false)"
                        for c, w in spec.widths.items()) or "false"
    dom = " OR ".join(
        f"({c} IS NOT NULL AND lower(rtrim({c})) NOT IN ({', '.join(repr(a) for a in allowed)}))"
        for c, allowed in spec.domains.items()) or "false"
    dup_match = " AND ".join(f"d.{c} IS NOT DISTINCT FROM r.{c}" for c in spec.key)
    orphan_parts = []
    for fk in spec.foreign_keys:
        filled = " AND ".join(f"r.{a} IS NOT NULL" for a, _ in fk.pairs)
        match = " AND ".join(f"r.{a} = p.{b}" for a, b in fk.pairs)
        orphan_parts.append(
            f"({filled} AND NOT EXISTS (SELECT 1 FROM {accepted_parent[fk.parent]} p WHERE {match}))")
    orphan = " OR ".join(orphan_parts) or "false"
    cte = f"""{name}_d AS (SELECT DISTINCT * FROM {name}),
{name}_dups AS (SELECT {key} FROM {name}_d GROUP BY ALL HAVING count(*) > 1),
{name}_flags AS (
  SELECT r.*, ({nn}) AS f_not_null, ({width}) AS f_width, ({dom}) AS f_domain,
         EXISTS (SELECT 1 FROM {name}_dups d WHERE {dup_match}) AS f_dup,
         ({orphan}) AS f_orphan
  FROM {name}_d r
),
{name}_ok AS (SELECT * FROM {name}_flags
  WHERE NOT (f_not_null OR f_width OR f_domain OR f_dup OR f_orphan))"""
    report = f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name})::BIGINT AS rows_in,
  count(*) FILTER (WHERE NOT (f_not_null OR f_width OR f_domain OR f_dup OR f_orphan))::BIGINT
    AS accepted,
  count(*) FILTER (WHERE f_not_null OR f_width OR f_domain OR f_dup OR f_orphan)::BIGINT AS rejected,
  count(*) FILTER (WHERE f_not_null)::BIGINT AS not_null,
  count(*) FILTER (WHERE f_width)::BIGINT AS width,
  count(*) FILTER (WHERE f_domain)::BIGINT AS domain,
  count(*) FILTER (WHERE f_dup)::BIGINT AS duplicate_key,
  count(*) FILTER (WHERE f_orphan)::BIGINT AS orphan
FROM {name}_flags"""
    return cte, report


def _load_checked_sql() -> str:
    ctes, reports, ok = [], [], {}
    for name in BUSINESS_LOAD_ORDER:
        cte, report = _checked_table_sql(name, ok)
        ctes.append(cte)
        reports.append(report)
        ok[name] = f"{name}_ok"
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(reports)


BUSINESS_TABLES_LOAD_CHECKED_SQL = _load_checked_sql()
