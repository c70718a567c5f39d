"""Reference SQL (DuckDB dialect) for the warehouse and its reports.

The statements read the raw tables under their own names and restate the
warehouse rules in plain SQL: dimension members, surrogate ids in natural-key
order, the fact filter and lookups, the bridge, and the reports computed over
the literal entity-observation pairing.  Tests run them next to the Spark
jobs, which checks the pre-aggregated report plans against the literal join.
"""

from __future__ import annotations

# Whitespace stripped from the ends of text (RE2 syntax).
WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_RE = r"^[+-]?[0-9]+$"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def int_text(x: str) -> str:
    return (f"CASE WHEN regexp_matches({strip(x)}, '{INTEGER_RE}') "
            f"THEN TRY_CAST({strip(x)} AS INTEGER) END")


def dec_text(x: str) -> str:
    return (f"CASE WHEN regexp_matches({strip(x)}, '{DECIMAL_RE}') "
            f"THEN TRY_CAST({strip(x)} AS DECIMAL(18,4)) END")


def present(x: str) -> str:
    return f"({x} IS NOT NULL AND rtrim({x}) <> '')"


def nk(x: str) -> str:
    return f"lower(rtrim({x}))"


# Dimension members, ids in natural-key order, and the fact table.
WAREHOUSE_CTES = f"""
dim_topics AS (
  SELECT row_number() OVER (ORDER BY nk)::INTEGER AS TopicID, TopicName, TopicCode, nk
  FROM (SELECT {nk('Topic')} AS nk, min(Topic) AS TopicName,
               first(TopicID ORDER BY TopicID NULLS FIRST) AS TopicCode
        FROM health_indicators WHERE {present('Topic')} GROUP BY 1)
),
dim_locations AS (
  SELECT row_number() OVER (ORDER BY nk)::INTEGER AS LocationID, LocationAbbr, LocationDesc,
         Geolocation, nk
  FROM (SELECT {nk('LocationAbbr')} AS nk, min(LocationAbbr) AS LocationAbbr,
               first(LocationDesc ORDER BY LocationDesc NULLS FIRST, Geolocation NULLS FIRST)
                 AS LocationDesc,
               first(Geolocation ORDER BY LocationDesc NULLS FIRST, Geolocation NULLS FIRST)
                 AS Geolocation
        FROM health_indicators
        WHERE {present('LocationAbbr')} AND {present('LocationDesc')} GROUP BY 1)
),
dim_value_types AS (
  SELECT row_number() OVER (ORDER BY nk)::INTEGER AS DataValueTypeID, TypeName, UnitOfMeasure, nk
  FROM (SELECT {nk('DataValueType')} AS nk, min(DataValueType) AS TypeName,
               first(DataValueUnit ORDER BY DataValueUnit NULLS FIRST) AS UnitOfMeasure
        FROM health_indicators WHERE {present('DataValueType')} GROUP BY 1)
),
dim_questions AS (
  SELECT row_number() OVER (ORDER BY nk)::INTEGER AS QuestionID, QuestionText, QuestionCode,
         TopicID, nk
  FROM (SELECT {nk('h.Question')} AS nk, min(h.Question) AS QuestionText,
               first(h.QuestionID ORDER BY h.QuestionID NULLS FIRST, t.TopicName NULLS FIRST)
                 AS QuestionCode,
               first(t.TopicID ORDER BY h.QuestionID NULLS FIRST, t.TopicName NULLS FIRST)
                 AS TopicID
        FROM health_indicators h JOIN dim_topics t ON {nk('h.Topic')} = t.nk
        WHERE {present('h.Question')} GROUP BY 1)
),
slots AS (
  SELECT StratificationCategory1 AS cat, Stratification1 AS val FROM health_indicators
  UNION ALL SELECT StratificationCategory2, Stratification2 FROM health_indicators
  UNION ALL SELECT StratificationCategory3, Stratification3 FROM health_indicators
),
dim_categories AS (
  SELECT row_number() OVER (ORDER BY nk)::INTEGER AS StratifCategoryID, CategoryName, nk
  FROM (SELECT {nk('cat')} AS nk, min(cat) AS CategoryName FROM slots
        WHERE {present('cat')} GROUP BY 1)
),
dim_strata AS (
  SELECT row_number() OVER (ORDER BY cnk, nk)::INTEGER AS StratificationID, StratifCategoryID,
         CategoryName, StratificationValue, cnk, nk
  FROM (SELECT c.nk AS cnk, c.StratifCategoryID, c.CategoryName, {nk('s.val')} AS nk,
               min(s.val) AS StratificationValue
        FROM slots s JOIN dim_categories c ON {nk('s.cat')} = c.nk
        WHERE {present('s.val')} GROUP BY 1, 2, 3, 4)
),
classified AS (
  SELECT h.*, t.TopicID AS _topic_id, q.QuestionID AS _question_id, l.LocationID AS _location_id,
         v.DataValueTypeID AS _vtype_id, st.StratificationID AS _stratum_id,
         CASE WHEN h.DataValue IS NULL THEN 'missing_value'
              WHEN h.YearStart IS NULL THEN 'missing_year'
              WHEN h.LocationAbbr IS NULL THEN 'missing_location'
              WHEN {int_text('h.YearStart')} IS NULL OR {int_text('h.YearEnd')} IS NULL
                THEN 'bad_year'
              WHEN t.TopicID IS NULL THEN 'unknown_topic'
              WHEN q.QuestionID IS NULL THEN 'unknown_question'
              WHEN l.LocationID IS NULL THEN 'unknown_location' END AS reason
  FROM health_indicators h
  LEFT JOIN dim_topics t ON {nk('h.Topic')} = t.nk
  LEFT JOIN dim_questions q ON {nk('h.Question')} = q.nk
  LEFT JOIN dim_locations l ON {nk('h.LocationAbbr')} = l.nk
  LEFT JOIN dim_value_types v ON {nk('h.DataValueType')} = v.nk
  LEFT JOIN dim_strata st ON {nk('h.StratificationCategory1')} = st.cnk
                          AND {nk('h.Stratification1')} = st.nk
),
fact AS (
  SELECT _topic_id AS TopicID, _question_id AS QuestionID, _location_id AS LocationID,
         _stratum_id AS StratificationID, _vtype_id AS DataValueTypeID,
         {int_text('YearStart')} AS YearStart, {int_text('YearEnd')} AS YearEnd,
         {dec_text('DataValue')} AS DataValue
  FROM classified WHERE reason IS NULL
)
"""

_WITH = "WITH " + WAREHOUSE_CTES

WAREHOUSE_COUNTS_SQL = _WITH + """
SELECT (SELECT count(*) FROM dim_topics)::BIGINT AS dim_topics,
       (SELECT count(*) FROM dim_questions)::BIGINT AS dim_questions,
       (SELECT count(*) FROM dim_locations)::BIGINT AS dim_locations,
       (SELECT count(*) FROM dim_value_types)::BIGINT AS dim_value_types,
       (SELECT count(*) FROM dim_categories)::BIGINT AS dim_strat_cats,
       (SELECT count(*) FROM dim_strata)::BIGINT AS dim_strats,
       (SELECT count(*) FROM fact)::BIGINT AS fact_rows,
       (SELECT count(*) FROM health_indicators)::BIGINT AS staging_rows
"""

FACT_REJECTS_SQL = _WITH + """
SELECT YearStart, YearEnd, LocationAbbr, LocationDesc, DataSource, Topic, Question, Response,
       DataValueUnit, DataValueType, DataValue, DataValueAlt, DataValueFootnoteSymbol,
       DataValueFootnote, LowConfidenceLimit, HighConfidenceLimit, StratificationCategory1,
       Stratification1, StratificationCategory2, Stratification2, StratificationCategory3,
       Stratification3, Geolocation, LocationID, TopicID, QuestionID, ResponseID, DataValueTypeID,
       StratificationCategoryID1, StratificationID1, StratificationCategoryID2, StratificationID2,
       StratificationCategoryID3, StratificationID3, reason
FROM classified WHERE reason IS NOT NULL
"""

# Mean as a database computes AVG over DECIMAL(18,4).
STATE_YEAR_TREND_SQL = _WITH + """
SELECT l.LocationAbbr, f.YearStart, avg(f.DataValue) AS AvgRate
FROM fact f JOIN dim_locations l USING (LocationID) JOIN dim_questions q USING (QuestionID)
WHERE lower(q.QuestionText) LIKE '%diabetes%'
GROUP BY 1, 2
"""

STATE_YEAR_TREND_RECENT_SQL = _WITH + """
SELECT l.LocationDesc AS StateName, f.YearStart,
       CASE WHEN count(f.DataValue) > 0 THEN
         sign(sum(f.DataValue)) * ((abs(sum(f.DataValue) * 10000)::HUGEINT
           + 50 * count(f.DataValue)) // (100 * count(f.DataValue)))::DOUBLE / 100.0 END AS AvgRate
FROM fact f JOIN dim_locations l USING (LocationID) JOIN dim_questions q USING (QuestionID)
WHERE lower(q.QuestionText) LIKE '%diabetes%' AND f.YearStart >= 2018
GROUP BY 1, 2
"""

STRATUM_BREAKDOWN_SQL = _WITH + """
SELECT q.QuestionText, s.StratificationValue, avg(f.DataValue) AS AvgVal, count(*)::BIGINT AS N
FROM fact f JOIN dim_questions q USING (QuestionID) JOIN dim_strata s USING (StratificationID)
     JOIN dim_locations l USING (LocationID)
WHERE l.LocationAbbr = 'CA' AND f.YearStart = 2023
GROUP BY 1, 2
"""

STRATUM_BREAKDOWN_ROUNDED_SQL = _WITH + """
SELECT q.QuestionText, s.StratificationValue,
       CASE WHEN count(f.DataValue) > 0 THEN
         sign(sum(f.DataValue)) * ((abs(sum(f.DataValue) * 10000)::HUGEINT
           + 50 * count(f.DataValue)) // (100 * count(f.DataValue)))::DOUBLE / 100.0 END AS AvgVal,
       count(*)::BIGINT AS N
FROM fact f JOIN dim_questions q USING (QuestionID) JOIN dim_strata s USING (StratificationID)
     JOIN dim_locations l USING (LocationID)
WHERE l.LocationAbbr = 'CA' AND f.YearStart = 2023
GROUP BY 1, 2
"""

# The bridge and the literal risk view.
BRIDGE_CTES = f"""
bridge AS (
  SELECT DISTINCT 'Customer' AS RecordType,
         concat_ws('|', coalesce(c.CustLastName, ''), coalesce(c.CustFirstName, ''),
                   coalesce(c.CustMiddleInitial, ''), coalesce(c.CustSuffix, ''),
                   coalesce(strftime(c.CustDOB, '%Y-%m-%d'), '')) AS CustomerKey,
         NULL::VARCHAR AS AccountKey, upper(trim(a.CustState)) AS StateCode
  FROM cust_profile c JOIN cust_address a
    ON c.CustLastName = a.CustLastName AND c.CustFirstName = a.CustFirstName
   AND c.CustMiddleInitial = a.CustMiddleInitial AND c.CustSuffix = a.CustSuffix
   AND c.CustDOB = a.CustDOB
  WHERE a.CustState IS NOT NULL AND length(rtrim(a.CustState)) = 2
  UNION ALL
  SELECT DISTINCT 'Account', NULL,
         concat_ws('|', coalesce(AccountName, ''), coalesce(LocationAddress1, ''),
                   coalesce(LocationCity, ''), coalesce(LocationState, ''),
                   coalesce(LocationZip, ''), coalesce(CompanyCode, '')),
         upper(trim(LocationState))
  FROM employer_account
  WHERE LocationState IS NOT NULL AND length(rtrim(LocationState)) = 2
),
cust_rows AS (
  SELECT concat_ws('|', coalesce(CustLastName, ''), coalesce(CustFirstName, ''),
                   coalesce(CustMiddleInitial, ''), coalesce(CustSuffix, ''),
                   coalesce(strftime(CustDOB, '%Y-%m-%d'), '')) AS k, CustFirstName, CustLastName
  FROM cust_profile
),
acct_rows AS (
  SELECT concat_ws('|', coalesce(AccountName, ''), coalesce(LocationAddress1, ''),
                   coalesce(LocationCity, ''), coalesce(LocationState, ''),
                   coalesce(LocationZip, ''), coalesce(CompanyCode, '')) AS k,
         AccountName, NumberOfEmployees
  FROM employer_account
),
ul AS (
  SELECT l.LocationID, l.LocationAbbr, l.LocationDesc, b.*
  FROM bridge b JOIN dim_locations l ON {nk('b.StateCode')} = l.nk
),
ents AS (
  SELECT ul.*, cr.CustFirstName, ar.AccountName, ar.NumberOfEmployees
  FROM ul
  LEFT JOIN cust_rows cr ON ul.RecordType = 'Customer' AND ul.CustomerKey = cr.k
  LEFT JOIN acct_rows ar ON ul.RecordType = 'Account' AND ul.AccountKey = ar.k
),
wide AS (
  SELECT e.RecordType, e.StateCode, e.LocationDesc AS StateName, e.CustomerKey, e.AccountKey,
         e.AccountName, e.NumberOfEmployees, f.YearStart, f.YearEnd, f.DataValue,
         t.TopicName, q.QuestionText, v.TypeName AS DataValueType
  FROM ents e JOIN fact f ON e.LocationID = f.LocationID
  LEFT JOIN dim_topics t ON f.TopicID = t.TopicID
  LEFT JOIN dim_questions q ON f.QuestionID = q.QuestionID
  LEFT JOIN dim_value_types v ON f.DataValueTypeID = v.DataValueTypeID
)
"""

_WIDE = "WITH " + WAREHOUSE_CTES + "," + BRIDGE_CTES

BRIDGE_SUMMARY_SQL = _WIDE + """
SELECT RecordType, count(*)::BIGINT AS RecordCount, count(DISTINCT StateCode)::BIGINT AS UniqueStates
FROM bridge GROUP BY 1
"""

MULTI_STATE_CUSTOMERS_SQL = _WIDE + """
SELECT CustomerKey, count(DISTINCT StateCode)::BIGINT AS n_states,
       list_sort(list(DISTINCT StateCode)) AS states
FROM bridge WHERE RecordType = 'Customer' GROUP BY 1 HAVING count(DISTINCT StateCode) >= 2
"""

STATE_TOPIC_AVERAGE_SQL = _WIDE + """
SELECT StateName, TopicName, avg(DataValue) AS AverageIndicatorValue,
       count(*)::BIGINT AS ObservationCount
FROM wide WHERE RecordType = 'Customer' AND StateCode = 'CA' AND DataValue IS NOT NULL
GROUP BY 1, 2
"""

TOP_STATES_BY_ACCOUNTS_SQL = _WIDE + """
SELECT StateName, count(DISTINCT AccountKey)::BIGINT AS NumberOfAccounts,
       avg(m) AS AvgStateDiabetesRate
FROM (SELECT StateCode, StateName, AccountKey, avg(DataValue) AS m FROM wide
      WHERE RecordType = 'Account' AND lower(TopicName) LIKE '%diabetes%'
        AND DataValue IS NOT NULL
      GROUP BY 1, 2, 3)
GROUP BY 1 ORDER BY AvgStateDiabetesRate DESC, StateName LIMIT 5
"""

STATE_CUSTOMER_INDICATOR_SQL = _WIDE + """
SELECT StateName, count(DISTINCT CustomerKey)::BIGINT AS TotalCustomers,
       avg(CASE WHEN lower(TopicName) LIKE '%obesity%' THEN DataValue END) AS AvgObesityIndicator,
       min(YearStart) AS EarliestYear, max(YearEnd) AS LatestYear
FROM wide WHERE RecordType = 'Customer'
GROUP BY 1 HAVING count(DISTINCT CustomerKey) > 0
"""

STATE_RISK_PROFILE_SQL = _WIDE + """
SELECT TopicName, QuestionText, DataValueType, avg(DataValue) AS AvgValue,
       min(DataValue) AS MinValue, max(DataValue) AS MaxValue, count(*)::BIGINT AS MeasurementCount
FROM wide WHERE StateCode = 'NY' AND YearStart >= 2020 AND DataValue IS NOT NULL
GROUP BY 1, 2, 3
"""

CUSTOMER_RISK_BY_STATE_SQL = _WIDE + """
SELECT StateName, count(DISTINCT CustomerKey)::BIGINT AS TotalCustomers,
       avg(CASE WHEN lower(rtrim(TopicName)) = 'diabetes' THEN DataValue END) AS AvgDiabetesRate
FROM wide WHERE RecordType = 'Customer' GROUP BY 1
"""

CUSTOMERS_WITH_TOPIC_MEAN_SQL = _WIDE + """
SELECT StateName, count(DISTINCT CustomerKey)::BIGINT AS TotalCustomers,
       avg(CASE WHEN lower(rtrim(TopicName)) = 'obesity' THEN DataValue END) AS AvgTopicValue
FROM wide WHERE RecordType = 'Customer' GROUP BY 1
"""

ACCOUNT_RISK_SQL = _WIDE + """
SELECT AccountName, StateName, NumberOfEmployees, avg(DataValue) AS AvgHealthRisk
FROM wide WHERE RecordType = 'Account'
  AND lower(rtrim(TopicName)) IN ('cardiovascular disease', 'diabetes', 'obesity')
GROUP BY 1, 2, 3
"""

MARKET_TOP_STATES_SQL = _WIDE + """
SELECT StateCode, StateName, avg(DataValue) AS AvgRiskScore,
       count(DISTINCT AccountKey)::BIGINT AS AccountCount
FROM wide WHERE lower(rtrim(TopicName)) = 'cardiovascular disease'
GROUP BY 1, 2 ORDER BY AvgRiskScore DESC NULLS LAST, StateCode LIMIT 5
"""

STATE_SINGLE_TOPIC_SQL = _WIDE + """
SELECT StateName, TopicName, avg(DataValue) AS AvgValue
FROM wide WHERE RecordType = 'Customer' AND StateCode = 'CA'
  AND lower(rtrim(TopicName)) = 'cardiovascular disease'
GROUP BY 1, 2
"""

TOP_STATES_WINDOWED_SQL = _WIDE + """
SELECT StateName, count(DISTINCT AccountKey)::BIGINT AS NumberOfAccounts,
       avg(DataValue) AS AvgStateRate
FROM wide WHERE RecordType = 'Account' AND lower(rtrim(TopicName)) = 'diabetes'
GROUP BY 1 ORDER BY AvgStateRate DESC NULLS LAST, StateName LIMIT 5
"""

# Dimension members without their load time (tests compare the other columns).
TOPIC_DIMENSION_SQL = _WITH + "SELECT TopicID, TopicName, TopicCode FROM dim_topics"
LOCATION_DIMENSION_SQL = _WITH + """
SELECT LocationID, LocationAbbr, LocationDesc, NULL::VARCHAR AS LocationType, Geolocation
FROM dim_locations"""
VALUE_TYPE_DIMENSION_SQL = _WITH + "SELECT DataValueTypeID, TypeName, UnitOfMeasure FROM dim_value_types"
QUESTION_DIMENSION_SQL = _WITH + """
SELECT q.QuestionID, q.QuestionText, q.QuestionCode, q.TopicID, t.TopicName
FROM dim_questions q LEFT JOIN dim_topics t USING (TopicID)"""
CATEGORY_DIMENSION_SQL = _WITH + """
SELECT StratifCategoryID, CategoryName, NULL::VARCHAR AS CategoryDescription FROM dim_categories"""
STRATUM_DIMENSION_SQL = _WITH + """
SELECT StratificationID, StratifCategoryID, CategoryName, StratificationValue FROM dim_strata"""


def _conflicts(dimension: str, rows: str, name: str, attrs: list[str]) -> str:
    tup = ", ".join(attrs)
    order = ", ".join(f"{a} NULLS FIRST" for a in attrs)
    kept = ", ".join(f"first({a} ORDER BY {order}) AS k_{a}" for a in attrs)
    differs = " OR ".join(f"d.{a} IS DISTINCT FROM k.k_{a}" for a in attrs)
    text = lambda p: "concat_ws('|', " + ", ".join(f"coalesce({p}{a}::VARCHAR, '')" for a in attrs) + ")"
    return f"""SELECT '{dimension}' AS dimension, k.natural_key,
       {text('k.k_')} AS kept, {text('d.')} AS rejected
FROM (SELECT DISTINCT nk, {tup} FROM ({rows})) d
JOIN (SELECT nk, min({name}) AS natural_key, {kept} FROM ({rows}) GROUP BY nk) k USING (nk)
WHERE {differs}"""


DIMENSION_CONFLICTS_SQL = _WITH + "\nUNION ALL\n".join([
    _conflicts("topic", f"SELECT {nk('Topic')} AS nk, Topic, TopicID FROM health_indicators "
               f"WHERE {present('Topic')}", "Topic", ["TopicID"]),
    _conflicts("question", f"SELECT {nk('h.Question')} AS nk, h.Question, h.QuestionID, t.TopicName "
               f"FROM health_indicators h JOIN dim_topics t ON {nk('h.Topic')} = t.nk "
               f"WHERE {present('h.Question')}", "Question", ["QuestionID", "TopicName"]),
    _conflicts("location", f"SELECT {nk('LocationAbbr')} AS nk, LocationAbbr, LocationDesc, "
               f"Geolocation FROM health_indicators WHERE {present('LocationAbbr')} "
               f"AND {present('LocationDesc')}", "LocationAbbr", ["LocationDesc", "Geolocation"]),
    _conflicts("value_type", f"SELECT {nk('DataValueType')} AS nk, DataValueType, DataValueUnit "
               f"FROM health_indicators WHERE {present('DataValueType')}", "DataValueType",
               ["DataValueUnit"]),
])

BRIDGE_PAIRS_SQL = _WIDE + "SELECT CustomerKey, AccountKey, StateCode, RecordType FROM bridge"

UNIFIED_LOCATION_PAIRS_SQL = _WIDE + """
SELECT LocationID, LocationAbbr, LocationDesc, NULL::VARCHAR AS LocationType, l.Geolocation,
       CustomerKey, AccountKey, StateCode, RecordType
FROM ul JOIN dim_locations l USING (LocationID, LocationAbbr, LocationDesc)"""

RISK_WIDE_COUNT_SQL = _WIDE + "SELECT count(*) FROM wide"

STATE_HEALTH_SCORECARD_SQL = _WIDE + """
SELECT l.LocationAbbr AS StateCode, l.LocationDesc AS StateName, t.TopicName,
       count(*)::BIGINT AS facts, count(f.DataValue)::BIGINT AS "values",
       avg(f.DataValue) AS mean_value, any_value(e.customers) AS customers,
       any_value(e.accounts) AS accounts
FROM fact f JOIN dim_locations l USING (LocationID) LEFT JOIN dim_topics t USING (TopicID)
JOIN (SELECT LocationID, count(DISTINCT CustomerKey)::BIGINT AS customers,
             count(DISTINCT AccountKey)::BIGINT AS accounts FROM ul GROUP BY 1) e USING (LocationID)
GROUP BY 1, 2, 3"""

ACCOUNT_PREMIUM_EXPOSURE_SQL = _WITH + f"""
SELECT a.StateCode, a.n_accounts, a.total_premium, m.diabetes_mean
FROM (SELECT upper(trim(LocationState)) AS StateCode, count(*)::BIGINT AS n_accounts,
             sum(AnnualizedPremium)::DECIMAL(28,2) AS total_premium
      FROM (SELECT DISTINCT * FROM employer_account)
      WHERE LocationState IS NOT NULL AND length(rtrim(LocationState)) = 2 GROUP BY 1) a
LEFT JOIN (SELECT l.nk, avg(f.DataValue) AS diabetes_mean
           FROM fact f JOIN dim_locations l USING (LocationID) JOIN dim_topics t USING (TopicID)
           WHERE t.nk = 'diabetes' GROUP BY 1) m ON {nk('a.StateCode')} = m.nk"""

# Pairs of the short-key upsert: any non-empty state; an account key with a NULL part is NULL.
BRIDGE_UPSERT_PAIRS_SQL = """
SELECT 'Customer' AS RecordType,
       concat_ws('|', c.CustLastName, c.CustFirstName, strftime(c.CustDOB, '%Y-%m-%d')) AS CustomerKey,
       NULL::VARCHAR AS AccountKey, upper(trim(a.CustState)) AS StateCode
FROM cust_profile c JOIN cust_address a
  ON c.CustLastName = a.CustLastName AND c.CustFirstName = a.CustFirstName AND c.CustDOB = a.CustDOB
WHERE a.CustState IS NOT NULL AND trim(a.CustState) <> ''
UNION
SELECT 'Account', NULL, AccountName || '|' || CompanyCode || '|' || LocationZip,
       upper(trim(LocationState))
FROM employer_account WHERE LocationState IS NOT NULL AND trim(LocationState) <> ''
"""
