"""Literal joins (DuckDB) over warehouse, bridge and business tables that the risk reports must equal."""

BILLING_ACCOUNT_RISK_SQL = """
WITH billed AS (
  SELECT DISTINCT BAccName, BillingAddress1, BillingCity, BillingState, BillingZip,
         concat(AccountName, '|', LocationAddress1, '|', LocationCity, '|', LocationState, '|', LocationZip, '|', CompanyCode) AS AccountKey
  FROM (SELECT * FROM account_billing UNION ALL BY NAME SELECT * FROM billing_feed)),
values_ AS (
  SELECT lower(rtrim(LocationAbbr, ' ')) AS state, DataValue
  FROM fact JOIN topics USING (TopicID) JOIN locations USING (LocationID)
  WHERE lower(rtrim(TopicName, ' ')) IN ('cardiovascular disease', 'diabetes', 'obesity'))
SELECT BAccName, BillingAddress1, BillingCity, BillingState, BillingZip, count(DISTINCT b.AccountKey) AS accounts,
       count(DISTINCT r.AccountKey) AS linked_accounts, avg(DataValue) AS AvgHealthRisk
FROM billed b LEFT JOIN bridge r ON r.RecordType = 'Account' AND r.AccountKey = b.AccountKey
LEFT JOIN values_ v ON v.state = lower(r.StateCode)
GROUP BY ALL
"""

CUSTOMER_MATCHED_RISK_SQL = """
WITH people AS (
  SELECT concat(CustLastName, '|', CustFirstName, '|', CustMiddleInitial, '|', CustSuffix, '|', strftime(CustDOB, '%Y-%m-%d')) AS CustomerKey,
         any_value(year(CustDOB)) AS born, count(*) FILTER (lower(rtrim(Gender, ' ')) = 'f') AS f,
         count(*) FILTER (lower(rtrim(Gender, ' ')) = 'm') AS m
  FROM cust_profile GROUP BY 1),
percent AS (
  SELECT lower(rtrim(LocationAbbr, ' ')) AS state, lower(rtrim(TopicName, ' ')) AS topic, lower(rtrim(CategoryName, ' ')) AS category,
         lower(rtrim(StratificationValue, ' ')) AS stratum, fact.YearStart, DataValue
  FROM fact JOIN topics USING (TopicID) JOIN locations USING (LocationID) JOIN value_types USING (DataValueTypeID)
  JOIN strata USING (StratificationID) JOIN categories USING (StratifCategoryID)
  WHERE rtrim(UnitOfMeasure, ' ') = '%')
SELECT b.CustomerKey, b.StateCode, avg(DataValue) FILTER (topic = 'cardiovascular disease') AS cardiovascular,
       avg(DataValue) FILTER (topic = 'diabetes') AS diabetes, avg(DataValue) FILTER (topic = 'obesity') AS obesity
FROM bridge b LEFT JOIN people p USING (CustomerKey)
LEFT JOIN percent x ON x.state = lower(b.StateCode) AND (
     (category = 'sex' AND ((stratum = 'female' AND f > 0 AND m = 0) OR (stratum = 'male' AND m > 0 AND f = 0)))
  OR (category = 'age' AND regexp_full_match(stratum, '\\d+-\\d+')
      AND x.YearStart - born BETWEEN try_cast(split_part(stratum, '-', 1) AS INT) AND try_cast(split_part(stratum, '-', 2) AS INT))
  OR (category = 'age' AND regexp_full_match(stratum, '\\d+\\+') AND x.YearStart - born >= try_cast(rtrim(stratum, '+') AS INT)))
WHERE b.RecordType = 'Customer'
GROUP BY b.CustomerKey, b.StateCode
"""

STATE_LEVELS_SQL = """
SELECT lower(rtrim(LocationAbbr, ' ')) AS state, avg(DataValue) FILTER (topic = 'cardiovascular disease'),
       avg(DataValue) FILTER (topic = 'diabetes'), avg(DataValue) FILTER (topic = 'obesity')
FROM fact JOIN (SELECT TopicID, lower(rtrim(TopicName, ' ')) AS topic FROM topics) USING (TopicID)
JOIN locations USING (LocationID) JOIN value_types USING (DataValueTypeID)
WHERE rtrim(UnitOfMeasure, ' ') = '%'
GROUP BY 1
"""

STRATUM_GAPS_SQL = """
WITH levels AS (
  SELECT LocationAbbr, QuestionText, TypeName AS DataValueType, ResponseValue, fact.YearStart, YearEnd, CategoryName, StratificationValue AS name,
         sum(DataValue * 10000)::DOUBLE / (count(*) * 10000) AS level, min(LowConfidenceLimit) AS low, max(HighConfidenceLimit) AS high
  FROM fact JOIN locations USING (LocationID) JOIN questions USING (QuestionID) LEFT JOIN value_types USING (DataValueTypeID)
  JOIN strata USING (StratificationID) JOIN categories USING (StratifCategoryID)
  WHERE DataValue IS NOT NULL AND Original_StratID2 IS NULL AND Original_StratID3 IS NULL
    AND coalesce(lower(rtrim(TypeName, ' ')), '') != 'number'
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY LocationAbbr, QuestionText, DataValueType, ResponseValue, YearStart, YearEnd, CategoryName
                               ORDER BY level, name) AS up,
         row_number() OVER (PARTITION BY LocationAbbr, QuestionText, DataValueType, ResponseValue, YearStart, YearEnd, CategoryName
                            ORDER BY level DESC, name) AS down
  FROM levels)
SELECT LocationAbbr, QuestionText, DataValueType, ResponseValue, YearStart, YearEnd, CategoryName,
       max(name) FILTER (up = 1) AS low_group, max(name) FILTER (down = 1) AS high_group,
       max(level) FILTER (up = 1) AS low_level, max(level) FILTER (down = 1) AS high_level,
       max(low) FILTER (down = 1) > max(high) FILTER (up = 1) AS clear
FROM ranked GROUP BY ALL HAVING count(*) > 1
"""
