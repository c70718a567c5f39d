"""Profiles of the raw and cleaned extract against reference SQL and small odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.duck import assert_matches, run
from vitalgrid import jobs
from vitalgrid.operators import cleaning as C
from vitalgrid.operators import profiling as P
from vitalgrid.operators import profiling_sql as S
from vitalgrid.schemas import KEY_DOMAIN_COLUMNS


@pytest.mark.parametrize("job, sql", [
    (jobs.table_summary, S.TABLE_SUMMARY_SQL),
    (jobs.column_profile, S.COLUMN_PROFILE_SQL),
    (jobs.missing_rate_rank, S.MISSING_RATE_RANK_SQL),
    (jobs.value_counts, S.VALUE_COUNTS_SQL),
    (jobs.measure_stats, S.MEASURE_STATS_SQL),
    (jobs.value_checks, S.VALUE_CHECKS_SQL),
    (jobs.required_columns, S.REQUIRED_COLUMNS_SQL),
    (jobs.staging_infer_schema, S.STAGING_INFER_SCHEMA_SQL),
    (jobs.infer_storage_types, S.INFER_STORAGE_TYPES_SQL),
    (jobs.etl_run_report, S.ETL_RUN_REPORT_SQL),
    (jobs.natural_dimensions, S.NATURAL_DIMENSIONS_SQL),
    (jobs.numeric_describe, S.NUMERIC_DESCRIBE_SQL),
])
def test_profile_matches_reference(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_cleaned_rows_match_reference(spark, odd):
    cleaned = jobs.etl_clean_run(spark, odd)
    assert cleaned.select(F.countDistinct("load_timestamp")).first()[0] == 1
    assert_matches(cleaned.drop("load_timestamp"), odd,
                   "WITH " + S.CLEANED_CTE + " SELECT * FROM cleaned")


def test_key_domain_profile_in_file_order(spark, odd):
    sql = """
    WITH u AS (UNPIVOT (SELECT Topic, Question, LocationDesc, YearStart, YearEnd, file_row_number
                        FROM health_indicators)
               ON Topic, Question, LocationDesc, YearStart, YearEnd INTO NAME c VALUE v)
    SELECT c AS column_name, count(DISTINCT v)::BIGINT AS distinct_values,
           list(v ORDER BY file_row_number)[1:3] AS samples
    FROM u GROUP BY c"""
    assert_matches(jobs.key_domain_profile(spark, odd), odd, sql, with_positions=True)


def test_question_summary_matches_reference(spark, odd):
    strip = "regexp_replace(Question, '^\\s+|\\s+$', '', 'g')"
    sql = f"""
    WITH b AS (SELECT {strip} AS q, * FROM health_indicators),
    top AS (SELECT q, string_agg(QuestionID, ', ' ORDER BY n DESC, QuestionID) AS s FROM (
              SELECT q, QuestionID, count(*) n,
                     row_number() OVER (PARTITION BY q ORDER BY count(*) DESC, QuestionID) r
              FROM b WHERE QuestionID IS NOT NULL GROUP BY q, QuestionID) WHERE r <= 5 GROUP BY q),
    resp AS (SELECT q, string_agg(Response, ', ' ORDER BY n DESC, Response) AS s FROM (
              SELECT q, Response, count(*) n,
                     row_number() OVER (PARTITION BY q ORDER BY count(*) DESC, Response) r
              FROM b WHERE Response IS NOT NULL GROUP BY q, Response) WHERE r <= 5 GROUP BY q),
    vt AS (SELECT q, string_agg(DataValueType, ', ' ORDER BY p) AS s FROM (
              SELECT q, DataValueType, min(file_row_number) p,
                     row_number() OVER (PARTITION BY q ORDER BY min(file_row_number)) r
              FROM b WHERE DataValueType IS NOT NULL GROUP BY q, DataValueType) WHERE r <= 5 GROUP BY q),
    un AS (SELECT q, string_agg(DataValueUnit, ', ' ORDER BY p) AS s FROM (
              SELECT q, DataValueUnit, min(file_row_number) p,
                     row_number() OVER (PARTITION BY q ORDER BY min(file_row_number)) r
              FROM b WHERE DataValueUnit IS NOT NULL GROUP BY q, DataValueUnit) WHERE r <= 5 GROUP BY q),
    m AS (SELECT q, count(*)::BIGINT n, count(DISTINCT QuestionID)::BIGINT d,
                 count(CASE WHEN regexp_matches(regexp_replace(DataValue, '^\\s+|\\s+$', '', 'g'),
                   '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 1 END)::BIGINT k
          FROM b GROUP BY q)
    SELECT m.q AS Question, n AS n_records, d AS n_indicators, coalesce(top.s, '') AS top_indicators,
           coalesce(resp.s, '') AS sample_responses, coalesce(vt.s, '') AS data_value_types,
           coalesce(un.s, '') AS value_units, k AS numeric_count
    FROM m LEFT JOIN top ON m.q IS NOT DISTINCT FROM top.q
    LEFT JOIN resp ON m.q IS NOT DISTINCT FROM resp.q
    LEFT JOIN vt ON m.q IS NOT DISTINCT FROM vt.q LEFT JOIN un ON m.q IS NOT DISTINCT FROM un.q"""
    assert_matches(jobs.question_summary(spark, odd), odd, sql, with_positions=True)


def test_sample_top_questions_in_file_order(spark, odd):
    strip = "regexp_replace(Question, '^\\s+|\\s+$', '', 'g')"
    sql = f"""
    WITH b AS (SELECT {strip} AS q, Question, file_row_number + 1 AS pos FROM health_indicators
               WHERE Question IS NOT NULL),
    g AS (SELECT q, row_number() OVER (ORDER BY count(*) DESC, q) AS group_rank
          FROM b GROUP BY q QUALIFY group_rank <= 3)
    SELECT group_rank::INTEGER AS group_rank, row_in_group::INTEGER AS row_in_group,
           pos::BIGINT AS OriginalRecordID, Question
    FROM (SELECT g.group_rank, b.pos, b.Question,
                 row_number() OVER (PARTITION BY g.group_rank ORDER BY b.pos) AS row_in_group
          FROM b JOIN g USING (q)) WHERE row_in_group <= 5"""
    assert_matches(jobs.sample_top_questions(spark, odd), odd, sql, with_positions=True)


def test_approximate_profiles_stay_within_bounds(spark, odd):
    exact = {r.column_name: r.distinct_values for r in jobs.column_profile(spark, odd).collect()}
    approx = {r.column_name: r.approx_distinct for r in jobs.column_profile_approx(spark, odd).collect()}
    close = [abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact]
    assert sum(close) >= 0.95 * len(close)
    assert all(approx[c] == 0 for c in exact if exact[c] == 0)
    cleaned = jobs.ensure_cleaned(spark, odd)
    q = jobs.measure_quantiles_approx(spark, odd).collect()
    for r in q:
        vals = sorted(x[0] for x in cleaned.where(F.col("DataValueType") == r.DataValueType)
                      .where(F.col("DataValue_numeric").isNotNull())
                      .select("DataValue_numeric").collect())
        assert r.n == len(vals)
        for frac, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(rk - frac * len(vals)) <= 0.01 * len(vals) + 1 for rk in ranks)


def test_duplicates_with_nulls_and_empty_input(spark):
    schema = "a string, b string"
    df = spark.createDataFrame([("x", None), ("x", None), (None, None)], schema)
    s = P.table_summary(df).first()
    assert (s.n_rows, s.duplicate_rows, s.n_columns) == (3, 1, 2)
    assert abs(s.null_cell_pct - 100 * 4 / 6) < 1e-9
    empty = P.table_summary(spark.createDataFrame([], schema)).first()
    assert (empty.n_rows, empty.duplicate_rows, empty.null_cell_pct) == (0, 0, None)


def test_cleaning_keeps_rows_that_differ_only_by_padding(spark):
    # Two rows differing by a trailing tab survive deduplication and become equal.
    cols = ["YearStart", "DataValue", "Topic"]
    df = spark.createDataFrame([("2020.0", "1,234", "Asthma"), ("2020.0", "1,234", "Asthma\t"),
                                ("2020.5", " 12.5 ", "Asthma")], ", ".join(f"{c} string" for c in cols))
    out = C.clean_observations(df, F.current_timestamp()).collect()
    assert len(out) == 3
    assert sorted((r.YearStart, r.DataValue_numeric, r.Topic) for r in out if r.YearStart) == [
        (2020, None, "Asthma"), (2020, None, "Asthma")]
    assert [r.DataValue_numeric for r in out if r.YearStart is None] == [12.5]


def test_question_summary_without_optional_columns(spark):
    df = spark.createDataFrame([(" Q ", 1), (None, 2), ("Q", 3)], "Question string, _pos long")
    rows = {r.Question: r for r in P.question_summary(df).collect()}
    assert rows["Q"].n_records == 2 and rows[None].n_records == 1
    assert rows["Q"].sample_responses == "" and rows["Q"].n_indicators == 0
    with pytest.raises(ValueError):
        P.question_summary(df.drop("Question"))


def test_key_domain_profile_columns(spark, sf001):
    out = jobs.key_domain_profile(spark, sf001).collect()
    assert [r.column_name for r in out] == KEY_DOMAIN_COLUMNS or \
        sorted(r.column_name for r in out) == sorted(KEY_DOMAIN_COLUMNS)
    assert all(len(r.samples) == 3 for r in out)
    first = run(sf001, "SELECT Topic FROM health_indicators WHERE Topic IS NOT NULL "
                       "ORDER BY file_row_number LIMIT 1", with_positions=True)[0][0][0]
    assert {r.column_name: r.samples for r in out}["Topic"][0] == first


def test_only_rows_with_a_repeated_hash_are_compared(spark):
    rows = [("a", None), (None, "a"), ("a", None), ("b", "c"), ("b", "c "), (None, None), (None, None), ("", None)]
    df = spark.createDataFrame(rows + [(str(i), "x") for i in range(500)], "a string, b string")
    saved = []

    def save(hashes):
        saved.append(hashes.localCheckpoint())
        return saved[-1].limit(10)   # known to be small

    kept = C.dedupe_rows(df, save)
    assert saved[0].count() == 2
    assert sorted(kept.collect(), key=str) == sorted(df.distinct().collect(), key=str)
    assert kept.count() == 506
