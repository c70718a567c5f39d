"""Runnable jobs: each takes a session and a folder of input tables.

The folder holds one Parquet dataset per table (``health_indicators``,
``cust_profile``, ``cust_address``, ``employer_account``, ``account_billing``,
``company_code``).  Jobs that write tables put them below the session's
``spark.checkpoint.dir``.  Reports read the stored warehouse and bridge,
building them first when no stored version exists for the current inputs.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import bridge as B
from .plans import integration as I
from .plans import reports as R
from .plans import warehouse as WH
from .session import new_run_dir
from .sources.tables import read_table, read_table_stream, stream_path


def _staging(spark: SparkSession, tables_dir: str, with_position: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, "health_indicators", with_position=with_position)


def _model(spark: SparkSession, tables_dir: str):
    wh = WH.ensure_warehouse(spark, tables_dir)
    bridge = I.ensure_bridge(spark, tables_dir)
    return wh, bridge, I.read_business(spark, tables_dir)


# --- Warehouse -------------------------------------------------------------------------------

def warehouse_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the star schema; reports switch to it once it is complete."""
    root = WH.warehouse_root_for(spark, tables_dir)
    wh = WH.rebuild_warehouse(spark, _staging(spark, tables_dir), root,
                              positioned=_staging(spark, tables_dir, True))
    return wh.fact


def fact_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows the warehouse load leaves out, with the first failing rule."""
    return WH.ensure_warehouse(spark, tables_dir).rejects


def flag_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row typed and flagged against the fact-load rules; written once."""
    from .operators import facts as FX
    wh = WH.ensure_warehouse(spark, tables_dir)
    staged = _staging(spark, tables_dir, True)
    flagged = FX.flagged_rows(FX.classify(staged, wh.dims(), optional=False), WH.at_column(WH.utc_now()),
                              "flag_invalid_rows")
    out = new_run_dir(spark, "flag_invalid_rows")
    flagged.write.parquet(out)
    return spark.read.parquet(out)


def load_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WH.ensure_warehouse(spark, tables_dir).topics


def load_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WH.ensure_warehouse(spark, tables_dir).locations.select(
        "LocationID", "LocationAbbr", "LocationDesc", "LocationType", "Geolocation", "CreatedAt")


def load_value_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WH.ensure_warehouse(spark, tables_dir).value_types.select(
        "DataValueTypeID", "TypeName", "UnitOfMeasure", "CreatedAt")


def load_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = WH.ensure_warehouse(spark, tables_dir)
    topics = F.broadcast(wh.topics.select("TopicID", "TopicName"))
    return wh.questions.join(topics, "TopicID", "left").select(
        "QuestionID", "QuestionText", "QuestionCode", "TopicID", "TopicName", "CreatedAt")


def load_strat_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WH.ensure_warehouse(spark, tables_dir).categories.select(
        "StratifCategoryID", "CategoryName", "CategoryDescription", "CreatedAt")


def load_stratifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = WH.ensure_warehouse(spark, tables_dir)
    cats = F.broadcast(wh.categories.select("StratifCategoryID", "CategoryName"))
    return wh.strata.join(cats, "StratifCategoryID", "left").select(
        "StratificationID", "StratifCategoryID", "CategoryName", "StratificationValue",
        "CreatedAt")


def dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WH.dimension_conflicts(_staging(spark, tables_dir))


def warehouse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WH.warehouse_counts(WH.ensure_warehouse(spark, tables_dir), _staging(spark, tables_dir))


def state_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.state_year_trend(WH.ensure_warehouse(spark, tables_dir))


def state_year_trend_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.state_year_trend_recent(WH.ensure_warehouse(spark, tables_dir))


def stratum_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stratum_breakdown(WH.ensure_warehouse(spark, tables_dir))


def stratum_breakdown_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stratum_breakdown_rounded(WH.ensure_warehouse(spark, tables_dir))


# --- Bridge and integration ------------------------------------------------------------------

def bridge_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the bridge into a fresh table and write its per-record-type summary.

    A second load onto the same table adds nothing.
    """
    run = new_run_dir(spark, "bridge_load")
    bridge = I.load_bridge(spark, I.read_business(spark, tables_dir), f"{run}/bridge")
    B.bridge_summary(bridge).write.parquet(f"{run}/summary")
    return bridge


def bridge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bridge_summary(I.ensure_bridge(spark, tables_dir))


def multi_state_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.multi_state_customers(I.ensure_bridge(spark, tables_dir))


def customer_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.customer_key_collisions(read_table(spark, tables_dir, "cust_profile"))


def unified_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = WH.ensure_warehouse(spark, tables_dir)
    return I.unified_location(wh, I.ensure_bridge(spark, tables_dir))


def risk_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk view; every layer is also published as SQL views (``dw_*``, ``eda_*``,
    ``integration_*``), the view itself as ``customer_health_risk``."""
    wh, bridge, biz = _model(spark, tables_dir)
    view = I.risk_wide(wh, bridge, biz)
    I.publish_model(spark, wh, bridge, biz)
    I.publish_views(spark, {"customer_health_risk": view})
    return view


def risk_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, bridge, biz = _model(spark, tables_dir)
    view = I.risk_compact(wh, bridge, biz)
    I.publish_views(spark, {"customer_health_risk_compact": view})
    return view


def _report(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        wh, _, biz = _model(spark, tables_dir)
        return fn(wh, I.ensure_weighted_bridge(spark, tables_dir), biz)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


state_topic_average = _report(R.state_topic_average)
top_states_by_accounts = _report(R.top_states_by_accounts)
state_customer_indicator = _report(R.state_customer_indicator)
state_risk_profile = _report(R.state_risk_profile)
customer_risk_by_state = _report(R.customer_risk_by_state)
account_risk = _report(R.account_risk)
market_top_states = _report(R.market_top_states)
state_single_topic = _report(R.state_single_topic)
customers_with_topic_mean = _report(R.customers_with_topic_mean)
top_states_windowed = _report(R.top_states_windowed)


def state_health_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, bridge, _ = _model(spark, tables_dir)
    return R.state_health_scorecard(wh, bridge)


def account_premium_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = WH.ensure_warehouse(spark, tables_dir)
    return R.account_premium_exposure(wh, read_table(spark, tables_dir, "employer_account"))


# --- Landing ---------------------------------------------------------------------------------

def staging_land_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the extract by position as a text staging table and report its row count."""
    from .sources import landing as L
    out = f"{new_run_dir(spark, 'staging_land_text')}/staging"
    L.land_text(_staging(spark, tables_dir)).write.parquet(out)
    landed = spark.read.parquet(out)
    landed.agg(F.count(F.lit(1)).alias("landed_rows")).write.parquet(f"{out}_report")
    return landed


def staging_land_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the extract with declared types; rows with unfit fields also go to quarantine."""
    from .sources import landing as L
    out = new_run_dir(spark, "staging_land_typed")
    L.land_typed(_staging(spark, tables_dir)).write.parquet(f"{out}/typed")
    typed = spark.read.parquet(f"{out}/typed")
    _, held = L.quarantine(typed)
    held.write.parquet(f"{out}/quarantine")
    return typed


def staging_infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    return P.staging_infer_schema(_staging(spark, tables_dir))


def infer_storage_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    return P.infer_storage_types(_staging(spark, tables_dir))


# --- Profiling of the raw extract ------------------------------------------------------------

def table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    return P.table_summary(_staging(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    return P.column_profile(_staging(spark, tables_dir))


def column_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    return P.column_profile_approx(_staging(spark, tables_dir))


def missing_rate_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    return P.missing_rate_rank(_staging(spark, tables_dir), 10)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    from .schemas import KEY_DOMAIN_COLUMNS
    return P.value_counts(_staging(spark, tables_dir), KEY_DOMAIN_COLUMNS, k=10,
                          chart_col="Topic", chart_k=20)


def key_domain_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    from .schemas import KEY_DOMAIN_COLUMNS
    return P.key_domain_profile(_staging(spark, tables_dir, True), KEY_DOMAIN_COLUMNS)


def measure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    return P.measure_stats(_staging(spark, tables_dir), "DataValue")


def value_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    return P.value_checks(_staging(spark, tables_dir))


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    from .schemas import REQUIRED_COLUMNS
    return P.required_columns(_staging(spark, tables_dir), REQUIRED_COLUMNS)


def question_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    return P.question_summary(_staging(spark, tables_dir, True))


def sample_top_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First rows, in file order, of the three most frequent (stripped) questions."""
    from .functions.text import strip_ws
    from .operators import profiling as P
    return P.sample_top_groups(_staging(spark, tables_dir, True), strip_ws("Question"),
                               groups=3, rows=5, keep=["Question"])


# --- Extract-side ETL ------------------------------------------------------------------------

def _cleaned_root(spark: SparkSession, tables_dir: str) -> str:
    from .session import store_root
    sig = WH.input_signature(spark, f"{tables_dir.rstrip('/')}/health_indicators.parquet")
    return f"{store_root(spark)}/cleaned/{sig}"


def ensure_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cleaned extract for the current input, cleaned on first use."""
    from .sources.store import _read_text_file
    root = _cleaned_root(spark, tables_dir)
    version = _read_text_file(spark, f"{root}/_CURRENT")
    if version is None:
        return etl_clean_run(spark, tables_dir)
    return spark.read.parquet(f"{root}/{version}/cleaned")


def _run_etl(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Load, validate, clean, build natural dimensions, write, report."""
    from .operators import cleaning as C
    from .operators import profiling as P
    from .schemas import REQUIRED_COLUMNS
    raw = _staging(spark, tables_dir)
    P.required_columns(raw, REQUIRED_COLUMNS).write.parquet(f"{out}/report_required_columns")
    P.value_checks(raw).write.parquet(f"{out}/report_value_checks")

    def save(df: DataFrame) -> DataFrame:
        df.write.parquet(f"{out}/repeated_rows")
        return spark.read.parquet(f"{out}/repeated_rows")

    cleaned = C.clean_observations(raw, WH.at_column(WH.utc_now()), save)
    cleaned.write.parquet(f"{out}/cleaned")
    stored = spark.read.parquet(f"{out}/cleaned")
    # The four natural dimension frames land in one write, one folder each.
    frames = list(C.natural_dimensions(stored).values())
    natural = frames[0]
    for f in frames[1:]:
        natural = natural.unionByName(f)
    natural.write.partitionBy("dimension").parquet(f"{out}/natural_dimensions")
    C.etl_run_report(raw, stored).write.parquet(f"{out}/report_run")
    return stored


def etl_clean_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the extract-side ETL and make its output the stored cleaned extract."""
    from .sources.store import _write_text_file
    root = _cleaned_root(spark, tables_dir)
    version = f"{root}/run-{new_run_dir(spark, 'x').rsplit('/', 1)[1]}"
    cleaned = _run_etl(spark, tables_dir, version)
    _write_text_file(spark, f"{root}/_CURRENT", version.rsplit("/", 1)[1])
    return cleaned


def natural_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import cleaning as C
    frames = C.natural_dimensions(ensure_cleaned(spark, tables_dir))
    out = None
    for f in frames.values():
        out = f if out is None else out.unionByName(f)
    return out


def etl_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import cleaning as C
    return C.etl_run_report(_staging(spark, tables_dir), ensure_cleaned(spark, tables_dir))


def numeric_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    return P.numeric_describe(ensure_cleaned(spark, tables_dir),
                              ["YearStart", "YearEnd", "DataValue_numeric"])


def measure_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import profiling as P
    return P.measure_quantiles_approx(ensure_cleaned(spark, tables_dir), "DataValueType",
                                      "DataValue_numeric")


# --- Business-table constraints --------------------------------------------------------------

def _business_frames(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    from .schemas import BUSINESS_TABLES
    return {t: read_table(spark, tables_dir, t) for t in BUSINESS_TABLES}


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import constraints as K
    from .schemas import CUSTOMER_KEY
    return K.check_primary_key(read_table(spark, tables_dir, "cust_profile"), CUSTOMER_KEY)


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import constraints as K
    from .schemas import BUSINESS_SPECS
    frames = _business_frames(spark, tables_dir)
    out = None
    for name in ("cust_address", "employer_account", "account_billing"):
        for fk in BUSINESS_SPECS[name].foreign_keys:
            part = K.check_foreign_key(frames[name], frames[fk.parent], fk)
            out = part if out is None else out.unionByName(part)
    return out


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import constraints as K
    from .schemas import BUSINESS_LOAD_ORDER, BUSINESS_SPECS
    frames = _business_frames(spark, tables_dir)
    parts = [K.check_not_null(frames[t], t, list(BUSINESS_SPECS[t].not_null))
             for t in BUSINESS_LOAD_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import constraints as K
    from .schemas import BUSINESS_SPECS
    allowed = BUSINESS_SPECS["account_billing"].domains["EmployeeType"]
    return K.check_domain(read_table(spark, tables_dir, "account_billing"), "EmployeeType", allowed)


def check_type_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .operators import constraints as K
    from .schemas import BUSINESS_SPECS
    frames = _business_frames(spark, tables_dir)
    parts = [K.check_type_fit(frames[t], t, BUSINESS_SPECS[t].widths)
             for t in ("cust_profile", "cust_address", "employer_account", "account_billing")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def business_tables_load_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the business tables parents first; write accepted and rejected rows; report."""
    from .operators import constraints as K
    from .schemas import BUSINESS_LOAD_ORDER, BUSINESS_SPECS
    root = new_run_dir(spark, "business_tables_load_checked")
    seq = itertools.count()

    def save(name: str, kind: str, df: DataFrame) -> DataFrame:
        if kind == "checked":
            # Accepted and rejected rows of a table land in one write, one folder each.
            path = f"{root}/tables/{name}"
            status = F.when(F.size("_reasons") == 0, "accepted").otherwise("rejected")
            df.withColumn("status", status).write.partitionBy("status").parquet(path)
            return spark.read.parquet(path).drop("status")
        path = f"{root}/work/{name}-{next(seq)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    checked = K.load_checked_tables(_business_frames(spark, tables_dir), BUSINESS_SPECS,
                                    BUSINESS_LOAD_ORDER, save=save)
    reports = [checked[t].report for t in BUSINESS_LOAD_ORDER if t in checked]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    out.write.parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


# --- Arrivals, upsert, streaming refresh, maintenance ----------------------------------------

def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .plans import arrivals as A
    return A.arrival_lateness(read_table(spark, tables_dir, "cust_address"))


def bridge_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    from .plans import arrivals as A
    biz = I.read_business(spark, tables_dir)
    return A.bridge_growth_by_day(biz.profiles, biz.addresses, biz.accounts)


def bridge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert short-key pairs twice (t1 < t2); each run writes a snapshot and switches to it."""
    from .sources.store import read_current, write_snapshot
    biz = I.read_business(spark, tables_dir)
    pairs = B.upsert_pairs(biz.profiles, biz.addresses, biz.accounts)
    table = f"{new_run_dir(spark, 'bridge_upsert')}/bridge"
    t1 = WH.utc_now()
    t2 = t1 + dt.timedelta(seconds=1)
    write_snapshot(B.upsert(None, pairs, WH.at_column(t1)).select(*B.BRIDGE_COLUMNS), table)
    first = read_current(spark, table)
    write_snapshot(B.upsert(first, pairs, WH.at_column(t2)).select(*B.BRIDGE_COLUMNS), table)
    return read_current(spark, table)


def bridge_refresh_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the address and account extracts into a bridge table; resumable by checkpoint."""
    from .streaming.bridge_stream import bridge_refresh_stream as refresh
    run = new_run_dir(spark, "bridge_refresh_stream")
    biz = I.read_business(spark, tables_dir)
    refresh(spark, biz.profiles, stream_path(tables_dir, "cust_address"), stream_path(tables_dir, "employer_account"),
            f"{run}/bridge", f"{run}/checkpoint", biz.addresses.schema, biz.accounts.schema)
    return spark.read.parquet(f"{run}/bridge").select(*B.BRIDGE_COLUMNS)


def load_defaulted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient fact load with default id 1 for unresolved keys; written once."""
    from .plans import maintenance as M
    wh = WH.ensure_warehouse(spark, tables_dir)
    fact = M.load_defaulted(_staging(spark, tables_dir, True), wh, WH.at_column(WH.utc_now()))
    out = new_run_dir(spark, "load_defaulted")
    fact.write.partitionBy("YearStart").parquet(out)
    return spark.read.parquet(out).select(*fact.columns)


def account_current_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per employer account from the account extracts; resumable by checkpoint."""
    from .streaming.keyed import current_accounts
    return current_accounts(read_table_stream(spark, tables_dir, "employer_account"),
                            new_run_dir(spark, "account_current_stream"))


def billing_match_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing relations with their employer accounts, or still waiting for them; resumable by checkpoint."""
    from .streaming.keyed import match_billing
    return match_billing(read_table_stream(spark, tables_dir, "billing_feed"),
                         read_table_stream(spark, tables_dir, "employer_account"),
                         new_run_dir(spark, "billing_match_stream"))


# --- History and coverage --------------------------------------------------------------------

def customer_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's state of residence over time, one row per stay."""
    from .plans import history as H
    return H.customer_state_history(read_table(spark, tables_dir, "cust_address"))


def fact_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of years with facts, per location and topic, and the gaps before them."""
    from .plans import history as H
    return H.fact_year_coverage(WH.ensure_warehouse(spark, tables_dir))


def state_national_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each state's indicators lie above or below the national ones, per topic."""
    return R.state_national_benchmark(WH.ensure_warehouse(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that would break the dimensions' unique keys if the natural dimensions were inserted as they are."""
    from .plans import history as H
    return H.unique_key_clashes(natural_dimensions(spark, tables_dir))


# --- Risk of single entities -----------------------------------------------------------------

def billing_account_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per billing account: the employer accounts it bills and their pooled health risk."""
    from .plans import risk
    from .schemas import ACCOUNT_KEY, BILLING_ACCOUNT
    billing, feed = (read_table(spark, tables_dir, t).select(*ACCOUNT_KEY, *BILLING_ACCOUNT) for t in ("account_billing", "billing_feed"))
    wh, bridge, _ = _model(spark, tables_dir)
    return risk.billing_account_risk(wh, bridge, billing.unionByName(feed))


def customer_matched_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's health risk from the indicators of their own sex and age group."""
    from .plans import risk
    wh, bridge, biz = _model(spark, tables_dir)
    return risk.customer_matched_risk(wh, bridge, biz.profiles)


def account_expected_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The premium to expect of each employer account from its size and its state's health."""
    from .plans import risk
    return risk.account_expected_premium(WH.ensure_warehouse(spark, tables_dir), account_current_stream(spark, tables_dir))


def stratum_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where population groups differ most in an indicator, and whether confidence limits bear it out."""
    from .plans import risk
    return risk.stratum_gaps(WH.ensure_warehouse(spark, tables_dir))


# --- Customers as people ---------------------------------------------------------------------

def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer key with the person it belongs to."""
    from .plans import customers
    out = new_run_dir(spark, "customer_identities")
    steps = itertools.count()

    def save(df: DataFrame) -> DataFrame:
        path = f"{out}/{next(steps)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    return customers.customer_identities(read_table(spark, tables_dir, "cust_profile"), save)


def customer_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove customers who left before 2020 from a copy of the stored tables and the bridge."""
    from .plans import customers
    biz = I.read_business(spark, tables_dir)
    tables = {"cust_profile": biz.profiles, "cust_address": biz.addresses, "bridge": I.ensure_bridge(spark, tables_dir)}
    return customers.purge_customers(new_run_dir(spark, "customer_purge"), tables, biz.accounts, dt.date(2020, 1, 1))
