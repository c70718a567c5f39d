"""Reports over the risk view, computed without expanding it.

The risk view pairs each entity with each observation of its state, so its
size is a sum over states of entities x facts.  Every report here is an
average, count, extreme or distinct count over that view, and each of those
distributes over the pairing:

* facts are reduced per location (and report key) to a row count, a count
  and an exact sum of non-NULL values, minimum and maximum;
* bridge rows are reduced per location to a weight ``W`` = the number of view
  rows each fact gets there (an entity matched by k business rows repeats
  max(k, 1) times);
* the two small results are joined on the location: the view's ``COUNT`` is
  ``sum(W * count)`` and its ``AVG`` is ``sum(W * sum) / sum(W * count)``;
  minima and maxima carry over; distinct entity counts come from the bridge
  alone, restricted to locations that have a qualifying fact.

Means are taken from exact decimal sums as ``(double(sum) / 10^4) / count``,
the same arithmetic a database uses for ``AVG`` over ``DECIMAL(18,4)``.
Topic and value means mix units and strata, exactly as the view does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import name_key, state_code, state_code_ok
from ..operators import bridge as B
from ..operators.keys import broadcast_if_small
from .integration import Business, labelled_facts, location_lookup
from .warehouse import Warehouse

SCALE = 10_000.0


def unscaled(c: str | Column) -> Column:
    """A DECIMAL(18,4) value as an exact integer count of 1/10,000ths."""
    x = F.col(c) if isinstance(c, str) else c
    return (x * F.lit(10_000)).cast("decimal(38,0)")


def mean_of(total: Column, count: Column) -> Column:
    """Mean from an exact unscaled sum and a count (NULL for no values)."""
    return F.when(count > 0, total.cast("double") / F.lit(SCALE) / count.cast("double"))


def located_bridge(wh: Warehouse, bridge: DataFrame, biz: Business | None) -> DataFrame:
    """Bridge rows with location id, abbreviation, state name and weight ``w``.

    A bridge that already carries ``w`` (the stored weighted bridge) is used
    as is; otherwise weights come from ``biz``, or are 1 without it.
    """
    if "w" in bridge.columns:
        weighted = bridge if "EntityKey" in bridge.columns else B.with_entity_key(bridge)
    elif biz is not None:
        weighted = B.entity_weights(bridge, biz.profiles, biz.accounts)
    else:
        weighted = B.with_entity_key(bridge).withColumn("w", F.lit(1).cast("long"))
    loc = location_lookup(wh)
    return (weighted.withColumn("_lnk", name_key("StateCode")).join(loc, "_lnk")
            .select("BridgeID", "RecordType", "EntityKey", "CustomerKey", "AccountKey",
                    "StateCode", "w", "LocationID", "LocationAbbr",
                    F.col("LocationDesc").alias("StateName")))


def fact_stats(facts: DataFrame, by: list[str]) -> DataFrame:
    """Per (LocationID, *by): rows, non-NULL values, exact sum, extremes, years."""
    return facts.groupBy("LocationID", *by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("DataValue").alias("n_vals"),
        F.sum(unscaled("DataValue")).alias("s"),
        F.min("DataValue").alias("mn"),
        F.max("DataValue").alias("mx"),
        F.min("YearStart").alias("y0"),
        F.max("YearEnd").alias("y1"))


def weight_stats(located: DataFrame, by: list[str]) -> DataFrame:
    return located.groupBy("LocationID", *by).agg(F.sum("w").alias("W"))


def combine(weights: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    """Join weights to fact statistics and regroup by ``by``.

    Output columns: the ``by`` columns, ``pairs`` (view rows), ``n`` (view
    rows with a value), ``mean``, ``mn``, ``mx``, ``y0``, ``y1``.
    """
    j = weights.join(stats, "LocationID")
    W = F.col("W")
    return j.groupBy(*by).agg(
        F.sum(W * F.col("n_rows")).alias("pairs"),
        F.sum(W * F.col("n_vals")).alias("n"),
        F.sum(W.cast("decimal(20,0)") * F.col("s")).alias("_ws"),
        F.min("mn").alias("mn"), F.max("mx").alias("mx"),
        F.min("y0").alias("y0"), F.max("y1").alias("y1"),
    ).withColumn("mean", mean_of(F.col("_ws"), F.col("n"))).drop("_ws")


def _topic_is(topic: str) -> Column:
    return name_key("TopicName") == F.lit(topic.rstrip(" ").lower())


def _topic_contains(text: str) -> Column:
    return F.lower(F.col("TopicName")).contains(text.lower())


def state_topic_average(wh: Warehouse, bridge: DataFrame, biz: Business,
                        state: str = "CA") -> DataFrame:
    """Mean value per topic over one state's customer rows, with the pair count."""
    ents = located_bridge(wh, bridge, biz).where(
        (F.col("RecordType") == "Customer") & (F.col("StateCode") == state))
    facts = labelled_facts(wh).where(F.col("DataValue").isNotNull())
    out = combine(weight_stats(ents, ["StateName"]), fact_stats(facts, ["TopicName"]),
                  ["StateName", "TopicName"])
    return out.select("StateName", "TopicName", F.col("mean").alias("AverageIndicatorValue"),
                      F.col("pairs").cast("long").alias("ObservationCount"))


def _with_state_names(located: DataFrame, facts: DataFrame) -> DataFrame:
    """Locations (with their state name) that have at least one of ``facts``."""
    have = facts.select("LocationID").distinct()
    return located.join(have, "LocationID", "left_semi")


def top_states_by_accounts(wh: Warehouse, bridge: DataFrame, biz: Business,
                           text: str = "Diabetes", k: int = 5) -> DataFrame:
    """Top k states by the mean of per-account means over account rows.

    Each account's rows in the view share its location's qualifying facts,
    so its mean is the location mean; the state mean is the average of those
    means over the state's (code, account) groups.
    """
    facts = labelled_facts(wh).where(_topic_contains(text) & F.col("DataValue").isNotNull())
    stats = fact_stats(facts, []).select("LocationID", "n_vals", "s")
    accts = located_bridge(wh, bridge, biz).where(F.col("RecordType") == "Account")
    groups = (accts.join(stats, "LocationID")
              .groupBy("StateCode", "StateName", "AccountKey")
              .agg(F.sum(F.col("w") * F.col("n_vals")).alias("n_vals"),
                   F.sum(F.col("w").cast("decimal(20,0)") * F.col("s")).alias("s")))
    per_account = groups.withColumn("acct_mean", mean_of(F.col("s"), F.col("n_vals")))
    ranked = per_account.groupBy("StateName").agg(
        F.countDistinct("AccountKey").alias("NumberOfAccounts"),
        F.avg("acct_mean").alias("AvgStateDiabetesRate"))
    return ranked.orderBy(F.desc("AvgStateDiabetesRate"), F.asc("StateName")).limit(k).select(
        "StateName", F.col("NumberOfAccounts").cast("long"), "AvgStateDiabetesRate")


def _customers_by_state(wh: Warehouse, bridge: DataFrame, biz: Business, topic_filter: Column,
                        mean_name: str, years: bool = False) -> DataFrame:
    """Distinct customers and a topic mean per state name over customer rows."""
    facts = labelled_facts(wh)
    ents = located_bridge(wh, bridge, biz).where(F.col("RecordType") == "Customer")
    ents = _with_state_names(ents, facts)
    customers = ents.groupBy("StateName").agg(F.countDistinct("CustomerKey").alias("TotalCustomers"))
    topical = combine(weight_stats(ents, ["StateName"]),
                      fact_stats(facts.where(topic_filter), []), ["StateName"]).select(
        "StateName", F.col("mean").alias(mean_name))
    out = customers.join(topical, "StateName", "left")
    if years:
        span = combine(weight_stats(ents, ["StateName"]), fact_stats(facts, []), ["StateName"]).select(
            "StateName", F.col("y0").alias("EarliestYear"), F.col("y1").alias("LatestYear"))
        out = out.join(span, "StateName", "left")
    return out.withColumn("TotalCustomers", F.col("TotalCustomers").cast("long"))


def state_customer_indicator(wh: Warehouse, bridge: DataFrame, biz: Business,
                             text: str = "Obesity") -> DataFrame:
    """Per state: distinct customers, mean of topics containing ``text``, year span."""
    out = _customers_by_state(wh, bridge, biz, _topic_contains(text), "AvgObesityIndicator",
                              years=True)
    return out.select("StateName", "TotalCustomers", "AvgObesityIndicator", "EarliestYear",
                      "LatestYear").orderBy(F.desc("TotalCustomers"), "StateName")


def customer_risk_by_state(wh: Warehouse, bridge: DataFrame, biz: Business,
                           topic: str = "Diabetes") -> DataFrame:
    """Per state: distinct customers and the mean of one exact topic."""
    out = _customers_by_state(wh, bridge, biz, _topic_is(topic), "AvgDiabetesRate")
    return out.select("StateName", "TotalCustomers", "AvgDiabetesRate").orderBy(
        F.desc_nulls_last("AvgDiabetesRate"), "StateName")


def customers_with_topic_mean(wh: Warehouse, bridge: DataFrame, biz: Business,
                              topic: str = "Obesity") -> DataFrame:
    """As ``customer_risk_by_state`` for another topic, ordered by customer count."""
    out = _customers_by_state(wh, bridge, biz, _topic_is(topic), "AvgTopicValue")
    return out.select("StateName", "TotalCustomers", "AvgTopicValue").orderBy(
        F.desc("TotalCustomers"), "StateName")


def state_risk_profile(wh: Warehouse, bridge: DataFrame, biz: Business, state: str = "NY",
                       since: int = 2020) -> DataFrame:
    """One state's values since a year per topic, question and value type."""
    by = ["TopicName", "QuestionText", "DataValueType"]
    facts = labelled_facts(wh).where((F.col("YearStart") >= since) & F.col("DataValue").isNotNull())
    ents = located_bridge(wh, bridge, biz).where(F.col("StateCode") == state)
    out = combine(weight_stats(ents, []), fact_stats(facts, by), by)
    return out.select(*by, F.col("mean").alias("AvgValue"), F.col("mn").alias("MinValue"),
                      F.col("mx").alias("MaxValue"),
                      F.col("pairs").cast("long").alias("MeasurementCount")).orderBy(
        F.asc_nulls_first("TopicName"), F.desc("AvgValue"))


def account_risk(wh: Warehouse, bridge: DataFrame, biz: Business,
                 topics: tuple[str, ...] = ("Cardiovascular Disease", "Diabetes", "Obesity")
                 ) -> DataFrame:
    """Pooled mean over the given topics per (account name, state, size).

    Each account bridge row is expanded to its matching account rows (one
    NULL row when none match); equal (name, state, size) triples merge.
    """
    keys = [t.rstrip(" ").lower() for t in topics]
    facts = labelled_facts(wh).where(name_key("TopicName").isin(keys))
    stats = fact_stats(facts, [])
    accts = located_bridge(wh, bridge.drop("w"), None).where(F.col("RecordType") == "Account")
    rows = biz.accounts.select(B.account_key().alias("AccountKey"), "AccountName",
                               "NumberOfEmployees")
    expanded = accts.join(rows, "AccountKey", "left")
    grouped = expanded.groupBy("AccountName", "StateName", "NumberOfEmployees", "LocationID").agg(
        F.count(F.lit(1)).alias("W"))
    by = ["AccountName", "StateName", "NumberOfEmployees"]
    out = combine(grouped, stats, by)
    return out.select(*by, F.col("mean").alias("AvgHealthRisk"))


def market_top_states(wh: Warehouse, bridge: DataFrame, biz: Business,
                      topic: str = "Cardiovascular Disease", k: int = 5) -> DataFrame:
    """Top k states by the mean of one topic, with the number of our accounts."""
    facts = labelled_facts(wh).where(_topic_is(topic))
    ents = _with_state_names(located_bridge(wh, bridge, biz), facts)
    by = ["StateCode", "StateName"]
    means = combine(weight_stats(ents, by), fact_stats(facts, []), by)
    accounts = ents.groupBy(*by).agg(F.countDistinct("AccountKey").alias("AccountCount"))
    out = means.join(accounts, by)
    return out.orderBy(F.desc_nulls_last("mean"), F.asc("StateCode")).limit(k).select(
        "StateCode", "StateName", F.col("mean").alias("AvgRiskScore"),
        F.col("AccountCount").cast("long"))


def state_single_topic(wh: Warehouse, bridge: DataFrame, biz: Business, state: str = "CA",
                       topic: str = "Cardiovascular Disease") -> DataFrame:
    """Mean of one exact topic over one state's customer rows."""
    facts = labelled_facts(wh).where(_topic_is(topic))
    ents = located_bridge(wh, bridge, biz).where(
        (F.col("RecordType") == "Customer") & (F.col("StateCode") == state))
    out = combine(weight_stats(ents, ["StateName"]), fact_stats(facts, ["TopicName"]),
                  ["StateName", "TopicName"])
    return out.select("StateName", "TopicName", F.col("mean").alias("AvgValue"))


def top_states_windowed(wh: Warehouse, bridge: DataFrame, biz: Business,
                        topic: str = "Diabetes", k: int = 5) -> DataFrame:
    """Top k states by the mean of one topic over account rows (NULL values kept).

    The state mean is attached to every account of the state with a window
    over the per-(state, account) partial sums, then regrouped per state.
    """
    facts = labelled_facts(wh).where(_topic_is(topic))
    stats = fact_stats(facts, []).select("LocationID", "n_vals", "s")
    accts = located_bridge(wh, bridge, biz).where(F.col("RecordType") == "Account")
    per_account = (accts.join(stats, "LocationID")
                   .groupBy("StateName", "AccountKey")
                   .agg(F.sum(F.col("w") * F.col("n_vals")).alias("n"),
                        F.sum(F.col("w").cast("decimal(20,0)") * F.col("s")).alias("ws")))
    state = Window.partitionBy("StateName")
    attached = per_account.withColumn(
        "AvgStateRate", mean_of(F.sum("ws").over(state), F.sum("n").over(state)))
    out = attached.groupBy("StateName").agg(
        F.countDistinct("AccountKey").cast("long").alias("NumberOfAccounts"),
        F.first("AvgStateRate").alias("AvgStateRate"))
    return out.orderBy(F.desc_nulls_last("AvgStateRate"), F.asc("StateName")).limit(k)


def state_health_scorecard(wh: Warehouse, bridge: DataFrame) -> DataFrame:
    """Per state and topic: facts, values and mean next to our customers and accounts.

    Each fact counts once here, not once per entity.
    """
    loc = location_lookup(wh)
    located = (B.with_entity_key(bridge).withColumn("_lnk", name_key("StateCode"))
               .join(loc, "_lnk"))
    entities = located.groupBy("LocationID").agg(
        F.countDistinct("CustomerKey").cast("long").alias("customers"),
        F.countDistinct("AccountKey").cast("long").alias("accounts"))
    facts = labelled_facts(wh)
    stats = facts.groupBy("LocationID", "TopicName").agg(
        F.count(F.lit(1)).alias("facts"), F.count("DataValue").alias("values"),
        F.sum(unscaled("DataValue")).alias("s"))
    locs = wh.locations.select("LocationID", F.col("LocationAbbr").alias("StateCode"),
                               F.col("LocationDesc").alias("StateName"))
    return (stats.join(entities, "LocationID").join(F.broadcast(locs), "LocationID")
            .select("StateCode", "StateName", "TopicName", F.col("facts").cast("long"),
                    F.col("values").cast("long"), mean_of(F.col("s"), F.col("values")).alias(
                        "mean_value"), "customers", "accounts"))


def account_premium_exposure(wh: Warehouse, accounts: DataFrame,
                             topic: str = "Diabetes") -> DataFrame:
    """Per state: our accounts, their annualized premium, the state's topic mean."""
    acct = (accounts.dropDuplicates().where(state_code_ok("LocationState"))
            .groupBy(state_code("LocationState").alias("StateCode"))
            .agg(F.count(F.lit(1)).alias("n_accounts"),
                 F.sum("AnnualizedPremium").cast("decimal(28,2)").alias("total_premium")))
    facts = labelled_facts(wh).where(_topic_is(topic))
    means = (facts.groupBy("LocationID").agg(F.count("DataValue").alias("n"),
                                             F.sum(unscaled("DataValue")).alias("s"))
             .join(F.broadcast(wh.locations.select("LocationID", "LocationAbbr")), "LocationID")
             .select(name_key("LocationAbbr").alias("_lnk"),
                     mean_of(F.col("s"), F.col("n")).alias("diabetes_mean")))
    return (acct.withColumn("_lnk", name_key("StateCode")).join(means, "_lnk", "left")
            .select("StateCode", F.col("n_accounts").cast("long"), "total_premium",
                    "diabetes_mean"))


# --- Reports on the star schema alone ---------------------------------------------------------

def _question_matches(wh: Warehouse, text: str) -> DataFrame:
    return wh.questions.where(F.lower("QuestionText").contains(text.lower())).select("QuestionID")


def state_year_trend(wh: Warehouse, text: str = "Diabetes") -> DataFrame:
    """Mean value by state code and year for questions mentioning ``text``."""
    qs = broadcast_if_small(_question_matches(wh, text))
    loc = broadcast_if_small(wh.locations.select("LocationID", "LocationAbbr"))
    facts = wh.fact.join(qs, "QuestionID", "left_semi").join(loc, "LocationID")
    return (facts.groupBy("LocationAbbr", "YearStart")
            .agg(F.count("DataValue").alias("n"), F.sum(unscaled("DataValue")).alias("s"))
            .select("LocationAbbr", "YearStart", mean_of(F.col("s"), F.col("n")).alias("AvgRate"))
            .orderBy("LocationAbbr", "YearStart"))


def state_year_trend_recent(wh: Warehouse, text: str = "Diabetes", since: int = 2018) -> DataFrame:
    """Rounded mean by state name and year from ``since`` on, latest year first."""
    qs = broadcast_if_small(_question_matches(wh, text))
    loc = broadcast_if_small(wh.locations.select("LocationID", F.col("LocationDesc").alias(
        "StateName")))
    facts = (wh.fact.where(F.col("YearStart") >= since).join(qs, "QuestionID", "left_semi")
             .join(loc, "LocationID"))
    return (facts.groupBy("StateName", "YearStart")
            .agg(F.count("DataValue").alias("n"), F.sum(unscaled("DataValue")).alias("s"))
            .select("StateName", "YearStart", _round_mean("s", "n").alias("AvgRate"))
            .orderBy("StateName", F.desc("YearStart")))


def _round_mean(total: str, count: str) -> Column:
    """Mean rounded half away from zero to 2 places, in exact integer arithmetic.

    ``total`` is an unscaled sum (1/10,000ths), so mean x 100 is
    ``total / (100 * count)``; adding half the divisor before an integral
    division rounds half away from zero with no intermediate rounding.
    """
    su, n = F.col(total), F.col(count).cast("decimal(20,0)")
    hundredths = F.expr(f"(abs({total}) + 50 * {count}) div (100 * {count})")
    return F.when(n > 0, F.signum(su) * hundredths.cast("double") / F.lit(100.0))


def _stratum_groups(wh: Warehouse, state: str, year: int) -> DataFrame:
    loc = wh.locations.where(F.col("LocationAbbr") == state).select("LocationID")
    strata = broadcast_if_small(wh.strata.select("StratificationID", "StratificationValue"))
    qs = broadcast_if_small(wh.questions.select("QuestionID", "QuestionText"))
    facts = (wh.fact.where(F.col("YearStart") == year)
             .join(broadcast_if_small(loc), "LocationID", "left_semi")
             .join(qs, "QuestionID").join(strata, "StratificationID"))
    return facts.groupBy("QuestionText", "StratificationValue").agg(
        F.count("DataValue").alias("n_vals"), F.sum(unscaled("DataValue")).alias("su"),
        F.count(F.lit(1)).alias("N"))


def stratum_breakdown(wh: Warehouse, state: str = "CA", year: int = 2023) -> DataFrame:
    """Mean value and fact count per question and stratum label."""
    g = _stratum_groups(wh, state, year)
    return g.select("QuestionText", "StratificationValue",
                    mean_of(F.col("su"), F.col("n_vals")).alias("AvgVal"),
                    F.col("N").cast("long")).orderBy(F.desc_nulls_last("AvgVal"),
                                                     "QuestionText", "StratificationValue")


def stratum_breakdown_rounded(wh: Warehouse, state: str = "CA", year: int = 2023) -> DataFrame:
    """As ``stratum_breakdown`` with the mean rounded, ordered by the exact mean."""
    g = _stratum_groups(wh, state, year)
    return (g.withColumn("_exact", mean_of(F.col("su"), F.col("n_vals")))
            .orderBy(F.desc_nulls_last("_exact"), "QuestionText", "StratificationValue")
            .select("QuestionText", "StratificationValue", _round_mean("su", "n_vals").alias("AvgVal"),
                    F.col("N").cast("long")))


def state_national_benchmark(wh: Warehouse, nation: str = "US", left_out: str = "Number") -> DataFrame:
    """How far each location's indicators lie above or below the national ones, per topic.

    A measure is one question, value type, stratum and start year; a missing
    value type or stratum is a value of its own.  Each measure gives one ratio
    of the location's mean to the national one, and ``relative_level`` is the
    plain mean of the ratios.  Counts (``left_out``) are no measures, as they
    grow with the population.
    """
    measure = ["TopicID", "QuestionID", "DataValueTypeID", "StratificationID", "YearStart"]
    counts = broadcast_if_small(wh.value_types.where(name_key("TypeName") == left_out.lower()).select("DataValueTypeID"))
    levels = (wh.fact.where(F.col("DataValue").isNotNull()).join(counts, "DataValueTypeID", "left_anti")
              .groupBy("LocationID", *measure).agg(F.avg(F.col("DataValue").cast("double")).alias("level")))
    places = broadcast_if_small(wh.locations.select("LocationID", "LocationAbbr", F.col("LocationDesc").alias("StateName")))
    placed = levels.join(places, "LocationID")
    national = name_key("LocationAbbr") == nation.lower()
    # One national level a measure: both sides meet in one aggregate, without a join on keys that may be NULL.
    by_measure = Window.partitionBy(*measure)
    ratios = (placed.withColumn("_nation", F.max(F.when(national, F.col("level"))).over(by_measure))
              .where(~national & (F.col("_nation") != 0)))
    return (ratios.groupBy("LocationAbbr", "StateName", "TopicID")
            .agg(F.count(F.lit(1)).alias("measures"), F.avg(F.col("level") / F.col("_nation")).alias("relative_level"))
            .join(broadcast_if_small(wh.topics.select("TopicID", "TopicName")), "TopicID")
            .select("LocationAbbr", "StateName", "TopicName", "measures", "relative_level"))
