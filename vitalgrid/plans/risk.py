"""Health risk of single billing accounts, customers, employer accounts and population groups.

An entity meets every fact of its state, so facts are first reduced to exact
sums per state and whatever else decides which of them fit; entities are only
joined to these sums.  A mean over pairs is a quotient of such sums.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import name_key, state_code, state_code_ok
from ..operators import bridge as B
from ..operators.keys import broadcast_if_small
from ..schemas import ACCOUNT_KEY, BILLING_ACCOUNT
from .reports import SCALE, mean_of, unscaled
from .warehouse import Warehouse

RISK_TOPICS = {"cardiovascular": "Cardiovascular Disease", "diabetes": "Diabetes", "obesity": "Obesity"}
PERCENT = "%"


def _risk_facts(wh: Warehouse, unit: str | None = None) -> DataFrame:
    """Facts with a value on the three risk topics: ``risk`` (the topic's short name) and ``_lnk`` (the state's key).

    With ``unit``, only those whose value type is measured in it.
    """
    short = F.coalesce(*[F.when(name_key("TopicName") == t.lower(), F.lit(k)) for k, t in RISK_TOPICS.items()])
    topics = broadcast_if_small(wh.topics.select("TopicID", short.alias("risk")).where("risk IS NOT NULL"))
    places = broadcast_if_small(wh.locations.select("LocationID", name_key("LocationAbbr").alias("_lnk")))
    facts = wh.fact.where(F.col("DataValue").isNotNull()).join(topics, "TopicID").join(places, "LocationID")
    if unit is None:
        return facts
    types = wh.value_types.where(name_key("UnitOfMeasure") == unit.lower()).select("DataValueTypeID")
    return facts.join(broadcast_if_small(types), "DataValueTypeID", "left_semi")


def _sums_by_risk() -> list[Column]:
    """Number (``n_...``) and exact sum (``s_...``) of the values of each risk topic."""
    of = lambda k, c: F.when(F.col("risk") == k, c)
    return [e for k in RISK_TOPICS for e in (F.count(of(k, F.lit(1))).alias(f"n_{k}"), F.sum(of(k, unscaled("DataValue"))).alias(f"s_{k}"))]


SUMS = [f"{kind}_{k}" for k in RISK_TOPICS for kind in "ns"]


def billing_account_risk(wh: Warehouse, bridge: DataFrame, relations: DataFrame) -> DataFrame:
    """Per billing account: the employer accounts it bills and their pooled health risk.

    ``relations`` may repeat.  ``accounts`` counts distinct employer accounts,
    ``linked_accounts`` those in the bridge.  ``AvgHealthRisk`` is the mean
    over all pairs of a linked account and a risk fact of its state, so two
    accounts in one state count its facts twice; it is NULL without any.
    """
    states = _risk_facts(wh).groupBy("_lnk").agg(F.count(F.lit(1)).alias("n"), F.sum(unscaled("DataValue")).alias("s"))
    linked = (bridge.where("RecordType = 'Account'").select("AccountKey", name_key("StateCode").alias("_lnk"))
              .join(states, "_lnk", "left")
              .groupBy("AccountKey").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).withColumn("linked", F.lit(1)))
    billed = relations.select(*BILLING_ACCOUNT, B.account_key().alias("AccountKey")).distinct()
    return (billed.join(linked, "AccountKey", "left").groupBy(*BILLING_ACCOUNT)
            .agg(F.count(F.lit(1)).alias("accounts"), F.count("linked").alias("linked_accounts"),
                 mean_of(F.sum("s"), F.sum("n")).alias("AvgHealthRisk")))


def customer_matched_risk(wh: Warehouse, bridge: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each customer's risk per topic, from percentages for their own sex or age group in their state.

    A stratum of category ``Sex`` fits the customer's gender, unless their
    profiles hold both; one of category ``Age`` (``a-b`` or ``a+``) fits the age
    that they reached in the fact's start year.  Without fitting facts, a mean is NULL.
    """
    value, category = name_key("StratificationValue"), name_key("CategoryName")
    bound = lambda pattern, group: F.when(category == "age", F.regexp_extract(value, pattern, group).try_cast("int"))
    span, open_end = r"^(\d+)-(\d+)$", r"^(\d+)\+$"
    strata = wh.strata.join(wh.categories, "StratifCategoryID").select(
        "StratificationID", F.when((category == "sex") & value.isin("female", "male"), F.substring(value, 1, 1)).alias("sex"),
        F.coalesce(bound(span, 1), bound(open_end, 1)).alias("least"),
        F.coalesce(bound(span, 2), F.when(bound(open_end, 1).isNotNull(), 1_000)).alias("most"))
    groups = (_risk_facts(wh, PERCENT).where("StratificationID IS NOT NULL")
              .groupBy("_lnk", "StratificationID", "YearStart").agg(*_sums_by_risk())
              .join(broadcast_if_small(strata.where("sex IS NOT NULL OR least IS NOT NULL")), "StratificationID"))
    total = [F.sum(c).alias(c) for c in SUMS]

    has = lambda g: F.coalesce(F.max(name_key("Gender") == g), F.lit(False))
    sexes = (profiles.groupBy(B.customer_key().alias("CustomerKey")).agg(has("f").alias("f"), has("m").alias("m"))
             .select("CustomerKey", F.when(F.col("f") & ~F.col("m"), "f").when(F.col("m") & ~F.col("f"), "m").alias("sex")))
    # A customer key ends with the birth date.
    customers = (bridge.where("RecordType = 'Customer'")
                 .select("CustomerKey", "StateCode", name_key("StateCode").alias("_lnk"),
                         F.substring_index("CustomerKey", "|", -1).substr(1, 4).try_cast("int").alias("born"))
                 .join(sexes, "CustomerKey", "left"))
    by_sex = groups.where("sex IS NOT NULL").groupBy("_lnk", "sex").agg(*total)
    age = F.col("YearStart") - F.col("born")
    by_age = (customers.select("_lnk", "born").distinct().join(groups.where("least IS NOT NULL").drop("sex"), "_lnk")
              .where(age.between(F.col("least"), F.col("most"))).groupBy("_lnk", "born").agg(*total))
    both = (customers.join(by_sex.withColumnsRenamed({c: f"sex_{c}" for c in SUMS}), ["_lnk", "sex"], "left")
            .join(by_age, ["_lnk", "born"], "left"))
    added = lambda c: F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"sex_{c}"), F.lit(0))
    return both.select("CustomerKey", "StateCode", *[mean_of(added(f"s_{k}"), added(f"n_{k}")).alias(k) for k in RISK_TOPICS])


def account_expected_premium(wh: Warehouse, accounts: DataFrame) -> DataFrame:
    """The premium to expect of each account from its size and its state's three health levels.

    A least-squares fit over all accounts with a premium, a size and a state
    that has all levels; other accounts are left out.  ``accounts`` holds one row each.
    """
    levels = _risk_facts(wh, PERCENT).groupBy("_lnk").agg(*_sums_by_risk()).select(
        "_lnk", *[mean_of(F.col(f"s_{k}"), F.col(f"n_{k}")).alias(k) for k in RISK_TOPICS])
    inputs = ["size", *RISK_TOPICS]
    rated = (accounts.where(state_code_ok("LocationState") & F.col("AnnualizedPremium").isNotNull())
             .select(*ACCOUNT_KEY, "AnnualizedPremium", F.col("AnnualizedPremium").cast("double").alias("premium"),
                     F.col("NumberOfEmployees").cast("double").alias("size"), name_key(state_code("LocationState")).alias("_lnk"))
             .join(levels, "_lnk").dropna(subset=inputs))
    mean, slope = _least_squares(rated, inputs, "premium")
    fitted = F.lit(mean["premium"]) + sum((F.col(c) - F.lit(mean[c])) * F.lit(slope[c]) for c in inputs)
    return rated.select(*ACCOUNT_KEY, "AnnualizedPremium", fitted.alias("expected_premium"))


def _least_squares(rows: DataFrame, inputs: list[str], target: str) -> tuple[dict[str, float], dict[str, float]]:
    """Means of all columns and the slope of each input, from one aggregate of means and covariances.

    Inputs may depend on each other: of all best fits, the one with the smallest scaled slopes is taken.
    """
    cols = [*inputs, target]
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    found = rows.agg(*[F.avg(c) for c in cols], *[F.covar_pop(cols[i], cols[j]) for i, j in pairs]).first()
    if found[0] is None:
        return dict.fromkeys(cols, 0.0), dict.fromkeys(inputs, 0.0)
    cov = np.zeros((len(cols), len(cols)))
    for (i, j), v in zip(pairs, found[len(cols):]):
        cov[i, j] = cov[j, i] = v
    spread = np.sqrt(np.diag(cov))
    # An input that is the same everywhere has only rounding errors as its spread.
    varies = spread > 1e-12 * np.abs(np.array(found[:len(cols)]))
    scale = np.where(varies, spread, np.inf)
    scaled = cov / np.outer(scale, scale)
    slopes = np.linalg.pinv(scaled[:-1, :-1], rcond=1e-10, hermitian=True) @ (cov[:-1, -1] / scale[:-1]) / scale[:-1]
    return dict(zip(cols, map(float, found))), dict(zip(inputs, map(float, slopes)))


def stratum_gaps(wh: Warehouse, left_out: str = "Number") -> DataFrame:
    """Per indicator and category of strata: the groups with the lowest and the highest level.

    Groups are compared within one location, question, value type, response
    and span of years, where a missing value is a value of its own.  Facts on
    several strata at once and counts (``left_out``) take no part.  ``clear``
    says whether the confidence limits of the two groups lie apart, NULL if one is missing.
    """
    counts = broadcast_if_small(wh.value_types.where(name_key("TypeName") == left_out.lower()).select("DataValueTypeID"))
    strata = broadcast_if_small(wh.strata.join(wh.categories, "StratifCategoryID")
                                .select("StratificationID", "StratifCategoryID", "CategoryName", "StratificationValue"))
    alike = ["LocationID", "QuestionID", "DataValueTypeID", "ResponseValue", "YearStart", "YearEnd"]
    groups = (wh.fact.where("DataValue IS NOT NULL AND StratificationID IS NOT NULL AND Original_StratID2 IS NULL AND Original_StratID3 IS NULL")
              .join(counts, "DataValueTypeID", "left_anti").groupBy(*alike, "StratificationID")
              # One division of whole numbers, so that equal means are equal doubles.
              .agg((F.sum(unscaled("DataValue")).cast("double") / (F.count(F.lit(1)) * F.lit(SCALE))).alias("level"),
                   F.min("LowConfidenceLimit").alias("low"), F.max("HighConfidenceLimit").alias("high"))
              .join(strata, "StratificationID"))
    group = [F.col("StratificationValue").alias("name"), "level", "low", "high"]
    found = (groups.groupBy(*alike, "StratifCategoryID", "CategoryName")
             .agg(F.count(F.lit(1)).alias("groups"), F.min(F.struct("level", *group[:1], "low", "high")).alias("a"),
                  F.min(F.struct((-F.col("level")).alias("order"), *group)).alias("b")).where("groups > 1"))
    return (found.join(broadcast_if_small(wh.locations.select("LocationID", "LocationAbbr")), "LocationID")
            .join(broadcast_if_small(wh.questions.select("QuestionID", "QuestionText")), "QuestionID")
            .join(broadcast_if_small(wh.value_types.select("DataValueTypeID", F.col("TypeName").alias("DataValueType"))), "DataValueTypeID", "left")
            .select("LocationAbbr", "QuestionText", "DataValueType", "ResponseValue", "YearStart", "YearEnd", "CategoryName",
                    F.col("a.name").alias("low_group"), F.col("b.name").alias("high_group"),
                    F.col("a.level").alias("low_level"), F.col("b.level").alias("high_level"), (F.col("b.low") > F.col("a.high")).alias("clear")))
