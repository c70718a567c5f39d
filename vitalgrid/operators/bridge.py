"""The customer/account-to-state bridge.

The bridge links business entities to the state codes that meet the health
warehouse's locations.  One row per (RecordType, entity key, StateCode):

* customers: profile rows matched to their addresses on the five key columns
  (plain equality, so a NULL key part never matches), state from the address;
* accounts: employer accounts, state from the account location.

Keys are the key parts joined by '|' (NULL parts as '', dates yyyy-MM-dd),
neither trimmed nor escaped.  A state enters when it is two characters long
once trailing spaces are dropped, and is stored trimmed and upper-cased.
The bridge only ever grows: loading the same input again adds nothing.

Every step pre-aggregates before it shuffles: addresses and accounts are
reduced to distinct (key, state) pairs before the semi-join and the anti-join,
so a hot state or a heavily repeated entity costs one row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import date_text, joined_key, state_code, state_code_ok
from ..schemas import ACCOUNT_KEY, CUSTOMER_KEY
from .keys import max_id, sequential_ids

BRIDGE_COLUMNS = ["BridgeID", "CustomerKey", "AccountKey", "StateCode", "RecordType", "LastUpdated"]
PAIR = ["RecordType", "EntityKey", "StateCode"]


def customer_key(prefix: str = "") -> Column:
    cols = [F.col(f"{prefix}{c}") for c in CUSTOMER_KEY]
    return joined_key(cols[:4] + [date_text(cols[4])])


def account_key(prefix: str = "") -> Column:
    return joined_key([F.col(f"{prefix}{c}") for c in ACCOUNT_KEY])


def customer_state_rows(profiles: DataFrame, addresses: DataFrame,
                        extra: list[str] | None = None) -> DataFrame:
    """(CustomerKey, StateCode[, extra]) for every address of a known customer.

    Addresses keep their multiplicity; callers reduce as they need.
    """
    extra = extra or []
    known = profiles.select(*CUSTOMER_KEY).dropDuplicates()
    addr = addresses.where(state_code_ok("CustState")).select(
        *CUSTOMER_KEY, state_code("CustState").alias("StateCode"), *extra)
    # Plain equality in the join condition: a NULL key part never matches.
    matched = addr.join(known, CUSTOMER_KEY, "left_semi")
    return matched.select(customer_key().alias("CustomerKey"), "StateCode", *extra)


def account_state_rows(accounts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    return accounts.where(state_code_ok("LocationState")).select(
        account_key().alias("AccountKey"), state_code("LocationState").alias("StateCode"), *extra)


def bridge_pairs(profiles: DataFrame, addresses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (RecordType, EntityKey, StateCode) pairs of both entity kinds."""
    customers = (customer_state_rows(profiles, addresses.select(*CUSTOMER_KEY, "CustState"))
                 .select(F.lit("Customer").alias("RecordType"),
                         F.col("CustomerKey").alias("EntityKey"), "StateCode"))
    accts = (account_state_rows(accounts.select(*ACCOUNT_KEY))
             .select(F.lit("Account").alias("RecordType"),
                     F.col("AccountKey").alias("EntityKey"), "StateCode"))
    return customers.unionByName(accts).dropDuplicates(PAIR)


def with_entity_key(bridge: DataFrame) -> DataFrame:
    return bridge.withColumn("EntityKey", F.coalesce("CustomerKey", "AccountKey"))


def insert_pairs(existing: DataFrame | None, pairs: DataFrame, at: Column) -> DataFrame:
    """New bridge rows for the pairs not yet present, numbered after the max id."""
    new = pairs
    if existing is not None:
        new = pairs.join(with_entity_key(existing).select(*PAIR), PAIR, "left_anti")
    numbered = sequential_ids(new, PAIR, "BridgeID", offset=max_id(existing, "BridgeID"))
    return numbered.select(
        "BridgeID",
        F.when(F.col("RecordType") == "Customer", F.col("EntityKey")).alias("CustomerKey"),
        F.when(F.col("RecordType") == "Account", F.col("EntityKey")).alias("AccountKey"),
        "StateCode", "RecordType", at.alias("LastUpdated"))


def bridge_summary(bridge: DataFrame) -> DataFrame:
    """Rows and distinct states per record type."""
    return bridge.groupBy("RecordType").agg(
        F.count(F.lit(1)).alias("RecordCount"),
        F.countDistinct("StateCode").alias("UniqueStates"))


def short_customer_key() -> Column:
    """Short key of the upsert variant: last|first|birth date."""
    return joined_key([F.col("CustLastName"), F.col("CustFirstName"), date_text("CustDOB")])


def upsert_pairs(profiles: DataFrame, addresses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pairs of the short-key upsert: any non-empty state, NULL-safe keys.

    Customers join addresses on last name, first name and birth date; an
    account key is NULL when any of its three parts is NULL.
    """
    short = ["CustLastName", "CustFirstName", "CustDOB"]
    state_ok = lambda c: F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
    known = profiles.select(*short).dropDuplicates()
    addr = addresses.where(state_ok("CustState")).select(
        *short, state_code("CustState").alias("StateCode")).dropDuplicates()
    cust = addr.join(known, short, "left_semi").select(
        F.lit("Customer").alias("RecordType"), short_customer_key().alias("EntityKey"),
        "StateCode")
    # concat (unlike concat_ws) is NULL as soon as one part is NULL.
    acct = accounts.where(state_ok("LocationState")).select(
        F.lit("Account").alias("RecordType"),
        F.concat("AccountName", F.lit("|"), "CompanyCode", F.lit("|"), "LocationZip").alias(
            "EntityKey"),
        state_code("LocationState").alias("StateCode"))
    return cust.unionByName(acct).dropDuplicates(PAIR)


def upsert(existing: DataFrame | None, pairs: DataFrame, at: Column) -> DataFrame:
    """Insert new pairs and refresh ``LastUpdated`` of known ones (NULL-safe match).

    Returns the whole new bridge; known rows keep their BridgeID.
    """
    if existing is None:
        return insert_pairs(None, pairs, at)
    old = with_entity_key(existing)
    cond = [old[c].eqNullSafe(pairs[c]) for c in PAIR]
    known = old.join(pairs, cond, "left_semi").select(
        *[c for c in BRIDGE_COLUMNS if c != "LastUpdated"], at.alias("LastUpdated"))
    untouched = old.join(pairs, cond, "left_anti").select(*BRIDGE_COLUMNS)
    fresh_pairs = pairs.join(old.select(*PAIR), [pairs[c].eqNullSafe(old[c]) for c in PAIR],
                             "left_anti")
    fresh = sequential_ids(fresh_pairs, PAIR, "BridgeID", offset=max_id(existing, "BridgeID"))
    fresh = fresh.select(
        "BridgeID",
        F.when(F.col("RecordType") == "Customer", F.col("EntityKey")).alias("CustomerKey"),
        F.when(F.col("RecordType") == "Account", F.col("EntityKey")).alias("AccountKey"),
        "StateCode", "RecordType", at.alias("LastUpdated"))
    return known.unionByName(untouched).unionByName(fresh)


def multi_state_customers(bridge: DataFrame) -> DataFrame:
    """Customers linked to two or more states, with the sorted state list."""
    return (bridge.where(F.col("RecordType") == "Customer")
            .groupBy("CustomerKey")
            .agg(F.countDistinct("StateCode").alias("n_states"),
                 F.array_sort(F.collect_set("StateCode")).alias("states"))
            .where(F.col("n_states") >= 2))


def customer_key_collisions(profiles: DataFrame) -> DataFrame:
    """Key strings produced by two or more distinct five-part key tuples."""
    tuples = profiles.select(*CUSTOMER_KEY).dropDuplicates()
    return (tuples.groupBy(customer_key().alias("CustomerKey"))
            .agg(F.count(F.lit(1)).alias("n_tuples"))
            .where(F.col("n_tuples") >= 2))


def entity_weights(bridge: DataFrame, profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Bridge rows with ``w`` = max(1, business rows whose key string matches).

    This is how many times each bridge row repeats in the risk view, where it
    is joined to business rows by key string.
    """
    cust_n = profiles.groupBy(customer_key().alias("EntityKey")).agg(
        F.count(F.lit(1)).alias("_k")).withColumn("RecordType", F.lit("Customer"))
    acct_n = accounts.groupBy(account_key().alias("EntityKey")).agg(
        F.count(F.lit(1)).alias("_k")).withColumn("RecordType", F.lit("Account"))
    counts = cust_n.unionByName(acct_n)
    return (with_entity_key(bridge).join(counts, ["RecordType", "EntityKey"], "left")
            .withColumn("w", F.greatest(F.coalesce(F.col("_k"), F.lit(0)), F.lit(1)).cast("long"))
            .drop("_k"))
