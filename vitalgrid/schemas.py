"""Schemas of the raw extract and declared specs of the business tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 34 fields of the indicator extract, in file order.
STAGING_COLUMNS = [
    "YearStart", "YearEnd", "LocationAbbr", "LocationDesc", "DataSource", "Topic",
    "Question", "Response", "DataValueUnit", "DataValueType", "DataValue",
    "DataValueAlt", "DataValueFootnoteSymbol", "DataValueFootnote",
    "LowConfidenceLimit", "HighConfidenceLimit", "StratificationCategory1",
    "Stratification1", "StratificationCategory2", "Stratification2",
    "StratificationCategory3", "Stratification3", "Geolocation", "LocationID",
    "TopicID", "QuestionID", "ResponseID", "DataValueTypeID",
    "StratificationCategoryID1", "StratificationID1", "StratificationCategoryID2",
    "StratificationID2", "StratificationCategoryID3", "StratificationID3",
]

STAGING_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS])

# Declared types of the typed landing: years and location id as integers,
# Response as a decimal, everything else text.
STAGING_TYPED = {
    "YearStart": T.IntegerType(),
    "YearEnd": T.IntegerType(),
    "LocationID": T.IntegerType(),
    "Response": T.DecimalType(18, 4),
}

# Columns the extract-side ETL requires before it runs.
REQUIRED_COLUMNS = ["Topic", "Question", "LocationDesc", "YearStart", "YearEnd", "DataValue"]

# Columns profiled for their key domains and most frequent values.
KEY_DOMAIN_COLUMNS = ["Topic", "Question", "LocationDesc", "YearStart", "YearEnd"]

CUSTOMER_KEY = ["CustLastName", "CustFirstName", "CustMiddleInitial", "CustSuffix", "CustDOB"]
ACCOUNT_KEY = ["AccountName", "LocationAddress1", "LocationCity", "LocationState",
               "LocationZip", "CompanyCode"]
ADDRESS_KEY = CUSTOMER_KEY + ["CustAddress1", "AnnualStartDate"]
BILLING_ACCOUNT = ["BAccName", "BillingAddress1", "BillingCity", "BillingState", "BillingZip"]
BILLING_KEY = ACCOUNT_KEY + BILLING_ACCOUNT + ["RelationshipType", "StartDate"]


@dataclass(frozen=True)
class ForeignKey:
    """A reference from child columns to a parent table's columns."""

    name: str
    parent: str
    pairs: tuple[tuple[str, str], ...]  # (child column, parent column)

    @property
    def child_cols(self) -> list[str]:
        return [c for c, _ in self.pairs]

    @property
    def parent_cols(self) -> list[str]:
        return [p for _, p in self.pairs]


@dataclass(frozen=True)
class TableSpec:
    """Declared constraints of one business table."""

    name: str
    key: tuple[str, ...]
    not_null: tuple[str, ...]
    widths: dict[str, int] = field(default_factory=dict)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)


# Declared keys, mandatory columns, text widths, allowed values and
# references of the business tables that the integration reads.
BUSINESS_SPECS: dict[str, TableSpec] = {
    "company_code": TableSpec(
        name="company_code",
        key=("CompanyCode",),
        not_null=("CompanyCode",),
    ),
    "cust_profile": TableSpec(
        name="cust_profile",
        key=tuple(CUSTOMER_KEY),
        not_null=tuple(CUSTOMER_KEY),
        widths={"CustLastName": 100, "CustFirstName": 100, "CustMiddleInitial": 1,
                "CustSuffix": 10, "Gender": 1, "SSN_TIN": 11},
    ),
    "cust_address": TableSpec(
        name="cust_address",
        key=tuple(ADDRESS_KEY),
        not_null=tuple(ADDRESS_KEY),
        widths={"CustAddress1": 200, "CustState": 50, "CustZip": 10},
        foreign_keys=(ForeignKey("address_customer", "cust_profile",
                                 tuple((c, c) for c in CUSTOMER_KEY)),),
    ),
    "employer_account": TableSpec(
        name="employer_account",
        key=tuple(ACCOUNT_KEY),
        not_null=tuple(ACCOUNT_KEY),
        widths={"AccountName": 80, "LocationAddress1": 150, "LocationCity": 60,
                "LocationState": 50, "LocationZip": 10, "CompanyCode": 10},
        foreign_keys=(ForeignKey("account_company", "company_code",
                                 (("CompanyCode", "CompanyCode"),)),),
    ),
    "account_billing": TableSpec(
        name="account_billing",
        key=tuple(BILLING_KEY),
        not_null=tuple(BILLING_KEY),
        widths={"BAccName": 60, "EmployeeType": 8, "BillingZip": 10},
        domains={"EmployeeType": ("salaried", "hourly")},
        foreign_keys=(ForeignKey("billing_account", "employer_account",
                                 tuple((c, c) for c in ACCOUNT_KEY)),),
    ),
}

# Parents before children.
BUSINESS_LOAD_ORDER = ["company_code", "cust_profile", "employer_account", "cust_address",
                       "account_billing"]

BUSINESS_TABLES = list(BUSINESS_LOAD_ORDER)

# Roles of contracting parties, and what a delivery without a column means.
CONTRACTING_ROLES = T.StructType([T.StructField("RoleType", T.StringType()), T.StructField("DescriptionText", T.StringType()),
                                  T.StructField("IsBeneficiary", T.BooleanType())])
CONTRACTING_ROLE_DEFAULTS = {"IsBeneficiary": False}
