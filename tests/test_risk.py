"""Risk of single entities and gaps between strata, against the literal joins over the same warehouse."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import numpy as np
import pytest

from vitalgrid import jobs
from vitalgrid.plans import integration, risk_sql
from vitalgrid.plans.warehouse import ensure_warehouse

WAREHOUSE = ["topics", "questions", "locations", "value_types", "categories", "strata", "fact"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def model(request, spark):
    """A folder of tables, and DuckDB with these tables, the warehouse and the bridge as views."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {request.param}")
    con = duckdb.connect()
    for t in ("cust_profile", "account_billing", "billing_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    wh = ensure_warehouse(spark, folder)
    for name, df in {**{t: getattr(wh, t) for t in WAREHOUSE}, "bridge": integration.ensure_bridge(spark, folder)}.items():
        con.register(f"{name}_rows", df.drop("CreatedAt", "UpdatedAt", "LoadDate", "LastUpdated").toArrow())
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_rows")
    return folder, con


def rounded(rows) -> Counter:
    return Counter(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("name", ["billing_account_risk", "customer_matched_risk", "stratum_gaps"])
def test_equals_the_literal_join(spark, model, name):
    folder, con = model
    expected = con.execute(getattr(risk_sql, f"{name.upper()}_SQL")).fetchall()
    assert expected
    assert rounded(map(tuple, getattr(jobs, name)(spark, folder).collect())) == rounded(expected)


def test_expected_premiums_are_the_best_fit(spark, model):
    folder, con = model
    accounts = jobs.account_current_stream(spark, folder).toPandas()
    levels = {s: v for s, *v in con.execute(risk_sql.STATE_LEVELS_SQL).fetchall() if None not in v}
    kept = [(float(a.AnnualizedPremium), [1.0, float(a.NumberOfEmployees), *levels[a.LocationState.strip(" ").lower()]])
            for a in accounts.itertuples()
            if a.AnnualizedPremium is not None and a.NumberOfEmployees == a.NumberOfEmployees and a.NumberOfEmployees is not None
            and a.LocationState is not None and len(a.LocationState.rstrip(" ")) == 2 and a.LocationState.strip(" ").lower() in levels]
    found = jobs.account_expected_premium(spark, folder).toPandas()
    if not kept:   # no state of an account has all three levels
        assert found.empty
        return
    y, x = np.array([k[0] for k in kept]), np.array([k[1] for k in kept])
    scale = np.abs(x).max(axis=0)
    fitted = (x / scale) @ np.linalg.lstsq(x / scale, y, rcond=1e-12)[0]
    assert len(found) == len(kept)
    assert np.allclose(np.sort(found["expected_premium"]), np.sort(fitted), rtol=1e-6)
    assert np.isclose(found["expected_premium"].sum(), y.sum())
