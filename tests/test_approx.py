"""Approximate datasets stay within their stated error of the exact answer."""

import math

import pytest

from ordermart import jobs
from ordermart.plans import marts
from ordermart.plans.build import Build
from tests.conftest import raw_folders


@pytest.mark.parametrize("folder", raw_folders())
def test_people_estimate_close_to_exact(spark, folder):
    exact = {r["purchase_year_month"]: r for r in marts.monthly_kpis(Build.from_folder(spark, folder)).collect()}
    est = jobs.approx_monthly_unique_customers(spark, folder).collect()
    assert {r["purchase_year_month"] for r in est} == set(exact)
    for r in est:
        want = exact[r["purchase_year_month"]]
        assert r["orders"] == want["orders"]
        allowed = max(0.03 * want["unique_customers"], 1)
        assert abs(r["unique_customers_estimate"] - want["unique_customers"]) <= allowed


@pytest.mark.parametrize("folder", raw_folders())
def test_delivery_quantiles_within_rank_error(spark, folder):
    orders = jobs.fact_orders(spark, folder).where("purchase_year_month IS NOT NULL AND delivery_days IS NOT NULL")
    by_month = {}
    for r in orders.select("purchase_year_month", "delivery_days").collect():
        by_month.setdefault(r[0], []).append(r[1])
    got = jobs.approx_delivery_days_quantiles(spark, folder).collect()
    assert {r["purchase_year_month"] for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r["purchase_year_month"]])
        n = len(values)
        assert r["delivered_orders"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, answer in [(0.5, r["median_delivery_days"]), (0.9, r["p90_delivery_days"])]:
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == answer]
            assert positions and min(abs(p - target) for p in positions) <= slack
