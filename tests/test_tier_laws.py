"""Laws of the Pareto tiers on generated revenues."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.plans.abc import abc_tier_summary, pareto_tiers

revenues = st.lists(
    st.one_of(st.none(), st.integers(min_value=0, max_value=500).map(lambda c: Decimal(c) / 4)),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=revenues, tier_a=st.sampled_from([0.5, 0.8]), tier_b=st.sampled_from([0.9, 0.95]))
def test_tier_laws(spark, values, tier_a, tier_b):
    rows = [(f"p{i:02d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "product_id string, total_revenue decimal(28,2)")
    detail = pareto_tiers(df, "total_revenue", (), tier_a, tier_b)
    got = detail.collect()
    total = sum((v for v in values if v is not None), Decimal(0))

    # Tier revenues add up to the grand total.
    summary = abc_tier_summary(detail).collect()
    assert sum((r["tier_revenue"] or Decimal(0)) for r in summary) == total

    by_value: dict = {}
    for r in got:
        by_value.setdefault(r["total_revenue"], set()).add((r["pct_of_total"], r["abc_tier"]))
    # Equal revenues share one share and one tier.
    assert all(len(v) == 1 for v in by_value.values())

    if total > 0:
        ordered = sorted((r for r in got if r["total_revenue"] is not None),
                         key=lambda r: -r["total_revenue"])
        shares = [r["pct_of_total"] for r in ordered]
        # With non-negative revenues the share never falls and ends at 100.
        assert shares == sorted(shares)
        assert abs(shares[-1] - 100.0) < 1e-9
        tiers = [r["abc_tier"] for r in ordered]
        assert tiers == sorted(tiers)
    else:
        assert all(r["pct_of_total"] is None and r["abc_tier"] == "C" for r in got)
