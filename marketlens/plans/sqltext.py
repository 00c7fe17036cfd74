"""Shared fragments of the plain SQL statements the tests run on DuckDB.

Each analysis module keeps, beside its DataFrame code, a plain SQL statement of
what the analysis returns, written over tables registered under their own names.
The tests run those statements on DuckDB and compare.  They use plain
unpartitioned windows, so they also check the distributed forms.
"""

from __future__ import annotations


def period_sql(start: str = "2000-01-01", end: str = "2099-12-31", alias: str = "o") -> str:
    return (
        f"{alias}.order_purchase_timestamp BETWEEN TIMESTAMP '{start} 00:00:00' "
        f"AND TIMESTAMP '{end} 00:00:00'"
    )


def revenue_status_sql(alias: str = "o") -> str:
    return (
        f"{alias}.order_status IS NOT NULL AND "
        f"{alias}.order_status NOT IN ('canceled', 'unavailable', 'invoiced')"
    )


def delivered_sql(alias: str = "o") -> str:
    return f"{alias}.order_status = 'delivered'"


def tiers_sql(source: str, key: str, measure: str, partition: str = "",
              tier_a: float = 0.80, tier_b: float = 0.95) -> str:
    """Running share and tier over ``source`` (one row per key), largest first."""
    over = f"PARTITION BY {partition} " if partition else ""
    whole = f"PARTITION BY {partition}" if partition else ""
    keys = f"{partition}, {key}" if partition else key
    return f"""
SELECT {keys}, CAST({measure} AS DECIMAL(28,2)) AS {measure},
       CASE WHEN grand = 0 THEN NULL ELSE CAST(cum AS DOUBLE) / CAST(grand AS DOUBLE) * 100 END
           AS pct_of_total,
       CASE WHEN grand <> 0 AND CAST(cum AS DOUBLE) / CAST(grand AS DOUBLE) <= {tier_a} THEN 'A'
            WHEN grand <> 0 AND CAST(cum AS DOUBLE) / CAST(grand AS DOUBLE) <= {tier_b} THEN 'B'
            ELSE 'C' END AS abc_tier
FROM (
    SELECT *,
           SUM({measure}) OVER ({over}ORDER BY {measure} DESC NULLS LAST
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           SUM({measure}) OVER ({whole}) AS grand
    FROM {source}
) running
"""
