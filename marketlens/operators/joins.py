"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Grouping keeps NULL as a group of its own (a NULL category, a NULL product);
    this join lets such groups find their partner.  Spark still plans it as a
    hash-partitioned equi-join.
    """
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    joined = left.join(renamed, on=cond, how=how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        joined = joined.select(
            *[F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys],
            *[F.col(c) for c in joined.columns if c not in keys and not c.startswith("__r_")],
        )
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])
