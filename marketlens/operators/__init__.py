"""Distributed building blocks the analyses share."""

from marketlens.operators.joins import null_safe_join
from marketlens.operators.prefix import cumulative_total, dense_rank_desc, descending_prefix
from marketlens.operators.ranking import top_k_dense_rank

__all__ = [
    "cumulative_total",
    "dense_rank_desc",
    "descending_prefix",
    "null_safe_join",
    "top_k_dense_rank",
]
