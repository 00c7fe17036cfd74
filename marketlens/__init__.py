"""Marketplace order analytics on Spark.

ABC (Pareto) tiers of products, sellers and people; customer and seller
leaderboards; delivery lateness per route; data-quality checks; report jobs
that validate, analyse and write; and streaming versions that keep results
current as orders and items arrive.
"""

__version__ = "0.1.0"
