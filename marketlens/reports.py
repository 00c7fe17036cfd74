"""Named reports: each function takes a session and a dataset folder.

These are the entry points a scheduler calls.  Each builds its result over the
whole dataset; jobs that write files write under a fresh folder inside the
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.period import DEFAULT_PERIOD, YEAR_2017, YEAR_2018
from marketlens.plans import (
    abc,
    baskets,
    curation,
    delivery,
    demand,
    distance,
    facts,
    insights,
    leaderboards,
    models,
    quality,
    report_jobs,
    retention,
    revenue,
    shifts,
)
from marketlens.session import new_work_dir
from marketlens.sources import io
from marketlens.sources.dataset import Dataset


def _ds(spark: SparkSession, path: str) -> Dataset:
    return Dataset(spark, path)


# -- ABC classification

def abc_classification(spark: SparkSession, path: str) -> DataFrame:
    """Products in ABC revenue tiers (cut-offs 0.80 and 0.95), default period."""
    return abc.abc_classification(_ds(spark, path), DEFAULT_PERIOD)


def abc_classification_2017(spark: SparkSession, path: str) -> DataFrame:
    """Products in ABC revenue tiers for purchases from 2017-01-01 to 2018-01-01."""
    return abc.abc_classification(_ds(spark, path), YEAR_2017)


def abc_classification_custom_cutoffs(spark: SparkSession, path: str) -> DataFrame:
    """Products in ABC revenue tiers with cut-offs 0.70 and 0.90."""
    return abc.abc_classification(_ds(spark, path), DEFAULT_PERIOD, tier_a=0.70, tier_b=0.90)


def abc_classification_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Products in ABC tiers computed within each purchase month."""
    return abc.abc_classification_by_month(_ds(spark, path), DEFAULT_PERIOD)


def abc_by_category(spark: SparkSession, path: str) -> DataFrame:
    """Products in ABC tiers computed within each product category."""
    return abc.abc_by_category(_ds(spark, path), DEFAULT_PERIOD)


def seller_abc_classification(spark: SparkSession, path: str) -> DataFrame:
    """Sellers in ABC tiers by delivered item value."""
    return abc.seller_abc_classification(_ds(spark, path), DEFAULT_PERIOD)


def customer_abc_classification(spark: SparkSession, path: str) -> DataFrame:
    """People in ABC tiers by what they paid."""
    return abc.customer_abc_classification(_ds(spark, path), DEFAULT_PERIOD)


def abc_tier_summary(spark: SparkSession, path: str) -> DataFrame:
    """Products and revenue per ABC tier."""
    return abc.abc_tier_summary(abc.abc_classification(_ds(spark, path), DEFAULT_PERIOD))


def abc_tier_migration(spark: SparkSession, path: str) -> DataFrame:
    """Each product's ABC tier in 2017 next to its tier in 2018."""
    return abc.abc_tier_migration(_ds(spark, path), YEAR_2017, YEAR_2018)


def product_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Item revenue and items sold per product."""
    return abc.product_revenue(_ds(spark, path), DEFAULT_PERIOD)


# -- Leaderboards

def best_customers(spark: SparkSession, path: str) -> DataFrame:
    """The 100 people who paid the most, with a dense spend rank."""
    return leaderboards.best_customers(_ds(spark, path), DEFAULT_PERIOD)


def best_customers_2017(spark: SparkSession, path: str) -> DataFrame:
    """The best-customers leaderboard for 2017."""
    return leaderboards.best_customers(_ds(spark, path), YEAR_2017)


def best_customers_by_state(spark: SparkSession, path: str) -> DataFrame:
    """Per customer state, the people ranked 1 to 10 by spend."""
    return leaderboards.best_customers_by_state(_ds(spark, path), DEFAULT_PERIOD)


def customer_rank_by_orders(spark: SparkSession, path: str) -> DataFrame:
    """Every person ranked by distinct orders placed."""
    return leaderboards.customer_rank_by_orders(_ds(spark, path), DEFAULT_PERIOD)


def best_sellers(spark: SparkSession, path: str) -> DataFrame:
    """The 100 sellers with the most delivered item value, also ranked by volume."""
    return leaderboards.best_sellers(_ds(spark, path), DEFAULT_PERIOD)


def best_sellers_2017(spark: SparkSession, path: str) -> DataFrame:
    """The best-sellers leaderboard for 2017."""
    return leaderboards.best_sellers(_ds(spark, path), YEAR_2017)


def seller_rank_by_volume(spark: SparkSession, path: str) -> DataFrame:
    """Every seller ranked by distinct delivered orders."""
    return leaderboards.seller_rank_by_volume(_ds(spark, path), DEFAULT_PERIOD)


def seller_reach_approx(spark: SparkSession, path: str) -> DataFrame:
    """Per seller, item rows and an estimate of distinct people reached."""
    return leaderboards.seller_reach_approx(_ds(spark, path), DEFAULT_PERIOD)


# -- Delivery

def delivery_route_performance(spark: SparkSession, path: str) -> DataFrame:
    """Lateness per seller-state to customer-state route."""
    return delivery.delivery_route_performance(_ds(spark, path), DEFAULT_PERIOD)


def delivery_route_performance_2017(spark: SparkSession, path: str) -> DataFrame:
    """Route lateness for 2017."""
    return delivery.delivery_route_performance(_ds(spark, path), YEAR_2017)


def route_performance_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Route lateness per purchase month."""
    return delivery.route_performance_by_month(_ds(spark, path), DEFAULT_PERIOD)


def route_performance_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Route lateness with per-origin subtotals and a grand total."""
    return delivery.route_performance_rollup(_ds(spark, path), DEFAULT_PERIOD)


def seller_delivery_performance(spark: SparkSession, path: str) -> DataFrame:
    """Lateness per seller."""
    return delivery.seller_delivery_performance(_ds(spark, path), DEFAULT_PERIOD)


def order_delivery_delay(spark: SparkSession, path: str) -> DataFrame:
    """Days late and lateness of each delivered order."""
    return delivery.order_delivery_delay(_ds(spark, path), DEFAULT_PERIOD)


def delivery_delay_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Median and 90th percentile of days late per route."""
    return delivery.delivery_delay_quantiles(_ds(spark, path), DEFAULT_PERIOD)


# -- Revenue

def revenue_by_status(spark: SparkSession, path: str) -> DataFrame:
    """Orders, item rows and revenue per order status."""
    return revenue.revenue_by_status(_ds(spark, path), DEFAULT_PERIOD)


def daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Orders, item rows and revenue per day of purchase."""
    return revenue.daily_revenue(_ds(spark, path), DEFAULT_PERIOD)


def filter_purchase_period(spark: SparkSession, path: str) -> DataFrame:
    """Orders placed from 2017-01-01 to 2018-01-01, all columns."""
    return revenue.filter_purchase_period(_ds(spark, path), YEAR_2017)


def payment_item_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Orders whose payments differ from price plus freight."""
    return revenue.payment_item_reconciliation(_ds(spark, path))


# -- Joined relations

def join_items_orders(spark: SparkSession, path: str) -> DataFrame:
    """Each item with its order's status and purchase time."""
    return facts.items_with_orders(_ds(spark, path))


def join_customer_payments(spark: SparkSession, path: str) -> DataFrame:
    """Each payment with the person who paid it."""
    return facts.payments_with_people(_ds(spark, path))


def join_seller_items(spark: SparkSession, path: str) -> DataFrame:
    """Sellers with the orders of the items they shipped."""
    return facts.seller_items(_ds(spark, path))


def join_route_items(spark: SparkSession, path: str) -> DataFrame:
    """Each ordered item with its origin and destination state."""
    return facts.route_items(_ds(spark, path))


# -- Checks

def check_required_tables(spark: SparkSession, path: str) -> DataFrame:
    """Whether each of the nine expected tables exists."""
    return quality.check_required_tables(_ds(spark, path))


def check_keys_populated(spark: SparkSession, path: str) -> DataFrame:
    """Whether four key columns hold at least one value."""
    return quality.check_keys_populated(_ds(spark, path))


def check_timestamp_range(spark: SparkSession, path: str) -> DataFrame:
    """Earliest and latest purchase time; fails on none or a future one."""
    return quality.check_timestamp_range(_ds(spark, path))


def check_min_rows(spark: SparkSession, path: str) -> DataFrame:
    """Whether the three core tables hold at least 1,000 rows."""
    return quality.check_min_rows(_ds(spark, path))


def validate_dataset(spark: SparkSession, path: str) -> DataFrame:
    """All seventeen data-quality checks as one report."""
    return quality.validate_dataset(_ds(spark, path))


# -- Sources

def list_tables(spark: SparkSession, path: str) -> DataFrame:
    """The tables stored in the dataset folder."""
    return io.list_tables(_ds(spark, path))


def scan_orders(spark: SparkSession, path: str) -> DataFrame:
    """Orders with the six columns the analyses use."""
    return io.scan_orders(_ds(spark, path))


def scan_order_items(spark: SparkSession, path: str) -> DataFrame:
    """Items with keys and an exact two-decimal price."""
    return io.scan_order_items(_ds(spark, path))


def load_order_tables(spark: SparkSession, path: str) -> DataFrame:
    """Load the nine tables with declared schemas into a fresh folder; rows per table."""
    _, counts = io.load_order_tables(_ds(spark, path), new_work_dir(spark, "loaded"))
    return counts


# -- Jobs

def abc_report_job(spark: SparkSession, path: str) -> DataFrame:
    """The report job: validate, classify, summarise, write; returns the summary."""
    return report_jobs.abc_report_job(_ds(spark, path), new_work_dir(spark, "abc-report"))


def abc_report_job_2017(spark: SparkSession, path: str) -> DataFrame:
    """The report job for 2017."""
    return report_jobs.abc_report_job(
        _ds(spark, path), new_work_dir(spark, "abc-report"), "2017-01-01", "2018-01-01"
    )


def all_analyses_report_job(spark: SparkSession, path: str) -> DataFrame:
    """Validate, then write all four analyses; rows written per output."""
    return report_jobs.all_analyses_report_job(_ds(spark, path), new_work_dir(spark, "all-analyses"))


def abc_summary_json_export(spark: SparkSession, path: str) -> DataFrame:
    """The tier summary written as JSON lines and read back."""
    return report_jobs.abc_summary_json_export(_ds(spark, path), new_work_dir(spark, "abc-json"))


# -- Models

def late_delivery_model(spark: SparkSession, path: str) -> DataFrame:
    """Late-delivery probability of orders from 2018-06-01, trained on earlier ones."""
    return models.late_delivery_scores(_ds(spark, path)).select("order_id", "late_probability")


def customer_rfm_segments(spark: SparkSession, path: str) -> DataFrame:
    """People clustered by recency, frequency and spend."""
    return models.customer_rfm_segments(_ds(spark, path))


# -- Reviews and catalogue

def review_score_by_delay(spark: SparkSession, path: str) -> DataFrame:
    """Review scores per lateness band."""
    return insights.review_score_by_delay(_ds(spark, path), DEFAULT_PERIOD)


def category_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue per product category with its English name."""
    return insights.category_revenue(_ds(spark, path), DEFAULT_PERIOD)


# -- Stages of the analyses, over the whole dataset

def filter_revenue_orders(spark: SparkSession, path: str) -> DataFrame:
    """Orders in the default period whose status counts as revenue."""
    return facts.revenue_orders(_ds(spark, path), DEFAULT_PERIOD)


def filter_delivered_orders(spark: SparkSession, path: str) -> DataFrame:
    """Delivered orders in the default period."""
    return facts.delivered_orders(_ds(spark, path), DEFAULT_PERIOD)


def filter_has_delivery_date(spark: SparkSession, path: str) -> DataFrame:
    """Delivered orders in the default period with a delivery time."""
    return facts.completed_deliveries(_ds(spark, path), DEFAULT_PERIOD)


def window_running_total(spark: SparkSession, path: str) -> DataFrame:
    """Per product, revenue with its running total and the grand total."""
    return abc.running_revenue(_ds(spark, path), DEFAULT_PERIOD)


def window_rank_by_value(spark: SparkSession, path: str) -> DataFrame:
    """Every seller ranked by delivered item value."""
    return leaderboards.seller_rank_by_value(_ds(spark, path), DEFAULT_PERIOD)


def window_rank_by_volume(spark: SparkSession, path: str) -> DataFrame:
    """Every seller with the ranks by delivered item value and by orders filled."""
    return leaderboards.seller_ranks(_ds(spark, path), DEFAULT_PERIOD)


def seller_abc_by_state(spark: SparkSession, path: str) -> DataFrame:
    """Sellers in ABC tiers within their own state."""
    return abc.seller_abc_by_state(_ds(spark, path), DEFAULT_PERIOD)


def review_score_by_route(spark: SparkSession, path: str) -> DataFrame:
    """Review score and late share per route."""
    return insights.review_score_by_route(_ds(spark, path), DEFAULT_PERIOD)


# -- Curated data, demand, distance and customers over time

def curated_items_job(spark: SparkSession, path: str) -> DataFrame:
    """Write usable and unusable items as two tables; returns both together."""
    return curation.curated_items_job(_ds(spark, path), new_work_dir(spark, "curated-items"))


def category_demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Items each category is expected to sell in June, July and August 2018."""
    return demand.category_demand_forecast(_ds(spark, path), "2018-06-01")


def abc_xyz_classification(spark: SparkSession, path: str) -> DataFrame:
    """Products by revenue tier and by how steadily they sell."""
    return demand.abc_xyz_classification(_ds(spark, path))


def lateness_by_distance(spark: SparkSession, path: str) -> DataFrame:
    """Delivery lateness per 500 km between seller and customer."""
    return distance.lateness_by_distance(_ds(spark, path), new_work_dir(spark, "distance"), DEFAULT_PERIOD)


def delivery_stage_times(spark: SparkSession, path: str) -> DataFrame:
    """Days of approval, handling and transport per route."""
    return delivery.delivery_stage_times(_ds(spark, path))


def seller_lateness_shifts(spark: SparkSession, path: str) -> DataFrame:
    """Stretches of steady delay per seller, and how far each lies from the one before."""
    return shifts.seller_lateness_shifts(_ds(spark, path))


def customer_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Share of each month's new customers who buy again in later months."""
    return retention.customer_cohort_retention(_ds(spark, path))


def review_complaint_words(spark: SparkSession, path: str) -> DataFrame:
    """Words of reviews with how much more often they stand in bad ones."""
    return insights.review_complaint_words(_ds(spark, path))


def products_bought_together(spark: SparkSession, path: str) -> DataFrame:
    """Sets of products that at least 2 people and 0.01% of all bought."""
    return baskets.products_bought_together(_ds(spark, path), DEFAULT_PERIOD)
