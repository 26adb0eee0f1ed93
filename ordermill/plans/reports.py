"""Analyst reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import analyst_sql, baskets, buyers, estimates, sales
from ordermill.plans.workspace import (
    create_empty_store,
    clone_store,
    create_work_folder,
)
from ordermill.sources.dataset import Dataset
from ordermill.storage import views
from ordermill.storage.tables import ORDERS

# Default query for ``analyst_adhoc_sql``.
SALES_BY_CONSENT = """
WITH distinct_orders AS (
    SELECT min_by(struct(order_month, user_id, total_price), file_id) AS kept
    FROM orders
    GROUP BY index
), buyer_months AS (
    SELECT kept.order_month, kept.user_id, count(*) AS orders, sum(kept.total_price) AS spend
    FROM distinct_orders
    GROUP BY ALL
)
SELECT b.order_month,
       coalesce(u.buyer_accepts_marketing, false) AS accepts_marketing,
       count(b.user_id) AS buyers,
       sum(b.orders) AS order_count,
       CAST(sum(b.spend) AS decimal(28,2)) AS revenue
FROM buyer_months b LEFT JOIN user_stats u ON u.index = b.user_id
GROUP BY ALL
"""


def analyst_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the stored orders by month, and count each monthly table's buyers in SQL."""
    transaction = create_empty_store(spark).begin()
    transaction.append(ORDERS, Dataset(spark, data_dir).stored(ORDERS).drop("extra"))
    return analyst_sql.buyers_by_month(transaction.commit())


def analyst_sales_by_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales by buyer locale, in SQL over orders, line items and users."""
    return analyst_sql.sales_by_locale(clone_store(Dataset(spark, data_dir)).snapshot())


def analyst_adhoc_sql(
    spark: SparkSession, data_dir: str, sql: str = SALES_BY_CONSENT
) -> DataFrame:
    """Run ad hoc SQL against the stored tables' registered views; save and return the result."""
    result = views.run_query(clone_store(Dataset(spark, data_dir)).snapshot(), sql)
    return views.save_query_result(result, f"{create_work_folder(spark, 'sql')}/answer")


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily orders, revenue and new buyers, with rolling revenue and active buyers."""
    return sales.daily_summary(Dataset(spark, data_dir).orders())


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly orders by payment and fulfilment status, with cancellations and time to close."""
    return sales.status_breakdown(Dataset(spark, data_dir).orders())


def top_variants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten best-selling variants."""
    data = Dataset(spark, data_dir)
    return sales.best_sellers(data.orders(), data.lines())


def multi_line_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's multi-line orders with their line item, unit and variant counts."""
    return sales.get_multi_line_orders(Dataset(spark, data_dir).kept_feed_orders())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles, per month and overall."""
    return estimates.order_value_percentiles(Dataset(spark, data_dir).orders())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention and spend, with cohorts defined by first-order month."""
    return buyers.retention_by_cohort(Dataset(spark, data_dir).orders())


def referrer_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each buyer's total spend to the site that referred their first order."""
    return buyers.spend_by_first_referrer(Dataset(spark, data_dir).orders())


def variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for pairs of variants that are bought together."""
    return baskets.compute_pair_lift(Dataset(spark, data_dir).lines())


def frequent_variant_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of variants, as candidates for product bundles."""
    return baskets.find_frequent_itemsets(Dataset(spark, data_dir).lines())
