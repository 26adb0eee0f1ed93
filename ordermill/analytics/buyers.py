"""Buyer analytics: retention, attribution, history, consent, RFM scores and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    unix_micros,
    when,
)

from ordermill.functions.money import sum_amounts
from ordermill.functions.text import phone_digits, tidy, url_host
from ordermill.functions.times import (
    inclusive_day_span,
    month_label,
    month_index,
    utc_date,
    whole_periods_between,
)
from ordermill.operators.components import connected_components
from ordermill.operators.dedup import arrival_order_columns, keep_first
from ordermill.operators.joins import salted_join
from ordermill.operators.ordered import (
    OrderedGroups,
    first,
    lead,
    group_sum,
    row_number,
    lag,
    running_sum,
)
from ordermill.operators.users import latest_order_values
from ordermill.schema import PROFILE_FIELDS, TOTAL_TYPE


def filter_buyer_orders(orders: DataFrame) -> DataFrame:
    """Filter out guest orders and orders with a null ``processed_at``."""
    return orders.where("user_id IS NOT NULL AND processed_at IS NOT NULL")


def retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by the UTC month of their first order."""
    buyer_months = (
        filter_buyer_orders(orders)
        .groupBy("user_id", trunc(utc_date("processed_at"), "month").alias("month"))
        .agg(sum_amounts("total_price").alias("spend"))
    )
    # Both windows run over pre-aggregated data, with one row per month in each window partition.
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort"))
    return (
        buyer_months.withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_users"), sum_amounts("spend").alias("revenue"))
        .select(
            month_label(col("cohort")).alias("cohort_month"),
            (month_index("month") - month_index("cohort")).alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_users",
            "revenue",
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def spend_by_first_referrer(orders: DataFrame) -> DataFrame:
    """Attribute all of a buyer's orders to their first order's referring host (first touch)."""
    first_referrer = min_by("referring_site", struct("processed_at", "order_id"))
    return (
        filter_buyer_orders(orders)
        .groupBy("user_id")
        .agg(
            coalesce(url_host(first_referrer), lit("(none)")).alias("host"),
            count("*").alias("orders"),
            sum_amounts("total_price").alias("spend"),
        )
        .groupBy("host")
        .agg(
            count("*").alias("buyers"),
            count_if(col("orders") > 1).alias("repeat_buyers"),
            F.sum("orders").alias("order_count"),
            sum_amounts("spend").alias("revenue"),
        )
    )


def running_totals(orders: DataFrame) -> DataFrame:
    """Compute the buyer's running totals as of each order and the time since their previous one."""
    buyer_orders = filter_buyer_orders(orders).select(
        "order_id", "user_id", "processed_at", "total_price"
    )
    history = OrderedGroups.of(
        buyer_orders, by=["user_id"], order=["processed_at", "order_id"]
    )
    return history.with_columns(
        orders_so_far=row_number(),
        spend_so_far=running_sum("total_price"),
        first_at=first("processed_at"),
        previous_at=lag("processed_at"),
    ).rows.select(
        "order_id",
        "user_id",
        "orders_so_far",
        col("spend_so_far").cast(TOTAL_TYPE),
        inclusive_day_span("first_at", "processed_at").alias("days_so_far"),
        whole_periods_between("previous_at", "processed_at", seconds=1).alias(
            "seconds_since_previous"
        ),
    )


def profile_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each buyer's profile, with a validity interval per version.

    As in the user table, the first order to arrive is used when several share a timestamp.
    """
    deduped = keep_first(
        filter_buyer_orders(orders),
        ["user_id", "processed_at"],
        arrival_order_columns(orders),
    )
    profiles = deduped.select("user_id", "processed_at", *PROFILE_FIELDS)
    versions = OrderedGroups.of(
        profiles, by=["user_id"], order=["processed_at"]
    ).with_run_number(
        "version_no", struct(*PROFILE_FIELDS), next_at=lead("processed_at")
    )
    return versions.rows.groupBy("user_id", "version_no", *PROFILE_FIELDS).agg(
        F.min("processed_at").alias("valid_from"),
        max_by("next_at", "processed_at").alias("valid_to"),
        count("*").alias("order_count"),
    )


def get_opted_in_addresses(orders: DataFrame) -> DataFrame:
    """Return email addresses whose latest order accepts marketing. Earlier consent is ignored."""
    return (
        orders.withColumn("address", tidy("contact_email"))
        .where("address IS NOT NULL")
        .groupBy("address")
        .agg(
            latest_order_values("buyer_accepts_marketing", "customer_locale").alias(
                "latest"
            ),
            F.max("processed_at").alias("consent_at"),
            count("*").alias("total_orders"),
            sum_amounts("total_price").alias("total_spend"),
        )
        .where("latest.buyer_accepts_marketing")
        .select(
            "address",
            "latest.customer_locale",
            "consent_at",
            "total_orders",
            "total_spend",
        )
    )


def compute_rfm_scores(users: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Bucket order count, spend and recency by the fraction of users with a strictly smaller value.

    Ties share a bucket. Only distinct values are ranked, and the few resulting bucket boundaries
    are collected and applied to the users without a join.
    """
    metrics = {
        "orders_bucket": col("total_orders"),
        "spend_bucket": col("total_spend"),
        "recency_bucket": unix_micros("max_processed_at"),
    }
    frequencies = (
        users.select(
            *(value.cast(TOTAL_TYPE).alias(name) for name, value in metrics.items())
        )
        .unpivot([], list(metrics), "scale", "value")
        .where("value IS NOT NULL")
        .groupBy("scale", "value")
        .agg(count("*").alias("users"))
    )
    ranked = OrderedGroups.of(frequencies, by=["scale"], order=["value"]).with_columns(
        up_to_here=running_sum("users"), everyone=group_sum("users")
    )
    bucket = expr(
        f"CAST(1 + {num_buckets} * (up_to_here - users) div everyone AS int) AS grade"
    )
    bounds = (
        ranked.rows.groupBy("scale", bucket)
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    bucket_columns = []
    for name, value in metrics.items():
        metric_bounds = sorted(
            (bound for bound in bounds if bound.scale == name), reverse=True
        )
        cases = [when(value >= bound.lowest, bound.grade) for bound in metric_bounds]
        bucket_columns.append(coalesce(*cases, lit(None).cast("int")).alias(name))
    return users.select("user_id", *bucket_columns)


def group_linked_accounts(users: DataFrame) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email address or phone number.

    Each account gets an edge only to the lowest id with the same value, so the edge count grows
    linearly rather than quadratically with the number of accounts sharing that value.
    """
    users = users.where("user_id IS NOT NULL")
    contacts = (
        users.select(
            col("user_id").alias("node"),
            tidy("contact_email").alias("address"),
            phone_digits("phone").alias("number"),
        )
        .unpivot("node", ["address", "number"], "kind", "contact")
        .where("contact IS NOT NULL")
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("node").alias("parent"), count("*").alias("accounts"))
        .where("accounts > 1")
    )
    edges = salted_join(
        contacts, shared_contacts, ["kind", "contact"], spread_by="node"
    )
    components = connected_components(edges.where("node != parent")).toDF(
        "user_id", "lowest"
    )

    members = users.join(components, "user_id", "left").selectExpr(
        "user_id", "coalesce(lowest, user_id) AS group_id", "total_spend"
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), sum_amounts("total_spend").alias("group_spend")
    )
    return salted_join(members, groups, ["group_id"], spread_by="user_id").select(
        "user_id", "group_id", "group_size", "group_spend"
    )
