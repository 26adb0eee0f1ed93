"""Jobs that build, update and query the per-user statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.analytics import buyers
from ordermill.loading import steps
from ordermill.operators.users import summarize_users, with_merge_action
from ordermill.plans.workspace import clone_store
from ordermill.sources.dataset import Dataset
from ordermill.storage.tables import USER_STAGING, USERS


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's order count, spend, active span and latest profile from the feed."""
    return summarize_users(Dataset(spark, data_dir).kept_feed_orders())


def stage_batch_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new users and stage existing ones; return both, with their ``target``."""
    data = Dataset(spark, data_dir)
    store = clone_store(data)
    before = store.snapshot()
    written = steps.stage_users(store, data.kept_feed_orders()).added_since(before)
    new_users, existing_users = (
        written.read(table).withColumn("target", lit(table.name))
        for table in (USERS, USER_STAGING)
    )
    return new_users.unionByName(existing_users)


def upsert_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert user statistics from the feed's new orders; return the table with merge actions."""
    data = Dataset(spark, data_dir)
    snapshot = steps.merge_into_users(clone_store(data), data.kept_feed_orders())
    return with_merge_action(snapshot.read(USERS), data.stored(USERS))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of contact details and consent, which the user table overwrites."""
    return buyers.profile_history(Dataset(spark, data_dir).kept_feed_orders())


def marketing_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses opted in to marketing on their latest order, with locale and spend."""
    return buyers.get_opted_in_addresses(Dataset(spark, data_dir).kept_feed_orders())


def user_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user running totals and time since the previous order, for each stored order."""
    return buyers.running_totals(Dataset(spark, data_dir).orders())


def user_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the stored users RFM scores from 1 to 5 for recency, order count and spend."""
    return buyers.compute_rfm_scores(Dataset(spark, data_dir).stored(USERS))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored users who share an address or phone, and sum each group's spend."""
    return buyers.group_linked_accounts(Dataset(spark, data_dir).stored(USERS))
