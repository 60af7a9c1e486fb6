"""Predefined cleaning queries over a directory of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kinlake import defaults, schemas
from kinlake.runtime import scratch_folder
from kinlake.silver import cleaning, rules
from kinlake.sources.stores import ParquetStore


def clean_users(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.CUTOFF
) -> DataFrame:
    """Return users with an email and a valid ``created_at`` at or before the cutoff, deduplicated by email."""
    return cleaning.clean_users(
        ParquetStore(spark, data_dir).read(schemas.USERS), cutoff
    )


def clean_groups(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.CUTOFF
) -> DataFrame:
    """Return groups with a name and a valid ``created_at`` at or before the cutoff, deduplicated by name."""
    return cleaning.clean_groups(
        ParquetStore(spark, data_dir).read(schemas.GROUPS), cutoff
    )


def clean_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return memberships that have both ids, with the ids cast to strings."""
    return cleaning.clean_memberships(
        ParquetStore(spark, data_dir).read(schemas.MEMBERSHIPS)
    )


def clean_activities(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.CUTOFF
) -> DataFrame:
    """Return activities with a title and a valid ``scheduled_at`` at or before the cutoff."""
    return cleaning.clean_activities(
        ParquetStore(spark, data_dir).read(schemas.ACTIVITIES), cutoff
    )


def clean_notification_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return read marks that have a user id and a status."""
    return cleaning.clean_read_marks(
        ParquetStore(spark, data_dir).read(schemas.READ_MARKS)
    )


def clean_group_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chat messages that have group, user and message ids and non-blank content."""
    return cleaning.clean_messages(ParquetStore(spark, data_dir).read(schemas.MESSAGES))


def clean_user_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seen, deleted or clicked notifications that have ids and content."""
    return cleaning.clean_notifications(
        ParquetStore(spark, data_dir).read(schemas.NOTIFICATIONS)
    )


def clean_user_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that have user and purchase ids, a product type and a finite amount."""
    return cleaning.clean_purchases(
        ParquetStore(spark, data_dir).read(schemas.PURCHASES)
    )


def clean_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return START and END events that have user and session ids."""
    return cleaning.clean_session_events(
        ParquetStore(spark, data_dir).read(schemas.SESSION_EVENTS)
    )


def strict_rule_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine purchases, activities and read marks that violate a domain rule, and count rows per verdict."""
    tables = ParquetStore(spark, data_dir).read_all(rules.RULES)
    return rules.quarantine(
        spark, tables, output_dir or scratch_folder(spark, "strict_rules")
    )
