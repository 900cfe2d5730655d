"""Retention policies per lake zone and reports on expiring data. This module deletes nothing."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, lit, when

from orderlake.functions.times import utc_date
from orderlake.operators.shaping import filter_valid_keys


@dataclass(frozen=True)
class RetentionRule:
    """File age thresholds, in days, for expiry and an optional move to infrequent-access storage."""

    expires_after: int
    infrequent_after: int | None = None


# Unlisted zones, such as curated, retain their files indefinitely.
RETENTION_POLICY = {
    "raw": RetentionRule(expires_after=90, infrequent_after=30),
    "logs": RetentionRule(expires_after=90),
    "results": RetentionRule(expires_after=7),
}


def assign_retention_tiers(
    objects_df: DataFrame,
    as_of: date,
    policy: Mapping[str, RetentionRule] = RETENTION_POLICY,
) -> DataFrame:
    """Assign each file in an object listing to the hot, infrequent or expired tier."""

    def get_zone_threshold(days_by_zone: Mapping[str, int | None]) -> Column:
        threshold = lit(None).cast("int")
        for zone, days in days_by_zone.items():
            threshold = when(col("lake_zone") == zone, days).otherwise(threshold)
        return threshold

    expires_after = get_zone_threshold(
        {zone: rule.expires_after for zone, rule in policy.items()}
    )
    infrequent_after = get_zone_threshold(
        {zone: rule.infrequent_after for zone, rule in policy.items()}
    )
    created_on = utc_date("created_at")
    age_days = datediff(lit(as_of), created_on)
    tier = when(age_days >= expires_after, "expired").when(
        age_days >= infrequent_after, "infrequent"
    )
    return objects_df.select(
        "object_key",
        "lake_zone",
        "size_bytes",
        age_days.alias("age_days"),
        date_add(created_on, expires_after).alias("expires_on"),
        tier.otherwise("hot").alias("tier"),
    )


def find_orders_at_expiry_risk(
    events_df: DataFrame,
    published_df: DataFrame,
    as_of: date,
    warning_days: int = 7,
    retention: RetentionRule = RETENTION_POLICY["raw"],
) -> DataFrame:
    """Return unpublished orders whose last raw record expired or will within ``warning_days``."""
    last_expiry = date_add(utc_date(F.max("arrived_at")), retention.expires_after)
    orders_df = (
        filter_valid_keys(events_df)
        .groupBy("order_id")
        .agg(
            F.min("event_time").alias("event_time"),
            count("*").alias("copies"),
            last_expiry.alias("lost_on"),
        )
    )
    return (
        orders_df.filter(col("lost_on") <= as_of + timedelta(days=warning_days))
        .join(published_df.select("order_id").distinct(), "order_id", "left_anti")
        .withColumn(
            "status", when(col("lost_on") <= as_of, "expired").otherwise("expiring")
        )
    )
