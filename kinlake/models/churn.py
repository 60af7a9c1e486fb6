"""Churn prediction for recently active users."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, log1p, when

from kinlake.functions.numbers import floor_div
from kinlake.functions.times import MICROS_PER_DAY, elapsed_micros
from kinlake.models.classifier import fit_probability

LOOKBACK_DAYS = 28
HORIZON_DAYS = 14
RECENT_DAYS = 7
FEATURE_COLUMNS = ("idle_days", "known_days", "active_days", "recent_days", "events")


def predict_churn(events: DataFrame, start: datetime) -> DataFrame:
    """Score every user with a cleaned session event in the four weeks before ``start``.

    A user has churned if they have no events in the two weeks from ``start``. The model is trained with a cutoff
    two weeks earlier, so all training labels are known by ``start``; later events only populate ``churned``.
    """
    features = [col("idle_days"), *(log1p(name) for name in FEATURE_COLUMNS)]
    train_df = _build_user_features(events, start - timedelta(days=HORIZON_DAYS))
    probability = fit_probability(train_df, features, "churned").alias(
        "churn_probability"
    )
    return _build_user_features(events, start).select("user_id", "churned", probability)


def _build_user_features(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Build activity features and the churn label for users active in the lookback window before ``cutoff``."""
    event_time = col("event_time")
    days_ago = col("days_ago")
    lookback_start = cutoff - timedelta(days=LOOKBACK_DAYS)
    horizon_end = cutoff + timedelta(days=HORIZON_DAYS)
    is_before_cutoff = days_ago > 0
    return (
        events.filter((event_time >= lookback_start) & (event_time < horizon_end))
        .groupBy(
            "user_id",
            (-floor_div(elapsed_micros(lit(cutoff), event_time), MICROS_PER_DAY)).alias(
                "days_ago"
            ),
        )
        .count()
        .groupBy("user_id")
        .agg(
            F.min(when(is_before_cutoff, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("known_days"),
            count_if(is_before_cutoff).alias("active_days"),
            count_if(days_ago.between(1, RECENT_DAYS)).alias("recent_days"),
            F.sum(when(is_before_cutoff, col("count"))).alias("events"),
            bool_and(is_before_cutoff).alias("churned"),
        )
        .filter(col("active_days") > 0)
    )
