"""Click prediction for notifications."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    cos,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    pmod,
    sin,
    unix_micros,
    when,
    xxhash64,
)

from kinlake.functions.times import MICROS_PER_DAY
from kinlake.gold.impact import CLICKED, NOTIFICATION_KEY
from kinlake.models.classifier import fit_probability, logit
from kinlake.operators.joins import skew_join
from kinlake.operators.rows import drop_incomplete_rows
from kinlake.runtime import materialize

NUM_FOLDS = 5

# Pseudo-counts for smoothing per-user and per-text click rates toward the overall rate.
PRIOR_WEIGHTS = {"user_id": 5, "text_key": 20}


def predict_clicks(notifications: DataFrame, start: datetime) -> DataFrame:
    """Train on the raw notifications sent before ``start`` and score those sent at or after it.

    The features are the historical click rates of the user and of the text, and the time of day. Training
    examples use out-of-fold rates to avoid target leakage, which would make the rates look more
    predictive than they are.
    """
    sends = materialize(_prepare_notifications(notifications, start))
    is_train = isnotnull("fold")
    train_df = sends.filter(is_train)
    num_sent, num_clicked = train_df.agg(count("*"), count_if("clicked")).first()
    for key in PRIOR_WEIGHTS:
        sends = _with_click_rate(
            sends, train_df, key, overall=(num_clicked + 1) / (num_sent + 2)
        )

    time_of_day_angle = pmod(unix_micros("sent_at"), lit(MICROS_PER_DAY)) * (
        2 * math.pi / MICROS_PER_DAY
    )
    features = [
        *(logit(col(f"{key}_rate")) for key in PRIOR_WEIGHTS),
        sin(time_of_day_angle),
        cos(time_of_day_angle),
    ]
    probability = fit_probability(sends.filter(is_train), features, "clicked").alias(
        "click_probability"
    )
    return sends.filter(~is_train).select(
        *NOTIFICATION_KEY, "sent_at", "clicked", probability
    )


def _prepare_notifications(notifications: DataFrame, start: datetime) -> DataFrame:
    """Aggregate to one row per notification, hash the text and assign a ``fold`` to training rows."""
    sends = (
        drop_incomplete_rows(
            notifications, *NOTIFICATION_KEY, "content", "notification_time"
        )
        .groupBy(*NOTIFICATION_KEY)
        .agg(
            F.min("notification_time").alias("sent_at"),
            xxhash64(F.min("content")).alias("text_key"),
            bool_or(col("state").eqNullSafe(CLICKED)).alias("clicked"),
        )
    )
    fold = pmod(xxhash64(*NOTIFICATION_KEY), lit(NUM_FOLDS))
    return sends.withColumn("fold", when(col("sent_at") < start, fold))


def _with_click_rate(
    sends: DataFrame, train_df: DataFrame, key: str, overall: float
) -> DataFrame:
    """Add ``<key>_rate``, the key's smoothed out-of-fold click rate (target encoding)."""

    def compute_out_of_fold_rate(fold: int) -> Column:
        is_other_fold = col("fold") != fold
        prior_weight = PRIOR_WEIGHTS[key]
        return (count_if(is_other_fold & col("clicked")) + prior_weight * overall) / (
            count_if(is_other_fold) + prior_weight
        )

    # The last entry includes all folds and is used for the notifications being scored.
    rates = train_df.groupBy(key).agg(
        array(*map(compute_out_of_fold_rate, range(NUM_FOLDS + 1))).alias("rates")
    )
    rate = get("rates", coalesce("fold", lit(NUM_FOLDS)).cast("int"))
    sends_with_rates = skew_join(sends, rates, key, "left")
    return sends_with_rates.withColumn(
        f"{key}_rate", coalesce(rate, lit(overall))
    ).drop("rates")
