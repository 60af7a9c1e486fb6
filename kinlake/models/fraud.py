"""Fraud risk scoring for purchases, based on the buyer's purchase history, sessions and user graph features.

There are no fraud labels to train on, so this is a scorecard: each signal ranges from 0 to 1 and adds a
weighted term to the log-odds. Scores rank purchases by risk; they are not calibrated probabilities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    stddev_pop,
    when,
)

from kinlake.analytics.revenue import PURCHASE_KEY
from kinlake.functions.ids import uuid5_key
from kinlake.functions.times import MICROS_PER_MINUTE, add_micros
from kinlake.graph.edges import (
    BLOCKED,
    FRIEND,
    degrees,
    get_directed_edges,
    get_undirected_edges,
)
from kinlake.models.classifier import sigmoid
from kinlake.operators.joins import skew_join
from kinlake.operators.ranking import first_per_key
from kinlake.operators.rows import drop_incomplete_rows, union_all
from kinlake.operators.timeline import with_running_aggregates, explode_interval_deltas
from kinlake.runtime import checkpoint

BASE_LOG_ODDS = -4.5
SIGNAL_WEIGHTS = {
    "rapid_purchases": 5.0,
    "unusual_amount": 5.0,
    "outside_session": 1.0,
    "often_blocked": 1.5,
    "no_friends": 1.0,
}
RECENT_PURCHASE_WINDOW = 10 * MICROS_PER_MINUTE

# Pseudo-count for smoothing a buyer's mean log amount toward the global mean.
PRIOR_PURCHASES = 3


def score_fraud_risk(
    purchases: DataFrame, sessions: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return one row per distinct purchase with its features, ``fraud_score`` and the ``reasons`` for it.

    * ``recent_purchases``: the number of other purchases by the buyer in the ten minutes up to this one.
    * ``amount_deviation``: how far the log amount exceeds the buyer's smoothed historical mean, in standard
      deviations of all log amounts.
    * ``in_session``: whether one of the buyer's sessions was open.
    * ``friends`` and ``blocked_by``: the buyer's friend and incoming block counts in the user graph.

    A retried purchase is scored at its first attempt. A purchase without a timestamp has no history, so the first
    three features are null and it is scored on graph features only.
    """
    attempts = purchases.select(
        *PURCHASE_KEY,
        "purchase_time",
        "amount",
        isnull("purchase_time").alias("undated"),
    )
    first_attempts = first_per_key(
        attempts, PURCHASE_KEY, ["undated", "purchase_time", "amount"]
    ).drop("undated")
    log_amount = log1p(F.abs("amount")).cast("decimal(12,8)")
    payments = checkpoint(first_attempts.withColumn("log_amount", log_amount))
    features_df = skew_join(
        _with_history_features(payments, sessions),
        _build_graph_features(relationships),
        "user_id",
        "left",
    )
    features_df = features_df.fillna(0, ["friends", "blocked_by"])

    signals = {
        "rapid_purchases": _linear_ramp(col("recent_purchases"), 0, 4),
        "unusual_amount": _linear_ramp(col("amount_deviation"), 1.5, 3.5),
        "outside_session": col("in_session").eqNullSafe(False).cast("double"),
        "often_blocked": _linear_ramp(
            col("blocked_by") / (col("blocked_by") + col("friends") + 1), 0.1, 0.5
        ),
        "no_friends": (col("friends") == 0).cast("double"),
    }
    log_odds = sum(
        (signals[name] * weight for name, weight in SIGNAL_WEIGHTS.items()),
        lit(BASE_LOG_ODDS),
    )
    reasons = array_compact(
        array(*(when(signal >= 0.5, name) for name, signal in signals.items()))
    )
    return features_df.withColumns(
        {"fraud_score": sigmoid(log_odds), "reasons": reasons}
    )


def _with_history_features(payments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add history features using running totals over a single timeline of each buyer's purchases and sessions."""
    log_amount = col("log_amount").cast("double")
    global_mean, global_stddev = payments.agg(
        F.round(avg(log_amount), 6), F.round(stddev_pop(log_amount), 6)
    ).first()

    session_deltas = sessions.filter(col("duration") >= 0).select(
        "user_id",
        explode_interval_deltas(
            up=col("session_start"), down=add_micros("session_end", 1)
        ),
    )
    dated_payments = drop_incomplete_rows(payments, "purchase_time")
    purchase_events = dated_payments.groupBy(
        "user_id", col("purchase_time").alias("at")
    ).agg(count("*").alias("bought"), F.sum("log_amount").alias("log_amount"))
    expiry_events = purchase_events.select(
        "user_id",
        add_micros("at", RECENT_PURCHASE_WINDOW + 1).alias("at"),
        col("bought").alias("expired"),
    )
    aggregates = {
        f"total_{name}": (F.sum, col(name))
        for name in ("step", "bought", "expired", "log_amount")
    }
    running_totals = with_running_aggregates(
        union_all([purchase_events, expiry_events, session_deltas]),
        ["user_id"],
        "at",
        aggregates,
        wanted=isnotnull("bought"),
    )
    running_totals = running_totals.select(
        "user_id", col("at").alias("purchase_time"), *aggregates
    ).fillna(0)
    history = skew_join(payments, running_totals, ["user_id", "purchase_time"], "left")

    previous_log_sum = (col("total_log_amount") - col("log_amount")).cast("double")
    smoothed_mean = (previous_log_sum + PRIOR_PURCHASES * (global_mean or 0.0)) / (
        col("total_bought") - 1 + PRIOR_PURCHASES
    )
    return history.select(
        *(name for name in payments.columns if name != "log_amount"),
        (col("total_bought") - col("total_expired") - 1).alias("recent_purchases"),
        ((log_amount - smoothed_mean) / (global_stddev or 1.0)).alias(
            "amount_deviation"
        ),
        (col("total_step") > 0).alias("in_session"),
    )


def _build_graph_features(relationships: DataFrame) -> DataFrame:
    friend_counts = degrees(get_undirected_edges(relationships, FRIEND)).toDF(
        "id", "friends"
    )
    block_counts = (
        get_directed_edges(relationships, BLOCKED)
        .groupBy("dst")
        .count()
        .toDF("id", "blocked_by")
    )
    return friend_counts.join(block_counts, "id", "full").select(
        uuid5_key("user", "id").alias("user_id"), "friends", "blocked_by"
    )


def _linear_ramp(value: Column, low: float, high: float) -> Column:
    """Scale linearly from 0 at ``low`` to 1 at ``high``, clamping to [0, 1]. Null maps to 0."""
    return least(greatest((value - low) / (high - low), lit(0.0)), lit(1.0))
