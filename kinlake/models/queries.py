"""Entry points that run the models on a directory of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinlake import defaults
from kinlake.models import segments
from kinlake.models.churn import predict_churn
from kinlake.models.clicks import predict_clicks
from kinlake.models.fraud import score_fraud_risk
from kinlake.models.recommendations import (
    deduplicate_memberships,
    mark_held_out,
    recommend_groups,
)
from kinlake.models.similar_groups import find_similar_groups
from kinlake.schemas import (
    MEMBERSHIPS,
    NOTIFICATIONS,
    PURCHASES,
    RELATIONSHIPS,
    SESSION_EVENTS,
)
from kinlake.views import Views


def notification_click_model(
    spark: SparkSession, data_dir: str, start: datetime = defaults.PREDICTION_START
) -> DataFrame:
    """Train on notifications sent before ``start`` and predict click probabilities for the rest."""
    return predict_clicks(Views(spark, data_dir).raw(NOTIFICATIONS), start)


def user_churn_model(
    spark: SparkSession, data_dir: str, start: datetime = defaults.PREDICTION_START
) -> DataFrame:
    """Predict which recently active users will churn in the next two weeks."""
    return predict_churn(Views(spark, data_dir).silver(SESSION_EVENTS), start)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by visit frequency, message volume and spend."""
    return segments.segment_users(Views(spark, data_dir).activity())


def group_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten groups per member, holding out one group for evaluation from users in at least three."""
    memberships = mark_held_out(
        deduplicate_memberships(Views(spark, data_dir).raw(MEMBERSHIPS))
    )
    return recommend_groups(memberships.filter(~col("is_held_out")).drop("is_held_out"))


def approx_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates: pairs of groups whose member sets have a Jaccard similarity of at least 0.5."""
    return find_similar_groups(
        deduplicate_memberships(Views(spark, data_dir).raw(MEMBERSHIPS))
    )


def purchase_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every purchase for fraud risk from the buyer's history, sessions and user graph features."""
    views = Views(spark, data_dir)
    return score_fraud_risk(
        views.silver(PURCHASES), views.sessions(), views.raw(RELATIONSHIPS)
    )
