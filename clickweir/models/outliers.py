"""Outlier detection for sessions."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.analytics.sessions import session_summary
from clickweir.functions.times import seconds_between
from clickweir.models.scaling import standardize
from clickweir.operators.ranking import top_overall
from clickweir.storage import checkpoint_eagerly

# Added to the covariance diagonal so that nearly collinear features don't amplify small differences.
RIDGE = 0.05


def session_features() -> dict[str, Column]:
    """Return feature expressions over `session_summary`, log-scaled because all of them are long-tailed."""
    clicks = F.col("clicks")
    span = seconds_between("first_time", "last_time")
    raw_features = {
        "clicks": clicks,
        "span": span,
        "pace": (clicks - 1) / (span / 60 + 1),
        "repeat_views": clicks - F.col("distinct_pages"),
        "time_on_page": F.col("total_duration") / clicks,
        "revenue": F.col("revenue"),
        "users": F.col("distinct_users"),
    }
    return {
        name: F.coalesce(F.signum(x) * F.log1p(F.abs(x)), F.lit(0.0))
        for name, x in raw_features.items()
    }


def score_sessions(clicks: DataFrame) -> DataFrame:
    """Return each session's summary with an anomaly `score` and its top contributing feature as the `reason`.

    The score is the Mahalanobis distance based on the feature means and covariances, so it detects unusual
    combinations, such as many clicks in a very short time, as well as extreme values.
    """
    sessions = checkpoint_eagerly(session_summary(clicks))
    features = session_features()
    scaled_cols = [f"scaled_{name}" for name in features]
    scaled = sessions.withColumns(
        dict(zip(scaled_cols, standardize(sessions, list(features.values()))))
    )
    covariance_aggs = [
        F.coalesce(F.avg(F.col(a) * F.col(b)), F.lit(0.0))
        for a in scaled_cols
        for b in scaled_cols
    ]
    covariance = np.reshape(
        scaled.agg(*covariance_aggs).first(), (len(scaled_cols), len(scaled_cols))
    )
    precision = np.linalg.inv(covariance + RIDGE * np.eye(len(scaled_cols)))

    terms = []
    for feature, name, weights in zip(features, scaled_cols, precision.tolist()):
        contribution = F.col(name) * sum(
            weight * F.col(other) for weight, other in zip(weights, scaled_cols)
        )
        reason = F.when(F.col(name) > 0, f"high {feature}").otherwise(f"low {feature}")
        terms.append(F.struct(contribution.alias("size"), reason.alias("reason")))
    distance = F.sqrt(F.greatest(sum(term["size"] for term in terms), F.lit(0.0)))
    return scaled.select(
        *sessions.columns,
        distance.alias("score"),
        F.greatest(*terms)["reason"].alias("reason"),
    )


def unusual_sessions(clicks: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` most anomalous sessions, ranked for manual review."""
    return top_overall(score_sessions(clicks), [F.desc("score"), "session_id"], top_n)
