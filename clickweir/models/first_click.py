"""Session outcome prediction from first-click features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.measures import is_conversion
from clickweir.functions.pages import page_section
from clickweir.functions.times import (
    EVENT_TIME,
    day_start,
    filter_timestamped,
    filter_timestamped_before,
)
from clickweir.models.convergence import MAX_ITERATIONS, warn_if_not_converged
from clickweir.storage import checkpoint_eagerly

# Amount, duration and the bounce flag are only known afterwards, so they are excluded to avoid target leakage.
LANDING_FIELDS = ("referrer", "device_type", "page_url", "user_agent")
FEATURES = ("source", "device", "section", "agent_words")
# Feature hashing needs no vocabulary, so unseen values can still be scored.
HASHED_FEATURES = 1 << 14
HASHED_AGENT_WORDS = 1 << 10
FIT_TOLERANCE = 1e-4
# Regularization equivalent to a few sessions, which shrinks rare values towards the average.
PRIOR_STRENGTH = 3.0


def outcome_time(target: str) -> Column:
    """Return the time a session `converted`, or `bounced` on its first click; null if it never did."""
    first_bounce = F.min(F.when(F.col("is_bounce"), F.col(EVENT_TIME)))
    return {
        "converted": F.min(F.when(is_conversion(), F.col(EVENT_TIME))),
        "bounced": F.when(first_bounce == F.min(EVENT_TIME), first_bounce),
    }[target].alias("outcome_time")


def extract_landing_features(clicks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each session's `first_time`, first-click features and any `extra_aggs`. Supports streaming."""
    click = F.struct(F.col(EVENT_TIME).alias("time"), *LANDING_FIELDS)
    sessions = (
        filter_timestamped(clicks, "session_id")
        .groupBy("session_id")
        .agg(F.min(click).alias("first"), *extra_aggs)
    )
    user_agent = F.lower(F.coalesce("first.user_agent", F.lit("")))
    features = {
        "source": F.lower(F.trim("first.referrer")),
        "device": F.lower(F.trim("first.device_type")),
        "section": F.lower(page_section("first.page_url")),
        "agent_words": F.array_distinct(
            F.regexp_extract_all(user_agent, F.lit(r"\p{L}+"), 0)
        ),
    }
    return sessions.withColumns({"first_time": F.col("first.time"), **features}).drop(
        "first"
    )


def train(
    clicks: DataFrame, target: str, cutoff: date, max_iterations: int = MAX_ITERATIONS
) -> LogisticRegressionModel:
    """Fit a logistic regression for the outcome `target` on the clicks before `cutoff`."""
    return _fit(
        extract_landing_features(
            filter_timestamped_before(clicks, cutoff), outcome_time(target)
        ),
        cutoff,
        max_iterations,
    )


def score(sessions: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add a `probability` to the output of `extract_landing_features` using a model from `train`. Supports streaming."""
    predictions = model.transform(_hash_features(sessions))
    return predictions.select(
        *sessions.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def backtest(clicks: DataFrame, target: str, cutoff: date) -> DataFrame:
    """Train on data before `cutoff` and return the score and actual outcome of each session that starts later."""
    sessions = checkpoint_eagerly(
        extract_landing_features(clicks, outcome_time(target))
    )
    scored = score(
        sessions.where(F.col("first_time") >= day_start(cutoff)), _fit(sessions, cutoff)
    )
    return scored.select(
        "session_id", "probability", F.col("outcome_time").isNotNull().alias(target)
    )


def _fit(
    sessions: DataFrame, cutoff: date, max_iterations: int = MAX_ITERATIONS
) -> LogisticRegressionModel:
    """Fit on the sessions and outcomes known as of the start of `cutoff`.

    Sessions with the same features and label are aggregated into one weighted row, so training cost doesn't grow with
    traffic. One featureless session per class is added as a prior, which keeps the model defined if a class is absent.
    """
    label = F.when(F.col("outcome_time") < day_start(cutoff), 1.0).otherwise(0.0)
    labeled = sessions.where(F.col("first_time") < day_start(cutoff)).select(
        *FEATURES, label.alias("label")
    )
    prior = sessions.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    prior = prior.withColumn("agent_words", F.array().cast("array<string>"))
    examples = checkpoint_eagerly(
        labeled.unionByName(prior, allowMissingColumns=True)
        .groupBy(*FEATURES, "label")
        .count()
    )
    penalty = PRIOR_STRENGTH / examples.agg(F.sum("count")).first()[0]
    regression = LogisticRegression(
        weightCol="count",
        regParam=penalty,
        standardization=False,
        tol=FIT_TOLERANCE,
        maxIter=max_iterations,
    )
    model = regression.fit(_hash_features(examples))
    warn_if_not_converged(
        "logistic regression", model.summary.totalIterations, max_iterations
    )
    return model


def _hash_features(sessions: DataFrame) -> DataFrame:
    *categorical_cols, words_col = FEATURES
    feature_hasher = FeatureHasher(
        inputCols=categorical_cols, outputCol="categories", numFeatures=HASHED_FEATURES
    )
    hashing_tf = HashingTF(
        inputCol=words_col,
        outputCol="agent",
        numFeatures=HASHED_AGENT_WORDS,
        binary=True,
    )
    hashed = hashing_tf.transform(feature_hasher.transform(sessions))
    return VectorAssembler(
        inputCols=["categories", "agent"], outputCol="features"
    ).transform(hashed)
