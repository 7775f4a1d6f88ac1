"""Purchase propensity model for retargeting sessions that did not convert."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from martloom.functions.columns import fill_null, or_zero, sum_if, sum_if_or_zero
from martloom.functions.dates import local_date
from martloom.functions.ratios import ratio
from martloom.operators.web.sessions import any_event, is_event, aggregate_sessions
from martloom.sources.scratch import materialize

log = logging.getLogger(__name__)

COUNT_FEATURES = ("is_new_user", "pageviews", "add_to_cart_events")
INPUT_FEATURES = ("device_category", *COUNT_FEATURES, "engagement_seconds")


def session_features(events: DataFrame) -> DataFrame:
    """Build one labelled feature row per session. A session may span multiple days.

    Flatten the events with ``missing=None``, so that a missing device stays null. A user counts as new if the
    session's first event date equals the UTC date of their first touch.
    """
    start_date = F.min("event_date")
    features = {
        "event_date": start_date,
        "device_category": F.min("device"),
        "is_new_user": fill_null(
            start_date == local_date(F.min("first_touch_time"), "UTC"), False
        ).cast("int"),
        "pageviews": count_if(is_event("page_view")),
        "add_to_cart_events": count_if(is_event("add_to_cart")),
        "engagement_seconds": F.sum("engagement_time_msec") / 1000,
        "is_purchase": any_event(is_event("purchase")).cast("int"),
    }
    return aggregate_sessions(events, [], features)


def fit_propensity(
    sessions: DataFrame, max_iterations: int = 200
) -> PipelineModel | None:
    """Fit an unregularized logistic regression with balanced class weights. Return None if there are no sessions.

    ``sessions`` comes from ``session_features``. Sessions with identical features and label are aggregated into
    one weighted row. The fit is the same, but each iteration scales with distinct rows rather than total sessions.
    """
    training_df = materialize(
        sessions.groupBy(*INPUT_FEATURES, "is_purchase").agg(count("*").alias("copies"))
    )
    session_count = col("copies")
    seconds = col("engagement_seconds")
    is_purchase = col("is_purchase") == 1
    weighted_mean = or_zero(
        ratio(
            F.sum(seconds * session_count), sum_if(seconds.isNotNull(), session_count)
        )
    )
    total_count, positive_count, mean_seconds = training_df.agg(
        F.sum(session_count), sum_if_or_zero(is_purchase, session_count), weighted_mean
    ).first()
    if not total_count:
        return None

    class_count = when(is_purchase, positive_count).otherwise(
        total_count - positive_count
    )
    imputation_sql = f"""
        SELECT *,
            coalesce(concat('device ', device_category), 'no device') AS device_label,
            coalesce(engagement_seconds, double('{mean_seconds!r}')) AS filled_seconds
        FROM __THIS__
    """
    stages = [
        SQLTransformer(statement=imputation_sql),
        StringIndexer(
            inputCol="device_label", outputCol="device_index", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="device_index", outputCol="device_flags"),
        VectorAssembler(
            inputCols=["device_flags", *COUNT_FEATURES, "filled_seconds"],
            outputCol="features",
        ),
        LogisticRegression(
            labelCol="is_purchase",
            weightCol="weight",
            family="binomial",
            maxIter=max_iterations,
            tol=1e-7,
        ),
    ]
    model = Pipeline(stages=stages).fit(
        training_df.withColumn("weight", session_count / class_count * total_count / 2)
    )
    if model.stages[-1].summary.totalIterations >= max_iterations:
        log.warning(
            "the propensity model did not converge in %d iterations", max_iterations
        )
    return model


def predict_purchase_propensity(
    sessions: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Return the unconverted sessions from ``session_features``, scored with ``purchase_probability``."""
    unconverted = sessions.filter(col("is_purchase") == 0).drop("is_purchase")
    if model is None:
        return unconverted.withColumn("purchase_probability", lit(None).cast("double"))
    probability = vector_to_array(col("probability"))[1]
    return model.transform(unconverted).select(
        *unconverted.columns, probability.alias("purchase_probability")
    )
