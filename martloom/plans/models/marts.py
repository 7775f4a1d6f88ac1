"""Model marts. Each job retrains and saves its model, scores with the saved version, and overwrites the mart."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower

from martloom.functions.dates import DateRange
from martloom.operators.models import anomalies, clusters, propensity
from martloom.plans.workspace import Mart, Workspace
from martloom.settings import Run
from martloom.sources.scratch import materialize
from martloom.sources.tables import is_in_final_shards
from martloom.sources.warehouse import Table


def _model_table(name: str) -> Table:
    return Table(f"models/{name}")


def _save_and_reload_model(
    ws: Workspace, name: str, model: PipelineModel | None
) -> PipelineModel | None:
    """Save a model, overwriting the previous version, and reload it."""
    if model is None:
        return None
    return PipelineModel.load(
        ws.warehouse.publish(_model_table(name), model.write().overwrite().save)
    )


def _build_revenue_anomalies(
    ws: Workspace, model_name: str, by_source: bool
) -> DataFrame:
    series_key = lower("source") if by_source else lit("shop")
    holidays = [rule.pattern for rule in ws.rules["holiday"]]
    daily_revenue_df = materialize(
        anomalies.aggregate_daily_revenue(ws.model_events, series_key, holidays)
    )
    models_df = ws.warehouse.replace(
        _model_table(model_name), anomalies.fit_revenue_models(daily_revenue_df)
    )
    scored_df = anomalies.detect_revenue_anomalies(daily_revenue_df, models_df)
    return (
        scored_df.withColumnRenamed("series", "source")
        if by_source
        else scored_df.drop("series")
    )


def _build_user_clusters(ws: Workspace) -> DataFrame:
    features_df = clusters.repartition_deterministically(
        clusters.build_buyer_features(ws.model_events, ws.run_date),
        ws.run.model_partitions,
    )
    return clusters.assign_user_clusters(
        features_df,
        _save_and_reload_model(ws, "user_clusters", clusters.fit_clusters(features_df)),
    )


def _build_purchase_propensity(ws: Workspace) -> DataFrame:
    model = _save_and_reload_model(
        ws,
        "purchase_propensity",
        propensity.fit_propensity(propensity.session_features(ws.model_events)),
    )
    yesterday_events_df = ws.model_events.filter(
        is_in_final_shards(DateRange.through_yesterday(ws.run_date, 1))
    )
    return propensity.predict_purchase_propensity(
        propensity.session_features(yesterday_events_df), model
    )


REVENUE_ANOMALIES = Mart(
    Table("revenue_anomalies"),
    partial(_build_revenue_anomalies, model_name="daily_revenue", by_source=False),
)
REVENUE_ANOMALIES_BY_SOURCE = Mart(
    Table("revenue_anomalies_by_source"),
    partial(
        _build_revenue_anomalies, model_name="daily_revenue_by_source", by_source=True
    ),
)
USER_CLUSTERS = Mart(Table("user_clusters"), _build_user_clusters)
PURCHASE_PROPENSITY = Mart(Table("purchase_propensity"), _build_purchase_propensity)


def revenue_anomalies(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute the shop's daily revenue with its expected range and flag anomalous days."""
    return Workspace(spark, input_dir, run).store(REVENUE_ANOMALIES)


def revenue_anomalies_by_source(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Detect daily revenue anomalies using a separate model for each traffic source."""
    return Workspace(spark, input_dir, run).store(REVENUE_ANOMALIES_BY_SOURCE)


def user_clusters(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Segment buyers into four clusters by recency, purchase count and revenue."""
    return Workspace(spark, input_dir, run).store(USER_CLUSTERS)


def purchase_propensity(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Score yesterday's non-purchasing sessions for retargeting."""
    return Workspace(spark, input_dir, run).store(PURCHASE_PROPENSITY)


def session_features(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Return the labelled session features used to train the propensity model, without storing them."""
    return propensity.session_features(Workspace(spark, input_dir, run).model_events)
