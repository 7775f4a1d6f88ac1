"""K-means groups of buyers by recency, purchase count and revenue."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, get, lit

from martloom.functions.columns import alias_columns, sum_columns_or_zero
from martloom.operators.web.sessions import USER_COLUMN, is_event
from martloom.sources.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ["recency_days", "frequency", "monetary"]
MAX_SEEDS = 10


def build_buyer_features(events: DataFrame, run_date: date) -> DataFrame:
    """Per buyer: days from the last purchase to the run date, purchases, and revenue in won."""
    recency = datediff(lit(run_date), F.max("event_date"))
    purchases = events.filter(is_event("purchase")).groupBy(USER_COLUMN)
    return purchases.agg(
        *alias_columns(recency_days=recency, frequency=count("*")),
        *sum_columns_or_zero(monetary="revenue_krw")
    )


def repartition_deterministically(buyers: DataFrame, partitions: int) -> DataFrame:
    """The buyers, computed once, in a layout that depends on nothing but their ids and the number of partitions.

    K-means samples its starting centres per partition, so this makes a fit repeatable on any cluster.
    """
    return materialize(
        buyers.repartition(partitions, USER_COLUMN).sortWithinPartitions(USER_COLUMN)
    )


def fit_clusters(
    buyers: DataFrame, k: int = 4, seed: int = 1, max_iterations: int = 300
) -> PipelineModel | None:
    """Standardize ``laid_out`` buyers and run k-means until it converges; None without buyers.

    In the rare case that a cluster ends up empty, the next seed is tried. A fit that falls short is logged.
    """
    if buyers.isEmpty():
        return None
    points = buyers.select(*FEATURES)
    scaling = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        ]
    ).fit(points)
    for attempt in range(MAX_SEEDS):
        search = KMeans(
            k=k, seed=seed + attempt, initSteps=3, maxIter=max_iterations, solver="row"
        )
        kmeans = search.fit(scaling.transform(points))
        filled = sum(size > 0 for size in kmeans.summary.clusterSizes)
        if filled == k or filled == points.distinct().count():
            break
    else:
        log.warning(
            "k-means filled only %d of %d clusters after %d seeds", filled, k, MAX_SEEDS
        )
    if kmeans.summary.numIter >= max_iterations:
        log.warning("k-means did not converge in %d iterations", max_iterations)
    return PipelineModel([*scaling.stages, kmeans])


def assign_user_clusters(buyers: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add each buyer's ``cluster_id``. Cluster 1 spends most on average, so the ids keep their meaning over time."""
    if model is None:
        return buyers.withColumn("cluster_id", lit(None).cast("int"))
    centres = model.stages[-1].clusterCenters()
    by_revenue = sorted(
        range(len(centres)),
        key=lambda index: -centres[index][FEATURES.index("monetary")],
    )
    cluster_ids = lit([by_revenue.index(index) + 1 for index in range(len(centres))])
    return model.transform(buyers).select(
        *buyers.columns, get(cluster_ids, "prediction").alias("cluster_id")
    )
