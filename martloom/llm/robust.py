"""Minimum covariance determinant (MCD) estimation for any number of groups, using only DataFrame operations.

A group's MCD estimate is the mean and covariance of the half of its points with the smallest covariance determinant,
which makes it robust to outliers in the other half. It is approximated with concentration steps, or C-steps (Rousseeuw
and Van Driessen, Technometrics 1999): select the half nearest to the current estimate, refit, and repeat until the
determinant stops decreasing. Two initializations are used: coordinate-wise medians and the empirical covariance.

Coordinates must be scaled so that one unit is the smallest meaningful spread, since every variance is regularized by
adding one. This keeps the covariance invertible for near-constant coordinates and for groups of any size.

Estimates for small groups are unreliable, so groups can be pooled. Pools are fitted alongside their groups, and each
group's centre and precision (inverse covariance) matrix are shrunk towards its pool's, using one formula for all sizes.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    rint,
    row_number,
    sqrt,
    struct,
)

from martloom.llm.frames import iteration_materializer
from martloom.operators.joins import join_lookup
from martloom.sources.scratch import materialize

MAX_BROADCAST_GROUPS = 20_000
# During shrinkage, a group of n distinct points weights its own estimate by n^2 / (n^2 + EVEN_POINTS^2).
EVEN_POINTS = 12
# Stop once a step lowers the log determinant by less than this. It is never negative, so termination is guaranteed.
_MIN_IMPROVEMENT = 0.02
_BINS_PER_DOUBLING = 32
_REWEIGHTING_LEVEL = 0.975
_FIT_COLUMNS = ("group", "start", "rows", "support")

# In-place Gauss-Jordan elimination. The matrix is positive definite, so no pivot is zero.
_MATRIX_INVERSION_SQL = """
aggregate(sequence(0, size(covariance) - 1), named_struct('cells', covariance, 'log_det', 0D), (m, k) -> named_struct(
    'cells', transform(m.cells, (line, i) -> transform(line, (cell, j) -> CASE
        WHEN i = k AND j = k THEN 1 / cell
        WHEN i = k THEN cell / m.cells[k][k]
        WHEN j = k THEN -cell / m.cells[k][k]
        ELSE cell - line[k] * m.cells[k][j] / m.cells[k][k] END)),
    'log_det', m.log_det + ln(m.cells[k][k])))
"""


def chi_square_cdf(value: float, dof: int) -> float:
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(500)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class _Estimator:
    """MCD fitting steps. A model row holds the centre ``c<i>`` and the precision matrix's lower triangle ``p<i>_<j>``."""

    def __init__(self, dimensions: int, hot_rows: int) -> None:
        self.axes = range(dimensions)
        self.pairs = [(i, j) for i in self.axes for j in range(i + 1)]
        self.hot_rows = hot_rows

    def measure(self, points: DataFrame, models: DataFrame) -> DataFrame:
        """Join each point to every model of its group and add its ``squared`` Mahalanobis distance.

        Models of groups with over ``hot_rows`` rows are broadcast, so only the points of small groups are shuffled.
        """
        hot_models = broadcast(models.filter(col("rows") > self.hot_rows))
        joined = points.join(hot_models, "group")
        if self.hot_rows:
            joined = joined.unionByName(
                points.join(hot_models, "group", "left_anti").join(models, "group")
            )
        terms = (
            f"{1 if i == j else 2} * p{i}_{j} * d{i} * d{j}" for i, j in self.pairs
        )
        deviations = joined.selectExpr(
            "*", *(f"x{i} - c{i} AS d{i}" for i in self.axes)
        )
        return deviations.withColumn(
            "squared", expr(f"greatest({' + '.join(terms)}, 0D)")
        )

    def estimate(self, weighted_points: DataFrame) -> DataFrame:
        """Compute the model and ``log_det`` for each fit from points with a ``weight`` column."""
        agg_exprs = [f"sum(weight * x{i}) / sum(weight) AS c{i}" for i in self.axes]
        agg_exprs += [
            f"sum(weight * x{i} * x{j}) / sum(weight) AS m{i}_{j}"
            for i, j in self.pairs
        ]
        moments = weighted_points.groupBy(
            *_FIT_COLUMNS, col("log_det").alias("last_log_det")
        ).agg(*map(expr, agg_exprs))
        cov_exprs = [
            [
                f"m{max(i, j)}_{min(i, j)} - c{i} * c{j} + {int(i == j)}"
                for j in self.axes
            ]
            for i in self.axes
        ]
        covariance = array(*(expr(f"array({', '.join(row)})") for row in cov_exprs))
        inverted = moments.withColumn("covariance", covariance).withColumn(
            "inverse", expr(_MATRIX_INVERSION_SQL)
        )
        model_exprs = [f"c{i}" for i in self.axes] + [
            f"inverse.cells[{i}][{j}] AS p{i}_{j}" for i, j in self.pairs
        ]
        return inverted.selectExpr(
            *_FIT_COLUMNS,
            *model_exprs,
            "inverse.log_det",
            "last_log_det - inverse.log_det AS gain",
        )

    def starts(self, points: DataFrame, group_stats: DataFrame) -> DataFrame:
        """Build two initial models per group: the medians with identity covariance, and the empirical estimate."""
        initial_metrics = {"log_det": lit(math.inf), "gain": lit(math.inf)}
        median_models = group_stats.withColumns(
            {f"p{i}_{j}": lit(float(i == j)) for i, j in self.pairs} | initial_metrics
        )
        all_points = self.measure(points, median_models).withColumns(
            {"start": lit("mean"), "weight": lit(1.0)}
        )
        return median_models.withColumn("start", lit("median")).unionByName(
            self.estimate(all_points).withColumns(initial_metrics)
        )

    def concentrate(self, points: DataFrame, models: DataFrame) -> DataFrame:
        """Run one C-step: refit each model on its ``support`` nearest points.

        To avoid sorting each group, points are counted in distance bins about 1% wide. Points in the bin where the
        cumulative count reaches ``support`` split the remaining weight equally.
        """
        distance_bin = floor(_BINS_PER_DOUBLING * log2(col("squared") + 1e-6))
        histogram = (
            self.measure(points, models)
            .groupBy(*_FIT_COLUMNS, distance_bin.alias("edge"))
            .count()
        )
        preceding_count = F.sum("count").over(
            Window.partitionBy("group", "start").orderBy("edge")
        ) - col("count")
        bin_weights = histogram.select(
            "group",
            "start",
            "edge",
            ((col("support") - preceding_count) / col("count")).alias("share"),
        )
        with_cutoff = models.join(
            bin_weights.filter("share > 0 AND share <= 1"), ["group", "start"]
        )
        weight = expr(
            "CASE WHEN shell < edge THEN 1D WHEN shell = edge THEN share ELSE 0D END"
        )
        return self.estimate(
            self.measure(points, with_cutoff)
            .withColumn("shell", distance_bin)
            .withColumn("weight", weight)
        )

    def reweight(self, points: DataFrame, models: DataFrame) -> DataFrame:
        """Refit on the inliers of the raw MCD estimate, using a consistency-corrected chi-square cutoff."""
        dof = len(self.axes)
        consistency_factor = 0.5 / chi_square_cdf(
            chi_square_quantile(0.5, dof), dof + 2
        )
        is_inlier = col("squared") <= consistency_factor * chi_square_quantile(
            _REWEIGHTING_LEVEL, dof
        )
        return self.estimate(
            self.measure(points, models).withColumn("weight", is_inlier.cast("double"))
        )

    def shrink(self, models: DataFrame, group_stats: DataFrame) -> DataFrame:
        """Return each member group's model, shrunk towards the model of its pool."""
        param_cols = [f"c{i}" for i in self.axes] + [f"p{i}_{j}" for i, j in self.pairs]
        with_counts = models.join(
            group_stats.select("group", "points"), "group"
        ).withColumn("pool", col("group.pool"))
        pool_models = with_counts.filter("group.member IS NULL").select(
            "pool", struct(*param_cols).alias("pooled")
        )
        group_weight = f"pow(points, 2) / (pow(points, 2) + {EVEN_POINTS**2})"
        shrinkage_exprs = (
            f"pooled.{name} + {group_weight} * ({name} - pooled.{name}) AS {name}"
            for name in param_cols
        )
        return join_lookup(
            with_counts.filter("group.member IS NOT NULL"), pool_models, ["pool"]
        ).selectExpr("group", "rows", *shrinkage_exprs)


def compute_robust_distances(
    df: DataFrame,
    group_key: Column,
    coordinates: Sequence[Column],
    dedup_key: Column,
    max_broadcast_groups: int = MAX_BROADCAST_GROUPS,
    pool: Column | None = None,
) -> DataFrame:
    """Add ``distance``, the Mahalanobis distance of each row's coordinates from its group's robust estimate.

    ``group_key`` must not be null, and coordinates must be finite. Each group is deduplicated on ``dedup_key`` and
    coordinates for fitting, so duplicates cannot dominate the estimate. ``df`` is scanned twice and should be cheap
    to read. If ``pool`` is given, estimates for small groups are shrunk towards the estimate for their whole pool.
    """
    # Round to multiples of 1/64 so that sums are exact and independent of task completion order.
    quantized = [
        (rint(value * 64) / 64).alias(f"x{i}") for i, value in enumerate(coordinates)
    ]
    coord_cols = [f"x{i}" for i in range(len(quantized))]
    fit_keys = array("group")
    if pool is not None:
        group_key = struct(pool.alias("pool"), group_key.alias("member"))
        fit_keys = array("group", col("group").withField("member", lit(None)))
    keyed = df.select(
        struct("*").alias("row"),
        group_key.alias("group"),
        dedup_key.alias("identity"),
        *quantized,
    )

    with iteration_materializer(df) as checkpoint:
        exploded = keyed.withColumn("group", explode(fit_keys))
        points = checkpoint(
            exploded.groupBy("group", "identity", *coord_cols)
            .agg(count("*").alias("copies"))
            .drop("identity")
        )
        support = expr(
            f"least(count(*), (count(*) + {len(coord_cols)} + 1) div 2) AS support"
        )
        medians = (
            expr(f"percentile_approx({name}, 0.5) AS c{i}")
            for i, name in enumerate(coord_cols)
        )
        count_exprs = F.sum("copies").alias("rows"), count("*").alias("points")
        group_stats = checkpoint(
            points.groupBy("group").agg(*count_exprs, support, *medians)
        )
        num_groups, total_rows = group_stats.agg(count("*"), F.sum("rows")).first()
        # Fewer than n groups can each hold more than 1/n of the rows, which bounds the broadcast size.
        estimator = _Estimator(
            len(coord_cols),
            (
                total_rows // max_broadcast_groups
                if num_groups > max_broadcast_groups
                else 0
            ),
        )

        active, converged = (
            checkpoint(estimator.starts(points, group_stats.drop("points"))),
            [],
        )
        while not converged or not active.isEmpty():
            updated = checkpoint(estimator.concentrate(points, active))
            has_improved = col("gain").between(_MIN_IMPROVEMENT, math.inf)
            active, converged = updated.filter(has_improved), [
                *converged,
                updated.filter(~has_improved),
            ]
        rank = row_number().over(
            Window.partitionBy("group").orderBy(F.round("log_det", 9), "start")
        )
        best_models = (
            reduce(DataFrame.unionByName, converged)
            .withColumn("place", rank)
            .filter("place = 1")
            .drop("place")
        )
        models = estimator.reweight(points, best_models)
        models = materialize(
            models
            if pool is None
            else estimator.shrink(checkpoint(models), group_stats)
        )
    return estimator.measure(keyed, models).select(
        "row.*", sqrt("squared").alias("distance")
    )
