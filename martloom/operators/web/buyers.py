"""Buyer lifetime value and recency, frequency and monetary (RFM) scores, from 1 (best) to 5 (worst)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    least,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from martloom.functions.columns import alias_columns
from martloom.functions.ratios import rounded
from martloom.functions.rules import first_match
from martloom.operators.joins import as_scalar_subquery
from martloom.operators.ranking import ntile_from_position, with_position
from martloom.operators.web.sessions import USER_COLUMN, is_event
from martloom.sources.scratch import materialize

QUINTILES = 5


def _rfm_sort_keys() -> dict[str, Column]:
    """Return the sort key for each RFM score. Ascending order puts the best buyer first."""
    return {
        "r_score": col("recency_days").cast("double"),
        "f_score": -col("frequency").cast("double"),
        "m_score": -col("monetary_ltv"),
    }


def _total_score() -> Column:
    return col("r_score") + col("f_score") + col("m_score")


def aggregate_buyer_metrics(events: DataFrame) -> DataFrame:
    """Aggregate first and last purchase dates, purchase count and USD revenue per buyer.

    Recency is relative to the latest purchase date across all buyers.
    """
    buyers = materialize(
        events.filter(is_event("purchase") & col("revenue_usd").isNotNull())
        .groupBy(USER_COLUMN)
        .agg(
            F.min("local_date").alias("first_purchase_date"),
            F.max("local_date").alias("last_purchase_date"),
            count("*").alias("frequency"),
            rounded(F.sum("revenue_usd"), 2).alias("monetary_ltv"),
            rounded(avg("revenue_usd"), 2).alias("avg_order_value"),
        )
    )
    max_purchase_date = buyers.agg(F.max("last_purchase_date")).scalar()
    return buyers.select(
        *(USER_COLUMN, "first_purchase_date", "last_purchase_date"),
        datediff(max_purchase_date, "last_purchase_date").alias("recency_days"),
        *("frequency", "monetary_ltv", "avg_order_value"),
    )


def user_rfm(buyers: DataFrame, mark_at_risk: bool = False) -> DataFrame:
    """Add exact RFM quintiles and a segment to ``aggregate_buyer_metrics`` output, breaking ties by user id.

    The three sort keys are exploded into rows and ranked in one distributed sort, because ``ntile`` would sort all
    buyers in a single task three times. With ``mark_at_risk``, loyal customers with no recent purchase are labelled
    "At Risk".
    """
    sort_keys = _rfm_sort_keys()
    exploded = buyers.select(
        "*", posexplode(array(*sort_keys.values())).alias("order", "value")
    )
    ranked, exploded_count = with_position(exploded, ["order", "value", USER_COLUMN])
    buyer_count = exploded_count // len(sort_keys)
    score = ntile_from_position(
        col("position") - col("order").cast("long") * buyer_count,
        buyer_count,
        QUINTILES,
    )
    scores = {
        name: F.max(when(col("order") == index, col("score")))
        for index, name in enumerate(sort_keys)
    }
    scored = (
        ranked.withColumn("score", score)
        .groupBy(*buyers.columns)
        .agg(*alias_columns(scores))
    )

    r, f, m = map(col, sort_keys)
    is_high_value = (f <= 2) & (m <= 2)
    segment_rules = [
        (is_high_value & (r <= 2), "Champions"),
        (is_high_value & (r >= 4) & mark_at_risk, "At Risk"),
        (is_high_value, "Loyal Customers"),
        ((r <= 2) & (col("frequency") == 1), "New Customer"),
        (least(r, f, m) >= 4, "Lost"),
    ]
    return scored.withColumns(
        {
            "rfm_total_score": _total_score(),
            "rfm_segment": first_match(segment_rules, "Regular"),
        }
    )


def approx_rfm_scores(buyers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Score ``aggregate_buyer_metrics`` output against approximate quintile boundaries.

    The relative rank error of each boundary is at most ``1 / accuracy``. Buyers are neither sorted nor shuffled, and
    equal values always get equal scores.
    """
    sort_keys = _rfm_sort_keys()
    percentiles = [i / QUINTILES for i in range(1, QUINTILES)]
    boundaries = buyers.agg(
        *alias_columns(
            {
                name: percentile_approx(key, percentiles, accuracy)
                for name, key in sort_keys.items()
            }
        )
    )

    def compute_score(name: str) -> Column:
        exceeded_flags = (
            (sort_keys[name] > col("limits")[name][index]).cast("int")
            for index in range(len(percentiles))
        )
        return sum(exceeded_flags, lit(1))

    return (
        buyers.withColumn("limits", as_scalar_subquery(boundaries))
        .select(
            USER_COLUMN,
            "recency_days",
            "frequency",
            "monetary_ltv",
            *alias_columns({name: compute_score(name) for name in sort_keys}),
        )
        .withColumn("rfm_total_score", _total_score())
    )
