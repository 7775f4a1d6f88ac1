"""Jobs that rebuild groups of marts. Each returns one row per table: name, status (OK or FAILED) and row count."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit

from martloom.functions.rules import make_struct
from martloom.plans.loads.ad_library import COMPETITOR_ADS, DISCOVERED_ADS
from martloom.plans.loads.social import CREATIVE_CATALOG
from martloom.plans.market import marts as market
from martloom.plans.models import marts as models
from martloom.plans.search import marts as search
from martloom.plans.social import marts as social
from martloom.plans.web import marts as web
from martloom.plans.workspace import Mart, Workspace
from martloom.settings import Run

log = logging.getLogger(__name__)

COST_COLUMNS = ("spend_krw", "cost_krw", "cost_30d", "life_spend")
# Eight site marts share these three event scans, which are not written to the warehouse.
SHARED_SCANS = (web.TRAFFIC_FACTS, web.PROFILE_FACTS, web.VISITS_AND_PURCHASES)

# Each refresh is a sequence of steps. A mart depends only on marts from earlier steps.
NIGHTLY_STEPS = (
    [
        *SHARED_SCANS,
        web.CHANNEL_DEEP,
        web.FUNNEL_DROPOFF,
        web.ENGAGEMENT_TIERS,
        web.REFERRAL_CHANNELS,
    ],
    [
        web.MULTI_TOUCH_ATTRIBUTION,
        web.DAILY_KPI,
        web.COHORT_RETENTION,
        web.USER_RFM,
        web.NEW_VS_RETURNING,
        web.TIME_HEATMAP,
        web.SITE_DEMOGRAPHICS,
        web.INTEREST_AFFINITY,
        social.CHANNEL_WITH_SPEND,
        social.CREATIVE_PLACEMENT,
        search.SEARCH_PERFORMANCE,
        search.SEARCH_BRAND_SUMMARY,
        search.SEARCH_WEEKLY_INSIGHTS,
        search.SEARCH_DAILY_COMPARISON,
        search.SEARCH_CAMPAIGN_TYPE,
        search.KEYWORD_GRADES,
        search.KEYWORD_TREND,
    ],
)
CREATIVE_STEPS = (
    [
        CREATIVE_CATALOG,
        social.CREATIVE_PERFORMANCE,
        social.CREATIVE_DEMOGRAPHICS,
        social.CREATIVE_PLACEMENT,
        social.CREATIVE_REGION,
    ],
    [
        social.APPEAL_PERFORMANCE,
        social.CREATIVE_FATIGUE,
        web.LANDING_PERFORMANCE,
        market.IMAGE_DOWNLOAD_QUEUE,
    ],
)
MARKET_STEPS = (
    [COMPETITOR_ADS, DISCOVERED_ADS, market.MARKET_WINNERS],
    [market.COMPETITOR_WINNERS, market.APPEAL_GAP, market.LANDING_CAPTURE_QUEUE],
)
MODEL_STEPS = (
    [
        web.USER_RFM,
        models.REVENUE_ANOMALIES,
        models.USER_CLUSTERS,
        models.PURCHASE_PROPENSITY,
    ],
)


def get_cost_column(rows: DataFrame) -> Column:
    """Return per-row advertising cost from whichever ``COST_COLUMNS`` the table has, or null if it has none."""
    cost_columns = (name for name in COST_COLUMNS if name in rows.columns)
    return coalesce(*cost_columns, lit(None)).cast("double")


def build_status_struct(
    name: str, status: str, count: int | None = None, total: float | None = None
) -> Column:
    """Build the struct for one table's row in the refresh result."""
    metrics = {
        "row_count": lit(count).cast("long"),
        "total_cost": lit(total).cast("double"),
    }
    return make_struct(table_name=name, status=status, **metrics)


def try_write_table(
    name: str,
    write_fn: Callable[[], DataFrame],
    cost: Callable[[DataFrame], Column] = get_cost_column,
) -> Column:
    """Write a table and return a status struct for its stored rows. Failures are logged and reported, not raised."""
    try:
        stored_df = write_fn()
        row_count, total_cost = stored_df.agg(
            F.count("*"), F.sum(cost(stored_df))
        ).first()
    except Exception:
        log.exception("%s failed", name)
        return build_status_struct(name, "FAILED")
    log.info("%s: %d rows", name, row_count)
    return build_status_struct(name, "OK", row_count, total_cost)


def try_materialize_mart(ws: Workspace, mart: Mart) -> None:
    """Materialize a mart once for downstream reuse. On failure, each downstream table tries to compute it itself."""
    try:
        ws.shared(mart)
    except Exception:
        log.warning(
            "%s could not be derived in advance", mart.table.name, exc_info=True
        )


def rebuild_marts(ws: Workspace, steps: Sequence[Sequence[Mart]]) -> list[Column]:
    """Rebuild marts in step order. A failed mart is logged and keeps its previous version without blocking the others.

    If an upstream mart fails, its dependents recompute it in their own query plans, so they never read a stale version.
    """

    def build_mart(mart: Mart) -> Column | None:
        return (
            try_materialize_mart(ws, mart)
            if mart in SHARED_SCANS
            else try_write_table(mart.table.name, partial(ws.store, mart))
        )

    return [
        status
        for step in steps
        for status in ws.side_by_side(build_mart, step)
        if status is not None
    ]


def refresh_marts(ws: Workspace, steps: Sequence[Sequence[Mart]]) -> DataFrame:
    return ws.spark.tvf.inline(array(*rebuild_marts(ws, steps))).drop("total_cost")


def nightly_mart_refresh(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Rebuild the site, channel-spend and search-ad marts. Runs nightly."""
    return refresh_marts(Workspace(spark, input_dir, run), NIGHTLY_STEPS)


def creative_mart_refresh(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Load the creative catalog, then rebuild the ad, theme, fatigue, breakdown and landing page marts. Runs daily."""
    return refresh_marts(Workspace(spark, input_dir, run), CREATIVE_STEPS)


def market_mart_refresh(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Load, grade and tag third-party ads, compare themes and queue screenshots. Runs after each market scrape."""
    return refresh_marts(Workspace(spark, input_dir, run), MARKET_STEPS)


def model_mart_refresh(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Retrain the anomaly, clustering and propensity models and rebuild their marts and the RFM scores. Runs weekly."""
    return refresh_marts(Workspace(spark, input_dir, run), MODEL_STEPS)
