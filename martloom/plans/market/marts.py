"""Market marts. Each job rebuilds one mart, overwrites its table and returns the stored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from martloom.operators.market import queues, winners
from martloom.plans.loads.ad_library import COMPETITOR_ADS
from martloom.plans.loads.social import CREATIVE_CATALOG
from martloom.plans.social.marts import CREATIVE_APPEAL_TAGS
from martloom.plans.workspace import Mart, Workspace
from martloom.settings import Run
from martloom.sources.warehouse import Table


def _build_market_winners(ws: Workspace) -> DataFrame:
    graded_df = winners.build_market_winners(
        ws.given("market_ads"), ws.dictionary("market_appeal")
    )
    return graded_df.withColumn("analyzed_at", current_timestamp())


COMPETITOR_WINNERS = Mart(
    Table("competitor_winners"),
    lambda ws: winners.competitor_winners(
        ws.rows(COMPETITOR_ADS), ws.dictionary("competitor_appeal")
    ),
)
MARKET_WINNERS = Mart(Table("market_winners"), _build_market_winners)
APPEAL_GAP = Mart(
    Table("appeal_gap"),
    lambda ws: winners.appeal_gap(
        ws.rows(CREATIVE_APPEAL_TAGS), ws.insights, ws.rows(MARKET_WINNERS), ws.run_date
    ),
)
LANDING_CAPTURE_QUEUE = Mart(
    Table("landing_capture_queue"),
    lambda ws: queues.build_landing_capture_queue(
        ws.rows(MARKET_WINNERS), ws.given("stored_files")
    ),
)
IMAGE_DOWNLOAD_QUEUE = Mart(
    Table("image_download_queue"),
    lambda ws: queues.image_download_queue(
        ws.rows(CREATIVE_CATALOG), ws.given("stored_files")
    ),
)


def competitor_winners(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Grade tracked competitors' ads by run duration and tag them with appeal themes."""
    return (
        Workspace(spark, input_dir, run)
        .store(COMPETITOR_WINNERS)
        .drop(*winners.COMPETITOR_DETAILS)
    )


def market_winners(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Grade scraped market ads by run duration and tag them with appeal themes and platform strategy."""
    return (
        Workspace(spark, input_dir, run)
        .store(MARKET_WINNERS)
        .drop("analyzed_at", *winners.MARKET_DETAILS)
    )
