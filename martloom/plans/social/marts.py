"""Social-ad marts. Each job rebuilds a mart, overwrites its table and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from martloom.operators.social import appeals, channels, delivery, fatigue
from martloom.plans.loads.social import CREATIVE_CATALOG
from martloom.plans.web.marts import CHANNEL_DEEP
from martloom.plans.workspace import Mart, Workspace
from martloom.settings import Run
from martloom.sources.warehouse import BY_DAY, Table

CHANNEL_WITH_SPEND = Mart(
    Table("channel_with_spend", BY_DAY),
    lambda ws: channels.channel_with_spend(
        ws.rows(CHANNEL_DEEP),
        ws.current("ad_spend"),
        ws.rules["campaign_map"],
        ws.run_date,
    ),
)
CREATIVE_PERFORMANCE = Mart(
    Table("creative_performance", BY_DAY),
    lambda ws: delivery.creative_performance(ws.insights, ws.events, ws.run_date),
)
CREATIVE_APPEAL_TAGS = Mart(
    Table("creative_appeal_tags"),
    lambda ws: appeals.tag_creative_appeals(
        ws.rows(CREATIVE_CATALOG), ws.dictionary("own_appeal")
    ),
)
APPEAL_PERFORMANCE = Mart(
    Table("appeal_performance", BY_DAY),
    lambda ws: appeals.appeal_performance(
        ws.rows(CREATIVE_PERFORMANCE), ws.rows(CREATIVE_APPEAL_TAGS)
    ),
)
CREATIVE_FATIGUE = Mart(
    Table("creative_fatigue"),
    lambda ws: fatigue.creative_fatigue(ws.rows(CREATIVE_PERFORMANCE), ws.run_date),
)
CREATIVE_DEMOGRAPHICS = Mart(
    Table("creative_demographics", BY_DAY),
    lambda ws: delivery.creative_demographics(ws.insights),
)
CREATIVE_PLACEMENT = Mart(
    Table("creative_placement", BY_DAY),
    lambda ws: delivery.creative_placement(ws.insights),
)
CREATIVE_REGION = Mart(
    Table("creative_region", BY_DAY), lambda ws: delivery.creative_region(ws.insights)
)


def channel_with_spend(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Join social-ad spend with site metrics per day and campaign to compute acquisition cost and ROAS."""
    return (
        Workspace(spark, input_dir, run).store(CHANNEL_WITH_SPEND).drop("ltv_cac_ratio")
    )


def creative_performance(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Join each ad's daily platform delivery metrics with its visitors' on-site activity."""
    return Workspace(spark, input_dir, run).store(CREATIVE_PERFORMANCE)


def appeal_performance(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute daily delivery metrics and ROAS per appeal (messaging theme in the shop's ad copy) and ad format."""
    return Workspace(spark, input_dir, run).store(APPEAL_PERFORMANCE)


def creative_fatigue(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute each ad's fatigue score, grade and remaining days. The stored mart also has the individual signals."""
    return (
        Workspace(spark, input_dir, run)
        .store(CREATIVE_FATIGUE)
        .select(*fatigue.HEADLINE_COLUMNS)
    )


def creative_demographics(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute each ad's daily delivery metrics and ROAS by age and gender."""
    return Workspace(spark, input_dir, run).store(CREATIVE_DEMOGRAPHICS)


def creative_placement(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute each ad's daily delivery metrics and ROAS by publisher and position."""
    return Workspace(spark, input_dir, run).store(CREATIVE_PLACEMENT)


def creative_region(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Compute each ad's daily delivery metrics and ROAS by region."""
    return Workspace(spark, input_dir, run).store(CREATIVE_REGION)
