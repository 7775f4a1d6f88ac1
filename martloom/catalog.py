"""Registry of jobs by name, with reference SQL for most of them."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from martloom.plans.loads import ad_library, report_files, search, social
from martloom.plans.market import marts as market_marts
from martloom.plans.market import reports as market_reports
from martloom.plans.models import marts as model_marts
from martloom.plans.refresh import daily, dashboards, incremental, restatements, shards
from martloom.plans.refresh import marts as refreshes
from martloom.plans.search import marts as search_marts
from martloom.plans.search import reports as search_reports
from martloom.plans.social import marts as social_marts
from martloom.plans.social import reports as social_reports
from martloom.plans.web import marts as web_marts
from martloom.plans.web import reports as web_reports
from martloom.streaming import ads, sessions, site

Job = Callable[..., DataFrame]

AREAS = {
    "Entry points": (daily, refreshes, shards, incremental, dashboards, restatements),
    "Loads": (social, report_files, search, ad_library),
    "Streams": (site, sessions, ads),
    "Site": (web_marts, web_reports),
    "Social ads": (social_marts, social_reports),
    "Search ads": (search_marts, search_reports),
    "Market": (market_marts, market_reports),
    "Models": (model_marts,),
}


def _is_job(member: object) -> bool:
    parameters = (
        list(inspect.signature(member).parameters) if inspect.isfunction(member) else []
    )
    return parameters[:3] == ["spark", "input_dir", "run"]


def get_jobs(area: str | None = None) -> dict[str, Job]:
    """Return jobs by name for the given area, or for all areas by default."""
    modules = (
        AREAS[area]
        if area
        else [module for modules in AREAS.values() for module in modules]
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member)
    }


def load_sql_definitions() -> dict[str, str]:
    """Load self-contained DuckDB queries for the default run settings, keyed by result name.

    The files live in the ``sql`` directory next to each job. They are reference implementations written for clarity
    rather than scale, and the tests check job output against them. ``{{name}}`` inlines another file as a subquery.
    """
    templates = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)}}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
