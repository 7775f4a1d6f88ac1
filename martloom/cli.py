"""Run any job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from martloom.catalog import AREAS, Job, get_jobs
from martloom.functions.dates import DateRange
from martloom.operators.social.fatigue import FatigueSearch
from martloom.session import build_session
from martloom.settings import Run
from martloom.sources.warehouse import Table, Warehouse


class _FailureLogHandler(logging.Handler):
    """Detects failures that a refresh or export logs before continuing with the remaining tables."""

    failed = False

    def emit(self, record: logging.LogRecord) -> None:
        self.failed = True


def _format_job_list() -> str:
    lines = []
    for area in AREAS:
        lines += [
            "",
            f"{area}:",
            *(
                f"  {name:34}{job.__doc__.splitlines()[0]}"
                for name, job in get_jobs(area).items()
            ),
        ]
    return "\n".join(lines)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_job_arguments(job: Job, options: argparse.Namespace) -> dict:
    """Build job-specific keyword arguments from CLI overrides. Raises ValueError if the job does not support one."""
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    period = {
        "end": options.period_end,
        "days": options.period_days,
        "shift": options.period_shift,
    }
    if overrides := {
        name: value for name, value in period.items() if value is not None
    }:
        if "period" not in parameters:
            raise ValueError("it covers no period that can be chosen")
        job_kwargs["period"] = replace(parameters["period"].default, **overrides)

    if options.search is not None or options.where or options.sort_by:
        text = options.search or ""
        filters = dict(options.where or ())
        sort_kwargs = {"sort_by": options.sort_by} if options.sort_by else {}
        if "search" in parameters:
            job_kwargs["search"] = replace(
                parameters["search"].default, text=text, filters=filters, **sort_kwargs
            )
        elif "searches" in parameters and set(filters) <= {"fatigue_grade"}:
            job_kwargs["searches"] = {
                "search": FatigueSearch(
                    filters.get("fatigue_grade"), text, **sort_kwargs
                )
            }
        else:
            raise ValueError("it cannot be searched in this way")

    for name, value in options.set or ():
        if name not in parameters or parameters[name].annotation not in (int, float):
            raise ValueError(f"it has no setting {name}")
        job_kwargs[name] = parameters[name].annotation(value)
    return job_kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "martloom",
        description=__doc__,
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    iso_date = date.fromisoformat
    add("job", choices=get_jobs(), metavar="JOB", help="one of the jobs below")
    add("--input", required=True, help="folder of the input tables")
    add("--output", required=True, help="folder of the stored tables")
    add(
        "--run-date",
        required=True,
        type=iso_date,
        help="the day that counts as today, as yyyy-mm-dd",
    )
    add(
        "--from",
        dest="first",
        type=iso_date,
        help="first report date that a load accepts",
    )
    add("--to", dest="last", type=iso_date, help="last report date that a load accepts")
    add(
        "--time-zone",
        default=Run.time_zone,
        help="zone of the site marts' days and hours",
    )
    add(
        "--exchange-rate",
        type=float,
        default=Run.exchange_rate,
        help="won per unit of a foreign account currency",
    )
    add(
        "--use-stored-marts",
        action="store_true",
        help="read upstream marts from the output folder where they exist",
    )
    add(
        "--use-loaded-insights",
        action="store_true",
        help="read ad delivery as updated in the output folder",
    )
    add(
        "--max-rules",
        type=int,
        default=Run.max_rules,
        help="most rules other than those of selling themes",
    )
    add(
        "--model-partitions",
        type=int,
        default=Run.model_partitions,
        help="tasks that share the clustering of buyers",
    )
    add(
        "--kept-versions",
        type=int,
        default=Run.kept_versions,
        help="earlier versions of each table that stay stored",
    )
    add(
        "--period-end",
        type=iso_date,
        help="last day of a report's period, if not the latest one with data",
    )
    add("--period-days", type=int, help="length of a report's period")
    add(
        "--period-shift",
        type=int,
        help="how many days earlier the period to compare with lies",
    )
    add("--search", help="text that a search looks for")
    add(
        "--where",
        type=_parse_key_value,
        action="append",
        metavar="COLUMN=VALUE",
        help="a filter of a search; may be repeated",
    )
    add("--sort-by", help="column that orders the results of a search")
    add(
        "--set",
        type=_parse_key_value,
        action="append",
        metavar="NAME=NUMBER",
        help="a job's own setting, such as gap_minutes=45",
    )
    add("--landing", help="folder where files arrive, if not the input folder")
    add(
        "--files-per-batch",
        type=int,
        default=Run.files_per_batch,
        help="most files in one batch of a stream",
    )
    add(
        "--poll-seconds",
        type=int,
        help="keep a stream running and look for new files this often",
    )
    add(
        "--save",
        action="store_true",
        help="also store the result as reports/JOB in the output folder",
    )
    add(
        "--local-cores",
        type=int,
        help="run on this machine instead of the submitted cluster",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show the first rows of its result. Return exit status 1 if any table or extract failed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    job = get_jobs()[options.job]
    try:
        job_kwargs = _build_job_arguments(job, options)
    except ValueError as error:
        parser.error(f"{options.job}: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log = logging.getLogger("martloom")
    failure_handler = _FailureLogHandler(logging.ERROR)
    log.setLevel(logging.INFO)
    log.addHandler(failure_handler)
    run = Run(
        run_date=options.run_date,
        output_dir=options.output,
        kept_versions=options.kept_versions,
        time_zone=options.time_zone,
        load_range=DateRange(options.first, options.last),
        exchange_rate=options.exchange_rate,
        use_stored_marts=options.use_stored_marts,
        use_loaded_insights=options.use_loaded_insights,
        max_rules=options.max_rules,
        model_partitions=options.model_partitions,
        landing_dir=options.landing,
        files_per_batch=options.files_per_batch,
        poll_seconds=options.poll_seconds,
    )
    spark = build_session(f"martloom {options.job}", options.local_cores)
    result = job(spark, options.input, run, **job_kwargs)
    if options.save:
        result = Warehouse(spark, options.output, run.kept_versions).replace(
            Table(f"reports/{options.job}"), result
        )
    result.show(30, truncate=40)
    return int(failure_handler.failed)
