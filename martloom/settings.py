"""Per-run job configuration."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from martloom.functions.dates import DateRange

SHOP_TIME_ZONE = "Asia/Seoul"
KRW_PER_USD = 1350.0
RETAINED_VERSIONS = 2


@dataclass(frozen=True)
class Run:
    """Arguments shared by all jobs.

    Attributes:
        run_date: Logical date of the run. Jobs never read it from the system clock, so runs are reproducible.
        output_dir: Directory for stored tables. If unset, a job writes to its own new directory under
            ``spark.checkpoint.dir``.
        kept_versions: Number of previous versions of each overwritten table to retain in ``output_dir``.
        time_zone: Time zone for the dates and hours in the site marts.
        load_range: Report dates that a load accepts. Unbounded by default.
        exchange_rate: KRW per unit of a foreign ad account currency.
        use_stored_marts: Read upstream marts stored in ``output_dir`` by a previous run instead of rebuilding them.
        use_loaded_insights: Read ad insights from the updated table in ``output_dir``, if any, instead of the input.
        max_rules: Maximum number of rules, excluding selling themes. They become literals in the query plans;
            exceeding the limit raises an error.
        model_partitions: Number of partitions for buyer clustering; allow one per million buyers. It also seeds the fit.
        landing_dir: Landing directory for streams and file loads. Defaults to the input directory.
        files_per_batch: Maximum number of files per streaming micro-batch.
        poll_seconds: Interval at which a stream polls for new files. If unset, the stream stops once it has caught up.
    """

    run_date: date = date(2025, 7, 1)
    output_dir: str | None = None
    kept_versions: int = RETAINED_VERSIONS
    time_zone: str = SHOP_TIME_ZONE
    load_range: DateRange = DateRange()
    exchange_rate: float = KRW_PER_USD
    use_stored_marts: bool = False
    use_loaded_insights: bool = False
    max_rules: int = 10_000
    model_partitions: int = 8
    landing_dir: str | None = None
    files_per_batch: int = 1000
    poll_seconds: int | None = None

    @property
    def start_of_day(self) -> datetime:
        """Midnight UTC on the run date, used as the end time when computing the duration of active ads."""
        return datetime.combine(self.run_date, time.min, UTC)
