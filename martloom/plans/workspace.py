"""Job context that provides access to the input tables, the marts built so far and the warehouse."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martloom.functions.dates import DateRange
from martloom.operators.ingest.events import flatten_events
from martloom.operators.periods import Period
from martloom.settings import Run
from martloom.sources.files import HadoopFileSystem
from martloom.sources.lookups import (
    THEME_SETS,
    Dictionary,
    Rule,
    load_dictionary,
    load_rule_sets,
)
from martloom.sources.schemas import INPUT_TABLES
from martloom.sources.scratch import materialize, new_scratch_path
from martloom.sources.tables import (
    occurred_on_in_any_time_zone,
    read_table,
    is_reported_on,
    scan_events,
    table_path,
)
from martloom.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

MAX_CONCURRENT_TABLES = 6


@dataclass(frozen=True)
class Mart:
    """A derived table, defined by its storage layout and build function.

    With ``keep_if_empty``, an empty result is treated as a failed fetch and does not overwrite a stored version.
    ``condense`` compacts the rows without changing their meaning, which is only worthwhile if several plans reuse them.
    """

    table: Table
    build: Callable[["Workspace"], DataFrame]
    keep_if_empty: bool = False
    condense: Callable[[DataFrame], DataFrame] = lambda df: df


class Workspace:
    """Table access for a single run. Tracks the marts it has stored so that downstream marts can reuse them."""

    def __init__(self, spark: SparkSession, input_dir: str, run: Run) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.run = run
        self.run_date = run.run_date
        self._warehouse = (
            Warehouse(spark, run.output_dir, run.kept_versions)
            if run.output_dir
            else None
        )
        self._opening = Lock()
        self._ready: dict[Mart, DataFrame] = {}
        self._outdated: set[Mart] = set()

    @property
    def warehouse(self) -> Warehouse:
        """The output warehouse. Defaults to a lazily created scratch directory, so read-only reports need none."""
        with self._opening:
            self._warehouse = self._warehouse or Warehouse(
                self.spark, new_scratch_path(self.spark, "warehouse")
            )
        return self._warehouse

    def _is_stored(self, table: Table) -> bool:
        return self._warehouse is not None and self._warehouse.exists(table)

    def given(self, name: str) -> DataFrame:
        """Read a table directly from the input directory."""
        return read_table(self.spark, self.input_dir, name)

    def starting_rows(self, name: str) -> DataFrame:
        """Return the seed rows for a load: the input table, or an empty DataFrame if the shop has no history."""
        if HadoopFileSystem(self.spark).exists(table_path(self.input_dir, name)):
            return self.given(name)
        return self.spark.createDataFrame([], INPUT_TABLES[name])

    def current(self, name: str) -> DataFrame:
        """Read a load's target table from the warehouse, falling back to the input table if it is not stored yet."""
        table = Table(name)
        if not self._is_stored(table):
            return self.given(name)
        if self.warehouse.unfinished_rewrites(table):
            raise RuntimeError(
                f"a load of {name} has not finished; if it was stopped, run it again"
            )
        return self.warehouse.read(table).select(*INPUT_TABLES[name].names)

    @property
    def insights(self) -> DataFrame:
        """Social ad insights from the input table, with loaded reports merged in if ``use_loaded_insights`` is set."""
        return (
            self.current("ad_insights")
            if self.run.use_loaded_insights
            else self.given("ad_insights")
        )

    @cached_property
    def events(self) -> DataFrame:
        """Flattened events from all final shards."""
        return flatten_events(
            scan_events(self.spark, self.input_dir), self.run.time_zone
        )

    def events_on(self, date_range: DateRange) -> DataFrame:
        """Return the flattened events whose local date is in the range, regardless of which final shard holds them."""
        candidates_df = scan_events(self.spark, self.input_dir).filter(
            occurred_on_in_any_time_zone(date_range)
        )
        return flatten_events(candidates_df, self.run.time_zone).filter(
            date_range.holds("local_date")
        )

    def latest_event_day(self) -> date:
        """Return the latest local event date, or the run date if there is none. Tries recent days before a full scan."""
        for date_range in (DateRange.since(self.run_date, 2), DateRange()):
            if (
                latest_date := self.events_on(date_range)
                .agg(F.max("local_date"))
                .first()[0]
            ):
                return latest_date
        return self.run_date

    @cached_property
    def model_events(self) -> DataFrame:
        """Flattened events for model training. Includes provisional shards and leaves missing values null."""
        return flatten_events(
            self.given("web_events"), self.run.time_zone, missing=None
        )

    @cached_property
    def rules(self) -> defaultdict[str, list[Rule]]:
        """All rule sets except the selling themes."""
        non_theme_rules_df = self.given("lookup_rules").filter(
            ~col("rule_set").isin(*THEME_SETS)
        )
        return load_rule_sets(non_theme_rules_df, self.run.max_rules)

    def dictionary(self, rule_set: str) -> Dictionary:
        """Load a selling-theme rule set, with no limit on its size."""
        return load_dictionary(self.given("lookup_rules"), rule_set)

    def has(self, mart: Mart) -> bool:
        """Return whether a mart is already available, either from this run or as a reusable stored version."""
        reusable = self.run.use_stored_marts and mart not in self._outdated
        if mart not in self._ready and reusable and self._is_stored(mart.table):
            self._ready[mart] = self.warehouse.read(mart.table)
        return mart in self._ready

    def rows(self, mart: Mart) -> DataFrame:
        """Return a mart for use in another plan, reusing it if available and otherwise building it within that plan."""
        return self._ready[mart] if self.has(mart) else mart.build(self)

    def shared(self, mart: Mart) -> DataFrame:
        """Like ``rows``, but materialize the mart once for plans that read it several times."""
        if not self.has(mart):
            self._ready[mart] = materialize(mart.condense(mart.build(self)))
        return self._ready[mart]

    def provide(self, mart: Mart, df: DataFrame) -> None:
        """Register a DataFrame as the mart's contents for later plans in this run."""
        self._ready[mart] = df

    def reported_days(self, mart: Mart, date_range: DateRange) -> DataFrame:
        """Return a date range of a mart dated by the export's ``event_date``, built from only that range's events."""
        scoped = copy(self)
        events_df = scan_events(self.spark, self.input_dir).filter(
            is_reported_on(date_range)
        )
        scoped.events, scoped._ready = flatten_events(
            events_df, self.run.time_zone
        ), dict(self._ready)
        return scoped.rows(mart).filter(date_range.holds())

    def period_of(
        self, mart: Mart, period: Period, compared: bool = True
    ) -> tuple[DataFrame, Period]:
        """Return the mart rows needed to report on a period, computed once, and the period with its end date resolved.

        The mart must be dated as in ``reported_days``. Its data usually ends yesterday or today, so more days are
        computed only if it turns out to end earlier.
        """

        def get_required_range(end: date) -> DateRange:
            resolved = replace(period, end=end)
            return DateRange(
                (resolved.previous_days if compared else resolved.current_days).first,
                period.end,
            )

        yesterday = self.run_date - timedelta(1)
        if self.has(mart):
            return self.rows(mart), period.anchored(
                self.rows(mart), likely=DateRange(yesterday)
            )
        df = materialize(
            self.reported_days(mart, get_required_range(period.end or yesterday))
        )
        anchored_period = period.anchored(df)
        if period.end or anchored_period.end >= yesterday:
            return df, anchored_period
        return self.shared(mart), period.anchored(self.shared(mart))

    def store(self, mart: Mart) -> DataFrame:
        """Build a mart, overwrite its stored version and read it back. Downstream marts in this run use the result."""
        self._outdated.add(mart)
        df = mart.build(self)
        if mart.keep_if_empty and self._is_stored(mart.table) and df.isEmpty():
            log.warning("%s came out empty; keeping the stored table", mart.table.name)
            self._ready[mart] = self.warehouse.read(mart.table)
        else:
            self._ready[mart] = self.warehouse.replace(mart.table, df)
        return self._ready[mart]

    def side_by_side(self, func: Callable, items: Iterable) -> list:
        """Apply ``func`` to the items concurrently, so one table's small final stages do not leave the cluster idle."""
        with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(func), item)
                for item in items
            ]
        return [future.result() for future in futures]
