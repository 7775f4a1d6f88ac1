"""Multi-touch attribution without a pairwise join of purchases and visits.

Joining each purchase to the user's earlier visits is quadratic for a shared browser ID. Instead, each user's purchases
are bucketed into time blocks, normally one clock hour. Relative to a block, a visit (a touch) falls into one of three
cases:

* It *enters* the lookback window during the block, because it occurs in that block.
* It *leaves* the lookback window during the block, because it occurred exactly one lookback period earlier.
* It lies in between and applies to every purchase in the block. These touches are pre-aggregated across channels into
  one row per time *tile*: a day, or an hour on the two partially covered days. They enter before the block starts.

Running aggregates over a block's timeline give each purchase its touch count and its first and last touch. A second
pair of running sums allocates the purchase weights back to the touches. Each touch is read in at most two blocks.
If a user has too many events in an hour for one task, that user's blocks shrink to minutes or seconds.

Tile weights are summed per purchase date before being allocated to the tile's channels. The channels of a hot
browser ID are therefore expanded once per date, matching the output grain, rather than once per block.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from martloom.functions.columns import alias_columns, sum_columns
from martloom.functions.ratios import ratio, rounded
from martloom.functions.rules import make_struct
from martloom.operators.joins import HOT_GROUP_ROWS, join_lookup, broadcast_if_small
from martloom.operators.web.sessions import CHANNEL_KEY, USER_COLUMN, is_event
from martloom.sources.scratch import materialize

MODELS = (
    "first_touch_revenue",
    "last_touch_revenue",
    "linear_revenue",
    "position_based_revenue",
)
UNATTRIBUTED = "(unattributed)"
LOOKBACK_DAYS = 30

# All times are in microseconds.
_SECOND = 1_000_000
_MINUTE = 60 * _SECOND
_HOUR = 60 * _MINUTE
_DAY = 24 * _HOUR
_WEEK = 7 * _DAY
# Blocks are keyed by start time and local date, since midnight falls inside a clock hour in some time zones.
_BLOCK_KEY = (USER_COLUMN, "block", "event_date")
# A segment groups a user's blocks for one date and is keyed by its start time (``stretch``).
# A DST transition can give a date a second segment.
_SEGMENT_KEY = (USER_COLUMN, "stretch", "event_date")
_TILE_KEY = (USER_COLUMN, "span", "start")
# Tie-break order for equal timestamps, which makes both bounds of the lookback window inclusive.
_ENTER, _PURCHASE, _LEAVE = range(3)


def compute_multi_touch_attribution(
    events: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    endpoint_share: float = 0.4,
    keep_unattributed: bool = False,
    max_block_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Attribute USD revenue to the channels of the user's visits in the lookback window, by local purchase date.

    Computes first-touch, last-touch, linear and position-based attribution. The position-based model gives
    ``endpoint_share`` each to the first and last touch and splits the rest evenly across the middle touches.
    Purchases with no touch are dropped, or reported under the ``(unattributed)`` channel if ``keep_unattributed``
    is set. ``max_block_rows`` only affects partitioning.
    """
    if lookback_days < 1:
        raise ValueError("lookback_days must be at least 1")
    lookback_micros = lookback_days * _DAY
    user_events, spans = _with_block_spans(
        materialize(_aggregate_touches_and_purchases(events)), max_block_rows
    )
    block_columns = alias_columns(
        block=_truncate_time("at", col("block_span")), kind=lit(_PURCHASE)
    )
    purchases = (
        user_events.filter("is_purchase")
        .drop("is_purchase", "channel")
        .select("*", *block_columns)
    )
    blocks = _build_purchase_blocks(purchases)
    visits = user_events.filter(~col("is_purchase")).select(
        USER_COLUMN, "at", "channel", "copies", "block_span"
    )
    touches = materialize(
        _filter_visits_in_lookback(visits, purchases, lookback_micros)
    )
    tiled_touches = _assign_tiles(touches, spans)
    timeline = (
        _get_boundary_touches(touches, blocks, lookback_micros)
        .unionByName(
            _get_inner_tiles(tiled_touches, blocks, lookback_micros, spans),
            allowMissingColumns=True,
        )
        .unionByName(purchases, allowMissingColumns=True)
    )
    weighted = materialize(
        _compute_weights(_with_touches_per_purchase(timeline), endpoint_share)
    )
    credits = _compute_direct_credits(weighted, keep_unattributed).unionByName(
        _compute_tile_credits(weighted, tiled_touches)
    )

    # Touches within a segment cover its last purchases and earlier touches cover its first.
    # The two sets can overlap, so cap their sum at the segment's purchase count.
    conversions_touched = least(
        F.max("stretch_purchases"), F.max("reach_entering") + F.max("reach_leaving")
    )
    return (
        credits.groupBy(*_SEGMENT_KEY, "channel")
        .agg(
            (conversions_touched + F.sum("untouched")).alias("touched"),
            *sum_columns(*MODELS),
        )
        .select("*", "channel.*")
        .groupBy("event_date", *CHANNEL_KEY)
        .agg(
            *alias_columns(
                conversions_touched=F.sum("touched"),
                **{model: rounded(F.sum(model), 2) for model in MODELS},
            )
        )
    )


def max_lookback_dates(lookback_days: int = LOOKBACK_DAYS) -> int:
    """Return the maximum local date difference between a touch and its purchase. A short DST day adds one."""
    return lookback_days + 1


def find_days_to_reattribute(
    events: DataFrame, new_events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each ``event_date`` whose attribution may have changed after ``new_events`` were added to ``events``.

    These are the dates of new purchases, and of purchases whose user has a new visit in the lookback window. Both
    sides are first reduced to one row per user and day, so a shared browser ID costs no more than any daily visitor.
    """
    purchase_dates = (
        events.filter(_is_attributable_purchase())
        .select(USER_COLUMN, *alias_columns(event_date="local_date"))
        .distinct()
    )
    max_days_ahead = when(
        is_event("session_start"), max_lookback_dates(lookback_days)
    ).when(_is_attributable_purchase(), 0)
    changes = new_events.groupBy(
        *alias_columns(buyer=USER_COLUMN, since="local_date")
    ).agg(F.max(max_days_ahead).alias("reach"))
    is_affected = (col(USER_COLUMN) == col("buyer")) & datediff(
        "event_date", "since"
    ).between(0, col("reach"))
    return (
        purchase_dates.join(changes, is_affected, "left_semi")
        .select("event_date")
        .distinct()
    )


def _is_attributable_purchase() -> Column:
    return is_event("purchase") & col("revenue_usd").isNotNull()


def _truncate_time(time_column: str, span: Column | int) -> Column:
    """Truncate a time to the start of its day, hour or other ``span``."""
    return col(time_column) - pmod(time_column, lit(span))


def _aggregate_touches_and_purchases(events: DataFrame) -> DataFrame:
    """Aggregate the touches and purchases of known users, counting duplicates in ``copies`` before any shuffle."""
    is_touch_or_purchase = is_event("session_start") | _is_attributable_purchase()
    event_keys = alias_columns(
        is_purchase=is_event("purchase"),
        event_date="local_date",
        at=unix_micros("event_time"),
    )
    return (
        events.filter(is_touch_or_purchase & col(USER_COLUMN).isNotNull())
        .groupBy(USER_COLUMN, *event_keys, *CHANNEL_KEY)
        .agg(
            *alias_columns(
                channel=struct(*CHANNEL_KEY),
                copies=count("*"),
                revenue=F.sum("revenue_usd"),
            )
        )
        .drop(*CHANNEL_KEY)
    )


def _with_block_spans(
    user_events: DataFrame, max_block_rows: int
) -> tuple[DataFrame, list[int]]:
    """Return the events with each user's ``block_span``, and all spans in use, each a divisor of the previous one."""
    spans = [_DAY, _HOUR]
    events_with_span = user_events.withColumn("block_span", lit(_HOUR))
    for finer_span in (_MINUTE, _SECOND):
        oversized_blocks = (
            user_events.groupBy(USER_COLUMN, _truncate_time("at", spans[-1]))
            .count()
            .filter(col("count") > max_block_rows)
        )
        if oversized_blocks.isEmpty():
            break
        spans.append(finer_span)
        hot_users = broadcast_if_small(
            oversized_blocks.select(
                USER_COLUMN, lit(finer_span).alias("shorter")
            ).distinct()
        )
        events_with_span = events_with_span.join(
            hot_users, USER_COLUMN, "left"
        ).withColumn("block_span", coalesce("shorter", "block_span"))
        events_with_span = events_with_span.drop("shorter")
    return events_with_span, spans


def _build_purchase_blocks(purchases: DataFrame) -> DataFrame:
    """Return each block that has purchases, with its segment and the segment's purchase counts before and after it.

    A segment spans at most 24 hours, so no touch can both enter and leave the lookback window within it.
    """
    first_block = F.min("block").over(Window.partitionBy(USER_COLUMN, "event_date"))
    segment_window = Window.partitionBy(*_SEGMENT_KEY)
    total, running_total = (
        F.sum("copies").over(window)
        for window in (segment_window, segment_window.orderBy("block"))
    )
    counts = alias_columns(
        stretch_purchases=total,
        purchases_before=running_total - col("copies"),
        purchases_after=total - running_total,
    )
    return (
        purchases.groupBy(*_BLOCK_KEY, "block_span")
        .agg(*sum_columns("copies"))
        .withColumn("stretch", col("block") - (col("block") - first_block) % _DAY)
        .select(*_BLOCK_KEY, "block_span", "stretch", *counts)
    )


def _filter_visits_in_lookback(
    visits: DataFrame, purchases: DataFrame, lookback_micros: int
) -> DataFrame:
    """Keep visits in weeks that overlap one of the user's lookback windows. Most visitors never buy, so few remain."""
    weeks = explode(
        sequence(
            _truncate_time("opens", _WEEK), _truncate_time("block", _WEEK), lit(_WEEK)
        )
    )
    lookback_weeks = (
        purchases.withColumn("opens", col("block") - lookback_micros)
        .select(USER_COLUMN, weeks.alias("week"))
        .distinct()
    )
    return join_lookup(
        visits.withColumn("week", _truncate_time("at", _WEEK)),
        lookback_weeks,
        [USER_COLUMN, "week"],
        "left_semi",
    ).drop("week")


def _get_boundary_touches(
    touches: DataFrame, blocks: DataFrame, lookback_micros: int
) -> DataFrame:
    """Assign each touch to the purchase blocks, if any, where it enters and leaves the lookback window."""
    boundaries = array(
        make_struct(at=col("at"), kind=_ENTER),
        make_struct(at=col("at") + lookback_micros, kind=_LEAVE),
    )
    boundary_events = touches.select(
        USER_COLUMN, "channel", "copies", "block_span", inline(boundaries)
    )
    bucketed = boundary_events.withColumn(
        "block", _truncate_time("at", col("block_span"))
    ).drop("block_span")
    return bucketed.join(blocks, [USER_COLUMN, "block"])


def _assign_tiles(touches: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Assign each touch to one tile per granularity, from a day down to its user's block span.

    Blocks join to tiles on ``anchor``: a day tile's own start, or the start of the parent span for finer tiles.
    """
    span_pairs = [(_DAY, _DAY), *pairwise(spans)]
    tiles = [
        make_struct(
            span=span,
            start=_truncate_time("at", span),
            anchor=_truncate_time("at", parent_span),
        )
        for parent_span, span in span_pairs
    ]
    return touches.select("*", inline(array(*tiles))).filter("span >= block_span")


def _get_inner_tiles(
    tiled_touches: DataFrame,
    blocks: DataFrame,
    lookback_micros: int,
    spans: Sequence[int],
) -> DataFrame:
    """Return, for each block, the tiles that lie entirely within the lookback window of all its purchases.

    The interval is covered by full days, then by hours on the two boundary days, and so on for finer spans. A tile
    stores only its touch count and its ``earliest`` and ``latest`` touch.
    """
    span_pairs = list(pairwise(spans))
    touch = struct("at", "channel")
    tile_totals = tiled_touches.groupBy(*_TILE_KEY, "anchor").agg(
        *sum_columns("copies"),
        *alias_columns(earliest=F.min(touch), latest=F.max(touch)),
    )
    lookups = [
        make_struct(span=_DAY, outer=_DAY, back=offset)
        for offset in range(_DAY, lookback_micros, _DAY)
    ]
    lookups += [
        make_struct(span=span, outer=parent_span, back=offset)
        for parent_span, span in span_pairs
        for offset in (0, lookback_micros)
    ]
    return (
        blocks.select("*", inline(array(*lookups)))
        .filter("span >= block_span")
        .withColumn("anchor", _truncate_time("block", col("outer")) - col("back"))
        .join(tile_totals, [USER_COLUMN, "span", "anchor"])
        .filter(
            (_truncate_time("block", col("span")) - col("start")).between(
                1, lookback_micros - 1
            )
        )
        .select(*blocks.columns, "span", "start", "copies", "earliest", "latest")
        .withColumns({"at": col("start"), "kind": lit(_ENTER)})
    )


def _running_windows() -> tuple[WindowSpec, WindowSpec]:
    """Return windows over a block's preceding and following rows, both including the current row.

    The second reverses the sort order because Spark computes running sums in linear time only for growing frames.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return block_window.orderBy("at", "kind"), block_window.orderBy(
        desc("at"), desc("kind")
    )


def _when_kind(kind: int, value: Column) -> Column:
    return when(col("kind") == kind, value)


def _with_touches_per_purchase(timeline: DataFrame) -> DataFrame:
    """Add each purchase's touch count and first and last channel, from touches that enter before or leave after it."""

    def summarize_touches(kind: int, window: WindowSpec) -> Column:
        touch = struct("at", "channel")
        return make_struct(
            count=coalesce(F.sum(_when_kind(kind, col("copies"))).over(window), lit(0)),
            first=F.min(_when_kind(kind, coalesce("earliest", touch))).over(window)[
                "channel"
            ],
            last=F.max(_when_kind(kind, coalesce("latest", touch))).over(window)[
                "channel"
            ],
        )

    preceding_window, following_window = _running_windows()
    return (
        timeline.withColumn("newer", summarize_touches(_ENTER, preceding_window))
        .withColumn("older", summarize_touches(_LEAVE, following_window))
        .withColumns(
            {
                "touches": col("older.count") + col("newer.count"),
                "first": coalesce("older.first", "newer.first"),
                "last": coalesce("newer.last", "older.last"),
            }
        )
    )


def _compute_weights(timeline: DataFrame, endpoint_share: float) -> DataFrame:
    """Compute the attribution weights for each timeline row.

    Each touch or tile accumulates, in ``reached``, the linear and middle weights of the block's purchases it applies
    to. Each purchase's ``top_up`` then raises its first and last touch from the middle weight to the endpoint weight.
    """
    revenue = col("revenue")
    touch_count = col("touches")
    middle_weight = when(
        touch_count > 2, ratio(revenue * (1 - 2 * endpoint_share), touch_count - 2)
    ).otherwise(0.0)
    endpoint_adjustment = (
        revenue * when(touch_count > 2, endpoint_share).otherwise(0.5) - middle_weight
    )

    def sum_weights(window: WindowSpec) -> Column:
        weights = {
            "purchases": col("copies"),
            "linear": ratio(revenue, touch_count),
            "middle": middle_weight,
        }
        return make_struct(
            **{
                name: F.sum(_when_kind(_PURCHASE, weight)).over(window)
                for name, weight in weights.items()
            }
        )

    preceding_window, following_window = _running_windows()
    weighted = timeline.withColumn("later", sum_weights(following_window)).withColumn(
        "earlier", sum_weights(preceding_window)
    )
    touch_weights = _when_kind(_ENTER, col("later")).when(
        col("kind") == _LEAVE, col("earlier")
    )
    position_columns = (
        *_SEGMENT_KEY,
        "stretch_purchases",
        "purchases_before",
        "purchases_after",
        "span",
        "start",
    )
    purchase_columns = {
        name: _when_kind(_PURCHASE, col(name))
        for name in ("revenue", "touches", "first", "last")
    }
    return weighted.select(
        *position_columns,
        "kind",
        "channel",
        "copies",
        *alias_columns(
            purchase_columns, top_up=endpoint_adjustment, reached=touch_weights
        ),
    )


def _credit_struct(channel: Column, **amounts: Column) -> Column:
    defaults = dict.fromkeys(MODELS, 0.0) | dict.fromkeys(
        ("reach_entering", "reach_leaving", "untouched"), 0
    )
    return make_struct(channel=channel, **(defaults | amounts))


def _touch_credit(**purchase_counts: Column) -> Column:
    linear_credit, middle_credit = (
        col("copies") * col("reached")[weight] for weight in ("linear", "middle")
    )
    return _credit_struct(
        col("channel"),
        linear_revenue=linear_credit,
        position_based_revenue=middle_credit,
        **purchase_counts,
    )


def _compute_direct_credits(weighted: DataFrame, keep_unattributed: bool) -> DataFrame:
    """Compute channel credits for entering and leaving touches, and for each purchase's first and last touch."""
    revenue, endpoint_adjustment, touch_count, kind, purchase_count = map(
        col, ("revenue", "top_up", "touches", "kind", "reached.purchases")
    )
    candidates = [
        when(
            (kind == _ENTER) & (purchase_count > 0),
            _touch_credit(reach_entering=purchase_count + col("purchases_after")),
        ),
        when(
            (kind == _LEAVE) & (purchase_count > 0),
            _touch_credit(reach_leaving=purchase_count + col("purchases_before")),
        ),
        when(
            touch_count > 0,
            _credit_struct(
                col("first"),
                first_touch_revenue=revenue,
                position_based_revenue=endpoint_adjustment,
            ),
        ),
        when(
            touch_count > 0,
            _credit_struct(
                col("last"),
                last_touch_revenue=revenue,
                position_based_revenue=endpoint_adjustment,
            ),
        ),
    ]
    if keep_unattributed:
        unattributed_channel = make_struct(**dict.fromkeys(CHANNEL_KEY, UNATTRIBUTED))
        full_credit = dict.fromkeys(MODELS, revenue)
        candidates.append(
            when(
                touch_count == 0,
                _credit_struct(
                    unattributed_channel, untouched=col("copies"), **full_credit
                ),
            )
        )
    credits = weighted.filter(isnull("span")).select(
        *_SEGMENT_KEY, "stretch_purchases", inline(array(*candidates))
    )
    return credits.dropna(subset="channel")


def _compute_tile_credits(weighted: DataFrame, tiled_touches: DataFrame) -> DataFrame:
    """Compute channel credits for each tile from its weights summed over all blocks in a segment."""
    aggregated_weights = make_struct(
        linear=F.sum("reached.linear"),
        middle=F.sum("reached.middle"),
        from_first_block=F.max(col("reached.purchases") + col("purchases_after")),
        to_last_block=F.max(col("reached.purchases") + col("purchases_before")),
    )
    tiles = weighted.filter(isnotnull("span"))
    tile_weights = tiles.groupBy(
        *_SEGMENT_KEY, "stretch_purchases", "span", "start"
    ).agg(aggregated_weights.alias("reached"))
    tile_channels = tiled_touches.groupBy(*_TILE_KEY, "channel").agg(
        *sum_columns("copies"), *alias_columns(earliest=F.min("at"), latest=F.max("at"))
    )
    credit = _touch_credit(
        reach_entering=when(
            col("latest") >= col("stretch"), col("reached.from_first_block")
        ).otherwise(0),
        reach_leaving=when(
            col("earliest") < col("stretch"), col("reached.to_last_block")
        ).otherwise(0),
    )
    credits = tile_channels.join(tile_weights, list(_TILE_KEY)).withColumn(
        "credit", credit
    )
    return credits.select(*_SEGMENT_KEY, "stretch_purchases", "credit.*")
