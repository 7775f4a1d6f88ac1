"""Ordered funnel analysis: steps reached per session, drop-off rates and day-over-day changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    col,
    collect_list,
    count_if,
    element_at,
    get,
    lag,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from martloom.functions.columns import alias_columns, fill_null, or_zero
from martloom.functions.ratios import percent, rounded, round_for_comparison
from martloom.functions.rules import (
    bucketize,
    first_match,
    make_struct,
    struct_if,
    explode_non_null,
)
from martloom.operators.web.sessions import is_event, aggregate_sessions

PURCHASE_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")
LOGIN_STEPS = ("login_prompt_view", "login_method_select")
WALLET_EVENT = "naverpay_start"
FUNNEL_KEY = ("funnel_type", "segment")


def first_event_time(event_name: str) -> Column:
    return F.min(when(is_event(event_name), col("event_time")))


def count_steps_reached(time_columns: Sequence[str]) -> Column:
    """Count consecutive steps completed from the start of the funnel, given one timestamp column per step.

    A step counts only if it occurred no earlier than the previous step.
    """
    reached = lit(True)
    previous = time_columns[0]
    depth_rules = []
    for step_number, current in enumerate(time_columns, 1):
        reached &= col(current) >= col(previous)
        depth_rules.append((reached, step_number))
        previous = current
    return first_match(reversed(depth_rules), 0)


def funnel_dropoff(
    events: DataFrame,
    purchase_steps: Sequence[str] = PURCHASE_STEPS,
    login_steps: Sequence[str] = LOGIN_STEPS,
) -> DataFrame:
    """Compute session counts and drop-off at each step of the purchase and login funnels, per local date.

    Step order is checked using each step's first event. The last two purchase steps are also broken down by payment
    method, omitting methods with no sessions at those steps.
    """
    first_event_times = {
        name: first_event_time(name)
        for name in (*purchase_steps, *login_steps, WALLET_EVENT)
    }
    sessions = aggregate_sessions(
        events.filter(is_event(*first_event_times)), ["local_date"], first_event_times
    )
    session_depths = sessions.select(
        *alias_columns(
            event_date="local_date",
            buying=count_steps_reached(purchase_steps),
            login=count_steps_reached(login_steps),
        ),
        col(WALLET_EVENT).isNotNull().alias("wallet"),
    )

    def build_funnel(
        funnel_type: str,
        segment: str,
        steps: Sequence[str],
        depth: Column,
        first_step: int = 1,
    ) -> Column:
        counts = array(
            *(
                count_if(depth >= step_number)
                for step_number in range(first_step, len(steps) + 1)
            )
        )
        should_include = counts[0] > 0 if first_step > 1 else lit(True)
        names = list(steps[first_step - 1 :])
        return struct_if(
            should_include,
            funnel_type=funnel_type,
            segment=segment,
            first=first_step,
            names=names,
            counts=counts,
        )

    purchase_depth = col("buying")
    used_wallet = col("wallet")
    payment_step = len(purchase_steps) - 1
    funnels = [
        build_funnel("main_funnel", "all", purchase_steps, purchase_depth),
        build_funnel("login_subfunnel", "all", login_steps, col("login")),
        build_funnel(
            "by_payment_method",
            "naverpay",
            purchase_steps,
            when(used_wallet, purchase_depth),
            payment_step,
        ),
        build_funnel(
            "by_payment_method",
            "general",
            purchase_steps,
            when(~used_wallet, purchase_depth),
            payment_step,
        ),
    ]
    daily = session_depths.groupBy("event_date").agg(explode_non_null(*funnels))
    previous_sessions = get("counts", col("index") - 1)
    return daily.select("*", posexplode("counts").alias("index", "sessions")).select(
        "event_date",
        *FUNNEL_KEY,
        *alias_columns(
            step_number=col("first") + col("index"), step_name=get("names", "index")
        ),
        "sessions",
        rounded(percent("sessions", get("counts", 0)), 2).alias("pct_of_step1"),
        rounded(
            percent(previous_sessions - col("sessions"), previous_sessions), 2
        ).alias("dropoff_from_prev_pct"),
    )


def diagnose_funnels(
    funnels: DataFrame,
    severe_threshold: float = 80,
    warning_threshold: float = 60,
    cvr_change_threshold: float = 0.3,
    dropoff_change_threshold: float = 5,
) -> DataFrame:
    """Summarize ``funnel_dropoff`` output per date and funnel.

    Reports the conversion rate, the step with the highest drop-off, and changes since the funnel's previous date.
    """
    sorted_steps = array_sort(
        collect_list(struct("step_number", "step_name", "sessions"))
    )
    steps = col("steps")

    def compute_dropoff(step: Column, index: Column) -> Column:
        previous_sessions = get(steps, index - 1)["sessions"]
        pct = percent(previous_sessions - step["sessions"], previous_sessions)
        return make_struct(pct=pct, earliness=-index, name=step["step_name"])

    daily = (
        funnels.groupBy("event_date", *FUNNEL_KEY)
        .agg(sorted_steps.alias("steps"))
        .withColumn(
            "cvr", percent(element_at(steps, -1)["sessions"], steps[0]["sessions"])
        )
        .withColumn("dropoffs", transform(steps, compute_dropoff))
        .withColumn(
            "worst",
            array_max(F.filter("dropoffs", lambda step: step["pct"].isNotNull())),
        )
    )
    funnel_window = Window.partitionBy(*FUNNEL_KEY).orderBy("event_date")
    previous_metrics = lag(struct("event_date", "cvr", "dropoffs")).over(funnel_window)

    def has_dropoff_changed(step: Column, index: Column) -> Column:
        return (
            round_for_comparison(
                F.abs(step["pct"] - get("before.dropoffs", index)["pct"])
            )
            >= dropoff_change_threshold
        )

    cvr_change = or_zero("cvr") - col("before.cvr")
    return daily.withColumn("before", previous_metrics).select(
        "event_date",
        *FUNNEL_KEY,
        *alias_columns(
            cvr_pct=or_zero("cvr"),
            worst_step="worst.name",
            worst_dropoff_pct="worst.pct",
            severity=bucketize(
                "worst.pct",
                {
                    "SEVERE": severe_threshold,
                    "WARNING": warning_threshold,
                    "OK": float("-inf"),
                },
            ),
            previous_date="before.event_date",
            cvr_change=cvr_change,
            cvr_moved=fill_null(
                round_for_comparison(F.abs(cvr_change)) >= cvr_change_threshold, False
            ),
            moved_steps=F.filter("dropoffs", has_dropoff_changed)["name"],
        ),
    )
