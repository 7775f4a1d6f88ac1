r"""Chat formatting with round-trip validation against the template grammar.

    conversation = turn*
    turn         = "<|im_start|>" role "\n" text "<|im_end|>" "\n"

``<|`` starts a special token, so it cannot appear unescaped in a role or text. In content, ``<|``, ``<\|``, ``<\\|``
and so on are escaped with one extra backslash, and a newline in a role is encoded as ``<|newline|>``. All other
content is unchanged.
"""

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    forall,
    format_string,
    instr,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    timestamp_micros,
    transform,
    when,
    xxhash64,
)

from martloom.operators.joins import with_group_aggregates
from martloom.operators.ranking import with_position
from martloom.operators.timelines import as_of_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
NEWLINE = "<|newline|>"


def escape(content: Column) -> Column:
    return regexp_replace(content, r"<(\\*\|)", r"<\\$1")


def unescape(content: Column) -> Column:
    return regexp_replace(content, r"<\\(\\*\|)", "<$1")


def parse(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of unescaped (role, text) structs, or null if it is malformed."""

    def split_turn(turn: Column) -> Column:
        header_end = instr(turn, "\n")
        length = F.length(turn) - header_end - len(TURN_END)
        fields = struct(
            substring_index(turn, "\n", 1).alias("role"),
            turn.substr(header_end + 1, length).alias("text"),
        )
        return when(turn.endswith(TURN_END) & (length >= 0), fields)

    def decode_turn(turn: Column) -> Column:
        role = replace(turn["role"], lit(NEWLINE), lit("\n"))
        text = turn["text"]
        fields = struct(unescape(role).alias("role"), unescape(text).alias("text"))
        return when(~role.contains("<|") & ~text.contains("<|"), fields)

    def validate_turns(turns: Column) -> Column:
        has_valid_start = (formatted == "") | formatted.startswith(TURN_START)
        return when(
            has_valid_start & forall(turns, lambda turn: turn.isNotNull()), turns
        )

    raw_turns = F.filter(
        split(formatted, re.escape(TURN_START)), lambda _, index: index > 0
    )
    # Transforming a single-element array binds the turns to a lambda variable, so they are computed only once.
    return transform(
        array(transform(transform(raw_turns, split_turn), decode_turn)), validate_turns
    )[0]


def _render_turns(turns: DataFrame) -> DataFrame:
    """Add ``rendered``. Each turn starts verbatim; its text, then its role, is escaped if it fails to round-trip."""
    role = col("shown_role")
    text = col("shown_text")
    is_valid = col("settled")
    rendered = concat(lit(TURN_START), role, lit("\n"), text, lit(TURN_END))
    round_trips = parse(rendered).eqNullSafe(array(struct("role", "text")))
    escape_steps = {
        "shown_text": escape(text),
        "shown_role": replace(escape(role), lit("\n"), lit(NEWLINE)),
    }

    turns = turns.withColumns(
        {"shown_role": col("role"), "shown_text": col("text"), "settled": lit(False)}
    )
    for col_name, escaped in escape_steps.items():
        turns = turns.withColumn("settled", is_valid | round_trips)
        turns = turns.withColumn(
            col_name, when(is_valid, col(col_name)).otherwise(escaped)
        )
    return turns.withColumn("rendered", rendered)


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``. User turns are bucketed by position in the chat; other turns take the latest user turn's part."""
    indexed, _ = with_position(
        turns.withColumn("chat", struct("conv_id")), ["chat", *_turn_order()]
    )
    ranked = with_group_aggregates(
        indexed.drop("text"), ["chat"], [F.min("position").alias("first")]
    )
    part = expr(f"(position - first) div {turns_per_part:d}").alias("part")
    user_turns = ranked.filter(col("role") == "user").select(
        "chat", col("position").alias("asked"), part
    )
    # Convert positions to timestamps for the as-of join, with 10,000 turns per bucket.
    timestamps = map(timestamp_micros, ("position", "asked"))
    joined = as_of_join(
        indexed,
        user_turns,
        ["chat"],
        *timestamps,
        bucket=timedelta(microseconds=10_000),
    )
    return joined.select(*turns.columns, coalesce("part", lit(0)).alias("part"))


def format_chats(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training texts.

    Returns ``conv_id``, ``formatted``, ``n_escaped`` (the number of escaped turns) and ``loss_spans``: the zero-based
    ``start`` and ``length``, in UTF-8 bytes of ``formatted``, of each text whose role is in ``trained_roles``. Every
    result is parsed again and compared with its source, and the job fails on any mismatch.

    By default, each conversation produces one row regardless of length. With ``turns_per_part``, it is split into rows
    with an ascending ``part`` column that concatenate to the full text. A new part starts at the first user turn after
    each multiple of ``turns_per_part`` turns, so a response is never separated from its prompt.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last, in a null part), then role, then
    text, and duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation. Runtime is linear in
    text length. Other columns are ignored, and empty input yields empty output.
    """
    filled_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    turns = turns.select("conv_id", "turn", *filled_cols)
    keys = ["conv_id"]
    if turns_per_part:
        turns = _with_parts(turns, turns_per_part)
        keys = ["conv_id", "part"]
    # Repartition before rendering to avoid shuffling both the raw and the rendered text.
    rendered = _render_turns(turns.repartition(*keys))

    window = Window.partitionBy(*keys).orderBy(*_turn_order())
    end_offset = F.sum(octet_length("rendered")).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    length = octet_length("shown_text")
    span = struct(
        (col("end") - len(TURN_END) - length).cast("int").alias("start"),
        length.alias("length"),
    )
    loss_span = when(col("role").isin(*trained_roles), span).alias("span")
    entry = struct(
        "end", "rendered", loss_span, xxhash64("role", "text").alias("source_hash")
    )
    is_escaped = (col("shown_role") != col("role")) | (col("shown_text") != col("text"))
    chats = (
        rendered.withColumn("end", end_offset)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            count_if(is_escaped).alias("n_escaped"),
        )
        .withColumn("formatted", array_join("entries.rendered", ""))
    )

    parsed_hashes = transform(
        parse(col("formatted")), lambda turn: xxhash64(turn["role"], turn["text"])
    )
    mismatch_error = raise_error(
        format_string("conversation %s does not read back as it was written", "conv_id")
    )
    verified = when(
        parsed_hashes == col("entries.source_hash"), col("formatted")
    ).otherwise(mismatch_error)
    spans = array_compact("entries.span").alias("loss_spans")
    return chats.select(*keys, verified.alias("formatted"), "n_escaped", spans)


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: unescape(
                data.substr(span["start"] + 1, span["length"]).cast("string")
            ),
        )

    return transform(array(formatted.cast("binary")), extract_spans)[0]
