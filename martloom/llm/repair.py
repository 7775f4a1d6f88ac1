"""Repair conversations with the minimum-cost edits that make roles alternate and remove faulty turns.

Spark sorts the turns, detects faults and encodes each conversation as one symbol per turn. Only the symbols are sent to
Python, where ``edit_grammar`` solves conversations in batches, and Spark applies the resulting edit scripts.

Long conversations are split into segments distributed across tasks. Only the segments' transfer matrices are combined,
to choose the dialogue state at each boundary, so the repair does not depend on where the boundaries fall.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    arrays_zip,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    rpad,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from martloom.functions.columns import alias_columns, fill_null, sum_columns
from martloom.functions.rules import first_match
from martloom.llm import edit_grammar as grammar
from martloom.llm.edit_grammar import EditCosts
from martloom.llm.tasks import apply_batch_udf
from martloom.operators.joins import join_lookup, broadcast_if_small
from martloom.operators.ranking import with_position

SEGMENT_TURNS = 2048
FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SYMBOLS_PER_GRAMMAR = 200_000
_SEGMENT_KEYS = ["conv_id", "segment"]
# These fields are also the sort key for turns, so among identical rows the one not flagged as a duplicate comes first.
_TURN_COLUMNS = ("turn", "role", "text", "seen", "fault")


def _detect_faults(turns: DataFrame, is_duplicate: Column) -> DataFrame:
    """Add the ``seen`` duplicate flag, each turn's first matching ``fault`` (if any) and its ``symbol``."""
    last_char = col("last")
    fault = col("fault")
    role_initial = substring("role", 1, 1)
    annotated_df = turns.withColumns(
        {
            "last": substring(rtrim("text", lit(_WHITESPACE)), -1, 1),
            "seen": is_duplicate,
        }
    )
    fault_conditions = last_char == "", col("seen"), ~last_char.isin(".", "!", "?")
    role_code = when(role_initial.isin("s", "u", "a"), role_initial).otherwise("o")
    symbol = first_match(
        [(fault.isNull(), role_code), (fault == "truncated", upper(role_code))],
        grammar.FORCED_DELETE,
    )
    return annotated_df.withColumn(
        "fault", first_match(zip(fault_conditions, FAULTS, strict=True))
    ).withColumn("symbol", symbol)


def _collect_segments(turns: DataFrame, *fields: str) -> DataFrame:
    """Return one row per segment, with ``turns`` as a sorted array of ``fields`` and their concatenated ``symbols``."""
    sorted_turns = sort_array(collect_list(struct(*fields, "symbol")))
    return (
        turns.groupBy(*_SEGMENT_KEYS)
        .agg(sorted_turns.alias("turns"))
        .withColumn("symbols", array_join("turns.symbol", ""))
    )


def _iter_transfer_matrices(
    sequences: set[str], costs: EditCosts
) -> Iterator[tuple[str, grammar.TransferMatrix]]:
    """Yield each sequence with its transfer matrix, sharing one grammar per size-bounded batch."""
    pending = sorted(sequences)
    while pending:
        batch, num_symbols = [], 0
        while pending and num_symbols < _SYMBOLS_PER_GRAMMAR:
            batch.append(pending.pop())
            num_symbols += len(batch[-1])
        yield from zip(
            batch, grammar.build_transfer_matrices(batch, costs), strict=True
        )


def _compute_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's ``before`` and ``after`` states on the minimum-cost path; the last ``after`` is null."""

    def compute_matrix_entries(symbols: pa.Array) -> list:
        sequences = symbols.to_pylist()
        entries_by_sequence = {
            sequence: [
                (before, after, cost)
                for before, row in enumerate(matrix)
                for after, (cost, _) in row.items()
            ]
            for sequence, matrix in _iter_transfer_matrices(set(sequences), costs)
        }
        return [entries_by_sequence[sequence] for sequence in sequences]

    def build_trace_matrix(entries: pa.ListScalar) -> grammar.TransferMatrix:
        """Build a segment's transfer matrix with ropes that record only its end state."""
        matrix = [{} for _ in grammar.STATES]
        for entry in entries.as_py():
            matrix[entry["before"]][entry["after"]] = entry["cost"], str(entry["after"])
        return matrix

    def find_state_paths(conversations: pa.Array) -> Iterator[list]:
        (end_matrix,) = grammar.build_transfer_matrices([grammar.END], costs)
        for matrices in conversations:
            product = reduce(
                grammar.min_plus_product,
                map(build_trace_matrix, matrices),
                [{grammar.START: (0, str(grammar.START))}],
            )
            _, rope = grammar.min_plus_product(product, end_matrix)[0][grammar.START]
            yield list(map(int, grammar.flatten_rope(rope)[: len(matrices)]))

    matrix_entries = apply_batch_udf(
        segments,
        compute_matrix_entries,
        "array<struct<before int, after int, cost long>>",
        "symbols",
    )
    matrix_chains = segments.select(
        *_SEGMENT_KEYS, matrix_entries.alias("cells")
    ).groupBy("conv_id")
    matrix_chains = matrix_chains.agg(
        sort_array(collect_list(struct("segment", "cells"))).alias("chain")
    )
    state_paths = matrix_chains.withColumn(
        "states",
        apply_batch_udf(matrix_chains, find_state_paths, "array<int>", "chain.cells"),
    )
    boundary_states = arrays_zip(
        *alias_columns(
            segment="chain.segment",
            before="states",
            after=F.slice("states", 2, size("states")),
        )
    )
    return state_paths.select("conv_id", inline(boundary_states))


def _collect_whole_conversations(turns: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    with_faults = _detect_faults(turns.repartition("conv_id"), is_duplicate).withColumn(
        "segment", lit(0).cast("long")
    )
    return _collect_segments(with_faults, *_TURN_COLUMNS).withColumn(
        "before", lit(grammar.START)
    )


def _segment_conversations(
    turns: DataFrame, segment_turns: int, costs: EditCosts
) -> DataFrame:
    # Identical rows are interchangeable, so the source partition id can break ties and spread them across tasks.
    salted_df = turns.withColumn("origin", spark_partition_id())
    indexed_df, _ = with_position(
        salted_df, ["conv_id", "turn", "role", "text", "origin"]
    )
    first_occurrences = indexed_df.groupBy("conv_id", "role", sha2("text", 256)).agg(
        F.min("position").alias("position")
    )
    flagged_df = indexed_df.join(
        first_occurrences.select("position", lit(True).alias("first")),
        "position",
        "left",
    )
    segment = expr(f"1 + position div {segment_turns:d}")
    with_faults = _detect_faults(flagged_df, isnull("first")).withColumn(
        "segment", segment
    )
    boundary_states = _compute_boundary_states(
        _collect_segments(with_faults, "position"), costs
    )
    return join_lookup(
        _collect_segments(with_faults, *_TURN_COLUMNS), boundary_states, _SEGMENT_KEYS
    )


def _apply_edit_script(turns: Column, script: Column) -> Column:
    """Expand a script into an array of edits. Each turn has one opcode, preceded by those of insertions before it."""

    def build_edit(turn: Column, opcode: Column) -> Column:
        edit_type = translate(opcode, grammar.SCRIPT_LETTERS, grammar.EDIT_INITIALS)
        source_turn = when(edit_type != "I", turn)
        role = first_match(
            [(opcode.isin("U", "u"), "user"), (opcode.isin("A", "a"), "assistant")],
            turn["role"],
        )
        source_fields = alias_columns(
            fault=source_turn["fault"],
            given_turn=source_turn["turn"],
            given_role=source_turn["role"],
        )
        return struct(
            *alias_columns(
                edit=edit_type, role=role, text=fill_null(source_turn["text"], "")
            ),
            *source_fields,
        )

    def build_turn_edits(turn: Column, opcodes: Column) -> Column:
        return transform(split(opcodes, ""), lambda opcode: build_edit(turn, opcode))

    return flatten(
        zip_with(
            turns,
            regexp_extract_all(script, lit("[UA]*[DKua]|[UA]+"), 0),
            build_turn_edits,
        )
    )


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Plan the minimum-cost repair of (conv_id, turn, role, text) rows, returning (conv_id, segment, cost, edits).

    A repaired conversation is either empty or an optional system turn followed by user/assistant pairs; roles are
    identified by their first letter. A turn's fault is the first match among ``blank`` (only whitespace), ``duplicate``
    (same role and text as an earlier turn in the conversation) and ``truncated`` (does not end with one of ``.!?``).
    Blank and duplicate turns must be deleted. Cost ties go to the repair whose edits sort first in ASCII order.

    ``edits`` lists (edit, role, text, fault, given_turn, given_role), where ``edit`` is K (keep), D (delete), R (change
    the role) or I (insert an empty turn). A conversation is a single segment numbered 0 unless it has more than
    ``segment_turns`` turns, in which case its segments have ascending positive numbers. This only affects row size.

    A null role or text is treated as empty. Rows are sorted by turn (nulls first), role and text, so a repeated row is
    a duplicate. Rows with a null ``conv_id`` form one conversation. Runtime is linear in text length. Other columns
    are ignored, and empty input gives empty output.
    """
    if segment_turns < 1:
        raise ValueError("segment_turns must be at least 1")

    def compute_edit_scripts(
        symbols: pa.Array, before: pa.Array, after: pa.Array
    ) -> list:
        queries = list(
            zip(symbols.to_pylist(), before.to_pylist(), after.to_pylist(), strict=True)
        )
        states_by_sequence = {}
        for sequence, *states in set(queries):
            states_by_sequence.setdefault(sequence, []).append(states)
        results = {}
        for sequence, matrix in _iter_transfer_matrices(set(states_by_sequence), costs):
            for start_state, end_state in states_by_sequence[sequence]:
                cost, rope = matrix[start_state][end_state]
                results[sequence, start_state, end_state] = cost, grammar.flatten_rope(
                    rope
                )
        return [results[query] for query in queries]

    turns = turns.select(
        "conv_id",
        "turn",
        *alias_columns(role=fill_null("role", ""), text=fill_null("text", "")),
    )
    long_conv_ids = broadcast_if_small(
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > segment_turns)
        .drop("count")
    )
    short_conv_segments = _collect_whole_conversations(
        join_lookup(turns, long_conv_ids, ["conv_id"], "left_anti")
    )
    long_conv_segments = _segment_conversations(
        join_lookup(turns, long_conv_ids, ["conv_id"], "left_semi"),
        segment_turns,
        costs,
    )
    segments = short_conv_segments.unionByName(
        long_conv_segments, allowMissingColumns=True
    )

    symbols = when(isnull("after"), concat("symbols", lit(grammar.END))).otherwise(
        col("symbols")
    )
    best_repair = apply_batch_udf(
        segments,
        compute_edit_scripts,
        "cost long, script string",
        symbols,
        "before",
        fill_null("after", grammar.START),
    )
    edits = _apply_edit_script(col("turns"), col("best.script"))
    return segments.withColumn("best", best_repair).select(
        *_SEGMENT_KEYS, "best.cost", edits.alias("edits")
    )


def filter_retained_edits(edits_col: str = "edits") -> Column:
    """Filter out deletions, leaving the edits that produce a turn in the repaired conversation."""
    return F.filter(edits_col, lambda edit: edit["edit"] != "D")


def apply_repair_plan(plan: DataFrame) -> DataFrame:
    """Return the repaired conversations as (conv_id, turn, role, text, edit, given_turn), with turns numbered from 0.

    The plan is read twice, so it should be materialized first.
    """
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_sizes = plan.filter(col("segment") > 0).select(
        *_SEGMENT_KEYS, size(filter_retained_edits()).alias("size")
    )
    offsets = broadcast_if_small(
        segment_sizes.select(
            *_SEGMENT_KEYS, F.sum("size").over(preceding_window).alias("start")
        )
    )
    turns = join_lookup(plan, offsets, _SEGMENT_KEYS).select(
        "conv_id", "start", posexplode(filter_retained_edits()).alias("place", "it")
    )
    turn_number = (fill_null("start", 0) + col("place")).alias("turn")
    return turns.select(
        "conv_id", turn_number, "it.role", "it.text", "it.edit", "it.given_turn"
    )


def build_fault_report(plan: DataFrame) -> DataFrame:
    """Report each conversation's turn number ``gaps``, counts per fault, ``illegal`` role transitions and ``cost``.

    The legal transitions are system or assistant to user, and user to assistant. No text is read.
    """
    source_turns = plan.select(
        *_SEGMENT_KEYS,
        "cost",
        F.filter("edits", lambda edit: edit["edit"] != "I").alias("given"),
    )
    role_initials = transform("given.given_role", lambda role: rpad(role, 1, " "))
    fault_counts = {
        name: size("given") - size(array_remove("given.fault", name)) for name in FAULTS
    }
    segment_summaries = source_turns.select(
        *_SEGMENT_KEYS,
        "cost",
        *alias_columns(
            fault_counts, initials=role_initials, numbers="given.given_turn"
        ),
    )

    def sum_over_transitions(array_col: str, count_fn) -> Column:
        """Sum ``count_fn(previous, current)`` over an array, pairing its first value with the prior segment's last."""
        counts = zip_with(
            concat(array(f"{array_col}_before"), array_col), array_col, count_fn
        )
        return aggregate(
            array_compact(counts), lit(0).cast("long"), lambda acc, count: acc + count
        )

    segment_window = Window.partitionBy("conv_id").orderBy("segment")
    lag_columns = {
        f"{name}_before": lag(element_at(name, -1)).over(segment_window)
        for name in ("initials", "numbers")
    }
    gaps = sum_over_transitions(
        "numbers", lambda previous, current: greatest(current - previous - 1, lit(0))
    )
    illegal = sum_over_transitions(
        "initials",
        lambda previous, current: (
            ~concat(previous, current).isin("su", "ua", "au")
        ).cast("int"),
    )
    aggregations = (
        *sum_columns(gaps=gaps),
        *sum_columns(*FAULTS, illegal=illegal),
        *sum_columns("cost"),
    )
    return (
        segment_summaries.withColumns(lag_columns).groupBy("conv_id").agg(*aggregations)
    )
