"""Business rules as column expressions: CASE WHEN chains, label arrays and one output row per matching rule."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, inline, lit, struct, when

from martloom.functions.columns import ColumnOrName, alias_columns
from martloom.functions.ratios import round_for_comparison


def first_match(
    rules: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the result of the first matching (condition, result) pair. A null condition is treated as false."""
    case_expr = None
    for condition, result in rules:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def bucketize(
    value: ColumnOrName, lower_bounds: Mapping[str, float], otherwise: object = None
) -> Column:
    """Return the label with the highest lower bound that the value meets or exceeds."""
    rounded_value = round_for_comparison(value)
    sorted_labels = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return first_match(
        ((rounded_value >= lower_bounds[label], label) for label in sorted_labels),
        otherwise,
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    candidates = array(
        *(when(condition, label) for label, condition in conditions.items())
    )
    return array_compact(candidates.cast("array<string>"))


def struct_if(condition: Column, **fields: object) -> Column:
    """Build a conditional struct for ``explode_non_null``. Non-Column values, including strings, become literals."""
    return when(condition, make_struct(**fields))


def make_struct(**fields: object) -> Column:
    """Build a struct from columns and literals."""
    return struct(*alias_columns({name: lit(value) for name, value in fields.items()}))


def explode_non_null(*structs: Column) -> Column:
    """Emit one row per non-null struct, so multiple rules are evaluated in a single pass instead of a union."""
    return inline(array_compact(array(*structs)))
