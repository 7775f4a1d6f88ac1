"""Text helpers for sources in which null and the empty string both mean missing."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lower, regexp_replace, when

from martloom.functions.columns import ColumnOrName, as_column, fill_null

UNKNOWN = "unknown"


def is_blank(text: ColumnOrName) -> Column:
    text = as_column(text)
    return text.isNull() | (text == "")


def first_non_empty(*candidates: ColumnOrName) -> Column:
    """Return the first candidate that is neither null nor empty, or null if there is none."""
    return coalesce(*(when(text != "", text) for text in map(as_column, candidates)))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", "")


def join_array(items: ColumnOrName, separator: str) -> Column:
    """Join the non-null elements of an array into a string. A null array yields an empty string."""
    return concat_ws(separator, items)


def build_search_text(*parts: ColumnOrName) -> Column:
    """Join the parts with spaces and lowercase the result. A null part is treated as empty and keeps its separator."""
    return lower(concat_ws(" ", *(fill_null(part, "") for part in parts)))
