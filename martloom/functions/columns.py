"""Helpers for aliasing columns, summing them and filling nulls."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(
    columns: Mapping[str, ColumnOrName] | None = None, /, **named_columns: ColumnOrName
) -> list[Column]:
    """Alias each column with its key, for ``select`` and ``agg``."""
    return [
        as_column(column).alias(name)
        for name, column in {**(columns or {}), **named_columns}.items()
    ]


def fill_null(value: ColumnOrName, default: object) -> Column:
    return coalesce(value, lit(default))


def or_zero(value: ColumnOrName) -> Column:
    return fill_null(value, 0)


def sum_columns(*names: str, **aliased: ColumnOrName) -> list[Column]:
    """Sum each of ``names`` under its own name and each of ``aliased`` under its key; null if there are no values."""
    return alias_columns(
        {name: F.sum(name) for name in names}
        | {name: F.sum(value) for name, value in aliased.items()}
    )


def sum_columns_or_zero(*names: str, **aliased: ColumnOrName) -> list[Column]:
    """Like ``sum_columns``, but return 0 instead of null."""
    columns = {name: name for name in names} | aliased
    return alias_columns(
        {name: or_zero(F.sum(value)) for name, value in columns.items()}
    )


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum over the rows that match the condition; null if none match."""
    return F.sum(when(condition, as_column(value)))


def sum_if_or_zero(condition: Column, value: ColumnOrName) -> Column:
    """Sum over the rows that match the condition; 0 if none match."""
    return or_zero(sum_if(condition, value))


def prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive ``withColumn`` expression into every filter that uses it."""
    return explode(array(value))
