"""Strict parsers for raw text. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from martloom.functions.columns import ColumnOrName, as_column

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Spark uses this format when it reads a very large or very small unquoted JSON float into a string field.
_SCIENTIFIC_NOTATION_PATTERN = r"^-?[0-9]\.[0-9]+E-?[0-9]+\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_WITH_OFFSET_PATTERN = (
    r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})"
)
_SENTINEL_FIELD = "_seal"


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse digits with an optional minus sign and fractional part. The fraction is truncated for ``bigint``."""
    text = as_column(text)
    digits = substring_index(text, ".", 1) if data_type == "bigint" else text
    return when(text.rlike(_NUMBER_PATTERN), digits.try_cast(data_type))


def parse_json_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a quoted or unquoted JSON number that was read as a string."""
    text = as_column(text)
    scientific = when(
        text.rlike(_SCIENTIFIC_NOTATION_PATTERN),
        text.try_cast("double").try_cast(data_type),
    )
    return coalesce(parse_number(text, data_type), scientific)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    text = as_column(text)
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with an offset, or a date-only value as midnight UTC."""
    text = as_column(text)
    with_offset = when(text.contains("T"), text).otherwise(
        concat(text, lit("T00:00:00Z"))
    )
    return when(
        text.rlike(rf"^{_DATE_PATTERN}({_TIME_WITH_OFFSET_PATTERN})?\z"),
        with_offset.try_cast("timestamp"),
    )


def parse_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """The declared fields of a text that is exactly one complete JSON object.

    ``from_json`` alone would accept trailing garbage and turn a cut-off payload into a struct of nulls. So the text is
    read as the first element of a list whose second must be a seal: the text's own hash, which it cannot contain.
    """
    text = as_column(text)
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_FIELD}":"'), sentinel, lit('"}]')
    )
    elements = from_json(
        wrapped,
        ArrayType(StructType([*schema]).add(_SENTINEL_FIELD, "string")),
        STRICT_JSON,
    )

    def extract_payload(pair: Column) -> Column:
        return when(
            get(pair, 1)[_SENTINEL_FIELD] == sentinel,
            get(pair, 0).dropFields(_SENTINEL_FIELD),
        )

    # Transforming a single-element array binds the result to a lambda variable, so the text is parsed only once.
    return transform(array(elements), extract_payload)[0]
