"""Detect schema drift in platform reports: added fields, dropped fields and type changes.

Records are parsed without a predefined schema and counted by shape (their fields and types); a fetch has few distinct
shapes. Spark's JSON reader returns the same string for ``1`` and ``"1"``, so a marker is first inserted after every
string's opening quote. The first character of any value then identifies its type.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    from_json,
    get,
    inline,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from martloom.functions.columns import (
    prevent_inlining,
    alias_columns,
    or_zero,
    sum_columns,
)
from martloom.functions.parsing import STRICT_JSON
from martloom.functions.rules import first_match
from martloom.operators.joins import join_lookup
from martloom.sources.scratch import materialize

FETCH_KEYS = ("report", "fetched_at")

_STRING_MARKER = "s"
_JSON_TYPES_BY_PREFIX = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _mark_json_strings(payload: str) -> Column:
    """Prefix every string and key with the marker. Return null unless the payload is exactly one complete JSON value."""
    marked = regexp_replace(
        payload, r'(?s)"((?:[^"\\]++|\\.)*+"?)', f'"{_STRING_MARKER}$1'
    )
    # The parser ignores trailing content, so require it to reach a sentinel that no marked payload can contain.
    parsed = from_json(
        concat(lit("["), marked, lit(',"end"]')), "array<string>", STRICT_JSON
    )
    return transform(
        array(parsed), lambda values: when(get(values, 1) == "end", get(values, 0))
    )[0]


def _parse_object_entries(value: Column) -> Column:
    """Parse a JSON object into (key, value) pairs, keeping the last pair per key. Return null for non-objects."""

    def deduplicate_keys(pairs: Column) -> Column:
        def is_last(pair: Column, index: Column) -> Column:
            return ~array_contains(
                F.slice(pairs["key"], index + 2, size(pairs)), pair["key"]
            )

        return when(
            size(array_distinct(pairs["key"])) < size(pairs), F.filter(pairs, is_last)
        ).otherwise(pairs)

    pairs = map_entries(from_json(value, "map<string, string>"))
    return when(value.startswith("{"), transform(array(pairs), deduplicate_keys)[0])


def _extract_array_objects(value: Column) -> Column:
    """Return the objects in a JSON array, or an empty array for any other value."""
    objects = F.filter(
        from_json(value, "array<string>"), lambda element: element.startswith("{")
    )
    return when(value.startswith("["), objects).otherwise(array())


def _infer_field_types(record: Column) -> Column:
    """Infer a record's distinct (field, type) pairs, including those of objects in its arrays. Nulls have no type."""

    def describe_field(pair: Column, *parents: Column) -> Column:
        path_parts = (substr(entry["key"], lit(2)) for entry in (*parents, pair))
        type_rules = [
            (pair["value"].startswith(prefix), name)
            for prefix, name in _JSON_TYPES_BY_PREFIX.items()
        ]
        json_type = first_match([*type_rules, (pair["value"].isNotNull(), "number")])
        return struct(
            *alias_columns(field=concat_ws("[].", *path_parts), type=json_type)
        )

    def describe_with_nested(pair: Column) -> Column:
        nested = flatten(
            transform(_extract_array_objects(pair["value"]), _parse_object_entries)
        )
        return concat(
            array(describe_field(pair)),
            transform(nested, lambda child: describe_field(child, pair)),
        )

    return array_distinct(
        flatten(transform(_parse_object_entries(record), describe_with_nested))
    )


def extract_object_records(reports: DataFrame) -> DataFrame:
    """Return one ``record`` for each payload that is a single JSON object."""
    documents = reports.select(
        *FETCH_KEYS, prevent_inlining(_mark_json_strings("payload")).alias("record")
    )
    return documents.filter(col("record").startswith("{"))


def extract_list_records(reports: DataFrame, list_field: str = "data") -> DataFrame:
    """Return one ``record`` per object in each payload's top-level array, or in the array under ``list_field``."""
    document = col("document")
    nested_list = get(
        F.filter(
            _parse_object_entries(document),
            lambda pair: pair["key"] == _STRING_MARKER + list_field,
        ),
        0,
    )["value"]
    documents = reports.withColumn(
        "document", prevent_inlining(_mark_json_strings("payload"))
    )
    return documents.select(
        *FETCH_KEYS,
        explode(_extract_array_objects(coalesce(nested_list, document))).alias(
            "record"
        ),
    )


def detect_schema_drift(
    records: DataFrame, declared_schemas: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return the drift status of every declared or observed field, for each report and fetch that has records.

    ``declared_schemas`` maps each report to its fields and their JSON types; ``list[].key`` denotes a field of the
    objects in an array. A field is ADDED if it is not declared, LOST if no record has it, even as null, and
    TYPE_CHANGED if any of its values has a type other than the declared one.
    """
    shapes = materialize(
        records.groupBy(
            *FETCH_KEYS, _infer_field_types(col("record")).alias("shape")
        ).count()
    )
    field_counts = shapes.select(
        *FETCH_KEYS, "count", explode(array_distinct("shape.field")).alias("field")
    )
    fetch_totals = shapes.groupBy(*FETCH_KEYS).agg(*sum_columns(records="count"))
    declared_types = first_match(
        (
            col("report") == report,
            map_from_arrays(lit(list(schema)), lit(list(schema.values()))),
        )
        for report, schema in declared_schemas.items()
    )
    expected = fetch_totals.select(
        *FETCH_KEYS, explode(declared_types).alias("field", "declared_type")
    )

    combined = field_counts.unionByName(
        shapes.select(*FETCH_KEYS, inline("shape")), True
    ).unionByName(expected, True)
    field_stats = combined.groupBy(*FETCH_KEYS, "field").agg(
        *alias_columns(
            declared_type=F.max("declared_type"),
            observed_types=sort_array(collect_set("type")),
        ),
        or_zero(F.sum("count")).alias("present_records"),
    )
    status_rules = [
        (isnull("declared_type"), "ADDED"),
        (col("present_records") == 0, "LOST"),
        (
            exists(
                "observed_types", lambda json_type: json_type != col("declared_type")
            ),
            "TYPE_CHANGED",
        ),
    ]
    drift = join_lookup(field_stats, fetch_totals, FETCH_KEYS).withColumn(
        "status", first_match(status_rules, "OK")
    )
    return drift.select(
        *FETCH_KEYS,
        "field",
        "declared_type",
        "observed_types",
        "records",
        "present_records",
        "status",
    )
