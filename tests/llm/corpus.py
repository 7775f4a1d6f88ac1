"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th he in er an wh ly ing sh ea ou".split(),
    "de": "sch ein ung ber keit ü ä ch ie tz er".split(),
    "fr": "eau oi é è que ment ier ç ou elle an".split(),
    "es": "ción ñ os ado í ó rr ja ez ue que".split(),
}

# Column names that collide with the operators' internal columns or need special quoting.
CONFLICTING_COLUMNS = """row document cuts verdict scan unit path lot draw partition rank ends origin stretch base preceding
              copy group words lines windows site position tie peers tokens epochs root first a.b""".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "site",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, DOCUMENT_SCHEMA)


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate deterministic text from synthetic words, with ten words per sentence and three sentences per line."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty, blank and very long text, duplicates and an id collision."""
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\n\r\n"),
        make_document(4, generate_text(4), None, None),
        make_document(None, generate_text(5)),
        make_document(None, None, None, None),
        make_document(6, generate_text(6)),
        make_document(6, generate_text(6)),
        make_document(7, generate_text(7)),
        make_document(7, generate_text(8, lang="fr"), "fr"),
        make_document(9, generate_text(9, 100_000)),
        make_document(10, "한글 😀 x y z\x00 " + generate_text(10)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS`` as string columns, plus a map column, which Spark cannot hash or compare."""
    extra_columns = (lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("notes"))


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | list[dict], *columns: str) -> Counter:
    rows = (
        collect_records(rows.select(*columns)) if isinstance(rows, DataFrame) else rows
    )
    return Counter(tuple(row[name] for name in columns) for row in rows)


def spark_xxhash64(*values: str | int | np.int32) -> int:
    """Reproduce Spark's ``xxhash64``, where each value's hash seeds the next. Python ints are hashed as longs."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else np.array(value).tobytes(),
            digest,
        )
    return digest - (digest >> 63 << 64)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
